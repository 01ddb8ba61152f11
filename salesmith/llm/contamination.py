"""Finding benchmark passages inside training documents.

Benchmark items are cut into windows of consecutive words. One Aho-Corasick
automaton over all windows reads each document once, in normalised form, and
every match is mapped back to the original text. A large benchmark is cut into
parts with an automaton each, and the words that any of them hits are united.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.config import materialize

WINDOW_WORDS = 13
# A document is contaminated when at least one in so many words is hit.
HIT_RATIO = 20
# The benchmark is sent to every task; a larger one is sent in parts, one after another.
MAX_BENCHMARK_BYTES = 64 << 20

_FOUND = ("n_words long, n_hit long, items array<long>, "
          "hit_starts array<int>, hit_ends array<int>")


def _clean(octet: int) -> int:
    """Letters (lower-cased), digits and non-ASCII bytes stay; the rest parts words."""
    char = chr(octet)
    if octet >= 128 or char.isdigit() or char.islower():
        return octet
    return octet + 32 if char.isupper() else ord(" ")


_TABLE = bytes(_clean(octet) if octet < 128 else octet for octet in range(256))


def _normalised(text: str | None) -> bytes:
    """The text's UTF-8 bytes with every byte outside words turned into a space."""
    return (text or "").encode().translate(_TABLE)


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[int, str], ...], window: int):
    """An automaton over all windows; each knows its length and its items."""
    owners = defaultdict(set)
    for item, text in items:
        words = _normalised(text).split()
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            owners[tuple(words[at:at + size])].add(item)
    automaton = ahocorasick.Automaton()
    for words, found in owners.items():
        key = (b" " + b" ".join(words) + b" ").decode("latin-1")
        automaton.add_word(key, (len(words), found))
    automaton.make_automaton()
    return automaton if owners else None


def _scan(text: str | None, automaton, earlier: tuple | None = None) -> tuple:
    """Word count, hit words, items, and the hit spans in code points of ``text``.

    ``earlier`` is what other automata found in the same text; it is united with
    what this one finds.
    """
    clean = _normalised(text)
    words = clean.split()
    if not words or automaton is None:
        return earlier or (len(words), 0, [], [], [])
    joined = b" " + b" ".join(words) + b" "
    matches = list(automaton.iter(joined.decode("latin-1")))
    if not matches:
        return earlier or (len(words), 0, [], [], [])
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    after = np.searchsorted(gaps, [end for end, _ in matches])
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, after - [size for _, (size, _) in matches], 1)
    np.add.at(steps, after, -1)
    hit = np.cumsum(steps[:-1]) > 0

    # Words begin and end at the same bytes in the cleaned and original text.
    inside = np.concatenate([[0], np.frombuffer(clean, np.uint8) != ord(" "), [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    raw = np.frombuffer(text.encode(), np.uint8)
    code_points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    starts, ends = code_points[edges[::2]], code_points[edges[1::2]]
    _, _, known, *spans = earlier or (0, 0, [], [], [])
    for start, end in zip(*spans):
        hit[np.searchsorted(starts, start):np.searchsorted(ends, end) + 1] = True
    runs = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
    items = sorted(set(known).union(*(found for _, (_, found) in matches)))
    return (len(words), int(hit.sum()), items,
            starts[runs[::2]].tolist(), ends[runs[1::2] - 1].tolist())


def _benchmark_parts(benchmark: DataFrame, key: str,
                     text: str) -> Iterator[tuple[tuple[int, str], ...]]:
    """The benchmark's rows, in parts of limited size if there are many.

    A single item over the limit is refused. Cut into rows with its key that
    overlap by a window, it gives the same result.
    """
    rows = benchmark.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(key, text)
    size, largest = rows.agg(*[F.coalesce(total(F.octet_length(text)), F.lit(0))
                               for total in (F.sum, F.max)]).first()
    if largest > MAX_BENCHMARK_BYTES:
        raise ValueError(f"a benchmark item holds {largest} bytes of text, more than "
                         f"{MAX_BENCHMARK_BYTES}: pass it in parts that overlap by a window")
    # Parts by hash differ in size, so they are half full on average.
    parts = ceil(2 * size / MAX_BENCHMARK_BYTES) if size > MAX_BENCHMARK_BYTES else 1
    for part in range(parts):
        chosen = rows if parts == 1 else rows.where(
            F.pmod(F.xxhash64(key, text), F.lit(parts)) == part).distinct()
        yield tuple(sorted((int(r[0]), r[1]) for r in chosen.collect()))


def contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                  item_key: str = "item_id", item_text: str = "text",
                  window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``found``: what each document shares with the benchmark.

    Its fields are ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (the keys of items with occurring windows) and
    ``hit_starts`` and ``hit_ends``, the hit passages in code points of the
    original text. An item of fewer than ``window`` words is one window. A NULL
    or empty text has no words; items without a key or words match nothing.
    """
    names = [part.split()[0] for part in _FOUND.split(", ")]
    context = documents.sparkSession.sparkContext

    def scan(items: Broadcast) -> Callable[..., Column]:
        def first(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            automaton = _automaton(items.value, window)
            for texts in batches:
                yield pd.DataFrame([_scan(t, automaton) for t in texts], columns=names)

        return F.pandas_udf(first, _FOUND)

    def scan_again(items: Broadcast) -> Callable[..., Column]:
        def more(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            automaton = _automaton(items.value, window)
            for texts, found in batches:
                yield pd.DataFrame([_scan(t, automaton, earlier) for t, earlier in zip(
                    texts, found[names].itertuples(index=False, name=None))], columns=names)

        return F.pandas_udf(more, _FOUND)

    parts = _benchmark_parts(benchmark, item_key, item_text)
    checked = documents.withColumn("found", scan(context.broadcast(next(parts)))(text))
    for part in parts:  # each in a pass of its own, so that a task holds one automaton
        checked = materialize(checked).withColumn(
            "found", scan_again(context.broadcast(part))(text, "found"))
    return checked


def is_contaminated(found: str = "found") -> Column:
    """Whether at least one word in :data:`HIT_RATIO` lies in benchmark passages."""
    hit = F.col(f"{found}.n_hit")
    return (hit > 0) & (hit * HIT_RATIO >= F.col(f"{found}.n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    checked = contamination(documents.select(F.struct("*").alias("document"), "text"), benchmark)
    return checked.where(~is_contaminated()).select("document.*")
