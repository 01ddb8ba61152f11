"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised and cut into pieces of at most one window. Which
lengths share a sequence is planned on the histogram of piece lengths alone:

1. Shallow combinations of up to three lengths that fill the window exactly
   are enumerated, and non-negative least squares finds how often to use each
   so that together they use up the histogram.
2. The counts are rounded down to what the histogram still holds.
3. The rest is packed greedily: the longest length left, then always the
   longest that still fits, repeated as long as its lengths last.

The plan's size depends on the window, not on the number of documents, so it
fits in the driver. Pieces then take their places in the plan by their number
among the pieces of their length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmith.config import materialize

WINDOW = 4096
END_ID = 2
# Third lengths tried with each pair, as shares of the window.
FILLERS = (64, 32, 16, 8, 4, 3)
# Pieces of one length are numbered in so many groups at once.
GROUPS = 64
# A worker forgets its encoded words when it holds this many.
MAX_WORDS = 500_000


# A comma or full stop after a word is a token of its own; apart from its word,
# it makes no further chunk to encode.
_LAST_MARK = re.compile(r"[.,](?<=[a-z].)(?=[ \n]|\Z)")
# Words of Latin letters alone, which every tokenizer here takes as one word.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
_WORDS_AT_ONCE = 2000


class _Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    No token of these tokenizers spans white space, so each chunk between
    spaces or line ends is encoded once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if ending:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks and remember them.

        Plain words are encoded many at once, which is faster, and told apart by
        the tokens that end a word.
        """
        plain = [c for c in chunks if _PLAIN.fullmatch(c)] if self.ends_word.any() else []
        for at in range(0, len(plain), _WORDS_AT_ONCE):
            words = plain[at:at + _WORDS_AT_ONCE]
            ids = np.asarray(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids,
                             np.uint32)
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(words):
                octets = ids.tobytes()
                self.known.update((word, octets[start:end])
                                  for word, start, end in zip(words, [0, *ends], ends))
        rest = [c for c in chunks if c not in self.known]
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update((chunk, np.asarray(e.ids, np.uint32).tobytes())
                          for chunk, e in zip(rest, encoded))

    def encode(self, texts: list[str | None], end_id: int) -> Iterator[bytes]:
        end = np.uint32(end_id).tobytes()
        parts = [_LAST_MARK.sub(r" \g<0>", text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        self._learn([chunk for chunk in set().union(*parts) if chunk not in self.known])
        for chunks in parts:
            yield b"".join([*map(self.known.__getitem__, chunks), end])


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """One encoder for all tasks of a worker process, with the words it knows."""
    return _Encoder(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, key: str = "doc_id",
                 text: str = "text", window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Tokenise documents and cut them into pieces of at most ``window`` tokens.

    Each document's ids end with ``end_id``; a NULL or empty text has only
    that. Returns ``key``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit
    numbers). The tokenizer must break texts at white space.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                rows = []
                for name, ids in zip(part["key"], encoder.encode(list(part["text"]), end_id)):
                    total = len(ids) // 4
                    rows += [(name, start, min(window, total - start), total,
                              ids[4 * start:4 * (start + window)])
                             for start in range(0, total, window)]
                yield pd.DataFrame(rows, columns=["key", "start", "length", "doc_tokens", "ids"])

    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(cut, f"key {kind}, start long, length long, doc_tokens long, ids binary")
            .withColumnRenamed("key", key))


def _combinations(window: int) -> np.ndarray:
    """Rows of three lengths (0: none) that fill the window exactly, longest first."""
    longest = np.arange(1, window)
    found = [np.stack([longest, window - longest, 0 * longest], axis=1)]
    for filler in {max(1, window // f) for f in FILLERS}:
        rest = window - longest - filler
        found.append(np.stack([longest, rest, np.full_like(longest, filler)], axis=1)[rest > 0])
    rows = -np.sort(-np.concatenate(found), axis=1)
    return np.unique(rows, axis=0)


def _least_squares(combos: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Repeat counts x >= 0 that minimise ||A x - histogram||, by accelerated
    projected gradient; column j of A counts the lengths in combination j."""
    size = len(histogram)
    used = combos > 0
    row, column = combos[used], np.nonzero(used)[0]

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(row, x[column], minlength=size)

    def matching(v: np.ndarray) -> np.ndarray:
        return np.bincount(column, v[row], minlength=len(combos))

    probe = np.ones(len(combos))
    for _ in range(20):
        probe = matching(lengths(probe))
        steepest = np.linalg.norm(probe)
        probe /= steepest
    x = ahead = np.zeros(len(combos))
    for step in range(steps):
        new = np.maximum(0, ahead - matching(lengths(ahead) - histogram) / (1.1 * steepest))
        ahead = new + step / (step + 3) * (new - x)
        x = new
    return x


def _greedy(left: np.ndarray, window: int) -> Iterator[tuple[list[int], int]]:
    """Patterns for the lengths left over; each uses up at least one length."""
    while len(present := np.flatnonzero(left)):
        pattern, room, taken = [], window, {}
        while True:
            fits = present[:np.searchsorted(present, room, side="right")]
            at = len(fits) - 1
            while at >= 0 and left[fits[at]] <= taken.get(int(fits[at]), 0):
                at -= 1
            if at < 0:
                break
            length = int(fits[at])
            many = min(room // length, int(left[length]) - taken.get(length, 0))
            taken[length] = taken.get(length, 0) + many
            pattern += [length] * many
            room -= many * length
        repeats = min(int(left[length]) // many for length, many in taken.items())
        for length, many in taken.items():
            left[length] -= many * repeats
        yield pattern, repeats


@dataclass(frozen=True)
class PackingPlan:
    """Slots for pieces, sorted by length.

    Slot i takes ``many[i]`` pieces of one length in each of its sequences,
    which are ``sequence[i]`` and those after it. ``first[i]`` is the number of
    its first piece among the pieces of that length; length l's slots are
    ``begin[l]`` to ``begin[l + 1]``.
    """

    begin: np.ndarray
    first: np.ndarray
    many: np.ndarray
    sequence: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The sequence of each piece, given its number among its length's pieces."""
        slot = np.empty(len(length), np.int64)
        for value in np.unique(length):
            of = length == value
            begin, end = self.begin[value], self.begin[value + 1]
            slot[of] = begin + np.searchsorted(self.first[begin:end], number[of], "right") - 1
        return self.sequence[slot] + (number - self.first[slot]) // self.many[slot]


def plan_packing(histogram: np.ndarray, window: int = WINDOW) -> PackingPlan:
    """Plan sequences for ``histogram[l]`` pieces of each length l from 1 to ``window``."""
    left = np.array(histogram, np.int64)
    patterns = [([window], int(left[window]))]
    left[window] = 0
    combos = _combinations(window)
    if left.any():
        wanted = np.floor(_least_squares(combos, left.astype(np.float64)) + 1e-6).astype(np.int64)
        for at in np.flatnonzero(wanted):
            pattern = [int(n) for n in combos[at] if n]
            repeats = min(wanted[at], *(left[n] // pattern.count(n) for n in pattern))
            if repeats:
                for n in pattern:
                    left[n] -= repeats
                patterns.append((pattern, int(repeats)))
    patterns += _greedy(left, window)

    slots, sequence = [], 0
    for pattern, repeats in patterns:
        slots += [(n, pattern.count(n), sequence, repeats) for n in set(pattern)]
        sequence += repeats
    length, many, start, repeats = np.array(sorted(slots), np.int64).reshape(-1, 4).T
    pieces = np.cumsum(many * repeats)
    begin = np.searchsorted(length, np.arange(window + 2))
    before = np.concatenate([[0], pieces])
    return PackingPlan(begin, before[:-1] - before[begin[length]], many, start, sequence)


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece goes.

    ``pieces`` has ``length`` from 1 to ``window``. Sequences hold at most
    ``window`` tokens and number from 0; pieces follow each other without gaps
    from offset 0. Equal pieces may trade places in a rerun, so the pieces are
    checkpointed before they are counted.
    """
    columns = pieces.columns
    fixed = materialize(pieces.withColumn("_group", F.pmod(F.xxhash64(*[
        F.col(c) for c in columns if c != "ids"]), F.lit(GROUPS)).cast("int")))
    counts = fixed.groupBy("length", "_group").count().toPandas()  # at most window x GROUPS rows
    table = np.zeros((window + 1, GROUPS), np.int64)
    table[counts["length"], counts["_group"]] = counts["count"]
    before = np.cumsum(table, axis=1) - table
    context = pieces.sparkSession.sparkContext
    shared = context.broadcast((plan_packing(table.sum(axis=1), window), before))

    @F.pandas_udf("long")
    def place(length: pd.Series, group: pd.Series, number: pd.Series) -> pd.Series:
        plan, earlier = shared.value
        length, group = length.to_numpy(np.int64), group.to_numpy(np.int64)
        return pd.Series(plan.place(length, earlier[length, group] + number.to_numpy(np.int64)))

    order = [F.col(c) for c in columns if c not in ("ids", "length")]
    alike = Window.partitionBy("length", "_group").orderBy(*order)
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_group", "_number")
    return (fixed.withColumn("_number", F.row_number().over(alike) - 1)
            .withColumn("sequence_id", place("length", "_group", "_number"))
            .withColumn("offset", F.sum("length").over(inside) - F.col("length"))
            .select(*columns, "sequence_id", "offset"))
