"""Groups spelling variants of words across a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. A word is taken for a variant of its most frequent near word when that one is
much more frequent, and following variants leads to the root of a group.

Near words are found with a trie of frequency vectors: a word's path is how often it
has each letter, one letter after the other, whatever their order in the word. One
edit adds at most one letter and takes at most one away, so a depth-first search
follows two branches at once and spends a budget of one surplus and one deficit. Only
words whose leaves it reaches are compared letter by letter.

The trie's upper levels, the counts of the letters up to ``UPPER``, are spread over the
cluster: each word goes to the node of its own upper letters and to those with one
letter less. Two words whose upper letters are within the budget meet at one node
only, which has just the letters that they share. The lower levels are built and
searched in the task that holds the node.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.config import materialize

MIN_LETTERS = 5
MIN_COUNT = 3
# A word's form must occur at least so many times as often as the word.
FORM_RATIO = 2

# The last letter of the trie's upper levels.
UPPER = "n"
_RUN = r"[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NEAR = "word string, n_near long, form_n long, form string"


def letter_runs(text: str = "text") -> Column:
    """All maximal runs of Latin letters in a text, with only A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(_RUN), F.lit(0))


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
                ) -> DataFrame:
    """``word`` and ``n``, how often it occurs; short, rare and NULL words are left out."""
    return (words.where(F.char_length("word") >= min_letters)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _nodes(word: str) -> Column:
    """The upper nodes at which a word takes part.

    ``node`` has the node's letters, and ``extra`` the letter that the word has beyond them.
    """
    letters = F.filter(F.array_sort(F.split(word, "")), lambda c: c <= UPPER)
    upper = F.array_join(letters, "")
    own = F.struct(upper.alias("node"), F.lit("").alias("extra"))
    less = F.transform(F.array_distinct(letters), lambda c: F.struct(
        F.overlay(upper, F.lit(""), F.instr(upper, c), F.lit(1)).alias("node"), c.alias("extra")))
    return F.concat(F.array(own), less)


def one_edit(a: str, b: str) -> bool:
    """Whether two different words differ by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _share_half(one: list[tuple], other: list[tuple]) -> Iterator[tuple[tuple, tuple]]:
    """Pairs from two leaves that share their first or last half, as words one edit apart do.

    The words of a leaf have the same letters, and so the same length.
    """
    length = min(len(one[0][0]), len(other[0][0]))
    for half in (slice(length // 2), slice(length // 2 - length, None)):
        halves = defaultdict(list)
        for word in other:
            halves[word[0][half]].append(word)
        for word in one:
            for match in halves.get(word[0][half], ()):
                yield word, match


def _grow(trie: dict, word: tuple[str, int, str]) -> None:
    """Add a word to the lower levels; a branch is named by its letter, repeated as often as it occurs."""
    for _, run in groupby(sorted(c for c in word[0] if c > UPPER)):
        trie = trie.setdefault("".join(run), {})
    trie.setdefault("", []).append(word)


def _search(one: dict, other: dict, surplus: int, deficit: int) -> Iterator[tuple[list, list]]:
    """Leaves of two branches whose counts differ within the budget."""
    for run, branch in one.items():
        if not run:
            if run in other:
                yield branch, other[run]
            continue
        if run in other:
            yield from _search(branch, other[run], surplus, deficit)
        if deficit and run + run[0] in other:
            yield from _search(branch, other[run + run[0]], surplus, deficit - 1)
        if surplus and len(run) == 1:
            yield from _search(branch, other, surplus - 1, deficit)
        elif surplus and run[1:] in other:
            yield from _search(branch, other[run[1:]], surplus - 1, deficit)
    if deficit:
        for run, branch in other.items():
            if len(run) == 1:
                yield from _search(one, branch, surplus, deficit - 1)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node: how many near words its words meet there, and the most frequent one."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    found: list[tuple] = []
    for _, members in groupby(rows, key=lambda row: row[0]):
        own: dict = {}
        more: dict = {}  # words with one upper letter more than the node
        for _, extra, word, n in members:
            _grow(more if extra else own, (word, n, extra))
        near: dict[str, dict[str, int]] = defaultdict(dict)
        leaves = chain(_search(own, own, 1, 1), _search(own, more, 1, 0), _search(more, more, 0, 0))
        for (a, n, extra), (b, m, other) in chain.from_iterable(_share_half(*pair) for pair in leaves):
            # Words with the same letter more meet at a node that has it.
            if a != b and (extra != other or not extra) and b not in near[a] and one_edit(a, b):
                near[a][b] = m
                near[b][a] = n
        for word, forms in near.items():
            if forms:
                form = min(forms, key=lambda f: (-forms[f], f))
                found.append((word, len(forms), forms[form], form))
        if len(found) > 10_000:
            yield _batch(found)
            found = []
    yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [part.split() for part in _NEAR.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
        names=[name for name, _ in fields])


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (its near words), and the most frequent of them as ``form`` with ``form_n``.

    Of equally frequent near words the first in code-point order is taken.
    Words without near words are left out.
    """
    spread = (counted.select(F.explode(_nodes("word")).alias("top"), "word", "n")
              .select("top.node", "top.extra", "word", "n")
              .repartition("node").sortWithinPartitions("node"))
    first = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (spread.mapInArrow(_near_words, _NEAR).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), first.alias("first"))
            .select("word", "n_near", (-F.col("first.less")).alias("form_n"), "first.form"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that forms lead to.

    Frequency at least doubles with each form, so chains are short, and each
    round halves what is left of them.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")))
        roots = moved.select("word", "root")
        if moved.where("on").isEmpty():
            return roots


def spelling_variants(counted: DataFrame) -> DataFrame:
    """The form and the root of every word.

    ``counted`` has distinct ``word`` and ``n``, as :func:`count_words` gives
    them. Returns ``word``, ``form`` (NULL without one), ``root`` (the word
    itself without a form), ``n``, ``n_near`` and ``form_n``.
    """
    counted = materialize(counted.select("word", "n"))
    far_more = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = materialize(counted.join(near_words(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(far_more, F.col("form")).alias("form"), F.when(far_more, F.col("form_n")).alias("form_n")))
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
