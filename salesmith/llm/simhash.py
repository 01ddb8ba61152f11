"""Near-duplicate groups of documents by SimHash fingerprints.

A document's 64-bit fingerprint holds a bit where more than half of its word
shingles' hashes have it. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and groups are the connected components
of these links.

Links are found exactly with a hierarchical index in Gray order:

* The 64 bits are cut into ``max_bits + 2`` blocks. Two fingerprints within
  ``max_bits`` bits agree on at least two blocks, so the top of the index has
  one branch per pair of blocks and, below it, one node per bit pattern that
  fingerprints share under that branch's mask.
* Below a node, fingerprints are sorted by Gray rank, which puts fingerprints
  with few differences side by side, and cut into leaves of bounded size.
* A leaf knows the bits that all its members share. Two leaves of a node are
  compared only if their shared bits differ in at most ``max_bits`` places:
  otherwise the whole group is pruned.

The sort spreads a node over as many tasks as it needs, so a large family of
near copies meets in no single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.config import materialize
from salesmith.operators.components import connected_components

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
LEAF_SIZE = 256
# Copies of each leaf when leaves of one node meet, so that a node with many
# leaves is compared by several tasks.
LEAF_SPREAD = 8
# Rows without an id get one from their text, above any real id.
NO_ID = 1 << 62

_BLOCK = 1 << 16
_FOUND = ("a long, b long, branch int, pattern long, shared long, varies long, "
          "prints binary, nodes binary")


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space. A text of fewer
    than ``shingle`` words is one shingle; a text without words, or NULL, has
    fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle, len(words))
    count = len(words) - size + 1
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[start:end - 1], HASH_SEED)
         for start, end in zip([0, *ends], ends[size - 1:])), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _BLOCK):
        octets = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """:func:`simhash` of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def node_id(key: str, text: str) -> Column:
    """The id under which a row is linked: its key, or one made from its text."""
    from_text = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(NO_ID - 1))
    return F.coalesce(F.col(key).cast("long"), from_text.bitwiseOR(F.lit(NO_ID)))


def _gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _masks(max_bits: int) -> list[int]:
    """One mask for each pair of blocks, as signed 64-bit numbers."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [(x | y) - (((x | y) >> 63) << 64) for x, y in combinations(blocks, 2)]


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position linked to each position."""
    low = np.arange(count)
    while True:
        before = low
        low = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if np.array_equal(low, before):
            return low


def _batch(rows: int, **columns) -> pa.RecordBatch:
    """A batch of the columns given, NULL elsewhere."""
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [part.split() for part in _FOUND.split(", ")]
    arrays = [pa.array(columns[name], types[kind]) if name in columns
              else pa.nulls(rows, types[kind]) for name, kind in fields]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def _links(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links as stars: every linked node points to the first of its group."""
    root = _roots(len(nodes), a, b)
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return _batch(len(moved), a=nodes[moved], b=nodes[root[moved]])


def _bits(differences: np.ndarray) -> np.ndarray:
    """Bits set in 64-bit numbers; of a signed number numpy would count those of its absolute value."""
    return np.bitwise_count(differences.view(np.uint64))


def _search_leaves(max_bits: int, leaf_size: int):
    """Link fingerprints inside leaves; pass on the leaves of nodes that go on elsewhere."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            branch, pattern, prints, nodes = (
                batch.column(name).to_numpy(zero_copy_only=False)
                for name in ("branch", "pattern", "fingerprint", "node"))
            first = np.ones(rows, bool)
            first[1:] = (branch[1:] != branch[:-1]) | (pattern[1:] != pattern[:-1])
            starts = np.flatnonzero(first)
            group = np.cumsum(first) - 1
            inside = np.arange(rows) - starts[group]
            leaf = np.cumsum(inside % leaf_size == 0) - 1

            found_a, found_b = [np.empty(0, int)], [np.empty(0, int)]
            at = np.arange(rows)
            for step in range(1, leaf_size):
                at = at[at + step < rows]
                at = at[leaf[at] == leaf[at + step]]
                if not len(at):
                    break
                near = at[_bits(prints[at] ^ prints[at + step]) <= max_bits]
                found_a.append(near)
                found_b.append(near + step)
            yield _links(nodes, np.concatenate(found_a), np.concatenate(found_b))

            # Leaves whose node has other leaves, here or in another batch.
            begins = np.flatnonzero(inside % leaf_size == 0)
            ends = np.append(begins[1:], rows)
            several = np.bincount(group[begins])[group[begins]] > 1
            border = (group[begins] == 0) | (group[begins] == group[-1])
            keep = np.flatnonzero(several | border)
            shared = np.bitwise_and.reduceat(prints, begins)
            varies = np.bitwise_or.reduceat(prints, begins) ^ shared
            spans = [(begins[i], ends[i]) for i in keep]
            yield _batch(len(keep), branch=branch[begins][keep], pattern=pattern[begins][keep],
                         shared=shared[keep], varies=varies[keep],
                         prints=[prints[i:j].tobytes() for i, j in spans],
                         nodes=[nodes[i:j].tobytes() for i, j in spans])

    return search


def _compare_leaves(max_bits: int):
    """Link the fingerprints of two leaves."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(n) for n in ("prints", "nodes", "other_prints", "other_nodes")]
            for values in zip(*columns):
                prints, nodes, others, other_nodes = (
                    np.frombuffer(v.as_py(), np.int64) for v in values)
                a, b = np.nonzero(_bits(prints[:, None] ^ others[None, :]) <= max_bits)
                if len(a):
                    yield _links(np.concatenate([nodes, other_nodes]), a, b + len(prints)
                                 ).select(["a", "b"])

    return compare


def near_links(prints: DataFrame, max_bits: int = MAX_BITS,
               leaf_size: int = LEAF_SIZE) -> DataFrame:
    """Links that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct ``fingerprint`` and their ``node`` (long). Returns
    ``a`` and ``b`` (nodes): not every close pair, but enough links to connect
    each pair through others.
    """
    patterns = F.array(*[
        F.struct(F.lit(i).alias("branch"),
                 F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("pattern"))
        for i, mask in enumerate(_masks(max_bits))])
    order = ["branch", "pattern", "rank"]
    indexed = (prints.select("fingerprint", "node", _gray_rank(F.col("fingerprint")).alias("rank"),
                             F.explode(patterns).alias("top"))
               .select("top.*", "rank", "fingerprint", "node")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    found = materialize(indexed.mapInArrow(_search_leaves(max_bits, leaf_size), _FOUND))

    leaves = (found.where("prints is not null").drop("a", "b")
              .withColumn("leaf", F.monotonically_increasing_id()))
    one = leaves.withColumn("part", F.pmod("leaf", F.lit(LEAF_SPREAD)))
    other = leaves.select(
        "branch", "pattern",
        *[F.col(c).alias(f"other_{c}") for c in ("leaf", "shared", "varies", "prints", "nodes")],
        F.explode(F.sequence(F.lit(0), F.lit(LEAF_SPREAD - 1)).cast("array<long>")).alias("part"))
    differences = (F.col("shared").bitwiseXOR(F.col("other_shared"))
                   .bitwiseAND(F.bitwise_not(F.col("varies").bitwiseOR(F.col("other_varies")))))
    met = (one.join(other, ["branch", "pattern", "part"])
           .where((F.col("leaf") < F.col("other_leaf"))
                  & (F.bit_count(differences) <= max_bits)))
    return (found.where("a is not null").select("a", "b")
            .union(met.select("prints", "nodes", "other_prints", "other_nodes")
                   .mapInArrow(_compare_leaves(max_bits), "a long, b long")))


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: ``key``, ``node``, ``fingerprint`` (long)
    and ``component_id``, the smallest key that links lead to. Equal texts
    have equal fingerprints and share a group; NULL and empty texts are equal.
    A row without a key is grouped like any other under an id made from its
    text (2^62 or more). Other columns are ignored.
    """
    prints = materialize(documents.select(
        F.col(key), node_id(key, text).alias("node"), fingerprint(text, shingle).alias("fingerprint")))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("node").alias("node")))
    groups = connected_components(near_links(classes, max_bits))
    labelled = (classes.join(groups, classes["node"] == groups["id"], "left")
                .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(labelled, "fingerprint").select(key, "node", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest key.

    All columns stay. Of rows repeated exactly, one stays.
    """
    groups = near_duplicate_groups(documents, key, text, shingle, max_bits)
    first = groups.where("node = component_id").select(F.col("node").alias("_node")).distinct()
    return (documents.withColumn("_node", node_id(key, text))
            .withColumn("_text", F.xxhash64(text))
            .join(first, "_node", "left_semi")
            .dropDuplicates(["_node", "_text"])
            .drop("_node", "_text"))
