"""Gapless numbering and exact ranks without a single-partition window.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every
row into one task. Instead the rows are range-partitioned and sorted by the
order (a distributed sort), checkpointed so that every later pass sees the
same partitions, and numbered as

    position = rows in earlier partitions + position inside the partition.

The per-partition counts form a table with one row per partition, which is
the only thing broadcast; its size is bounded by the partition count, not by
the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmith.config import materialize

_ROW_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33
_ROW_MASK = (1 << _ROW_BITS) - 1


@dataclass
class Numbered:
    """A numbered DataFrame with its row count (known without another scan)."""

    df: DataFrame
    rows: int


def _partition_positions(sorted_df: DataFrame, weight: str | None = None
                         ) -> tuple[DataFrame, DataFrame, int]:
    """Attach (partition, position-in-partition) and the per-partition offsets.

    Offsets count rows, or sum ``weight`` when given, over earlier partitions.
    """
    with_id = (sorted_df
               .withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)))
               .drop("_mid"))
    size = F.sum(weight) if weight else F.count(F.lit(1))
    counts = with_id.groupBy("_part").agg(size.cast("long").alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offset_rows = offsets.collect()  # one row per partition: bounded by the partition count
    total = sum(r["_n"] for r in offset_rows)
    spark = sorted_df.sparkSession
    offsets_df = spark.createDataFrame(
        [(r["_part"], r["_offset"]) for r in offset_rows], "_part long, _offset long")
    return with_id, offsets_df, total


def number_rows(df: DataFrame, order: Sequence[Column], name: str,
                partitions: int | None = None) -> Numbered:
    """Add ``name`` = 1..N following ``order`` (ties must be fully broken by
    ``order`` for the result to be deterministic)."""
    cols = df.columns
    ordered = df.repartitionByRange(partitions, *order) if partitions else df.orderBy(*order)
    ordered = ordered.sortWithinPartitions(*order) if partitions else ordered
    fixed = materialize(ordered)
    with_id, offsets, total = _partition_positions(fixed)
    numbered = (with_id.join(F.broadcast(offsets), "_part", "left")
                .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
                .select(F.col(name), *cols))
    return Numbered(numbered, total)


def rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly greater ``value``.

    Rows with NULL ``value`` get NULL. Works on the histogram of distinct
    values, so equal values collapse before the distributed sort.
    """
    return _rank(df, value, name, descending=True)


def rank_asc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly smaller ``value``."""
    return _rank(df, value, name, descending=False)


def rows_before(df: DataFrame, value: str, descending: bool = False) -> tuple[DataFrame, int]:
    """Histogram of ``value`` with ``_before``: rows strictly before each value.

    Returns (histogram with columns value, _before) and the number of
    non-NULL rows.
    """
    hist = (df.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.count(F.lit(1)).alias("_n")))
    order = [F.col(value).desc()] if descending else [F.col(value).asc()]
    fixed = materialize(hist.orderBy(*order))
    with_id, offsets, total = _partition_positions(fixed, weight="_n")
    inside = Window.partitionBy("_part").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (with_id.join(F.broadcast(offsets), "_part", "left")
              .withColumn("_before",
                          F.col("_offset") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
              .select(value, "_before"))
    return before, total


def _rank(df: DataFrame, value: str, name: str, descending: bool) -> DataFrame:
    before, _ = rows_before(df, value, descending)
    return (df.join(before, on=value, how="left")
              .withColumn(name, (F.col("_before") + 1).cast("int"))
              .drop("_before"))


def next_value_balanced(df: DataFrame, key: str, order: Sequence[Column], value: str,
                        name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row with the same ``key`` under
    ``order``, without sending one key's rows to a single task.

    Rows are range-sorted by (key, order) and checkpointed, so a key holding
    a large share of rows spans several partitions. Inside a partition the
    next row comes from a window over (partition, key); the last row of a
    key in a partition takes the first row of the next non-empty partition
    when that row has the same key. Only one row per partition reaches the
    driver.
    """
    cols = df.columns
    full_order = [F.col(key).asc_nulls_last(), *order]
    fixed = materialize(df.orderBy(*full_order))
    with_id = (fixed.withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)))
               .drop("_mid"))
    firsts = sorted(with_id.where(F.col("_pos") == 0)
                    .select("_part", F.col(key).alias("_k"), F.col(value).alias("_v"))
                    .collect(), key=lambda r: r["_part"])
    following = [(a["_part"], b["_k"], b["_v"]) for a, b in zip(firsts, firsts[1:])]
    key_type = df.schema[key].dataType.simpleString()
    value_type = df.schema[value].dataType.simpleString()
    boundary = df.sparkSession.createDataFrame(
        following, f"_part long, _next_key {key_type}, _next_value {value_type}")
    w = Window.partitionBy("_part", key).orderBy("_pos")
    inside = (with_id.withColumn("_lead", F.lead(value).over(w))
              .withColumn("_last", F.lead("_pos").over(w).isNull()))
    joined = inside.join(F.broadcast(boundary), "_part", "left")
    nxt = (F.when(~F.col("_last"), F.col("_lead"))
           .when(F.col(key).eqNullSafe(F.col("_next_key")), F.col("_next_value")))
    return joined.select(*[F.col(c) for c in cols], nxt.alias(name))
