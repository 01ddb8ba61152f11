"""Dimension lookups that stay fast when a dimension grows or a key is hot.

Three plans, chosen from sizes that are known rather than guessed:

* the dimension's row count is known and rows times a per-row upper bound
  (from the schema: fixed widths, and text of at most two 50-character fields
  joined by a space) is at most ``broadcast_bytes``: broadcast hash join, so
  the large side is never shuffled;
* the size is unknown (a derived table): a plain join, which adaptive
  execution turns into a broadcast only when the measured shuffle output of
  that side is small, and splits skewed partitions otherwise;
* the dimension is known to be large: a shuffle join on the key, in one pass
  over the large side. Adaptive execution splits the partitions of hot keys.
  Rows without a key match nothing, so they are spread by a hash of their first
  other column instead of meeting in one partition. Only one column is hashed, so
  that the columns that nobody uses later are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A dimension whose proven size is at most this is broadcast; beyond it the
# join shuffles.
BROADCAST_BYTES = 8 * 1024 * 1024
# Upper bound of one text value: the source systems cap text at 50 characters,
# each at most 4 bytes in UTF-8, and a full name joins two of them.
TEXT_BYTES = (50 + 1 + 50) * 4
# Large-side rows without a key are spread over so many join groups.
KEYLESS_GROUPS = 4096
FIXED_BYTES = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4,
               "bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8}


def row_bytes_bound(schema: T.StructType) -> int:
    """An upper bound of one row's size; unbounded types count as text."""
    total = 0
    for field in schema.fields:
        name = field.dataType.simpleString()
        total += FIXED_BYTES.get(name, 16 if name.startswith("decimal") else TEXT_BYTES)
    return total + 8 * len(schema.fields)


def lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
           right_rows: int | None = None, how: str = "left",
           broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``right`` (the dimension) onto ``left`` by one equality key.

    ``right_rows`` is the dimension's row count when the caller knows it.
    """
    cond = F.col("_l." + left_key) == F.col("_r." + right_key)
    if right_rows is None:
        return left.alias("_l").join(right.alias("_r"), cond, how).select(_output(left, right))
    if right_rows * row_bytes_bound(right.schema) <= broadcast_bytes:
        return left.alias("_l").join(F.broadcast(right.alias("_r")), cond, how).select(
            _output(left, right))
    # A hash of a value decides the group, so a retried task puts every row in the
    # same group again.
    spread_by = next((c for c in left.columns if c != left_key), left_key)
    own = F.pmod(F.xxhash64(spread_by), F.lit(KEYLESS_GROUPS)).cast("int")
    grouped = left.withColumn("_keyless", F.when(F.col(left_key).isNull(), own).otherwise(0))
    same = cond & (F.col("_l._keyless") == F.col("_r._keyless"))
    return (grouped.alias("_l").join(right.withColumn("_keyless", F.lit(0)).alias("_r"), same, how)
            .select(_output(left, right)))


def _output(left: DataFrame, right: DataFrame) -> list[Column]:
    return ([F.col("_l." + c) for c in left.columns]
            + [F.col("_r." + c) for c in right.columns if c not in left.columns])
