"""Ordering helpers, per-key selection and validity windows.

Sort orders are written out in full (direction and NULL placement) because
the warehouse's rules differ from Spark's defaults: a NULL date counts as the
latest date, and remaining ties are broken on the other columns in schema
order, ascending, NULLs last, by binary string order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmith.operators.keys import next_value_balanced


def asc_last(*cols: str) -> list[Column]:
    """Ascending, NULLs last, for each column."""
    return [F.col(c).asc_nulls_last() for c in cols]


def desc_first(*cols: str) -> list[Column]:
    """Descending, NULLs first (NULL treated as the largest value)."""
    return [F.col(c).desc_nulls_first() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so a key holding a large share of rows is cut to one row per
    map task before it reaches a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def next_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  value: Column | str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row within each key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn(name, F.lead(v).over(w))


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      value: Column | str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the preceding row within each key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn(name, F.lag(v).over(w))


def version_order(start: str, tiebreak: Sequence[str]) -> list[Column]:
    """Versions ordered by start ascending (NULL last), ties by ``tiebreak``."""
    return asc_last(start, *tiebreak)


def close_validity(df: DataFrame, key: str, start: str, tiebreak: Sequence[str],
                   name: str = "valid_to") -> DataFrame:
    """Rebuild validity end dates: the day before the next version's start day.

    Versions share ``key`` (NULL keys form one group); the last version, or
    one followed by a version with no start, stays open (NULL). A key with
    very many versions is spread over tasks like any other rows.
    """
    nxt = next_value_balanced(df, key, version_order(start, tiebreak), start, "_next_start")
    return (nxt.withColumn(name, F.date_sub(F.col("_next_start").cast("date"), 1))
               .drop("_next_start"))
