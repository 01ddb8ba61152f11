"""Exact and approximate distribution statistics that scale with the data.

Exact nearest-rank percentiles are read from a histogram: rows are first
counted per (group, value), which collapses duplicates map-side, and the
cumulative count runs over the distinct values of one group only. No group
is ever collected into one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                             percents: dict[str, tuple[int, int]]) -> DataFrame:
    """Per group: ``rows`` and, for each output name, the smallest value ``d``
    such that at least ``num/den`` of the group's rows are <= ``d``.

    ``percents`` maps output names to (num, den) so the comparison
    ``cum * den >= num * rows`` stays in exact integer arithmetic. NULL
    values are ignored.
    """
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n")))
    per_group = Window.partitionBy(*groups)
    upto = per_group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = (hist.withColumn("_cum", F.sum("_n").over(upto))
               .withColumn("_rows", F.sum("_n").over(per_group)))
    aggs = [F.max("_rows").alias("rows")]
    for name, (num, den) in percents.items():
        reached = F.col("_cum") * F.lit(den) >= F.col("_rows") * F.lit(num)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(*groups).agg(*aggs)


def approx_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                       percents: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Per group: ``rows`` and approximate percentiles (Greenwald-Khanna
    sketches merged across partitions; rank error about 1/accuracy)."""
    names = list(percents)
    probs = F.array(*[F.lit(percents[n]) for n in names])
    agg = (df.where(F.col(value).isNotNull()).groupBy(*groups)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.percentile_approx(value, probs, accuracy).alias("_p")))
    return agg.select(*groups, "rows", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
