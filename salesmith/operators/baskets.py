"""Market-basket mining with Spark ML's parallel FP-growth.

FP-growth never lists the pairs inside a basket: each basket is split into
conditional item groups spread across partitions, and frequent sets grow
from there. A basket is the set of distinct items of one transaction;
collecting it is bounded by the number of distinct items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame, transaction: str, item: str) -> DataFrame:
    """One row per non-NULL transaction: ``items`` = its distinct non-NULL items."""
    kept = lines.where(F.col(transaction).isNotNull() & F.col(item).isNotNull())
    return (kept.select(transaction, item).distinct()
            .groupBy(transaction).agg(F.collect_list(item).alias("items")))


def frequent_sets(basket_df: DataFrame, min_count: int, partitions: int | None = None
                  ) -> DataFrame:
    """All item sets contained in at least ``min_count`` baskets.

    Returns ``items`` (sorted, binary string order), ``size`` and ``orders``.
    """
    from pyspark.ml.fpm import FPGrowth

    total = basket_df.count()
    if total == 0:
        return basket_df.sparkSession.createDataFrame([], "items array<string>, size int, "
                                                          "orders long")
    # FP-growth keeps sets with count >= ceil(min_support * total); aim half a
    # basket below the integer threshold so rounding cannot move it.
    support = (max(min_count, 1) - 0.5) / total
    growth = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0)
    if partitions:
        growth = growth.setNumPartitions(partitions)
    model = growth.fit(basket_df.select("items"))
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").alias("items"),
                       F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("long").alias("orders"))


def min_count_for_share(total: int, share: float) -> int:
    """Smallest basket count that is at least ``share`` of ``total``."""
    return max(1, math.ceil(share * total - 1e-9))
