"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    links of an id to itself do not matter, and rows with a NULL end are
    ignored. Returns ``id`` and ``component``, one row per id that has a link
    to another id.

    Each round gives an id the smallest label among its neighbours and then
    the label of that label, so long chains shrink quickly. A hub's links are
    pre-aggregated before they meet, and adaptive execution splits them where
    they are joined.
    """
    ends = links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    edges = materialize(ends.union(ends.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("id"))
                         .agg(F.least(F.col("id"), F.min("b")).alias("component")))
    while True:
        lowest = (edges.join(labels, edges["b"] == labels["id"])
                  .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("lowest")))
        lowered = materialize(labels.join(lowest, "id").select(
            "id", F.col("component").alias("before"),
            F.least("component", "lowest").alias("component")))
        of_label = lowered.select(F.col("id").alias("component"), F.col("component").alias("next"))
        jumped = materialize(lowered.join(of_label, "component").select(
            "id", "before", F.least("component", "next").alias("component")))
        labels = jumped.select("id", "component")
        if jumped.where("component <> before").isEmpty():
            return labels
