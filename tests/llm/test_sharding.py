"""Shards are even and gapless, and groups stay together."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmith.llm import sharding


def dealt(spark, rows, shards=8):
    frame = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = sharding.deal(frame, F.col("text"), shards)
    assert got.columns == ["doc_id", "text", "id", "shard", "slot"]
    return got.collect()


@pytest.mark.parametrize("count", [0, 1, 5, 8, 203])
def test_even_and_gapless(spark, count):
    rows = dealt(spark, [(i, f"t{i // 3}", "x") for i in range(count)])
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(8)]
    assert sum(sizes) == count and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_few_groups_are_parted(spark):
    """One group holds a third of all rows, 100 hold three rows each; nulls and repeats."""
    rows = [(i, "hot", "x") for i in range(300)] + [(i, f"g{i // 3}", "x") for i in range(300, 600)]
    rows += [(i, None, "x") for i in range(600, 890)] + [(None, "g100", "x")] * 5 + [(7, "hot", "x")] * 5
    placed = dealt(spark, rows)
    shards = defaultdict(set)
    for r in placed:
        if r["text"]:
            shards[r["text"]].add(r["shard"])
    assert len(placed) == 900 and len(shards["hot"]) <= 4
    assert sum(len(s) > 1 for g, s in shards.items() if g != "hot") <= 7


def test_propagation_gathers_linked_documents_within_quotas(spark):
    members = spark.createDataFrame([(i, i // 5) for i in range(2000)], "id long, group long")
    placed = sharding.propagate(members, 4, rounds=4).collect()
    parted = sum(len({r["shard"] for r in placed if r["group"] == g}) > 1 for g in range(400))
    sizes = Counter(r["shard"] for r in placed)
    assert parted < 200 and max(sizes.values()) < 1.3 * min(sizes.values())


def test_clashing_columns_are_replaced(spark):
    frame = spark.createDataFrame([(1, "a", 9), (2, "a", 9)], "doc_id long, text string, shard int")
    assert sharding.deal(frame, F.col("text"), 2).columns == ["doc_id", "text", "shard", "slot"]
