"""Dealing documents into even shards that keep linked documents together.

Balanced label propagation: every document starts in a shard chosen by a hash,
then moves, round by round, to the shard where most documents of its groups
are. Quotas hold each round's moves between two shards to what the other shard
gives back or has room for. At the end documents are laid out by shard and
group and the layout is cut into equal runs, so that shard sizes differ by one
document at most and a cut can only part the group that lies across it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.config import materialize
from salesmith.operators.keys import number_rows

ROUNDS = 3
# Shares of moves are told apart to one in so many.
_FINE = 1_000_000


def _quotas(flows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The share of the moves wanted from shard i to shard j that may happen.

    Moves match those the other way; what is left over goes where a shard is
    below the mean size.
    """
    matched = np.minimum(flows, flows.T)
    room = np.maximum(0, sizes.mean() - sizes)
    rest = flows - matched
    filled = np.minimum(1, np.divide(room, rest.sum(axis=0), where=rest.sum(axis=0) > 0,
                                     out=np.zeros(len(sizes))))
    allowed = matched + rest * filled[None, :]
    return np.divide(allowed, flows, where=flows > 0, out=np.zeros_like(allowed))


def _busiest(placed: DataFrame) -> DataFrame:
    """The shard that holds most documents of each group, and how many it holds."""
    votes = placed.groupBy("group", "shard").agg(F.count("*").alias("n"))
    # Ties go to a shard that depends on the group, or all would meet in one.
    tie = F.xxhash64("group", "shard")
    best = votes.groupBy("group").agg(F.max(F.struct("n", tie.alias("tie"), "shard")).alias("best"))
    return best.select("group", F.col("best.n").alias("n"), F.col("best.shard").alias("to"))


def propagate(members: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """The shard of each linked document after some rounds.

    ``members`` has ``id`` and ``group``; a document may be in several groups.
    Returns ``id``, ``group`` and ``shard``.
    """
    start = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    placed = materialize(members.withColumn("shard", start))
    for turn in range(rounds):
        wishes = materialize(
            placed.join(_busiest(placed), "group").groupBy("id")
            .agg(F.max(F.struct("n", "group", "to")).alias("best"), F.first("shard").alias("shard"))
            .select("id", "shard", F.col("best.group").alias("with"), F.col("best.to").alias("to")))
        flows = np.zeros((shards, shards))
        for row in wishes.groupBy("shard", "to").count().collect():  # at most shards squared
            flows[row["shard"], row["to"]] = row["count"]
        sizes = flows.sum(axis=1)
        np.fill_diagonal(flows, 0)
        if not flows.any():
            break
        share = F.array(*[F.lit(int(_FINE * s)) for s in _quotas(flows, sizes).ravel()])
        # Documents that follow the same group move or stay together.
        draw = F.pmod(F.xxhash64(F.lit(turn), "with"), F.lit(_FINE))
        moved = wishes.select("id", F.when(
            draw < F.get(share, F.col("shard") * shards + F.col("to")), F.col("to"))
            .otherwise(F.col("shard")).alias("shard"))
        placed = materialize(placed.select("id", "group").join(moved, "id"))
    return placed


def deal(documents: DataFrame, group: Column, shards: int, key: str = "doc_id",
         rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``group`` is an expression whose equal values link documents; NULL links
    none. Shard sizes differ by one row at most. Rows that repeat a key stay
    apart, and a NULL key is dealt like any other. Columns of the names ``shard``
    and ``slot`` are replaced.
    """
    rows = documents.withColumn("_group", group)
    sizes = rows.where("_group is not null").groupBy("_group").agg(F.count("*").alias("_n"))
    linked = materialize(sizes.where("_n > 1").select("_group"))
    members = (rows.where(F.col("_group").isNotNull() & F.col(key).isNotNull())
               .join(linked, "_group", "left_semi")
               .select(F.col(key).alias("id"), F.col("_group").alias("group")))
    homes = _busiest(propagate(members, shards, rounds)).select(
        F.col("group").alias("_group"), F.col("to").alias("_home"))
    own = F.pmod(F.xxhash64(F.lit("own"), key), F.lit(shards)).cast("int")
    laid = (rows.join(homes, "_group", "left")
            .withColumn("_single", F.col("_home").isNull())
            .withColumn("_home", F.coalesce("_home", own)))
    order = [F.col(c) for c in ("_home", "_single", "_group", key)]
    numbered = number_rows(laid, order, "_place")
    total = max(1, numbered.rows)
    shard = F.expr(f"(_place - 1) * {shards} div {total}")
    begin = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}")
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    return (numbered.df.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col("_place") - 1 - begin).cast("long"))
            .select(*kept, "shard", "slot"))
