"""Checking daily loads of order lines before they reach the sales table.

A load with too many bad lines is held back as a whole, so that its source can send it
again. Accepted and refused lines are written together as one version for each run, and
count only when the ledger names that version: a run that stops before is repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.config import materialize
from salesmith.plans import silver
from salesmith.plans.audits import bad_sales_reasons
from salesmith.sources.storage import LayerStore

SALES, BOOKS = "gated_sales", "gate_books"
REASONS = ("bad_order_date", "no_amount", "no_price", "unknown_customer", "unknown_product")


def _read(store: LayerStore, table: str) -> DataFrame:
    runs = store.read(BOOKS, "ledger").select("run").distinct().collect()
    return store.read_versions(SALES, table, [r.run for r in runs])


def accepted_sales(store: LayerStore) -> DataFrame:
    """The sales table: clean lines of the extract and of every accepted load."""
    return _read(store, "lines")


def held_sales(store: LayerStore) -> DataFrame:
    """The lines of refused loads, as they were sent."""
    return _read(store, "held")


def start_gate(store: LayerStore, lines: DataFrame, loads: DataFrame) -> None:
    """Store the clean lines of the extract as the sales table, with no load refused yet."""
    run = store.publish(SALES, {"lines": lines, "held": loads.limit(0)})
    stored = store.read_versions(SALES, "lines", [run])
    store.publish(BOOKS, {"ledger": stored.agg(F.count(F.lit(1)).alias("table_lines")).select(
        F.lit(None).cast("date").alias("load_date"),
        *[F.lit(None).cast("long").alias(c) for c in ("lines", "bad_lines", *REASONS)],
        F.lit(None).cast("boolean").alias("accepted"), "table_lines", F.lit(run).alias("run"))})


def gate_loads(store: LayerStore, loads: DataFrame, customers: DataFrame, products: DataFrame,
               load_time: dt.datetime, max_bad_pct: int) -> DataFrame:
    """Judge the loads that the ledger does not hold yet, and take in those that pass.

    ``customers`` and ``products`` are the silver tables by which ids count as
    known. Returns the ledger, one row for each load.
    """
    ledger = store.read(BOOKS, "ledger")
    applied = F.broadcast(ledger.select("load_date"))  # a row for each day with a load
    pending = loads.join(applied, "load_date", "left_anti").select(*loads.columns)
    if not pending.isEmpty():
        flagged = materialize(bad_sales_reasons(pending, customers, products))
        counted = flagged.groupBy("load_date").agg(
            F.count(F.lit(1)).alias("lines"), F.count(F.when(F.size("reasons") > 0, 1)).alias("bad_lines"),
            *[F.count(F.when(F.array_contains("reasons", r), 1)).alias(r) for r in REASONS])
        judged = materialize(counted.withColumn(
            "accepted", F.lit(100) * F.col("bad_lines") <= F.lit(max_bad_pct) * F.col("lines")))
        marked = flagged.join(F.broadcast(judged.select("load_date", "accepted")), "load_date")
        run = store.publish(SALES, {
            "lines": silver.silver_sales(marked.where("accepted"), load_time),
            "held": marked.where("not accepted").select(*loads.columns)})
        had = ledger.agg(F.max("table_lines")).first()[0]  # the table only grows
        added = F.sum(F.when(F.col("accepted"), F.col("lines")).otherwise(0))
        entries = judged.select(
            *judged.columns, (added.over(Window.orderBy("load_date")) + had).alias("table_lines"),
            F.lit(run).alias("run"))
        store.publish(BOOKS, {"ledger": ledger.unionByName(entries)})
    return store.read(BOOKS, "ledger").where("load_date is not null").drop("run")
