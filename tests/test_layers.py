"""Stored layers, in-place merges, month reloads, streams and CSV ingest."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salesmith import jobs
from salesmith.config import DEFAULT_AS_OF, DEFAULT_LOAD_TIME
from salesmith.plans import audits, incremental, silver
from salesmith.sources.extracts import Extracts
from salesmith.sources.schemas import BRONZE_SCHEMAS, TABLES
from salesmith.sources.storage import LayerStore
from salesmith.streaming import sales as streaming


def bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_refresh_warehouse_writes_every_layer(spark, scratch):
    folder = data_dir("sf0.001")
    counts = {(r.layer, r.table_name): r.row_count
              for r in jobs.refresh_warehouse(
                  spark, folder, DEFAULT_AS_OF, DEFAULT_LOAD_TIME, scratch).collect()}
    assert len(counts) == 11
    store = LayerStore(spark, scratch)
    assert bag(store.read("silver", "crm_sales_details")) == bag(jobs.silver_sales(spark, folder))
    assert bag(store.read("gold", "fact_sales")) == bag(jobs.fact_sales(spark, folder))
    assert bag(store.read("report", "report_customers")) == bag(
        jobs.report_customers(spark, folder))
    assert counts[("gold", "dim_customers")] == jobs.dim_customers(spark, folder).count()
    dims = store.read("gold", "dim_customers").select("customer_key")
    fact_keys = store.read("gold", "fact_sales").where(F.col("customer_key").isNotNull())
    assert fact_keys.join(dims, "customer_key", "left_anti").count() == 0


def test_schema_mismatch_stops_the_load(spark):
    folder = data_dir("sf0.001")
    ex = Extracts(spark, folder)
    frames = {t: ex[t] for t in TABLES}
    assert {r.status for r in audits.schema_report(spark, frames).collect()} == {"ok"}
    frames["erp_loc_a101"] = frames["erp_loc_a101"].withColumn("cntry", F.lit(1))
    report = {r.column_name: r.status for r in audits.schema_report(spark, frames).collect()
              if r.table_name == "erp_loc_a101"}
    assert report["cntry"] == "type_mismatch"
    with pytest.raises(audits.SchemaMismatch):
        audits.require_bronze_schema(frames)


def _batches(raw, date, cuts):
    """Rows before each cut, and the undated and later rest."""
    day, start = F.col(date).cast("date"), None
    for cut in [*cuts, None]:
        kept = F.lit(True) if start is None else day >= F.lit(start)
        kept = kept & (day < F.lit(cut)) if cut else kept | day.isNull()
        yield raw.where(kept)
        start = cut


CUTS = [dt.date(2020, 1, 1), dt.date(2022, 1, 1)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_customer_upserts_match_full_refresh(spark, scratch, name):
    raw = Extracts(spark, data_dir(name)).customers
    store = LayerStore(spark, scratch)
    for batch in _batches(raw, "cst_create_date", CUTS):
        merged = incremental.upsert_customers(store, batch, DEFAULT_LOAD_TIME)
    expected = bag(silver.silver_customers(raw, DEFAULT_LOAD_TIME))
    assert bag(merged) == expected
    later = DEFAULT_LOAD_TIME + dt.timedelta(days=1)
    assert bag(incremental.upsert_customers(store, batch, later)) == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_product_version_merges_match_full_refresh(spark, scratch, name):
    raw = Extracts(spark, data_dir(name)).products
    store = LayerStore(spark, scratch)
    for batch in _batches(raw, "prd_start_dt", CUTS):
        merged = incremental.merge_versions(store, batch, DEFAULT_LOAD_TIME)
    expected = bag(silver.silver_products(raw, DEFAULT_LOAD_TIME))
    assert bag(merged) == expected
    assert bag(incremental.merge_versions(store, batch, DEFAULT_LOAD_TIME)) == expected


def test_merges_keep_ties_and_undated_rows_as_a_full_refresh(spark, scratch):
    # Made-up records: ties on a missing date, and versions without a start.
    store = LayerStore(spark, scratch)
    records = [(1, key, None, None, "S", "M", None) for key in ("CU1", "CU2", "CU0")]
    versions = [(n, "AB-CD-X", None, n, "M", start, None) for n, start in enumerate(
        [None, dt.datetime(2021, 1, 1), None, dt.datetime(2019, 5, 5)])]
    for table, rows, merge, full in (
            ("crm_cust_info", records, incremental.upsert_customers, silver.silver_customers),
            ("crm_prd_info", versions, incremental.merge_versions, silver.silver_products)):
        schema = BRONZE_SCHEMAS[table]
        for row in rows:
            merged = merge(store, spark.createDataFrame([row], schema), DEFAULT_LOAD_TIME)
        assert bag(merged) == bag(full(spark.createDataFrame(rows, schema), DEFAULT_LOAD_TIME))


def test_a_stopped_merge_loses_nothing(spark, scratch):
    raw = Extracts(spark, data_dir("sf0.001")).customers
    store = LayerStore(spark, scratch)
    before = bag(incremental.upsert_customers(store, raw, DEFAULT_LOAD_TIME))
    broken = raw.withColumn("cst_key", F.when(F.col("cst_id") % 7 == 0, F.raise_error(
        F.lit("stop the merge"))).otherwise(F.col("cst_key")))
    with pytest.raises(Exception):
        incremental.upsert_customers(store, broken, DEFAULT_LOAD_TIME)
    assert bag(incremental.read_merged(store, "crm_cust_info")) == before


def test_month_reload_replaces_only_listed_partitions(spark, scratch):
    folder = data_dir("odd")
    lines = jobs.silver_sales(spark, folder)
    path = scratch + "/sales"
    incremental.write_sales_months(lines, path)
    stored = incremental.read_sales_months(spark, path)
    assert bag(stored.drop("order_month")) == bag(lines)
    months = [r[0] for r in stored.select("order_month").distinct().collect()]
    target = sorted(m for m in months if m is not None)[-1]
    other = sorted(m for m in months if m is not None)[0]
    tagged = lines.withColumn("sls_sales", F.lit(-1))
    incremental.write_sales_months(tagged, path, [target, None])
    after = incremental.read_sales_months(spark, path)
    changed = {r.order_month for r in after.where(F.col("sls_sales") == -1).collect()}
    assert changed == {target, None}
    assert after.where(F.col("order_month") == other).where(F.col("sls_sales") == -1).count() == 0
    incremental.write_sales_months(lines, path, [target, None])
    assert bag(incremental.read_sales_months(spark, path).drop("order_month")) == bag(lines)


def _split_source(spark, folder, target, parts=4):
    raw = Extracts(spark, folder).sales
    (raw.withColumn("_part", F.pmod(F.xxhash64(*raw.columns), F.lit(parts)))
        .repartition(parts, "_part").drop("_part")
        .write.mode("overwrite").parquet(target))
    return raw


def test_streams_survive_restarts(spark, scratch):
    folder = data_dir("odd")
    source = scratch + "/source"
    raw = _split_source(spark, folder, source)
    expected_clean = bag(jobs.silver_sales(spark, folder), drop=("dwh_create_date",))
    for run in range(2):
        q = streaming.start_clean_sales(spark, source, scratch + "/clean", scratch + "/ck1")
        q.awaitTermination()
        assert bag(spark.read.parquet(scratch + "/clean"), drop=("dwh_create_date",)) == \
            expected_clean

        q = streaming.start_dedup_lines(spark, source, scratch + "/dedup", scratch + "/ck2")
        q.awaitTermination()
        assert bag(spark.read.parquet(scratch + "/dedup")) == bag(raw.distinct())

        q = streaming.start_daily_totals(spark, source, scratch + "/daily", scratch + "/ck3")
        q.awaitTermination()
        lines = jobs.silver_sales(spark, folder)
        expected = lines.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("long").alias("sales"),
            F.sum("sls_quantity").cast("long").alias("quantity"))
        assert bag(streaming.daily_totals(spark, scratch + "/daily")) == bag(expected)

        q = streaming.start_customer_totals(spark, source, scratch + "/cust", scratch + "/ck4")
        q.awaitTermination()
        expected = lines.groupBy("sls_cust_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").cast("long").alias("sales"),
            F.countDistinct("sls_ord_nm").alias("orders"),
            F.max("sls_order_dt").alias("last_order_date"))
        assert bag(streaming.customer_totals(spark, scratch + "/cust")) == bag(expected)
        streaming.compact_totals(spark, scratch + "/cust", streaming.CUSTOMER_ORDER_KEYS)
        assert bag(streaming.customer_totals(spark, scratch + "/cust")) == bag(expected)


def test_stream_counts_late_files_once(spark, scratch):
    folder = data_dir("sf0.001")
    raw = Extracts(spark, folder).sales
    early = raw.where(F.col("sls_order_dt") >= 20220101)
    late = raw.where(~F.coalesce(F.col("sls_order_dt") >= 20220101, F.lit(False)))
    early.write.parquet(scratch + "/source/part=1")
    q = streaming.start_daily_totals(spark, scratch + "/source/*", scratch + "/daily",
                                     scratch + "/ck")
    q.awaitTermination()
    late.write.parquet(scratch + "/source/part=2")
    q = streaming.start_daily_totals(spark, scratch + "/source/*", scratch + "/daily",
                                     scratch + "/ck")
    q.awaitTermination()
    streaming.compact_totals(spark, scratch + "/daily", streaming.DAILY_KEYS)
    after_compaction = {r.order_date: r.lines
                        for r in streaming.daily_totals(spark, scratch + "/daily").collect()}
    late.write.parquet(scratch + "/source/part=3")
    q = streaming.start_daily_totals(spark, scratch + "/source/*", scratch + "/daily",
                                     scratch + "/ck")
    q.awaitTermination()
    got = {r.order_date: r.lines for r in streaming.daily_totals(spark, scratch + "/daily")
           .collect()}
    lines = jobs.silver_sales(spark, folder).unionByName(
        silver.silver_sales(late, DEFAULT_LOAD_TIME))
    before = {r[0]: r[1] for r in jobs.silver_sales(spark, folder)
              .groupBy("sls_order_dt").count().collect()}
    assert after_compaction == before
    expected = {r[0]: r[1] for r in lines.groupBy("sls_order_dt").count().collect()}
    assert got == expected


def test_excess_spaces_are_cut(spark):
    from salesmith.sources import catalog

    rows = spark.createDataFrame([("ab" + " " * 60,), (None,), ("ab",)], "t string")
    assert [r.t for r in catalog.limit_text(rows).collect()] == ["ab" + " " * 48, None, "ab"]


def test_uncommitted_version_is_never_read(spark, scratch):
    store = LayerStore(spark, scratch)
    first = spark.createDataFrame([(1,)], "x int")
    version = store.publish("gold", {"t": first})
    # A later run that wrote its table but stopped before its commit record.
    spark.createDataFrame([(2,)], "x int").write.parquet(
        f"{scratch}/gold/versions/99999999T999999999999-stopped/t")
    assert store.current_version("gold") == version
    assert [r.x for r in store.read("gold", "t").collect()] == [1]
