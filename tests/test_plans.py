"""Physical plans: no Python in the hot path, no Cartesian products, no
single-task window over table rows, partial top-k before shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from salesmith import jobs
from salesmith.operators.joins import lookup

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

CHECKED = ["silver_customers", "silver_products", "silver_sales", "dim_customers",
           "dim_products", "fact_sales", "report_customers", "report_products",
           "sales_by_country", "top_customers", "top_products_per_category",
           "customer_first_order_cohorts", "product_version_at_sale", "price_outliers",
           "shipping_delay_percentiles", "quarantine_bad_sales", "rollup_category_sales",
           "customer_rfm_scores", "segment_migration", "duplicate_customer_candidates"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_forbidden_operators(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "fact_sales",
                                  "report_customers", "customer_rfm_scores"])
def test_no_single_partition_exchange(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["silver_customers", "top_customers",
                                  "top_products_per_category"])
def test_top_rows_are_cut_before_the_shuffle(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_reconciliation_adds_up_the_fact_and_each_report_once(spark):
    scans = [line for line in plan_of(jobs.report_reconciliation(spark, data_dir("sf0.001"))).splitlines()
             if line.startswith("ReadSchema") and "sls_quantity" in line]
    assert len(scans) == 3


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = plan_of(jobs.order_fulfillment_times(spark, data_dir("sf0.001")))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "sls_ord_nm" not in read and "sls_prd_key" not in read
    dims = plan_of(jobs.customers_without_orders(spark, data_dir("sf0.001")))
    assert "PushedFilters" in dims


def test_shuffled_lookup_leaves_out_unused_columns(spark, scratch):
    spark.range(9).selectExpr("id", "id % 3 AS k", "'-' AS unused").write.parquet(f"{scratch}/lines")
    found = lookup(spark.read.parquet(f"{scratch}/lines"), spark.range(3).toDF("dk"), "k", "dk",
                   right_rows=3, broadcast_bytes=0).select("id", "dk")
    assert "unused" not in plan_of(found)
    assert found.count() == 9
