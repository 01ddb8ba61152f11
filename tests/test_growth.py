"""Joins and groupings that stay small when the tables grow."""

import contextlib
import datetime as dt
import io
import math

from pyspark.sql import functions as F

from salesmith import jobs
from salesmith.operators.joins import lookup
from salesmith.plans import audits
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_millions_of_keys_are_not_broadcast(spark):
    """Every executor and the driver would have to hold them all."""
    lines = spark.range(10).withColumnRenamed("id", "k")
    keys = spark.range(10).select("id", F.col("id").alias("key"))
    assert "Broadcast" in plan(lookup(lines, keys, "k", "id", right_rows=10_000))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Broadcast" not in plan(lookup(lines, keys, "k", "id", right_rows=5_000_000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_customer_report_groups_lines_by_one_number(spark):
    """Text attributes would be shuffled with every line."""
    report = plan(jobs.report_customers(spark, data_dir("sf0.001")))
    shuffles = [line for line in report.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in shuffles if "customer_name" in line and "order_number" in line]


def test_product_report_groups_lines_by_one_number(spark):
    report = plan(jobs.report_products(spark, data_dir("sf0.001")))
    shuffles = [line for line in report.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in shuffles if "product_name" in line and "order_number" in line]


def test_lines_with_few_unknown_keys_are_marked_without_a_shuffle(spark):
    lines = spark.createDataFrame(
        [("SO1", "A", 1, 20240101, 20240102, 20240103, 5, 1, 5), ("SO2", "B", 1, 20240101, None, None, 5, 1, 5),
         ("SO3", None, 2, 20240101, None, None, 5, 1, 5), ("SO3", "A", None, 20240101, None, None, 5, 1, 5)],
        "sls_ord_nm string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    known = spark.createDataFrame([(1,), (1,), (None,)], "cst_id long")
    products = spark.createDataFrame([("A",), ("A",), (None,)], "prd_key string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = audits.bad_sales_reasons(lines, known, products)
        assert "Exchange hashpartitioning(sls_" not in plan(marked)
        found = [(r.sls_ord_nm, r.reasons) for r in marked.orderBy("sls_ord_nm", "sls_cust_id").collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == [("SO1", []), ("SO2", ["unknown_product"]), ("SO3", ["unknown_customer"]),
                     ("SO3", ["unknown_customer", "unknown_product"])]


def test_country_comes_with_the_customer_key(spark):
    """A second join by customer would shuffle all lines again."""
    by_country = plan(jobs.sales_by_country(spark, data_dir("sf0.001")))
    joins = [line for line in by_country.splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "Join [customer_key" in line]


def test_monthly_trend_copies_orders_not_lines(spark):
    """Each kind of distinct count copies its input, which a task has to hold."""
    copies = [line for line in plan(jobs.sales_monthly_trend(spark, data_dir("sf0.001"))).splitlines()
              if "Expand" in line]
    assert copies and not [line for line in copies if "sales_amount" in line]
