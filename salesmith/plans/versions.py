"""Product-version history: the version valid at each sale, margins, cost changes.

Resolving a version per line is done per distinct (product number, order
date) pair, not per line: the pairs are far fewer than the lines, the range
condition is evaluated once per pair, and the lines then take the answer by
an equality join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.functions import codes, dates
from salesmith.operators.keys import next_value_balanced
from salesmith.operators.ordering import asc_last, desc_first, latest_per_key
from salesmith.plans import silver


def versions_at_dates(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """For each distinct (sls_prd_key, sls_order_dt): the winning version.

    A version matches when its product number is equal, its start day is on
    or before the date and its end is open or on or after the date. The
    latest start wins, then the smallest prd_id, then the smallest cat_id.
    """
    pairs = (lines.where(F.col("sls_order_dt").isNotNull() & F.col("sls_prd_key").isNotNull())
             .select("sls_prd_key", "sls_order_dt").distinct())
    v = versions.select(F.col("prd_key").alias("_v_key"), "prd_id", "cat_id",
                        F.col("prd_cost").alias("version_cost"),
                        F.col("prd_start_dt").alias("version_start"),
                        F.col("prd_end_dt").alias("_v_end"))
    day = F.col("sls_order_dt")
    cond = ((F.col("sls_prd_key") == F.col("_v_key"))
            & (F.col("version_start").cast("date") <= day)
            & (F.col("_v_end").isNull() | (F.col("_v_end").cast("date") >= day)))
    matched = pairs.join(v, cond, "inner")
    order = [F.col("version_start").desc_nulls_last()] + asc_last("prd_id", "cat_id")
    best = F.row_number().over(Window.partitionBy("sls_prd_key", "sls_order_dt").orderBy(*order))
    return (matched.withColumn("_rank", best).where(F.col("_rank") == 1)
            .select("sls_prd_key", "sls_order_dt", "prd_id", "cat_id", "version_cost",
                    "version_start"))


def product_version_at_sale(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Each clean order line with the product version valid on its order date."""
    resolved = versions_at_dates(lines, versions).select(
        F.col("sls_prd_key").alias("_r_key"), F.col("sls_order_dt").alias("_r_day"),
        "prd_id", "cat_id", "version_cost", "version_start")
    l, r = lines.alias("l"), resolved.alias("r")
    cond = ((F.col("l.sls_prd_key") == F.col("r._r_key"))
            & (F.col("l.sls_order_dt") == F.col("r._r_day")))
    joined = l.join(r, cond, "left")
    return joined.select(
        F.col("l.sls_ord_nm").alias("order_number"),
        F.col("l.sls_prd_key").alias("product_number"),
        F.col("l.sls_order_dt").alias("order_date"),
        F.col("l.sls_quantity").alias("quantity"),
        F.col("l.sls_sales").alias("sales_amount"),
        F.col("l.sls_price").alias("price"),
        F.col("r.prd_id").alias("prd_id"),
        F.col("r.cat_id").alias("cat_id"),
        F.col("r.version_cost").alias("version_cost"),
        F.col("r.version_start").alias("version_start"))


def product_margin(at_sale: DataFrame) -> DataFrame:
    """Gross margin per product number, each line costed at its valid version."""
    resolved = (F.col("version_start").isNotNull() & F.col("sales_amount").isNotNull()
                & F.col("quantity").isNotNull() & F.col("version_cost").isNotNull())
    per = (at_sale.groupBy("product_number")
           .agg(F.count(F.when(resolved, 1)).alias("resolved_lines"),
                F.count(F.when(~resolved, 1)).alias("unresolved_lines"),
                F.sum(F.when(resolved, F.col("sales_amount"))).cast("long").alias("sales"),
                F.sum(F.when(resolved, F.col("quantity").cast("long") * F.col("version_cost")))
                 .cast("long").alias("cost")))
    margin = F.col("sales") - F.col("cost")
    return per.select(
        "product_number", "resolved_lines", "unresolved_lines", "sales", "cost",
        margin.alias("margin"),
        F.when(F.col("sales") != 0, margin * F.lit(100.0) / F.col("sales")).alias("margin_pct"))


def price_change_history(raw_products: DataFrame) -> DataFrame:
    """Cost change of each product version against the version before it,
    versions ordered per raw key exactly as the silver load orders them.

    A raw key with very many versions is split across tasks: the previous
    version is the next one under the reversed order (see
    :func:`salesmith.operators.ordering.close_validity`).
    """
    cost = F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int")
    costed = raw_products.withColumn("_cost", cost)
    reverse = desc_first("prd_start_dt", *silver.PRODUCT_TIEBREAK)
    with_prev = next_value_balanced(costed, "prd_key", reverse, "_cost", "_prev")
    prev, current = F.col("_prev"), F.col("_cost")
    change = current - prev
    return with_prev.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        codes.category_id("prd_key").alias("cat_id"),
        codes.product_number("prd_key").alias("prd_key"),
        dates.day_start("prd_start_dt").alias("prd_start_dt"),
        current.alias("prd_cost"),
        prev.cast("int").alias("prev_cost"),
        change.cast("int").alias("cost_change"),
        F.when(prev != 0, change * F.lit(100.0) / prev).alias("change_pct"))


def product_version_cost_drift(at_sale: DataFrame, versions: DataFrame) -> DataFrame:
    """Per product: the cost valid at each sale against today's, weighted by units.

    Lines are summed per product first, so only one row per product is joined.
    """
    order = [F.col("prd_start_dt").desc_nulls_last(), *asc_last("prd_id", "cat_id", "prd_cost")]
    current = latest_per_key(versions.where("prd_end_dt is null and prd_key is not null"),
                             ["prd_key"], order).select(
        F.col("prd_key").alias("product_number"), F.col("prd_cost").alias("current_cost"))
    compared = F.col("version_start").isNotNull() & F.col("quantity").isNotNull()
    units = F.col("quantity").cast("long")
    sums = at_sale.groupBy("product_number").agg(
        F.count(F.when(compared, 1)).alias("compared_lines"),
        F.count(F.when(~compared, 1)).alias("other_lines"),
        F.sum(F.when(compared, units)).alias("units"),
        F.sum(F.when(compared, units * F.col("version_cost"))).alias("cost_at_sale"))
    drift = F.col("cost_at_sale") - F.col("cost_now")
    return (sums.join(current, "product_number", "left")
            .withColumn("cost_now", F.col("units") * F.col("current_cost"))
            .select("product_number", "current_cost", "compared_lines", "other_lines", "units",
                    "cost_at_sale", "cost_now",
                    F.when(F.col("units") != 0, drift / F.col("units")).alias("drift_per_unit"),
                    F.when(F.col("cost_now") != 0, drift * F.lit(100.0) / F.col("cost_now"))
                    .alias("drift_pct")))
