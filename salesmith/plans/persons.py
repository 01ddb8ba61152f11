"""People behind customer ids: ids of look-alike customers merged into one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.config import materialize
from salesmith.functions import dates, segments
from salesmith.operators.components import connected_components
from salesmith.operators.joins import lookup
from salesmith.operators.ordering import desc_first, latest_per_key
from salesmith.plans.audits import matchable_customers
from salesmith.plans.gold import Star


def person_of_ids(star: Star, customers: DataFrame) -> DataFrame:
    """``cst_id`` and ``person_id``, the smallest id that belongs to the same person.

    Ids are linked if they share birth date and names. Each id is linked to the
    smallest one it looks like, which connects the same ids as all pairs would.
    """
    base = materialize(matchable_customers(star))
    alike = ["birth_date", "first_name", "last_name"]
    first = base.groupBy(*alike).agg(F.min("customer_id").alias("b"))
    links = base.join(first, alike).select(F.col("customer_id").alias("a"), "b")
    found = connected_components(links)
    return customers.join(found, F.col("cst_id") == F.col("id"), "left").select(
        "cst_id", F.coalesce("component", "cst_id").alias("person_id"))


def unify_customers(star: Star, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per person: all ids, the newest record's names, and the orders of all ids.

    ``customers`` and ``lines`` are the silver tables; every ``cst_id`` belongs to
    one person.
    """
    ids = materialize(person_of_ids(star, customers))
    newest = latest_per_key(customers.join(ids, "cst_id"), ["person_id"],
                            [*desc_first("cst_create_date"), F.col("cst_id").asc()])
    people = ids.groupBy("person_id").agg(F.sort_array(F.collect_list("cst_id")).alias("customer_ids"))
    day = F.coalesce("sls_order_dt", "sls_ship_dt")
    bought = (lookup(lines.select("sls_ord_nm", "sls_cust_id", "sls_sales", day.alias("day")), ids,
                     "sls_cust_id", "cst_id", right_rows=ids.count(), how="inner")
              .groupBy("person_id").agg(
                  F.count_distinct("sls_ord_nm").alias("total_orders"),
                  F.sum("sls_sales").alias("total_sales"), F.min("day").alias("first"),
                  F.max("day").alias("last_order_date")))
    return (people.join(newest, "person_id").join(bought, "person_id", "left").select(
        "person_id", "customer_ids", F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"), "total_sales", "last_order_date",
        segments.customer_segment(dates.completed_months("first", "last_order_date"), "total_sales")
        .alias("customer_segment")))
