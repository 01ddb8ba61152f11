"""Ready-to-run jobs: each takes a session and the folder of raw extracts.

Every job reads the six extracts (or the subset it needs) from ``folder``
and returns a lazy DataFrame; the caller writes or collects it. Jobs that
depend on the date or the load time take ``as_of`` and ``load_time``; the
defaults are the fixed values in :mod:`salesmith.config`, so reruns are
reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.config import DEFAULT_AS_OF, DEFAULT_LOAD_TIME
from salesmith.plans import (analytics, audits, cube, customers, deliveries, gates, gold,
                             incremental, live_reports, loads, orders, persons, reports, silver, versions,
                             warehouse)
from salesmith.sources.extracts import Extracts
from salesmith.sources.schemas import TABLES
from salesmith.sources.storage import LayerStore, new_version, scratch_root
from salesmith.streaming import sales as streaming


def _star(spark: SparkSession, folder: str, as_of: dt.date, load_time: dt.datetime) -> gold.Star:
    return gold.star_from_extracts(Extracts(spark, folder), as_of, load_time)


# --- silver -----------------------------------------------------------------

def silver_customers(spark: SparkSession, folder: str,
                     load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Drop id-less rows, keep the newest record per id, trim names, decode codes."""
    return silver.silver_customers(Extracts(spark, folder).customers, load_time)


def silver_products(spark: SparkSession, folder: str,
                    load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Split keys, trim names, default costs, decode lines, rebuild end dates."""
    return silver.silver_products(Extracts(spark, folder).products, load_time)


def silver_sales(spark: SparkSession, folder: str,
                 load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Parse integer dates and repair amounts and prices; no line is dropped."""
    return silver.silver_sales(Extracts(spark, folder).sales, load_time)


def silver_demographics(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                        load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Strip the NAS prefix, drop future birth dates, decode gender."""
    return silver.silver_demographics(Extracts(spark, folder).demographics, as_of, load_time)


def silver_locations(spark: SparkSession, folder: str,
                     load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Remove separators from customer numbers and normalize countries."""
    return silver.silver_locations(Extracts(spark, folder).locations, load_time)


def silver_categories(spark: SparkSession, folder: str,
                      load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Copy the category extract unchanged, with the load stamp."""
    return silver.silver_categories(Extracts(spark, folder).categories, load_time)


# --- gold -------------------------------------------------------------------

def dim_customers(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                  load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Customer dimension keyed 1..N by customer id, ties by the other columns."""
    ex = Extracts(spark, folder)
    numbered = gold.dim_customers(
        silver.silver_customers(ex.customers, load_time),
        silver.silver_demographics(ex.demographics, as_of, load_time),
        silver.silver_locations(ex.locations, load_time))
    return numbered.df


def dim_products(spark: SparkSession, folder: str,
                 load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Product dimension keyed 1..N by start date and product number."""
    ex = Extracts(spark, folder)
    numbered = gold.dim_products(silver.silver_products(ex.products, load_time),
                                 silver.silver_categories(ex.categories, load_time))
    return numbered.df


def fact_sales(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
               load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Order lines with both surrogate keys and a filled order date."""
    return _star(spark, folder, as_of, load_time).fact


# --- reports ----------------------------------------------------------------

def report_customers(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                     load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Customer KPIs: totals, lifespan, recency, age group, segment, averages."""
    return reports.report_customers(_star(spark, folder, as_of, load_time), as_of)


def report_customers_as_written(spark: SparkSession, folder: str,
                                as_of: dt.date = DEFAULT_AS_OF,
                                load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The customer report's original twelve columns, where the column named ``lifespan``
    carries the distinct product count."""
    return reports.report_customers_as_written(_star(spark, folder, as_of, load_time), as_of)


def report_products(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                    load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Product KPIs: totals, customers, lifespan, segment, averages."""
    return reports.report_products(_star(spark, folder, as_of, load_time))


def customer_winback_list(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                          load_time: dt.datetime = DEFAULT_LOAD_TIME, min_months: int = 6
                          ) -> DataFrame:
    """Known customers whose last order is at least ``min_months`` completed months before
    ``as_of``, with their segment and spend, for win-back campaigns. Groups without a
    customer number (unknown customers) and customers with no dated order are left out."""
    return reports.customer_winback_list(_star(spark, folder, as_of, load_time), as_of,
                                         min_months)


def recency_months(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                   load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Months since each customer group's last order, as of ``as_of``."""
    return reports.recency_months(_star(spark, folder, as_of, load_time), as_of)


# --- analytics over the star schema -------------------------------------------

def sales_monthly_trend(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                        load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per order month: sales, units, distinct customers and orders."""
    return analytics.sales_monthly_trend(_star(spark, folder, as_of, load_time))


def sales_yearly_by_product(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                            load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Each product's yearly sales against its own average and its previous year."""
    return analytics.sales_yearly_by_product(_star(spark, folder, as_of, load_time))


def cumulative_monthly_sales(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                             load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Running sales total and moving average price by month."""
    return analytics.cumulative_monthly_sales(_star(spark, folder, as_of, load_time))


def category_monthly_growth(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                            load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per category and order month: sales against the previous calendar month."""
    return analytics.category_monthly_growth(_star(spark, folder, as_of, load_time))


def category_share(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                   load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Each category's sales and its percentage of all sales."""
    return analytics.category_share(_star(spark, folder, as_of, load_time))


def product_cost_bands(spark: SparkSession, folder: str,
                       load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Current products per cost band."""
    ex = Extracts(spark, folder)
    products = gold.dim_products(silver.silver_products(ex.products, load_time),
                                 silver.silver_categories(ex.categories, load_time))
    return analytics.product_cost_bands(gold.Star(None, products, None))


def customer_spend_segments(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                            load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Buying customers per value segment, each judged by its own key."""
    return analytics.customer_spend_segments(_star(spark, folder, as_of, load_time))


def sales_by_country(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                     load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Sales, units, orders and buying customers per customer country."""
    return analytics.sales_by_country(_star(spark, folder, as_of, load_time))


def customer_demographics_mix(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                              load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Customer dimension rows by country, gender and age group."""
    ex = Extracts(spark, folder)
    customers = gold.dim_customers(
        silver.silver_customers(ex.customers, load_time),
        silver.silver_demographics(ex.demographics, as_of, load_time),
        silver.silver_locations(ex.locations, load_time))
    return analytics.customer_demographics_mix(gold.Star(customers, None, None), as_of)


def rollup_category_sales(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                          load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Sales and units by subcategory, with category subtotals and a grand total."""
    return analytics.rollup_category_sales(_star(spark, folder, as_of, load_time))


def top_products_per_category(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                              load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The best-selling current products of each category, ties kept."""
    return analytics.top_products_per_category(_star(spark, folder, as_of, load_time))


def top_customers(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                  load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The customers with the highest total sales, ties kept, with order counts."""
    return analytics.top_customers(_star(spark, folder, as_of, load_time))


def customer_first_order_cohorts(spark: SparkSession, folder: str,
                                 as_of: dt.date = DEFAULT_AS_OF,
                                 load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Customers by first order month, and how many buy again in each later month."""
    return analytics.customer_first_order_cohorts(_star(spark, folder, as_of, load_time))


def new_vs_returning_customers(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                               load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per month, first-time buyers against buyers seen in an earlier month."""
    return analytics.new_vs_returning_customers(_star(spark, folder, as_of, load_time))


def customer_purchase_intervals(spark: SparkSession, folder: str,
                                as_of: dt.date = DEFAULT_AS_OF,
                                load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per customer: purchase days, first and last dates, average and largest gap."""
    return analytics.customer_purchase_intervals(_star(spark, folder, as_of, load_time))


def customer_rfm_scores(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                        load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 from exact rank shares."""
    return analytics.customer_rfm_scores(_star(spark, folder, as_of, load_time), as_of)


def segment_migration(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                      load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """How customers move between VIP, Regular and New from one year end to the next."""
    return analytics.segment_migration(_star(spark, folder, as_of, load_time))


def monthly_sales_forecast(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                           load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Next months' sales per category from a least-squares line over monthly history."""
    return analytics.monthly_sales_forecast(_star(spark, folder, as_of, load_time))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str,
                                       as_of: dt.date = DEFAULT_AS_OF,
                                       load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Estimated distinct buyers per order month (HyperLogLog++), exact line counts."""
    return analytics.approx_distinct_customers_by_month(_star(spark, folder, as_of, load_time))


def sampled_category_sales(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                           load_time: dt.datetime = DEFAULT_LOAD_TIME,
                           fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Estimate sales per category from a stratified random sample of lines."""
    return analytics.sampled_category_sales(_star(spark, folder, as_of, load_time),
                                            fraction, seed)


def customer_kmeans_segments(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                             load_time: dt.datetime = DEFAULT_LOAD_TIME, k: int = 4
                             ) -> DataFrame:
    """Cluster buying customers by recency, frequency and spend with k-means."""
    return analytics.customer_kmeans_segments(_star(spark, folder, as_of, load_time), as_of, k)


# --- order lines and product versions -----------------------------------------

def _lines(spark: SparkSession, folder: str, load_time: dt.datetime) -> DataFrame:
    return silver.silver_sales(Extracts(spark, folder).sales, load_time)


def order_fulfillment_times(spark: SparkSession, folder: str,
                            load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per order month: lines, shipped lines, ship delay stats, late and early lines."""
    return orders.order_fulfillment_times(_lines(spark, folder, load_time))


def shipping_delay_percentiles(spark: SparkSession, folder: str,
                               load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Exact median and 90th percentile of ship delay (days) per order year."""
    return orders.shipping_delay_percentiles(_lines(spark, folder, load_time))


def basket_size_distribution(spark: SparkSession, folder: str,
                             load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Orders by number of lines, with average units per order."""
    return orders.basket_size_distribution(_lines(spark, folder, load_time))


def price_outliers(spark: SparkSession, folder: str,
                   load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Lines priced above ``factor`` times, or below 1/``factor`` of, the product's median
    price."""
    return orders.price_outliers(_lines(spark, folder, load_time))


def approx_order_value_quantiles(spark: SparkSession, folder: str,
                                 load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Approximate quartiles and 95th percentile of order value per order year."""
    return orders.approx_order_value_quantiles(_lines(spark, folder, load_time))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product numbers holding at least ``min_share`` of all order lines."""
    return orders.approx_top_products(Extracts(spark, folder).sales)


def product_pairs_bought_together(spark: SparkSession, folder: str, min_orders: int = 10,
                                  load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` baskets, with support,
    confidence both ways and lift."""
    return orders.product_pairs_bought_together(_lines(spark, folder, load_time), min_orders)


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.005,
                      load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Every product set bought together in at least ``min_support`` of baskets."""
    return orders.frequent_itemsets(_lines(spark, folder, load_time), min_support)


def product_version_at_sale(spark: SparkSession, folder: str,
                            load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Each clean order line with the product version valid on its order date."""
    ex = Extracts(spark, folder)
    return versions.product_version_at_sale(silver.silver_sales(ex.sales, load_time),
                                            silver.silver_products(ex.products, load_time))


def product_margin(spark: SparkSession, folder: str,
                   load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Gross margin per product number, each line costed at its valid version."""
    return versions.product_margin(product_version_at_sale(spark, folder, load_time))


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Cost change of each product version against the version before it, versions ordered per
    raw key exactly as the silver load orders them."""
    return versions.price_change_history(Extracts(spark, folder).products)


def product_version_cost_drift(spark: SparkSession, folder: str,
                               load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per product: how far the cost valid at each sale lies from today's cost."""
    return versions.product_version_cost_drift(
        product_version_at_sale(spark, folder, load_time),
        silver_products(spark, folder, load_time))


# --- daily loads ------------------------------------------------------------------

def clean_sales_loads(spark: SparkSession, folder: str,
                      load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The lines of all daily loads, cleaned like those of the extract."""
    return loads.clean_sales_loads(Extracts(spark, folder).sales_loads, load_time)


def late_arriving_lines(spark: SparkSession, folder: str,
                        load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per daily load: the lines that arrive after lines of newer orders."""
    return loads.late_arriving_lines(_lines(spark, folder, load_time),
                                     clean_sales_loads(spark, folder, load_time))


def restated_month_sales(spark: SparkSession, folder: str,
                         load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per month: how much its sales changed through lines that arrived after its end."""
    return loads.restated_month_sales(_lines(spark, folder, load_time),
                                      clean_sales_loads(spark, folder, load_time))


def apply_sales_loads(spark: SparkSession, folder: str,
                      load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None
                      ) -> DataFrame:
    """Bring the stored sales table up to date with the daily loads; returns the ledger.

    Given the same ``root`` again, only loads not applied yet are added.
    """
    store = LayerStore(spark, root or f"{scratch_root(spark, 'loads', folder)}/{new_version()}")
    if not store.current_version(loads.BOOKS):
        loads.start_sales(store, _lines(spark, folder, load_time))
    return loads.apply_sales_loads(store, clean_sales_loads(spark, folder, load_time))


def take_delivery(spark: SparkSession, folder: str, root: str, as_of: dt.date = DEFAULT_AS_OF,
                  load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Take the extracts in ``folder`` as the next full delivery to the silver tables in ``root``.

    Only rows that changed since the last delivery are cleaned. Returns how many
    rows each table lost and gained.
    """
    extracts = Extracts(spark, folder)
    return deliveries.take_delivery(LayerStore(spark, root), {t: extracts[t] for t in TABLES}, as_of,
                                    load_time)


def gate_sales_loads(spark: SparkSession, folder: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                     max_bad_pct: int = 5, root: str | None = None) -> DataFrame:
    """Take in daily loads with few bad lines and hold back the others; returns the ledger.

    Given the same ``root`` again, only loads not judged yet are looked at.
    """
    store = LayerStore(spark, root or f"{scratch_root(spark, 'gate', folder)}/{new_version()}")
    sent = Extracts(spark, folder).sales_loads
    if not store.current_version(gates.BOOKS):
        gates.start_gate(store, _lines(spark, folder, load_time), sent)
    return gates.gate_loads(store, sent, silver_customers(spark, folder, load_time),
                            silver_products(spark, folder, load_time), load_time, max_bad_pct)


def update_reports_by_load(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                           load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None
                           ) -> DataFrame:
    """Keep both reports current with the daily loads; returns the ratings after each load.

    Given the same ``root`` again, only loads not applied yet are added.
    """
    store = LayerStore(spark, root or f"{scratch_root(spark, 'reports', folder)}/{new_version()}")
    star = _star(spark, folder, as_of, load_time)

    def with_lines(lines: DataFrame) -> gold.Star:
        fact = gold.fact_sales(lines, star.products, star.customers, also=["load_date"])
        return gold.Star(star.customers, star.products, fact)

    if not store.current_version(live_reports.BOOKS):
        extract = _lines(spark, folder, load_time).withColumn("load_date", F.lit(None).cast("date"))
        live_reports.update_reports(store, with_lines(extract), as_of)
    return live_reports.update_reports(
        store, with_lines(clean_sales_loads(spark, folder, load_time)), as_of)


def build_sales_cube(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                     load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None) -> DataFrame:
    """Sales, orders and customers for every combination of year, country, category and age group."""
    store = LayerStore(spark, root or f"{scratch_root(spark, 'cube', folder)}/{new_version()}")
    return cube.build_sales_cube(store, _star(spark, folder, as_of, load_time), as_of)


# --- single customers ---------------------------------------------------------------

def customer_history(spark: SparkSession, folder: str,
                     load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Every state of every customer's record as a dated version."""
    return customers.customer_history(Extracts(spark, folder).customers, load_time)


def unify_customers(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                    load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """People who hold one or several customer ids, with all their orders."""
    return persons.unify_customers(
        _star(spark, folder, as_of, load_time), silver_customers(spark, folder, load_time),
        _lines(spark, folder, load_time))


def recommend_products(spark: SparkSession, folder: str, n: int = 5, min_orders: int = 10,
                       load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """For each customer, the ``n`` products most often bought with one they own."""
    lines = _lines(spark, folder, load_time)
    return customers.recommend_products(
        silver_customers(spark, folder, load_time), silver_products(spark, folder, load_time),
        lines, orders.product_pairs_bought_together(lines, min_orders), n)


def customer_repurchase_scores(spark: SparkSession, folder: str,
                               cutoff: dt.date = dt.date(2024, 7, 1),
                               load_time: dt.datetime = DEFAULT_LOAD_TIME,
                               model_path: str | None = None) -> DataFrame:
    """How likely each customer is to order again within six months from ``cutoff``."""
    path = model_path or f"{scratch_root(spark, 'repurchase', folder)}/{new_version()}"
    return customers.repurchase_scores(silver_customers(spark, folder, load_time),
                                       _lines(spark, folder, load_time), cutoff, path)


def erase_inactive_customers(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                             months: int = 36, root: str | None = None) -> DataFrame:
    """Write the customer and sales tables without the data of long inactive customers.

    Returns per table the rows before and after, and the rows removed or, for
    order lines, cleared of their customer id.
    """
    ex = Extracts(spark, folder)
    tables = {t: ex[t] for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101",
                                 "crm_sales_details")} | {"crm_sales_loads": ex.sales_loads}
    store = LayerStore(spark, root or scratch_root(spark, "erased", folder))
    return warehouse.erase_inactive_customers(tables, store, as_of, months)


# --- checks and audits ------------------------------------------------------------

def _silver(spark: SparkSession, folder: str, as_of: dt.date, load_time: dt.datetime
            ) -> dict[str, DataFrame]:
    return silver.silver_tables(Extracts(spark, folder), as_of, load_time)


def check_bronze_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Expected bronze columns against the extracts' actual columns."""
    ex = Extracts(spark, folder)
    return audits.schema_report(spark, {t: ex[t] for t in TABLES})


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by two or more rows, and the NULL key if any row lacks one."""
    return audits.check_duplicate_keys(Extracts(spark, folder).customers)


def validate_product_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate ids, line profile, padded names and bad costs, as findings."""
    return audits.validate_product_extract(Extracts(spark, folder).products)


def preview_validity(spark: SparkSession, folder: str, keys: list[str] | None = None
                     ) -> DataFrame:
    """Raw product versions with the end date the load would rebuild."""
    return audits.preview_validity(Extracts(spark, folder).products, keys)


def validity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw product key: versions, reversed and open raw ranges, missing starts, and how
    many category prefixes share its product number."""
    return audits.validity_anomalies(Extracts(spark, folder).products)


def customer_dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id sent more than once: records, distinct records, the creation date the
    load kept, the latest date, and whether an undated record won."""
    return audits.customer_dedup_audit(Extracts(spark, folder).customers)


def orders_with_mixed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Order numbers whose lines name more than one customer id."""
    return audits.orders_with_mixed_customers(Extracts(spark, folder).sales)


def sales_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per kind of date defect, every (column, problem) pair listed."""
    return audits.sales_date_anomalies(Extracts(spark, folder).sales)


def sales_amount_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines touched by each amount and price repair, and lines left inconsistent."""
    return audits.sales_amount_repairs(Extracts(spark, folder).sales)


def code_decoding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw code of the five coded columns decodes, with row counts."""
    ex = Extracts(spark, folder)
    return audits.code_decoding_audit(ex.customers, ex.products, ex.demographics, ex.locations)


def data_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of each extract: rows, NULLs, distinct values, padded and blank text."""
    ex = Extracts(spark, folder)
    return audits.data_quality_scorecard({t: ex[t] for t in TABLES})


def gender_source_conflicts(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                            load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Customers whose known CRM and ERP genders disagree."""
    ex = Extracts(spark, folder)
    return audits.gender_source_conflicts(
        silver.silver_customers(ex.customers, load_time),
        silver.silver_demographics(ex.demographics, as_of, load_time))


def customer_identity_crosswalk(spark: SparkSession, folder: str,
                                as_of: dt.date = DEFAULT_AS_OF,
                                load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Per clean customer: matching ERP demographic and location records, classified."""
    ex = Extracts(spark, folder)
    return audits.customer_identity_crosswalk(
        silver.silver_customers(ex.customers, load_time),
        silver.silver_demographics(ex.demographics, as_of, load_time),
        silver.silver_locations(ex.locations, load_time))


def bad_sales(spark: SparkSession, folder: str,
              load_time: dt.datetime = DEFAULT_LOAD_TIME) -> tuple[DataFrame, DataFrame]:
    """(clean raw lines, quarantined raw lines with reasons)."""
    ex = Extracts(spark, folder)
    return audits.split_bad_sales(ex.sales, silver.silver_customers(ex.customers, load_time),
                                  silver.silver_products(ex.products, load_time))


def orphan_sales_audit(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                       load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Fact lines whose customer or product is unknown, by kind of gap."""
    return audits.orphan_sales_audit(_star(spark, folder, as_of, load_time))


def fact_fanout_audit(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                      load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Business keys held by several dimension rows, and the fact rows they add."""
    tables = _silver(spark, folder, as_of, load_time)
    return audits.fact_fanout_audit(gold.build_star(tables), tables["crm_sales_details"])


def surrogate_key_check(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                        load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Rows, distinct keys, smallest and largest key, and whether keys are 1..N."""
    tables = _silver(spark, folder, as_of, load_time)
    customers = gold.dim_customers(tables["crm_cust_info"], tables["erp_cust_az12"],
                                   tables["erp_loc_a101"])
    products = gold.dim_products(tables["crm_prd_info"], tables["erp_px_cat_g1v2"])
    return audits.surrogate_key_check(gold.Star(customers, products, None))


def products_missing_category(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                              load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Category codes of current products that the category extract lacks."""
    tables = _silver(spark, folder, as_of, load_time)
    return audits.products_missing_category(gold.build_star(tables), tables["erp_px_cat_g1v2"])


def customers_without_orders(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                             load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Customer dimension rows that no fact line refers to."""
    return audits.customers_without_orders(_star(spark, folder, as_of, load_time))


def products_without_sales(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                           load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Current products that no fact line refers to."""
    return audits.products_without_sales(_star(spark, folder, as_of, load_time))


def layer_reconciliation(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                         load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Raw against silver row counts per extract; sales totals across layers."""
    ex = Extracts(spark, folder)
    tables = silver.silver_tables(ex, as_of, load_time)
    return audits.layer_reconciliation({t: ex[t] for t in TABLES}, tables,
                                       gold.build_star(tables))


def report_reconciliation(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                          load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Both reports' sales and quantity totals against the fact's."""
    star = _star(spark, folder, as_of, load_time)
    return audits.report_reconciliation(star, reports.report_customers(star, as_of),
                                        reports.report_products(star))


def duplicate_customer_candidates(spark: SparkSession, folder: str,
                                  as_of: dt.date = DEFAULT_AS_OF,
                                  load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Pairs of different customer ids with the same normalized names and birth date."""
    ex = Extracts(spark, folder)
    customers = gold.dim_customers(
        silver.silver_customers(ex.customers, load_time),
        silver.silver_demographics(ex.demographics, as_of, load_time),
        silver.silver_locations(ex.locations, load_time))
    return audits.duplicate_customer_candidates(gold.Star(customers, None, None))


# --- stored layers, merges and streams ------------------------------------------------
#
# These jobs write tables. Their storage goes under the cluster's shared
# checkpoint folder (spark.checkpoint.dir), in a folder keyed by the input
# folder, unless a root is given.

def _store(spark: SparkSession, folder: str, root: str | None) -> LayerStore:
    return LayerStore(spark, root or scratch_root(spark, "warehouse", folder))


def provision_layers(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                     load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None
                     ) -> DataFrame:
    """Create and fill the layers' typed tables, readable by name in SQL (``silver.crm_cust_info``)."""
    store = LayerStore(spark, root or scratch_root(spark, "catalog", folder))
    return warehouse.provision_layers(spark, folder, store, as_of, load_time)


def rebuild_layers(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                   load_time: dt.datetime = DEFAULT_LOAD_TIME, prefix: str = "live_",
                   recreate: bool = False, root: str | None = None) -> DataFrame:
    """Set up the layers with gold as permanent views over silver, and refresh the sales tables."""
    store = LayerStore(spark, root or f"{scratch_root(spark, 'rebuilt', folder)}/{new_version()}")
    return warehouse.rebuild_layers(spark, folder, store, as_of, load_time, prefix, recreate)


def load_silver(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None
                ) -> DataFrame:
    """Refresh all six silver tables from the raw extracts in one publication."""
    return warehouse.load_silver(spark, folder, _store(spark, folder, root), as_of, load_time)


def build_gold(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
               load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None
               ) -> DataFrame:
    """Build the star schema from the current silver version and publish the three gold tables
    together. Returns (table_name, row_count)."""
    store = _store(spark, folder, root)
    warehouse.load_silver(spark, folder, store, as_of, load_time)
    return warehouse.build_gold(spark, store)


def refresh_warehouse(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                      load_time: dt.datetime | None = None, root: str | None = None
                      ) -> DataFrame:
    """Raw extracts to silver, gold and both reports, every layer written.

    Without ``as_of`` and ``load_time`` the refresh is for today and now.
    """
    return warehouse.refresh_warehouse(spark, folder, _store(spark, folder, root), as_of,
                                       load_time)


def quarantine_bad_sales(spark: SparkSession, folder: str,
                         load_time: dt.datetime = DEFAULT_LOAD_TIME, root: str | None = None
                         ) -> DataFrame:
    """Write loadable raw lines to a clean table and the rest, with reasons,
    to a quarantine table (one publication); returns the quarantine table."""
    store = LayerStore(spark, root or scratch_root(spark, "quarantine", folder))
    clean, quarantined = bad_sales(spark, folder, load_time)
    store.publish("sales_intake", {"clean": clean, "quarantine": quarantined})
    return store.read("sales_intake", "quarantine")


def reload_sales_months(spark: SparkSession, folder: str,
                        months: list[dt.date | None] | None = None,
                        load_time: dt.datetime = DEFAULT_LOAD_TIME, path: str | None = None
                        ) -> DataFrame:
    """Store clean lines partitioned by month, then reload ``months``
    (default: the latest month with lines, as a routine current-month
    reload); returns (order_month, rows) per partition."""
    path = path or scratch_root(spark, "sales_months", folder) + "/" + new_version()
    lines = _lines(spark, folder, load_time)
    incremental.write_sales_months(lines, path)
    if months is None:
        latest = incremental.month_partitions(spark, path).agg(
            F.max("order_month")).first()[0]
        months = [latest]
    incremental.write_sales_months(lines, path, months)
    return incremental.month_partitions(spark, path)


def _stream_dirs(spark: SparkSession, folder: str, name: str, root: str | None
                 ) -> tuple[str, str]:
    base = root or f"{scratch_root(spark, 'streams', folder)}/{name}/{new_version()}"
    return base + "/table", base + "/checkpoint"


def sales_stream_source(folder: str) -> str:
    """The files of the sales extract in ``folder``, as a stream source."""
    return f"{folder.rstrip('/')}/crm_sales_details*.parquet"


def _run_twice(start, spark: SparkSession, folder: str, sink: str, checkpoint: str) -> None:
    """Process everything available, then restart from the checkpoint; the
    restart must find nothing new to add."""
    for _ in range(2):
        start(spark, sales_stream_source(folder), sink, checkpoint).awaitTermination()


def stream_clean_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the sales files through the silver cleaning into a sink table.

    A restart from the checkpoint adds nothing.
    """
    sink, checkpoint = _stream_dirs(spark, folder, "clean_sales", root)
    _run_twice(streaming.start_clean_sales, spark, folder, sink, checkpoint)
    return spark.read.parquet(sink)


def stream_dedup_sales_lines(spark: SparkSession, folder: str, root: str | None = None
                             ) -> DataFrame:
    """Stream the first copy of every distinct raw line into a sink table."""
    sink, checkpoint = _stream_dirs(spark, folder, "dedup_lines", root)
    _run_twice(streaming.start_dedup_lines, spark, folder, sink, checkpoint)
    return spark.read.parquet(sink)


def stream_daily_sales_totals(spark: SparkSession, folder: str, root: str | None = None
                              ) -> DataFrame:
    """Keep per-day line counts, sales and units up to date from streaming lines."""
    sink, checkpoint = _stream_dirs(spark, folder, "daily_totals", root)
    _run_twice(streaming.start_daily_totals, spark, folder, sink, checkpoint)
    return streaming.daily_totals(spark, sink)


def stream_customer_running_totals(spark: SparkSession, folder: str, root: str | None = None
                                   ) -> DataFrame:
    """Keep each customer's lines, sales, distinct orders and latest order date up to date."""
    sink, checkpoint = _stream_dirs(spark, folder, "customer_totals", root)
    _run_twice(streaming.start_customer_totals, spark, folder, sink, checkpoint)
    return streaming.customer_totals(spark, sink)
