"""The silver layer: each raw extract cleaned by the warehouse's rules.

Every function takes the raw DataFrame and returns the cleaned one with the
silver schema. Only customers and product versions need a shuffle (a
per-key window); the other four are single projections that stay in the
scan's stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.functions import amounts, codes, dates
from salesmith.operators.ordering import asc_last, close_validity, desc_first, latest_per_key

CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital", "cst_gndr")
PRODUCT_TIEBREAK = ("prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def _stamp(load_time: dt.datetime):
    return dates.timestamp_lit(load_time).alias("dwh_create_date")


def newest_customer_records(raw: DataFrame) -> DataFrame:
    """One raw row per non-NULL cst_id: the newest record, a NULL date
    counting as newest, ties broken on the other columns."""
    order = desc_first("cst_create_date") + asc_last(*CUSTOMER_TIEBREAK)
    return latest_per_key(raw.where(F.col("cst_id").isNotNull()), ["cst_id"], order)


def clean_customer_columns(df: DataFrame, load_time: dt.datetime, *also: str) -> DataFrame:
    """The silver columns of raw customer rows, and the columns named in ``also`` as they are."""
    return df.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        F.col("cst_key"),
        codes.trim_spaces("cst_firstname").alias("cst_firstname"),
        codes.trim_spaces("cst_lastname").alias("cst_lastname"),
        codes.decode_marital("cst_marital").alias("cst_marital"),
        codes.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        F.col("cst_create_date"),
        _stamp(load_time), *also)


def silver_customers(raw: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Drop id-less rows, keep the newest record per id, trim names, decode codes."""
    return clean_customer_columns(newest_customer_records(raw), load_time)


def silver_products(raw: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Split keys, trim names, default costs, decode lines, rebuild end dates.

    End dates are rebuilt per raw (unsplit) key before the key is split, so a
    product sent under two category prefixes keeps two open versions.
    """
    return clean_product_columns(raw, load_time)


def clean_product_columns(raw: DataFrame, load_time: dt.datetime, *also: str) -> DataFrame:
    """The silver columns of whole raw version histories, and those in ``also`` as they are."""
    closed = close_validity(raw, "prd_key", "prd_start_dt", PRODUCT_TIEBREAK, "_valid_to")
    return closed.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        codes.category_id("prd_key").alias("cat_id"),
        codes.product_number("prd_key").alias("prd_key"),
        codes.trim_spaces("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        codes.decode_product_line("prd_line").alias("prd_line"),
        dates.day_start("prd_start_dt").alias("prd_start_dt"),
        F.col("_valid_to").cast("timestamp_ntz").alias("prd_end_dt"),
        _stamp(load_time), *also)


def clean_sales_columns(raw: DataFrame) -> list:
    """The cleaned sales columns (without the load stamp) as expressions.

    Both repairs read the raw values, so they are composed in one projection.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return [
        F.col("sls_ord_nm"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        dates.parse_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        dates.parse_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        dates.parse_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        amounts.repaired_sales(s, q, p).cast("int").alias("sls_sales"),
        q.cast("int").alias("sls_quantity"),
        amounts.repaired_price(s, q, p).cast("int").alias("sls_price"),
    ]


def silver_sales(raw: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Parse integer dates and repair amounts and prices; no line is dropped."""
    return raw.select(*clean_sales_columns(raw), _stamp(load_time))


def silver_demographics(raw: DataFrame, as_of: dt.date, load_time: dt.datetime) -> DataFrame:
    """Strip the NAS prefix, drop future birth dates, decode gender."""
    bdate = F.col("bdate")
    return raw.select(
        codes.strip_key_prefix("cid", "NAS").alias("cid"),
        F.when(bdate <= dates.date_lit(as_of), bdate).alias("bdate"),
        codes.decode_erp_gender("gen").alias("gen"),
        _stamp(load_time))


def silver_locations(raw: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Remove separators from customer numbers and normalize countries."""
    return raw.select(
        codes.strip_key_separators("cid").alias("cid"),
        codes.normalize_country("cntry").alias("cntry"),
        _stamp(load_time))


def silver_categories(raw: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Copy the category extract unchanged, with the load stamp."""
    return raw.select("id", "cat", "subcat", "maintenance", _stamp(load_time))


def silver_tables(extracts, as_of: dt.date, load_time: dt.datetime) -> dict[str, DataFrame]:
    """All six silver tables, by their table names."""
    return {
        "crm_cust_info": silver_customers(extracts.customers, load_time),
        "crm_prd_info": silver_products(extracts.products, load_time),
        "crm_sales_details": silver_sales(extracts.sales, load_time),
        "erp_cust_az12": silver_demographics(extracts.demographics, as_of, load_time),
        "erp_loc_a101": silver_locations(extracts.locations, load_time),
        "erp_px_cat_g1v2": silver_categories(extracts.categories, load_time),
    }
