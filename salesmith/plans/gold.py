"""The gold layer: a star schema of two dimensions and one fact.

Surrogate keys are positions 1..N in a fixed order, assigned by a
distributed sort (no single-partition window). Because keys are positions,
the fact is always rebuilt together with both dimensions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.functions import codes
from salesmith.operators.joins import BROADCAST_BYTES, lookup
from salesmith.operators.keys import Numbered, number_rows
from salesmith.operators.ordering import asc_last
from salesmith.plans import silver

CUSTOMER_COLUMNS = ("customer_id", "customer_number", "first_name", "last_name", "country",
                    "marital_status", "gender", "birth_date", "create_date")
PRODUCT_COLUMNS = ("product_id", "product_number", "product_name", "category_id", "category",
                   "sub_category", "maintenance", "cost", "product_line", "start_date")


def customer_rows(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Clean customers with demographics and country; repeated ERP ids multiply rows."""
    c, d, l = cust.alias("c"), demo.alias("d"), loc.alias("l")
    joined = (c.join(d, F.col("c.cst_key") == F.col("d.cid"), "left")
               .join(l, F.col("c.cst_key") == F.col("l.cid"), "left"))
    return joined.select(
        F.col("c.cst_id").alias("customer_id"),
        F.col("c.cst_key").alias("customer_number"),
        F.col("c.cst_firstname").alias("first_name"),
        F.col("c.cst_lastname").alias("last_name"),
        F.col("l.cntry").alias("country"),
        F.col("c.cst_marital").alias("marital_status"),
        codes.prefer_source(F.col("c.cst_gndr"), F.col("d.gen")).alias("gender"),
        F.col("d.bdate").alias("birth_date"),
        F.col("c.cst_create_date").alias("create_date"))


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> Numbered:
    """Customer dimension keyed 1..N by customer id, ties by the other columns."""
    rows = customer_rows(cust, demo, loc)
    return number_rows(rows, asc_last(*CUSTOMER_COLUMNS), "customer_key")


def current_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions with their category (a repeated category id multiplies rows)."""
    current = products.where(F.col("prd_end_dt").isNull())
    cats = categories.select("id", "cat", "subcat", "maintenance")
    # The category extract is a short reference list; counting it is cheap
    # and proves it small enough to broadcast.
    joined = lookup(current, cats, "cat_id", "id", right_rows=cats.count())
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))


def dim_products(products: DataFrame, categories: DataFrame) -> Numbered:
    """Product dimension keyed 1..N by start date and product number."""
    rows = current_product_rows(products, categories)
    order = asc_last("start_date", "product_number", "product_id", "product_name",
                     "category_id", "category", "sub_category", "maintenance", "cost",
                     "product_line")
    return number_rows(rows, order, "product_key")


def fact_sales(sales: DataFrame, products: Numbered, customers: Numbered,
               broadcast_bytes: int = BROADCAST_BYTES, also: Sequence[str] = (),
               of_customer: Sequence[str] = (), of_product: Sequence[str] = ()) -> DataFrame:
    """Order lines with both surrogate keys; unmatched lines keep NULL keys.

    Each dimension is broadcast when its proven size allows, otherwise
    joined by a shuffle with its hot keys salted. Columns of ``sales`` named in
    ``also`` stay as they are; those of the dimensions named in ``of_customer`` and
    ``of_product`` are added.
    """
    prod = products.df.select("product_key", "product_number", *of_product)
    cust = customers.df.select("customer_key", "customer_id", *of_customer)
    # Filled before the joins, which then shuffle one date instead of two where only this one is used.
    dated = sales.withColumn("sls_order_dt", F.coalesce("sls_order_dt", "sls_ship_dt"))
    with_product = lookup(dated, prod, "sls_prd_key", "product_number", right_rows=products.rows,
                          broadcast_bytes=broadcast_bytes)
    with_customer = lookup(with_product, cust, "sls_cust_id", "customer_id",
                           right_rows=customers.rows, broadcast_bytes=broadcast_bytes)
    return with_customer.select(
        F.col("sls_ord_nm").alias("order_number"),
        F.col("customer_key"),
        F.col("product_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"), *also, *of_customer, *of_product)


@dataclass
class Star:
    """The three gold tables built from one silver load.

    ``sales`` has the clean order lines behind the fact, where they are at hand.
    """

    customers: Numbered
    products: Numbered
    fact: DataFrame
    sales: DataFrame | None = None

    @property
    def dim_customers(self) -> DataFrame:
        return self.customers.df.select("customer_key", *CUSTOMER_COLUMNS)

    @property
    def dim_products(self) -> DataFrame:
        return self.products.df.select("product_key", *PRODUCT_COLUMNS)

    def fact_with_customer(self, *columns: str) -> DataFrame:
        """The fact with columns of each line's customer.

        Where the order lines are at hand, the join that finds the key brings the
        columns too, so that the lines aren't shuffled once more.
        """
        if self.sales is not None:
            return fact_sales(self.sales, self.products, self.customers, of_customer=columns)
        return lookup(self.fact, self.customers.df.select("customer_key", *columns), "customer_key",
                      "customer_key", right_rows=self.customers.rows)

    def fact_with_product(self, *columns: str) -> DataFrame:
        """The fact with columns of each line's product, found as for customers."""
        if self.sales is not None:
            return fact_sales(self.sales, self.products, self.customers, of_product=columns)
        return lookup(self.fact, self.products.df.select("product_key", *columns), "product_key",
                      "product_key", right_rows=self.products.rows)

    def fact_with_both(self, of_customer: Sequence[str], of_product: Sequence[str]) -> DataFrame:
        """The fact with columns of each line's customer and product, found as for customers."""
        if self.sales is not None:
            return fact_sales(self.sales, self.products, self.customers, of_customer=of_customer,
                              of_product=of_product)
        return lookup(self.fact_with_customer(*of_customer), self.products.df.select("product_key", *of_product),
                      "product_key", "product_key", right_rows=self.products.rows)


def build_star(silver_tables: dict[str, DataFrame]) -> Star:
    """Dimensions and fact from the six silver tables."""
    customers = dim_customers(silver_tables["crm_cust_info"], silver_tables["erp_cust_az12"],
                              silver_tables["erp_loc_a101"])
    products = dim_products(silver_tables["crm_prd_info"], silver_tables["erp_px_cat_g1v2"])
    fact = fact_sales(silver_tables["crm_sales_details"], products, customers)
    return Star(customers, products, fact, silver_tables["crm_sales_details"])


def star_from_extracts(extracts, as_of: dt.date, load_time: dt.datetime) -> Star:
    return build_star(silver.silver_tables(extracts, as_of, load_time))
