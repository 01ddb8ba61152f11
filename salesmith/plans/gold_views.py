"""The gold layer as SQL views, which always show what the silver tables hold now.

Surrogate keys are positions in a fixed order, as in :mod:`salesmith.plans.gold`. A view
can't keep counts between steps, so rows are numbered within ranges of the leading
column, and each range starts where the ones before it end; only the list of ranges is
ordered in one task.
"""

from __future__ import annotations

from salesmith.plans.gold import CUSTOMER_COLUMNS, PRODUCT_COLUMNS

PRODUCT_ORDER = ("start_date", "product_number", "product_id", "product_name", "category_id",
                 "category", "sub_category", "maintenance", "cost", "product_line")
# Customer ids numbered together.
IDS_IN_RANGE = 100_000

_CUSTOMERS = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital AS marital_status,
       coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birth_date,
       c.cst_create_date AS create_date
FROM {silver}.crm_cust_info c
LEFT JOIN {silver}.erp_cust_az12 d ON c.cst_key = d.cid
LEFT JOIN {silver}.erp_loc_a101 l ON c.cst_key = l.cid"""

_PRODUCTS = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS category_id, g.cat AS category, g.subcat AS sub_category, g.maintenance,
       p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM {silver}.crm_prd_info p
LEFT JOIN {silver}.erp_px_cat_g1v2 g ON p.cat_id = g.id
WHERE p.prd_end_dt IS NULL"""

_FACT = """
SELECT s.sls_ord_nm AS order_number, c.customer_key, p.product_key,
       coalesce(s.sls_order_dt, s.sls_ship_dt) AS order_date, s.sls_ship_dt AS shipping_date,
       s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
       s.sls_price AS price
FROM {silver}.crm_sales_details s
LEFT JOIN {gold}.dim_products p ON s.sls_prd_key = p.product_number
LEFT JOIN {gold}.dim_customers c ON s.sls_cust_id = c.customer_id"""


def _numbered(rows: str, key: str, columns: tuple[str, ...], order: tuple[str, ...], part: str) -> str:
    """A query that numbers ``rows`` 1..N by ``order``, whose first column rises with ``part``."""
    by = ", ".join(f"{c} ASC NULLS LAST" for c in order)
    return f"""
WITH lines AS (SELECT *, {part} AS part FROM ({rows})),
     parts AS (SELECT part, count(*) AS n FROM lines GROUP BY part),
     begins AS (SELECT part AS of_part, sum(n) OVER (ORDER BY part ASC NULLS LAST) - n AS before FROM parts)
SELECT before + row_number() OVER (PARTITION BY part ORDER BY {by}) AS {key}, {", ".join(columns)}
FROM lines JOIN begins ON part <=> of_part"""


def gold_views(silver: str, gold: str) -> dict[str, str]:
    """The queries behind the three gold views, in the order in which they build on each other."""
    return {
        "dim_customers": _numbered(_CUSTOMERS.format(silver=silver), "customer_key", CUSTOMER_COLUMNS,
                                   CUSTOMER_COLUMNS, f"customer_id DIV {IDS_IN_RANGE}"),
        "dim_products": _numbered(_PRODUCTS.format(silver=silver), "product_key", PRODUCT_COLUMNS,
                                  PRODUCT_ORDER, "CAST(start_date AS date)"),
        "fact_sales": _FACT.format(silver=silver, gold=gold)}
