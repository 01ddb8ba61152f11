"""Typed schemas of the raw (bronze) and cleaned (silver) layers.

Every column is nullable and no key is declared: the extracts arrive as the
source systems send them. Text columns are plain strings (the source
systems cap them at 50 characters).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital", S), ("cst_gndr", S), ("cst_create_date", D)),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", TS), ("prd_end_dt", TS)),
    "crm_sales_details": _schema(
        ("sls_ord_nm", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

TABLES = tuple(BRONZE_SCHEMAS)

LOAD_STAMP = T.StructField("dwh_create_date", TS, True)

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": T.StructType(BRONZE_SCHEMAS["crm_cust_info"].fields + [LOAD_STAMP]),
    "crm_prd_info": _schema(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", TS), ("prd_end_dt", TS), ("dwh_create_date", TS)),
    "crm_sales_details": _schema(
        ("sls_ord_nm", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I), ("dwh_create_date", TS)),
    "erp_cust_az12": T.StructType(BRONZE_SCHEMAS["erp_cust_az12"].fields + [LOAD_STAMP]),
    "erp_loc_a101": T.StructType(BRONZE_SCHEMAS["erp_loc_a101"].fields + [LOAD_STAMP]),
    "erp_px_cat_g1v2": T.StructType(BRONZE_SCHEMAS["erp_px_cat_g1v2"].fields + [LOAD_STAMP]),
}
