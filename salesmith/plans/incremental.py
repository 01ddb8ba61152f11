"""Incremental maintenance of stored silver tables.

A stored table keeps, beside its silver columns, the raw columns that decide
which record of a customer is the newest and how a product's versions follow
each other (``raw``). So a merge decides exactly as a full refresh would, after
any number of batches. Each merge is committed as one new version of the table:
a merge that stops leaves readers on the version before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmith.functions import dates
from salesmith.operators.ordering import asc_last, desc_first, latest_per_key
from salesmith.plans import silver
from salesmith.sources.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from salesmith.sources.storage import LayerStore


def read_merged(store: LayerStore, table: str) -> DataFrame:
    """A table kept by merges, with its silver columns."""
    return store.read(table, table).select(*SILVER_SCHEMAS[table].fieldNames())


def upsert_customers(store: LayerStore, changes: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Merge raw customer records into the stored silver customer table.

    New ids are inserted, and an id is updated when a change row wins under the
    rules of the full refresh; other rows keep their values and load time. The
    first merge creates the table. Returns the merged table read back.
    """
    table = "crm_cust_info"
    ranked = F.struct(*silver.CUSTOMER_TIEBREAK).alias("raw")
    merged = silver.clean_customer_columns(
        silver.newest_customer_records(changes).select("*", ranked), load_time, "raw")
    if store.current_version(table):
        both = (store.read(table, table).withColumn("_sent", F.lit(0))
                .unionByName(merged.withColumn("_sent", F.lit(1))))
        order = [*desc_first("cst_create_date"),
                 *asc_last(*[f"raw.{c}" for c in silver.CUSTOMER_TIEBREAK]), F.col("_sent")]
        merged = latest_per_key(both, ["cst_id"], order).drop("_sent")
    store.publish(table, {table: merged})
    return read_merged(store, table)


def _batch_id(rows: DataFrame) -> str:
    """Names a batch by its rows, whatever their order."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return "{}:{}".format(*rows.agg(F.count(F.lit(1)), digest).first())


def merge_versions(store: LayerStore, changes: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Add raw product versions to the stored history.

    The end dates of every product in the batch are rebuilt over its stored and
    new versions together; other products keep their rows. A batch with
    exactly the rows of one already merged changes nothing. The first merge
    creates the history. Returns the merged history read back.
    """
    table = "crm_prd_info"
    columns = BRONZE_SCHEMAS[table].fieldNames()
    changes = changes.select(*columns)
    batch = _batch_id(changes)
    fresh = changes.select("*", F.lit(batch).alias("batch"),
                           F.lit(None).cast("timestamp_ntz").alias("_stamp"))
    exists = store.current_version(table) is not None
    if exists:
        stored = store.read(table, table)
        if batch.startswith("0:") or not stored.where(F.col("batch") == batch).isEmpty():
            return read_merged(store, table)
        sent = changes.select(F.col("prd_key").alias("_sent")).distinct()
        same = F.col("raw.prd_key").eqNullSafe(F.col("_sent"))
        fresh = fresh.unionByName(stored.join(sent, same, "left_semi").select(
            "raw.*", "batch", F.col("dwh_create_date").alias("_stamp")))
    rebuilt = silver.clean_product_columns(
        fresh.select("*", F.struct(*columns).alias("raw")), load_time, "raw", "batch", "_stamp")
    merged = rebuilt.withColumn(
        "dwh_create_date", F.coalesce("_stamp", "dwh_create_date")).drop("_stamp")
    if exists:
        merged = merged.unionByName(stored.join(sent, same, "left_anti"))
    store.publish(table, {table: merged})
    return read_merged(store, table)


# --- month-partitioned sales ----------------------------------------------------------

def write_sales_months(lines: DataFrame, path: str, months: Sequence[dt.date | None] = ()
                       ) -> None:
    """Write clean order lines partitioned by order month (undated lines in a
    NULL partition). With ``months``, only those partitions are replaced, also
    by nothing if a month has no lines any more; with none, every month present in ``lines`` is."""
    with_month = lines.withColumn("order_month", dates.month_start("sls_order_dt"))
    if not months:
        (with_month.hint("rebalance", "order_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(path))
    for month in months:
        name = "__HIVE_DEFAULT_PARTITION__" if month is None else month.isoformat()
        (with_month.where(F.col("order_month").eqNullSafe(F.lit(month).cast("date")))
         .drop("order_month").write.mode("overwrite").parquet(f"{path}/order_month={name}"))


def read_sales_months(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned sales table with ``order_month`` as a date."""
    fields = SILVER_SCHEMAS["crm_sales_details"].fields + [
        T.StructField("order_month", T.DateType(), True)]
    schema = T.StructType(fields)
    return spark.read.schema(schema).parquet(path)


def month_partitions(spark: SparkSession, path: str) -> DataFrame:
    """(order_month, rows) per stored partition."""
    return (read_sales_months(spark, path).groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("rows")))
