"""Streaming loads of order lines with Structured Streaming.

Sources are folders (or globs) of Parquet files that arrive over time. Every
query keeps its progress (and state) in a checkpoint folder on shared
storage, so a stopped query resumes exactly where it left off:

* cleaned lines and first copies of lines go to the file sink, whose commit
  log makes appends exactly-once;
* running totals are stateful aggregations in update mode; each micro-batch
  writes its updated rows into its own batch partition of a sink table
  (rewritten as a whole if the batch is retried), and the table's current
  view is the latest row per key. :func:`compact_totals` publishes that
  view as a snapshot, so reads start from the newest snapshot plus the
  batches after it instead of the whole log.

No watermark is set: late lines for old days must still count, so state is
kept for every key (days, customer-order pairs, distinct lines), spread
across partitions by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmith.plans.silver import clean_sales_columns
from salesmith.sources.schemas import BRONZE_SCHEMAS
from salesmith.sources.storage import LayerStore

RAW_COLUMNS = [f.name for f in BRONZE_SCHEMAS["crm_sales_details"].fields]


# A micro-batch reads at most so many files, also when a backlog has built up.
MAX_FILES = 1000
# State is kept for every line or order, so it lives on the executors' disks.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def read_sales_stream(spark: SparkSession, source: str, max_files: int = MAX_FILES) -> DataFrame:
    """Raw order lines arriving as Parquet files under ``source`` (a folder or glob)."""
    spark.conf.set(*STATE_STORE)
    return (spark.readStream.schema(BRONZE_SCHEMAS["crm_sales_details"])
            .option("maxFilesPerTrigger", max_files).parquet(source))


def clean_sales_stream(raw: DataFrame) -> DataFrame:
    """Lines cleaned as in the silver load, stamped with the micro-batch time."""
    stamp = F.current_timestamp().cast("timestamp_ntz").alias("dwh_create_date")
    return raw.select(*clean_sales_columns(raw), stamp)


def start_clean_sales(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      available_now: bool = True,
                      max_files: int = MAX_FILES) -> StreamingQuery:
    """Append cleaned lines to the sink table (exactly once across restarts)."""
    stream = clean_sales_stream(read_sales_stream(spark, source, max_files))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def start_dedup_lines(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      available_now: bool = True,
                      max_files: int = MAX_FILES) -> StreamingQuery:
    """Append the first copy of every distinct raw line (all nine columns
    equal, NULLs equal) to the sink table."""
    stream = read_sales_stream(spark, source, max_files).dropDuplicates(RAW_COLUMNS)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(sink))
    return write


def _start_totals(aggregated: DataFrame, sink: str, checkpoint: str, available_now: bool
                  ) -> StreamingQuery:
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _snapshots(spark: SparkSession, sink: str) -> LayerStore:
    return LayerStore(spark, sink.rstrip("/") + "_snapshots")


def _log_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The newest snapshot (if any) plus the batch rows written after it."""
    rows = spark.read.parquet(sink)
    store = _snapshots(spark, sink)
    version = store.current_version("totals")
    if version is None:
        return rows
    snapshot = store.read("totals", "current", version)
    upto = snapshot.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return rows
    return snapshot.unionByName(rows.where(F.col("batch_id") > F.lit(upto)))


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current view of a totals sink: each key's row from its latest batch."""
    return _latest(_log_rows(spark, sink), keys).drop("batch_id")


def compact_totals(spark: SparkSession, sink: str, keys: list[str]) -> str:
    """Publish the current view of a totals sink as a snapshot; returns its version.

    Nothing is deleted: batch partitions stay, readers just skip those the
    snapshot covers. Safe to run while the stream writes new batches.
    """
    current = _latest(_log_rows(spark, sink), keys)
    return _snapshots(spark, sink).publish("totals", {"current": current})


def start_daily_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       available_now: bool = True,
                      max_files: int = MAX_FILES) -> StreamingQuery:
    """Keep per-day line counts, sales and units, late lines included."""
    lines = clean_sales_stream(read_sales_stream(spark, source, max_files))
    daily = (lines.groupBy(F.col("sls_order_dt").alias("order_date"))
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum("sls_sales").cast("long").alias("sales"),
                  F.sum("sls_quantity").cast("long").alias("quantity")))
    return _start_totals(daily, sink, checkpoint, available_now)


DAILY_KEYS = ["order_date"]
CUSTOMER_ORDER_KEYS = ["sls_cust_id", "sls_ord_nm"]


def daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, DAILY_KEYS).select(
        "order_date", "lines", "sales", "quantity")


def start_customer_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          available_now: bool = True,
                      max_files: int = MAX_FILES) -> StreamingQuery:
    """Keep running totals per (customer, order).

    State is kept at the (customer, order) grain so that distinct orders
    stay exact and one busy customer's state is spread over its orders;
    :func:`customer_totals` rolls it up per customer.
    """
    lines = clean_sales_stream(read_sales_stream(spark, source, max_files))
    per_order = (lines.groupBy("sls_cust_id", "sls_ord_nm")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("sls_sales").cast("long").alias("sales"),
                      F.max("sls_order_dt").alias("last_order_date")))
    return _start_totals(per_order, sink, checkpoint, available_now)


def customer_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Per customer: lines, sales, distinct orders and latest order date."""
    current = latest_per_key(spark, sink, CUSTOMER_ORDER_KEYS)
    return (current.groupBy("sls_cust_id")
            .agg(F.sum("lines").cast("long").alias("lines"),
                 F.sum("sales").cast("long").alias("sales"),
                 F.count("sls_ord_nm").alias("orders"),
                 F.max("last_order_date").alias("last_order_date")))
