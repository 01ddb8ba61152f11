"""Session settings, run parameters and lineage cutting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# The reporting date and load stamp the bundled jobs use when none is given.
# They are fixed, not "now", so that a rerun reproduces every table exactly.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_LOAD_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)

# Settings every job relies on: ANSI arithmetic, UTC dates, adaptive
# execution with skew-join splitting and partition coalescing.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "salesmith", master: str | None = None,
                  shuffle_partitions: int | None = None, ui: bool = False) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    The web UI stays off unless asked for: batch jobs need no listening port.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", str(ui).lower())
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    # Checkpoint files of DataFrames that are no longer referenced are removed
    # by Spark itself.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staging.

    Read from the session (``spark.checkpoint.dir``); a job never picks a
    machine-local folder of its own.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    return found.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where two passes must see exactly the same rows in exactly the same
    partitions (for example range-partitioned numbering), and where a lost
    executor must not force a recomputation through a long lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def as_date(value: dt.date | str | None) -> dt.date:
    """Normalize an as-of parameter; None means today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: dt.datetime | str | None) -> dt.datetime:
    """Normalize a load-time parameter; None means now (local wall clock)."""
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
