"""Layered table storage with all-or-nothing publication.

A layer (bronze, silver, gold, report) is a set of Parquet tables that are
replaced together. Each publication writes every table into a fresh version
folder, and only when all writes have succeeded does it write a small
commit record. Readers resolve a layer through its newest commit record, so
they see either the previous set of tables or the new one, never a mix. A
run that stops midway leaves an uncommitted version folder behind that no
reader ever resolves; rerunning publishes a complete new version.

Commit records are tiny JSON datasets written by Spark itself; the output
committer makes a finished record appear at once, and readers ignore the
committer's temporary files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.config import checkpoint_dir

# Tables are written once and kept, so they are worth a denser codec than Spark's default.
CODEC = "zstd"


def new_version() -> str:
    """A version id that sorts by creation time and never repeats."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def scratch_root(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder inside the cluster's shared checkpoint folder, stable for a
    given purpose and key (for example one warehouse per input folder)."""
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/salesmith/{purpose}/{digest}"


class LayerStore:
    """Versioned layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, layer: str, version: str, table: str) -> str:
        """The folder of one table in one version of a layer."""
        return f"{self.root}/{layer}/versions/{version}/{table}"

    def _commit_path(self, layer: str, version: str) -> str:
        return f"{self.root}/{layer}/commits/{version}"

    def publish(self, layer: str, tables: dict[str, DataFrame],
                partition_by: dict[str, list[str]] | None = None) -> str:
        """Write every table, then commit them together. Returns the version.

        The tables are written by concurrent Spark jobs, so small tables
        overlap with large ones; any failed write stops the publication
        before the commit record exists.
        """
        version = new_version()
        partition_by = partition_by or {}

        def write(item: tuple[str, DataFrame]) -> None:
            name, df = item
            writer = df.write.mode("overwrite").option("compression", CODEC)
            if name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(self.table_path(layer, version, name))

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            for _ in pool.map(write, tables.items()):
                pass
        record = self.spark.createDataFrame(
            [(version, sorted(tables))], "version string, tables array<string>")
        record.coalesce(1).write.mode("errorifexists").json(self._commit_path(layer, version))
        return version

    def current_version(self, layer: str) -> str | None:
        """The newest committed version of a layer, or None."""
        try:
            records = self.spark.read.schema("version string, tables array<string>").json(
                f"{self.root}/{layer}/commits/*")
            row = records.agg(F.max("version")).first()
        except AnalysisException:
            return None
        return row[0] if row else None

    def read(self, layer: str, table: str, version: str | None = None) -> DataFrame:
        """A table of the layer's current (or a given) version."""
        version = version or self.current_version(layer)
        if version is None:
            raise FileNotFoundError(f"layer {layer!r} has no committed version in {self.root}")
        return self.spark.read.parquet(self.table_path(layer, version, table))

    def read_versions(self, layer: str, table: str, versions: list[str]) -> DataFrame:
        """The rows that a table has in several versions, together."""
        paths = [self.table_path(layer, version, table) for version in versions]
        return self.spark.read.parquet(*paths)

    def read_all(self, layer: str, tables: list[str]) -> dict[str, DataFrame]:
        """Several tables, all from the same committed version."""
        version = self.current_version(layer)
        return {t: self.read(layer, t, version) for t in tables}

    def row_counts(self, layer: str, tables: list[str]) -> DataFrame:
        """(layer, table_name, row_count) read back from the current version."""
        version = self.current_version(layer)
        parts = [self.read(layer, t, version).agg(
                    F.lit(layer).alias("layer"), F.lit(t).alias("table_name"),
                    F.count(F.lit(1)).alias("row_count"))
                 for t in tables]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
