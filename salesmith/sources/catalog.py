"""The warehouse in a Spark catalog: layer databases and typed tables.

Each layer is a database. Raw and clean tables are declared from their schemas,
with text of at most :data:`TEXT_LENGTH` characters. A table's rows are written
elsewhere first (see :class:`salesmith.sources.storage.LayerStore`), and then the
table is pointed at them, so that SQL users never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmith.sources.storage import LayerStore

LAYERS = ("bronze", "silver", "gold")
TEXT_LENGTH = 50


def create_layers(spark: SparkSession, prefix: str = "") -> list[str]:
    """Create the databases of the three layers where they are missing."""
    names = [prefix + layer for layer in LAYERS]
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return names


def column_ddl(schema: T.StructType, text_length: int | None = None) -> str:
    """``name type, ...`` for a CREATE TABLE statement."""
    text = f"varchar({text_length})" if text_length else "string"
    return ", ".join(
        f"`{f.name}` {text if f.dataType == T.StringType() else f.dataType.simpleString()}"
        for f in schema.fields)


def limit_text(df: DataFrame, length: int = TEXT_LENGTH) -> DataFrame:
    """Make a read fail on text over ``length`` characters.

    Only spaces at its end that go beyond the limit are cut instead.
    """
    def limited(name: str):
        text = F.col(name)
        error = F.raise_error(F.lit(f"{name}: text of over {length} characters"))
        return (F.when(text.isNull() | (F.char_length(text) <= length), text)
                .when(F.char_length(F.rtrim(text)) <= length, F.substring(text, 1, length))
                .otherwise(error.cast("string")).alias(name))

    return df.select(*[limited(f.name) if f.dataType == T.StringType() else f.name
                       for f in df.schema.fields])


def publish_table(spark: SparkSession, name: str, path: str, text_length: int | None = None
                  ) -> None:
    """Make the Parquet files at ``path`` the contents of the table ``name``."""
    schema = spark.read.parquet(path).schema
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({column_ddl(schema, text_length)}) "
              f"USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def filled_columns(spark: SparkSession, layer: str, table: str, text_length: int | None = None
                   ) -> DataFrame:
    """One row per column of a table: its place, type, text limit and non-NULL values."""
    df = spark.table(f"{layer}.{table}")
    columns = [F.struct(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
        F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
        F.lit(f.dataType.simpleString()).alias("data_type"),
        F.lit(text_length if f.dataType == T.StringType() else None).cast("int").alias("max_length"),
        F.col(f.name).alias("filled")) for i, f in enumerate(df.schema.fields, 1)]
    counted = df.agg(*[F.count(c).alias(c) for c in df.columns])
    return counted.select(F.explode(F.array(*columns)).alias("column")).select("column.*")


def full_refresh(spark: SparkSession, store: LayerStore, tables: dict[str, DataFrame],
                 text_length: int = TEXT_LENGTH) -> None:
    """Replace all rows of declared tables; columns are matched by position.

    The tables keep their column names, types and text limit. All new rows are
    written before the first table shows any, so rows that a type or the limit
    refuses leave every table as it was. A session that has read a table before
    sees its old rows until it runs ``REFRESH TABLE``.
    """
    typed = {}
    for name, df in tables.items():
        declared = spark.table(name).schema.fields
        if len(declared) != len(df.columns):
            raise ValueError(f"{name} has {len(declared)} columns, not {len(df.columns)}")
        typed[name] = limit_text(df.toDF(*[f.name for f in declared]).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared]), text_length)
    version = store.publish("refreshes", typed)
    for name in tables:
        publish_table(spark, name, store.table_path("refreshes", version, name), text_length)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Give a query a name that every session can read; it shows its tables' current rows."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def clear_layers(spark: SparkSession, prefix: str = "") -> None:
    """Drop every table and view in the databases of the three layers, and nothing else.

    Only names go: the tables' files belong to the layer store and stay. A table
    whose files would go with it stops the call before anything is dropped.
    """
    found = [(f"`{prefix}{layer}`.`{t.name}`", t.tableType) for layer in LAYERS
             if spark.catalog.databaseExists(prefix + layer)
             for t in spark.catalog.listTables(prefix + layer) if not t.isTemporary]
    owning = [name for name, kind in found if kind == "MANAGED"]
    if owning:
        raise ValueError(f"dropping these tables would delete their files: {', '.join(owning)}")
    for name, kind in found:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")
