"""Reading the six raw extracts.

Extracts live in one folder as ``<table>.parquet`` (a file or a folder of
parts). Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan for whatever a job actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmith.sources.schemas import TABLES


def extract_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw extract, with the types it was written with."""
    return spark.read.parquet(extract_path(folder, table))


class Extracts:
    """The six raw extracts of one folder, each read once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> Extracts:
        """Extracts that are at hand already, by table name."""
        found = cls(spark, "")
        found._frames = dict(frames)
        return found

    def __getitem__(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise KeyError(f"unknown extract {table!r}")
        if table not in self._frames:
            self._frames[table] = read_extract(self.spark, self.folder, table)
        return self._frames[table]

    @property
    def customers(self) -> DataFrame:
        return self["crm_cust_info"]

    @property
    def products(self) -> DataFrame:
        return self["crm_prd_info"]

    @property
    def sales(self) -> DataFrame:
        return self["crm_sales_details"]

    @property
    def demographics(self) -> DataFrame:
        return self["erp_cust_az12"]

    @property
    def locations(self) -> DataFrame:
        return self["erp_loc_a101"]

    @property
    def categories(self) -> DataFrame:
        return self["erp_px_cat_g1v2"]

    @property
    def sales_loads(self) -> DataFrame:
        """Order lines delivered after the six extracts, one load a day."""
        return read_extract(self.spark, self.folder, "crm_sales_loads")
