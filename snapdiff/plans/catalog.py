"""Reading the lake through the session catalog under a two-part name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.sources.lake_tables import read_catalog_table, register_parquet_table
from snapdiff.sources.tables import LAKE_TABLE, table_path
from snapdiff.sources.workspace import source_tag

CATALOG_DATABASE = "lake"


def catalog_name(tables_dir: str) -> str:
    """The two-part name the lake of a folder is registered under."""
    return f"{CATALOG_DATABASE}.{LAKE_TABLE}_{source_tag(tables_dir)}"


def scan_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the lake of a folder in the catalog and read every partition through its name."""
    name = catalog_name(tables_dir)
    register_parquet_table(spark, name, table_path(tables_dir, LAKE_TABLE))
    return read_catalog_table(spark, name)


SCAN_CATALOG_TABLE_SQL = "SELECT * FROM customer_lake"
