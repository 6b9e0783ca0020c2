"""Access to the lake and state tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAKE_TABLE = "customer_lake"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read as Parquet (column pruning and filter pushdown apply)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LAKE_TABLE)
