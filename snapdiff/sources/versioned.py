"""A keyed table kept as immutable versions, for upserts without a table format.

Each write produces a new folder ``<root>/v=<number>-<name>`` holding the whole
merged table, numbered one above all before it; readers take the greatest complete version (one with Spark's
``_SUCCESS`` marker).  An upsert reads the current version, unions the new
rows, keeps one row per key and writes the next version, so rerunning an
upsert with the same input never duplicates rows, and a failed write leaves
the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="


def filesystem(spark: SparkSession, path: str):
    """The Hadoop filesystem holding ``path``, and the path as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder name of the greatest complete version under ``root``, if any."""
    fs, hroot = filesystem(spark, root)
    if not fs.exists(hroot):
        return None
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return max(names) if names else None


def read_current(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    version = latest_version(spark, root)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{version}")


def write_version(df: DataFrame, root: str, version: str) -> str:
    """Write the next version; returns its path.  ``version`` only tells apart writers that start at the same time."""
    fs, hroot = filesystem(df.sparkSession, root)
    names = [status.getPath().getName() for status in fs.listStatus(hroot)] if fs.exists(hroot) else []
    numbers = [int(name.removeprefix(VERSION_PREFIX).split("-")[0]) for name in names if name.startswith(VERSION_PREFIX)]
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{max(numbers, default=0) + 1:010d}-{version}"
    df.write.mode("overwrite").parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))
