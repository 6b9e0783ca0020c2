"""Importing dated text deliveries by their header lines.

The lake arrives as one folder of comma-delimited files per snapshot.  Over the
years columns were added and moved, so a value belongs under the name that the
header of its own delivery gives it.  Folders with the same header are read
together; a file whose header differs from its folder's is an error, because
Spark would bind its values by position.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.operators.snapshot import SNAPSHOT_COLUMN
from snapdiff.sources.lake_tables import LAKE_COLUMNS, LAKE_TEXT_OPTIONS, LINE_BREAKS
from snapdiff.sources.versioned import filesystem


def dated_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders ``anomesdia=<date>`` under ``root``, oldest first."""
    fs, path = filesystem(spark, root)
    found = [s.getPath() for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith(f"{SNAPSHOT_COLUMN}=")]
    return sorted(str(p.toString()) for p in found)


def read_dated_files(spark: SparkSession, root: str, columns: Sequence[str] = LAKE_COLUMNS, line_breaks: bool = False) -> DataFrame:
    """Every row of every delivery under ``root`` with all ``columns``, as text but for the snapshot date.

    The date is the folder's, whatever a file holds under that name.  Columns
    that a delivery lacks are NULL, and columns that nobody asked for are left
    out.  ``line_breaks`` allows line breaks inside quoted values, at the price
    of one task per file.
    """
    reader = spark.read.options(**LAKE_TEXT_OPTIONS | (LINE_BREAKS if line_breaks else {}), recursiveFileLookup="true")
    alike: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for folder in dated_folders(spark, root):
        header = reader.csv(folder).columns  # reads the first line of one file
        if header:
            alike[tuple(header)].append(folder)
    day = F.regexp_extract(F.col("_metadata.file_path"), f"/{SNAPSHOT_COLUMN}=([0-9-]+)/", 1).cast("date")
    parts = [spark.createDataFrame([], T.StructType([T.StructField(c, _type(c)) for c in columns]))]
    for header, folders in alike.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        rows = reader.option("enforceSchema", "false").schema(schema).csv(folders)
        given = [day if c == SNAPSHOT_COLUMN else F.col(c) if c in header else F.lit(None).cast("string") for c in columns]
        parts.append(rows.select(*[value.alias(c) for value, c in zip(given, columns, strict=True)]))
    return reduce(DataFrame.unionByName, parts)


def _type(column: str) -> T.DataType:
    return T.DateType() if column == SNAPSHOT_COLUMN else T.StringType()


def import_dated_files(spark: SparkSession, root: str, target: str, columns: Sequence[str] = LAKE_COLUMNS, line_breaks: bool = False) -> DataFrame:
    """Load the deliveries under ``root`` into one table at ``target``, partitioned by snapshot, and return it."""
    rows = read_dated_files(spark, root, columns, line_breaks)
    rows.write.mode("errorifexists").partitionBy(SNAPSHOT_COLUMN).parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(*columns)
