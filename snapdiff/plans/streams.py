"""Streaming jobs over a folder of tables: the lake and the CRM pages read as streams.

Each function starts (or resumes) a stream whose checkpoint and output live
under the shared workspace, in folders specific to the source folder, so a
rerun resumes from the checkpoint instead of reprocessing: nothing is lost
and nothing is repeated.  With the default ``available_now`` trigger the
stream processes what has arrived and stops; the output table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.functions.codes import normalize_code
from snapdiff.plans import entities as E
from snapdiff.plans.history import ESTABLISHMENT_HASHED
from snapdiff.sources.tables import LAKE_TABLE, table_path
from snapdiff.sources.versioned import filesystem
from snapdiff.sources.workspace import LAYOUT_VERSION, source_tag, workspace_path
from snapdiff.streaming.crm_pages import start_page_ingestion
from snapdiff.streaming.snapshot_changes import TrackedRows, read_snapshot_changes, start_snapshot_changes

PAGES_TABLE = "crm_pages"


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stream of one table's rows.

    A table that is a folder of part files streams new part files as they land;
    a table that is a single file streams that file.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    files = spark.readStream.schema(schema)
    if _file_status(spark, path).isDirectory():
        return files.parquet(path)
    return files.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _file_status(spark: SparkSession, path: str):
    fs, hpath = filesystem(spark, path)
    return fs.getFileStatus(hpath)


def stream_root(spark: SparkSession, job: str, tables_dir: str, name: str) -> str:
    """Where a stream keeps its checkpoint and output.

    A folder table keeps one place, so its stream resumes.  A single file can
    only change by being replaced, so each version of it gets its own place and
    is read anew.
    """
    path = table_path(tables_dir, name)
    status = _file_status(spark, path)
    version = "" if status.isDirectory() else f"@{status.getModificationTime()}-{status.getLen()}"
    return workspace_path(spark, "streams", LAYOUT_VERSION, job, source_tag(path + version))


def stream_crm_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest CRM result pages as they arrive into a table of records."""
    root = stream_root(spark, "crm_pages", tables_dir, PAGES_TABLE)
    query = start_page_ingestion(table_stream(spark, tables_dir, PAGES_TABLE), f"{root}/records", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/records")


ESTABLISHMENT_ROWS = TrackedRows(
    key=lambda: normalize_code("num_cpfcnpj14"),
    order=E.ESTABLISHMENT.dedupe_order,
    hash_columns=ESTABLISHMENT_HASHED,
    value_column="num_cpfcnpj14",
)


def stream_establishment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, the establishments changed since the previous snapshot, from the lake as a stream."""
    root = stream_root(spark, "establishment_steps", tables_dir, LAKE_TABLE)
    lake = table_stream(spark, tables_dir, LAKE_TABLE)
    start_snapshot_changes(lake, ESTABLISHMENT_ROWS, f"{root}/steps", f"{root}/checkpoint").awaitTermination()
    return read_snapshot_changes(spark, ESTABLISHMENT_ROWS, f"{root}/steps")
