"""Delivering deltas and states as files.

A delta goes to its own folder per entity and run, split into one subfolder
per status (``status=I`` ...), so a consumer reads only the changes it
applies.  Writing with ``overwrite`` replaces only that run's entity folder:
a rerun after a failure never appends to a half-written run, and other runs'
folders are untouched.  Row counts per status are gathered during the write
with ``DataFrame.observe``, so counting costs no second pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdiff.operators.rules import CHANGES, UNCHANGED
from snapdiff.operators.spec import STATUS
from snapdiff.sources.lake_tables import LAKE_TEXT_OPTIONS, LINE_BREAKS
from snapdiff.sources.workspace import new_run_id, workspace_path

PARQUET = "parquet"


def format_options(fmt: str) -> dict[str, str]:
    """Options that bring every value back unchanged; text files use the lake's dialect on both sides."""
    return LAKE_TEXT_OPTIONS | LINE_BREAKS if fmt == "csv" else {}


def delta_path(root: str, run_id: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{run_id}/{entity}"


def write_delta(delta: DataFrame, path: str, fmt: str = PARQUET) -> dict[str, int]:
    """Write a delta partitioned by status; return its row count per status.

    Statuses with no rows are absent from the result, as they are from the
    folder.
    """
    obs = Observation(f"delta_counts_{uuid.uuid4().hex}")
    statuses = CHANGES + (UNCHANGED,)
    observed = delta.observe(
        obs, *[F.count_if(F.col(STATUS) == F.lit(s)).alias(s) for s in statuses]
    )
    (
        observed.write.mode("overwrite")
        .partitionBy(STATUS)
        .format(fmt)
        .options(**format_options(fmt))
        .option("emptyValue", '""')  # how '' is written; NULL has its own marker
        # a rerun replaces the whole folder, whatever the session's overwrite mode
        .option("partitionOverwriteMode", "static")
        .save(path)
    )
    return {s: int(n) for s, n in obs.get.items() if n}


def read_delta(spark: SparkSession, path: str, schema: StructType, fmt: str = PARQUET) -> DataFrame:
    """Read a delta folder back with its declared schema; status comes from the folder names.

    An empty delta (no status subfolder) reads as an empty frame of that schema.
    """
    reader = spark.read.schema(schema).option("basePath", path).options(**format_options(fmt))
    return reader.format(fmt).load(path).select(*schema.fieldNames())


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table to a folder of its own (next states, summaries)."""
    df.write.mode("overwrite").parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared workspace and read it back.

    The written copy replaces the lineage, so later steps neither repeat the work
    nor depend on any executor staying alive.
    """
    path = workspace_path(df.sparkSession, "steps", new_run_id(name))
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
