"""Prepared sides of a comparison, stored in slices of their keys with a checksum for each slice.

Two sides that hold the same keys with the same fingerprints in a slice have
the same checksum there, whatever the order of their rows.  A comparison first
compares checksums, a few bytes a slice, and then reads, shuffles and joins only
the slices that differ.  This pays when few keys changed, as in a check after a
load or a repeated run.  The more slices, the fewer unchanged keys share one
with a changed key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.diff import align_prepared, label, prepare_lake, prepare_state, project
from snapdiff.operators.rules import CHANGES
from snapdiff.operators.spec import LAKE_HASH, LAKE_KEY_PREFIX, STATE_HASH, STATE_KEY_PREFIX, STATUS, EntitySpec

#: Slices of a table.  Those that differ are broadcast by number, so this also bounds the broadcast.
SLICES = 1 << 18
PLACE = ["slices_", "folder_", "slice_"]


@dataclass(frozen=True)
class SlicedSide:
    """One stored side: its rows in folders of neighbouring slices, and its checksums."""

    rows: DataFrame
    checksums: DataFrame


def _store(side: DataFrame, keys: list[str], fingerprint: str, path: str, slices: int, folders: int | None) -> SlicedSide:
    spark = side.sparkSession
    folders = folders or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.pmod(F.xxhash64(*keys), F.lit(slices)).cast("int")
    placed = side.withColumn("slice_", place).withColumn("folder_", F.floor(F.col("slice_") * F.lit(folders / slices)).cast("int"))
    # a folder is written by one task, in the order of its slices, so that a scan can skip row groups
    placed.repartition(folders, "folder_").sortWithinPartitions("folder_", "slice_").write.partitionBy("folder_").parquet(f"{path}/rows")
    row = F.xxhash64(*keys, F.coalesce(fingerprint, F.lit("")))
    placed.limit(0).write.parquet(f"{path}/columns")  # a side without rows has no file that names its columns
    stored = spark.read.schema(placed.schema).parquet(f"{path}/rows")
    # halves of the hashes are added up, so that no sum exceeds a long
    sums = stored.withColumn("row", row).groupBy(F.lit(slices).alias("slices_"), "folder_", "slice_").agg(
        F.count("*").alias("n"),
        F.sum(F.col("row").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned("row", 32)).alias("high"),
    )
    sums.write.parquet(f"{path}/checksums")
    return read_slices(spark, path)


def read_slices(spark: SparkSession, path: str) -> SlicedSide:
    """A side stored earlier under ``path``."""
    schema = spark.read.parquet(f"{path}/columns").schema
    return SlicedSide(spark.read.schema(schema).parquet(f"{path}/rows"), spark.read.parquet(f"{path}/checksums"))


def store_lake_slices(lake: DataFrame, spec: EntitySpec, path: str, slices: int = SLICES, folders: int | None = None) -> SlicedSide:
    """Store what ``spec`` takes from one lake snapshot; ``path`` must be new.

    ``folders`` is the number of shuffle partitions by default.
    """
    if spec.dedupe_order is None:
        raise ValueError(f"{spec.name} keeps several lake rows a key, so equal checksums would not mean equal pairs")
    return _store(prepare_lake(lake, spec), [LAKE_KEY_PREFIX + n for n in spec.key_names], LAKE_HASH, path, slices, folders)


def store_state_slices(state: DataFrame, spec: EntitySpec, path: str, slices: int = SLICES, folders: int | None = None) -> SlicedSide:
    """Store a downstream state as ``spec`` compares it; ``path`` must be new."""
    return _store(prepare_state(state, spec), [STATE_KEY_PREFIX + n for n in spec.key_names], STATE_HASH, path, slices, folders)


def differing_slices(one: SlicedSide, other: SlicedSide) -> DataFrame:
    """Slices whose checksums differ or that one side lacks.

    Sides cut into different numbers of slices or folders differ everywhere, so
    they are compared in full.
    """
    a, b = one.checksums.alias("a"), other.checksums.alias("b")
    same = F.lit(True)
    for c in ("n", "low", "high"):
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return a.join(b, PLACE, "full_outer").where(~same).select(*PLACE)


def diff_slices(lake: SlicedSide, state: SlicedSide, spec: EntitySpec) -> DataFrame:
    """The entity's inserts, updates and deletes, from the slices that differ.

    The spec's rule must find no change where key and fingerprint are equal.
    """
    differing = differing_slices(lake, state)
    numbers = F.broadcast(differing.select("slice_").distinct())
    # one number a folder reaches the Spark driver, so that the scans skip whole folders
    folders = [row[0] for row in differing.select("folder_").distinct().collect()]

    def changed(side: SlicedSide) -> DataFrame:
        return side.rows.where(F.col("folder_").isin(folders)).join(numbers, "slice_", "left_semi").drop("slice_", "folder_")

    labelled = label(align_prepared(changed(lake), changed(state), spec), spec)
    return project(labelled.where(F.col(STATUS).isin(*CHANGES)), spec)
