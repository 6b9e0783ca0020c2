"""Stored states kept in buckets by their keys, so that comparing them with the lake does not shuffle them.

A state changes little from run to run but is compared in full each time.  Written
once in as many buckets as a shuffle has partitions, it meets the lake's rows where
it lies; only the lake side moves.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.spec import EntitySpec
from snapdiff.sources.lake_tables import check_table_name

STORED_KEY = "key_"


def store_in_buckets(state: DataFrame, spec: EntitySpec, name: str, buckets: int | None = None) -> None:
    """Save ``state`` as the catalog table ``database.table`` with its normalised key parts, in buckets of those.

    The number of buckets is the session's number of shuffle partitions by
    default; another number costs one more shuffle of the lake's side.
    """
    spark = state.sparkSession
    database, _ = check_table_name(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    keys = [STORED_KEY + part.name for part in spec.key]
    keyed = state.select("*", *[part.state().alias(key) for part, key in zip(spec.key, keys, strict=True)])
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # one task writes each bucket, so a table has one file a bucket
    keyed.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)


def read_buckets(spark: SparkSession, name: str, spec: EntitySpec) -> tuple[DataFrame, EntitySpec]:
    """The stored state, and the spec that compares it by the keys it was stored with."""
    check_table_name(name)

    def stored(part: str):
        return lambda: F.col(STORED_KEY + part)

    key = tuple(replace(part, state=stored(part.name), state_inputs=(STORED_KEY + part.name,)) for part in spec.key)
    return spark.table(name), replace(spec, key=key)
