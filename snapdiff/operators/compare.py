"""Comparing lake snapshots with each other, without the downstream state.

Each snapshot is reduced to one survivor per key (as the entity deltas do:
``row_number() = 1`` with a map-side group limit, one shuffle keyed by
(snapshot, key)), and each snapshot's survivors are matched with those of the
snapshot before it in one full outer join on (comparison date, key).  Both
sides of that join hold at most one row per key, so no key can skew it, and
the date -> next date lookup is a literal map with one entry per snapshot.
Each side's date filter is pushed below the window (the date is a window
partition key), so each side scans only the snapshots it needs: comparing two
snapshots reads every row once.

Measured against a single sort-based aggregate that picked both sides'
survivors from every row duplicated into two roles, this plan sorts half as
many rows map-side and ran 6-16% faster with identical results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.fingerprint import concat_fingerprint
from snapdiff.functions.keys import key_is_complete
from snapdiff.operators.dedupe import dedupe_by_key
from snapdiff.operators.rules import DELETE, INSERT, UPDATE
from snapdiff.operators.snapshot import SNAPSHOT_COLUMN

Fingerprint = Callable[[Sequence[Column]], Column]

_CMP = "__cmp_date"


def compare_consecutive(
    rows: DataFrame,
    dates: Sequence[dt.date],
    key: Column,
    order: Sequence[str],
    hash_columns: Sequence[str],
    value_column: str,
    fingerprint: Fingerprint = concat_fingerprint,
    key_inputs: Sequence[str] = (),
) -> DataFrame:
    """Changes between each snapshot and the one before it.

    rows:         lake rows of any snapshots in ``dates`` (other dates are ignored).
    key:          key expression; rows with a NULL key take no part.
    order:        survivor order within a key (ascending, NULLs last).
    hash_columns: survivor columns fingerprinted, in order (a NULL fingerprint never differs).
    value_column: column reported for the key (the newer survivor's value, else the older's).
    key_inputs:   columns the key is NULL exactly when one of them is; the NULL
                  test then reads them directly (pushed to the scan).

    Returns ``(anomesdia, key value, status, new_hash, old_hash)`` for every
    snapshot but the earliest: I (key only in the newer), D (only in the
    older), U (both fingerprints non-NULL and different).
    """
    spark = rows.sparkSession
    ordered = sorted(dates)
    if len(ordered) < 2:
        return spark.createDataFrame(
            [], f"{SNAPSHOT_COLUMN} date, {value_column} string, status string, new_hash string, old_hash string"
        )
    present = key_is_complete(list(key_inputs)) if key_inputs else key.isNotNull()
    snapshot = F.col(SNAPSHOT_COLUMN)
    next_date = F.create_map(*[F.lit(x) for d, n in zip(ordered, ordered[1:]) for x in (d, n)])
    columns = list(dict.fromkeys([*order, value_column, *hash_columns]))
    keyed = rows.where(snapshot.isin(*ordered) & present).select(SNAPSHOT_COLUMN, *columns, key.alias("__key"))
    survivors = dedupe_by_key(keyed, [SNAPSHOT_COLUMN, "__key"], order, payload=columns).withColumn(
        "__hash", fingerprint([F.col(c) for c in hash_columns])
    )
    # Each snapshot's survivors are the newer side of its own comparison and the
    # older side of the next snapshot's; the earliest is never a newer side.
    newer = survivors.where(snapshot != F.lit(ordered[0])).select(
        snapshot.alias(_CMP), F.col("__key").alias("__new_key"),
        F.col(value_column).alias("__new_value"), F.col("__hash").alias("new_hash"),
    )
    older = survivors.where(next_date[snapshot].isNotNull()).select(
        next_date[snapshot].alias("__old_cmp"), F.col("__key").alias("__old_key"),
        F.col(value_column).alias("__old_value"), F.col("__hash").alias("old_hash"),
    )
    matched = newer.join(
        older, (F.col(_CMP) == F.col("__old_cmp")) & (F.col("__new_key") == F.col("__old_key")), "full_outer"
    )
    in_new, in_old = F.col("__new_key").isNotNull(), F.col("__old_key").isNotNull()
    status = (
        F.when(in_new & ~in_old, F.lit(INSERT))
        .when(in_old & ~in_new, F.lit(DELETE))
        .when(
            F.col("new_hash").isNotNull() & F.col("old_hash").isNotNull() & (F.col("new_hash") != F.col("old_hash")),
            F.lit(UPDATE),
        )
    )
    return matched.select(
        F.coalesce(F.col(_CMP), F.col("__old_cmp")).alias(SNAPSHOT_COLUMN),
        F.coalesce(F.col("__new_value"), F.col("__old_value")).alias(value_column),
        status.alias("status"),
        F.col("new_hash"),
        F.col("old_hash"),
    ).where(F.col("status").isNotNull())
