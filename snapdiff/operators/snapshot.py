"""Snapshot selection.

The lake holds several dated snapshots.  Diffing across all of them mixes old
and new rows and hides deletes, so every entity is derived from exactly one
snapshot.  The date is resolved to a literal on the Spark driver first (one tiny
aggregate over a single column), which lets the scan prune partitions or
Parquet row groups instead of filtering after a join with a subquery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMN = "anomesdia"


class SnapshotNotFound(ValueError):
    """The requested snapshot has no rows."""


def latest_snapshot_date(lake: DataFrame, column: str = SNAPSHOT_COLUMN) -> dt.date:
    """The greatest snapshot date present in the lake."""
    latest = lake.select(F.max(column).alias("d")).first()["d"]
    if latest is None:
        raise SnapshotNotFound("the lake has no snapshot")
    return latest


def snapshot_dates(lake: DataFrame, column: str = SNAPSHOT_COLUMN) -> list[dt.date]:
    """All snapshot dates, ascending.  One value per snapshot reaches the Spark driver."""
    rows = lake.select(column).distinct().orderBy(column).collect()
    return [r[0] for r in rows]


def select_snapshot(
    lake: DataFrame, date: dt.date | str | None = None, column: str = SNAPSHOT_COLUMN, *, checked: bool = False
) -> DataFrame:
    """Rows of one snapshot, the latest by default.

    Rows keep their snapshot whatever their position in the files.  Asking for
    a date without rows is an error, never an empty result; ``checked=True``
    skips that check for a date just resolved from the same lake.
    """
    if date is None:
        date = latest_snapshot_date(lake, column)
    else:
        if isinstance(date, str):
            date = dt.date.fromisoformat(date)
        if not checked and lake.where(F.col(column) == F.lit(date)).limit(1).count() == 0:
            raise SnapshotNotFound(f"no lake rows for {column} = {date.isoformat()}")
    return lake.where(F.col(column) == F.lit(date))
