"""Continuous comparison of lake snapshots: each batch costs what its own rows cost.

Lake rows arrive in file order, and rows of an older snapshot may arrive after
rows of a newer one.  The stream keeps, per key, the surviving row of every
snapshot that holds the key.  A batch touches only the keys it brings, and writes the *steps* it changed: from one snapshot
that holds the key to the next one that does.  The last step is open.

Steps say nothing of the snapshots in between, so a key that vanishes needs no
work when the next snapshot arrives.  Readers compare steps with the list of
all snapshots: a step that leaps over a snapshot is a delete there, and an
insert where it lands.  A late row replaces the steps around it by newer
versions.

State and output files are both committed per batch, so a restart neither loses
nor repeats a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snapdiff.functions.fingerprint import concat_fingerprint
from snapdiff.operators.rules import DELETE, INSERT, UPDATE
from snapdiff.operators.snapshot import SNAPSHOT_COLUMN

# Days count from 1970-01-01.
CANDIDATE_SCHEMA = "day int, key string, rank string, value string, hash string"
STEP_SCHEMA = (
    "key string, version long, old_day int, old_value string, old_hash string, "
    "new_day int, new_value string, new_hash string"
)
HISTORY_SCHEMA = "version long, days array<int>, ranks array<string>, values array<string>, hashes array<string>"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class TrackedRows:
    """What identifies a row across snapshots, which of a key's rows survives, and what counts as a change.

    key:           gives the key; rows without one take no part.
    order:         survivor order within a key (ascending, NULLs last).
    hash_columns:  survivor columns fingerprinted, in order (a NULL fingerprint never differs).
    value_column:  column reported for the key.
    """

    key: Callable[[], Column]
    order: Sequence[str]
    hash_columns: Sequence[str]
    value_column: str


def sort_text(columns: Sequence[str]) -> Column:
    """One string that sorts as the string ``columns`` do together, ascending with NULLs last."""
    parts = [
        F.coalesce(F.concat(F.lit("\x01"), F.replace(F.col(c), F.lit("\x00"), F.lit("\x00\x01")), F.lit("\x00\x00")), F.lit("\x02"))
        for c in columns
    ]
    return F.concat(*parts)


def first_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row by rank of each snapshot and key in a batch, so that a hot key is cut down before the shuffle."""
    with_nulls = pc.ScalarAggregateOptions(skip_nulls=False, min_count=0)
    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by("rank")
        first = rows.group_by(["day", "key"], use_threads=False).aggregate(
            [(c, "first", with_nulls) for c in ("rank", "value", "hash")]
        )
        yield from first.rename_columns([c.removesuffix("_first") for c in first.column_names]).select(batch.schema.names).to_batches()


def changed_steps(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a batch's candidates of one key into its history, and give the steps this changes."""
    version, *columns = state.get if state.exists else (0, [], [], [], [])
    history = {day: survivor for day, *survivor in zip(*columns, strict=True)}
    touched = set()
    for batch in batches:
        for day, *candidate in batch[["day", "rank", "value", "hash"]].itertuples(index=False, name=None):
            if day not in history or candidate[0] < history[day][0]:
                history[day] = candidate
                touched.add(day)
    if not touched:
        return
    days = sorted(history)
    state.update((version + 1, days, *([history[day][i] for day in days] for i in range(3))))
    history[None] = [None] * 3
    steps = [
        (key[0], version + 1, old, *history[old][1:], new, *history[new][1:])
        for old, new in pairwise([None, *days, None])
        if old in touched or new in touched
    ]
    yield pd.DataFrame(steps, columns=[field.split()[0] for field in STEP_SCHEMA.split(", ")], dtype=object)


def start_snapshot_changes(
    rows: DataFrame, tracked: TrackedRows, steps_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Follow a stream of lake rows and keep writing changed steps to ``steps_path``.

    The state lives in RocksDB on the executors and is saved under the
    checkpoint, so it may outgrow memory.
    """
    spark = rows.sparkSession
    ranked = list(dict.fromkeys([*tracked.order, tracked.value_column, *tracked.hash_columns]))
    candidates = rows.select(
        F.unix_date(SNAPSHOT_COLUMN).alias("day"),
        tracked.key().alias("key"),
        sort_text(ranked).alias("rank"),
        F.col(tracked.value_column).alias("value"),
        concat_fingerprint(tracked.hash_columns).alias("hash"),
    )
    steps = (
        candidates.mapInArrow(first_candidates, CANDIDATE_SCHEMA)
        .groupBy("key")
        .applyInPandasWithState(changed_steps, STEP_SCHEMA, HISTORY_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )
    stream = steps.writeStream.format("parquet").option("path", steps_path).option("checkpointLocation", checkpoint_path)
    if available_now:
        stream = stream.trigger(availableNow=True)
    # A query takes its settings when it starts; the session's own are put back.
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return stream.start()
    finally:
        spark.conf.set(PROVIDER, before)


def read_snapshot_changes(spark: SparkSession, tracked: TrackedRows, steps_path: str) -> DataFrame:
    """``(anomesdia, <value_column>, status, new_hash, old_hash)`` of every snapshot but the earliest, as of now.

    I: the key is only in this snapshot, D: only in the one before, U: in both
    with different fingerprints.  Steps of rows without a key only tell that
    their snapshot exists.
    """
    steps = spark.read.schema(STEP_SCHEMA).parquet(steps_path)
    # One value per snapshot: a handful reach the Spark driver.
    days = sorted(r[0] for r in steps.where("old_day is not null").select("old_day").distinct().collect())
    following = F.create_map(*[F.lit(x) for day in zip(days, [*days[1:], None]) for x in day]) if days else F.lit(None).cast("map<int,int>")
    latest = F.max_by(F.struct("old_value", "old_hash", "new_day", "new_value", "new_hash"), "version")
    current = steps.where("key is not null").groupBy("key", "old_day").agg(latest.alias("step")).select("old_day", "step.*")
    new, due = F.col("new_day"), F.try_element_at(following, F.col("old_day"))
    adjacent = F.coalesce(due == new, F.lit(False))
    new_hash, old_hash, none = F.col("new_hash"), F.col("old_hash"), F.lit(None).cast("string")

    def change(when: Column, day: Column, value: str, status: str, new_hash: Column, old_hash: Column) -> Column:
        fields = {SNAPSHOT_COLUMN: F.date_from_unix_date(day), tracked.value_column: F.col(value), "status": F.lit(status)}
        fields |= {"new_hash": new_hash, "old_hash": old_hash}
        return F.when(when, F.struct(*[column.alias(name) for name, column in fields.items()]))

    changes = F.array(
        change(adjacent & (new_hash != old_hash), new, "new_value", UPDATE, new_hash, old_hash),
        change(~adjacent & (new > F.lit(days[0] if days else 0)), new, "new_value", INSERT, new_hash, none),
        change(~adjacent & due.isNotNull(), due, "old_value", DELETE, none, old_hash),
    )
    return current.select(F.explode(F.array_compact(changes)).alias("change")).select("change.*")
