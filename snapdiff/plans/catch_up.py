"""Working through pending snapshots, each run published whole or not at all.

A run for a snapshot diffs every entity against the current states, writes the
deltas, and computes the states that the downstream holds once it has applied
them.  Publishing the run makes its deltas visible and its next states current in
one step.  A run that stops before that leaves nothing to readers, and the next
attempt begins from the same states and replaces what was left.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdiff.operators.next_state import next_state
from snapdiff.operators.snapshot import SNAPSHOT_COLUMN
from snapdiff.plans import entities as E
from snapdiff.plans.runs import COMBINED_COLUMNS, combined_view, reconcile
from snapdiff.plans.states import UPKEEP
from snapdiff.sources.run_log import publish_run, published_runs
from snapdiff.sources.sinks import delta_path, read_delta, write_table


def current_states(spark: SparkSession, root: str, stored: Callable[[str], DataFrame]) -> Callable[[str], DataFrame]:
    """Loader of each entity's state after the last complete run, or as ``stored`` if there is none."""
    runs = published_runs(spark, root)
    if not runs:
        return stored
    states = runs[-1]["states"]
    return lambda entity: spark.read.schema(StructType.fromJson(states[entity]["schema"])).parquet(states[entity]["path"])


def run_snapshot(spark: SparkSession, lake: DataFrame, day: dt.date, root: str, load_state: Callable[[str], DataFrame]) -> None:
    """One run: write all deltas and next states of a snapshot, then publish them together."""
    name = day.isoformat()
    _, report = reconcile(spark, lake, load_state, ",".join(UPKEEP), root, name, snapshot_date=day)
    snapshot, states = lake.where(F.col(SNAPSHOT_COLUMN) == F.lit(day)), {}
    for entity, kept in UPKEEP.items():
        held = next_state(snapshot, load_state(entity), kept.spec, kept.updates, kept.inserts)
        path = f"{root}/{name}/_next/{entity}"
        write_table(held, path)
        states[entity] = {"path": path, "schema": json.loads(held.schema.json())}
    deltas = {e: json.loads(schema.json()) for e, schema in report.schemas.items()}
    publish_run(spark, root, name, {"snapshot": name, "deltas": deltas, "states": states})


def catch_up(
    spark: SparkSession,
    lake: DataFrame,
    days: Sequence[dt.date],
    root: str,
    stored: Callable[[str], DataFrame],
    before_entity: Callable[[dt.date, str], None] | None = None,
) -> DataFrame:
    """Run every snapshot of ``days`` that is not published yet, in date order; return what readers find.

    ``stored`` loads the state that the first run starts from.  ``before_entity``
    is called before each entity of a run and may stop it by raising.
    """
    done = {run["snapshot"] for run in published_runs(spark, root)}
    for day in sorted(days):
        if day.isoformat() in done:
            continue
        states = current_states(spark, root, stored)

        def load(entity: str, day: dt.date = day, states: Callable[[str], DataFrame] = states) -> DataFrame:
            if before_entity is not None:
                before_entity(day, entity)
            return states(entity)

        run_snapshot(spark, lake, day, root, load)
    return published_changes(spark, root)


def published_changes(spark: SparkSession, root: str) -> DataFrame:
    """``(anomesdia, entity, key, status, hash)`` of every delta row of the complete runs under ``root``."""
    views = [spark.createDataFrame([], f"{SNAPSHOT_COLUMN} date, {COMBINED_COLUMNS}")]
    for run in published_runs(spark, root):
        day = F.lit(dt.date.fromisoformat(run["snapshot"])).alias(SNAPSHOT_COLUMN)
        for entity, schema in run["deltas"].items():
            delta = read_delta(spark, delta_path(root, run["snapshot"], entity), StructType.fromJson(schema))
            views.append(combined_view(delta, entity, E.CURRENT_SPECS[entity]).select(day, "*"))
    return reduce(DataFrame.unionByName, views)
