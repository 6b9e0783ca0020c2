"""Replayed states, rejected rows and runs that are repeated."""

import os

from conftest import tables_root
from snapdiff.operators.diff import diff
from snapdiff.operators.snapshot import select_snapshot
from snapdiff.plans import entities as E
from snapdiff.plans import history, quality, runs
from snapdiff.sources.tables import read_lake
from snapdiff.sources.workspace import workspace_path


def test_replayed_state_needs_no_change(spark):
    folder = os.path.join(tables_root(), "sf0.001")
    state = history.next_state_replay_establishment(spark, folder)
    assert state.count() == state.select("cnpj").distinct().count() > 0
    assert diff(select_snapshot(read_lake(spark, folder)), state, E.ESTABLISHMENT).isEmpty()


def test_a_repeated_run_replaces_its_folders(spark):
    folder = os.path.join(tables_root(), "sf0.001")
    first = runs.reconcile_entities(spark, folder, "CARTEIRA", run_id="stopped").count()
    assert runs.reconcile_entities(spark, folder, "CARTEIRA", run_id="stopped").count() == first
    rejects = workspace_path(spark, "runs", "stopped", "_rejects", "CARTEIRA")
    rows = sum(spark.read.parquet(f"{rejects}/{side}").count() for side in ("lake", "state"))
    assert rows == quality.rejects_portfolio(spark, folder).count() > 0


def test_links_that_are_not_set_stay_out_of_the_join(spark):
    plan = quality.state_orphan_links(spark, os.path.join(tables_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull(cnpj9id" in plan and "isnull(cnpj9id" in plan
