"""Runs over pending snapshots, published whole or not at all."""

import datetime as dt
import os

import pytest
from snapdiff.plans.catch_up import published_changes
from snapdiff.sources.run_log import publish_run, published_runs


def test_a_published_run_is_never_replaced(spark, tmp_path):
    root = str(tmp_path)
    assert published_runs(spark, root) == [] and published_changes(spark, root).count() == 0
    publish_run(spark, root, "b", {"n": "é"})
    publish_run(spark, root, "a", {"n": 1})
    with pytest.raises(FileExistsError):
        publish_run(spark, root, "a", {"n": 2})
    assert published_runs(spark, root) == [{"n": 1}, {"n": "é"}]
