"""The diff operator on small made-up inputs: entity scenarios, status rules, edge cases."""

import datetime as dt

import pytest
from dataclasses import replace
from pyspark.sql import functions as F
from snapdiff.operators.counts import run_summary, status_counts
from snapdiff.operators.diff import diff
from snapdiff.operators.rules import by_hash, by_key, by_presence
from snapdiff.operators.snapshot import SnapshotNotFound, select_snapshot
from snapdiff.plans import entities as E
from snapdiff.plans.runs import UnknownEntity, parse_entity_list

STATE_ROOT = ["id", "numerocnpj9", "nome", "empresaprincipalid", "hash", "status", "datacriacao"]
STATE_EST = ["id", "cnpj", "cnpj9", "cnpj9id", "hash", "status", "datacriacao"]
STATE_PORTFOLIO = ["id", "segmentonegocio", "segmento", "plataforma", "numero", "regiao", "tipo", "hash", "status", "datacriacao"]
STATE_ACCOUNT = ["id", "agencia", "numeroconta", "hash", "status", "datacriacao"]


TRUTH_TABLE = [
    # in_lake, in_state, lake_hash, state_hash, by_key, by_hash, by_presence
    (True, False, "a", None, "I", "I", "I"),
    (False, True, None, "s", "D", "D", "D"),
    (False, True, None, None, "D", "I", "D"),
    (True, True, "a", "a", "N", None, None),
    (True, True, "a", "b", "U", "U", None),
    (True, True, None, "b", "N", "D", None),
    (True, True, "a", None, "N", "I", None),
]


def test_status_rules_truth_table(spark):
    df = spark.createDataFrame([r[:4] for r in TRUTH_TABLE], "l boolean, s boolean, lh string, sh string")
    args = (F.col("l"), F.col("s"), F.col("lh"), F.col("sh"))
    got = df.select(by_key(*args), by_hash(*args), by_presence(*args)).collect()
    assert [tuple(r) for r in got] == [r[4:] for r in TRUTH_TABLE]


def test_entity_list_is_trimmed_and_validated():
    assert parse_entity_list(" CONTA , CNPJ9,CNPJ14 ") == ["CNPJ9", "CNPJ14", "CONTA"]
    with pytest.raises(UnknownEntity):
        parse_entity_list("CNPJ9,cnpj14")


def test_entity_delta_rejects_a_date_without_rows(spark):
    import os

    from conftest import tables_root
    from snapdiff.plans.deltas import entity_delta

    with pytest.raises(SnapshotNotFound):
        entity_delta(spark, os.path.join(tables_root(), "sf0.001"), E.ESTABLISHMENT, "state_establishment",
                     snapshot=dt.date(1999, 1, 1))
