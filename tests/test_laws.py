"""Laws and properties over the given tables: next states, replays, partitioning, plans."""

import contextlib
import hashlib
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from snapdiff.operators.diff import diff
from snapdiff.operators.snapshot import select_snapshot
from snapdiff.plans import entities as E
from snapdiff.plans import history, states
from snapdiff.plans.deltas import delta_account, delta_establishment
from snapdiff.sources.tables import read_lake

NEXT_STATES = [
    (states.next_state_root, E.ROOT),
    (states.next_state_establishment, E.ESTABLISHMENT),
    (states.next_state_portfolio, E.PORTFOLIO),
    (states.next_state_account, E.ACCOUNT_DEDUPED),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from conftest import tables_root

    return os.path.join(tables_root(), request.param)


@pytest.mark.parametrize("make_next,spec", NEXT_STATES, ids=lambda x: getattr(x, "__name__", ""))
def test_diff_against_next_state_is_empty(spark, folder, make_next, spec):
    snapshot = select_snapshot(read_lake(spark, folder))
    nxt = make_next(spark, folder)
    assert diff(snapshot, nxt, spec).count() == 0


def test_next_state_keeps_rows_that_took_no_part(spark, folder):
    from snapdiff.sources.tables import read_table

    state = read_table(spark, folder, "state_root")
    invalid = state.where(~F.coalesce(F.col("numerocnpj9").rlike(r"^[0-9]+\z"), F.lit(False)))
    nxt = states.next_state_root(spark, folder)
    assert invalid.exceptAll(nxt).count() == 0


def _brute_force_replay(pdf: pd.DataFrame) -> list[tuple]:
    """Replay by hand: survivors per snapshot, then I/U/D against a carried dict state."""
    order = list(E.ESTABLISHMENT.dedupe_order)
    days = sorted(pdf["anomesdia"].unique())
    pdf = pdf[pdf["num_cpfcnpj14"].notna()].copy()

    def norm(x: str) -> str:
        if x and x.isascii() and x.isdigit():
            return x.lstrip("0") or "0"
        return x

    pdf["k"] = pdf["num_cpfcnpj14"].map(norm)
    state: dict[str, str | None] = {}
    out = []
    for day in days:
        snap = pdf[pdf["anomesdia"] == day]
        survivors = {}
        for k, group in snap.groupby("k"):
            records = group[order].to_dict("records")
            records.sort(key=lambda r: [(r[c] is None, r[c] or "") for c in order])
            survivors[k] = records[0]
        counts = {"I": 0, "U": 0, "D": 0}
        nxt = {}
        for k, r in survivors.items():
            parts = [r["des_nome_cliente_razao_social"], r["cod_hierarquia_gq_segmento"], r["des_cpfcnpj14_status"]]
            h = None if any(p is None for p in parts) else hashlib.sha256("".join(parts).encode()).hexdigest()
            if k not in state:
                counts["I"] += 1
                nxt[k] = h
            elif h is not None and state[k] is not None and h != state[k]:
                counts["U"] += 1
                nxt[k] = h
            else:
                nxt[k] = state[k]
        counts["D"] = sum(1 for k in state if k not in survivors)
        state = nxt
        out.extend((day, s, n) for s, n in counts.items() if n)
    return sorted(out)


def test_replay_matches_a_brute_force_model(spark, folder):
    got = sorted(tuple(r) for r in history.replay_snapshots(spark, folder).collect())
    lake = read_lake(spark, folder).select("anomesdia", *E.ESTABLISHMENT.dedupe_order).toPandas()
    lake = lake.astype(object).where(lake.notna(), None)
    assert got == _brute_force_replay(lake)


def test_first_replay_step_inserts_every_distinct_key(spark, folder):
    lake = read_lake(spark, folder)
    first = lake.agg(F.min("anomesdia")).first()[0]
    keys = lake.where((F.col("anomesdia") == first) & F.col("num_cpfcnpj14").isNotNull()).select(
        F.regexp_replace("num_cpfcnpj14", "^0+(?=[0-9])", "")
    ).distinct().count()
    replay = {(r[0], r[1]): r[2] for r in history.replay_snapshots(spark, folder).collect()}
    assert replay[(first, "I")] == keys and (first, "U") not in replay and (first, "D") not in replay


def _formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_delta_plans_stay_in_the_jvm_and_shuffle_twice(spark, folder):
    for df in (delta_establishment(spark, folder), delta_account(spark, folder)):
        formatted = _formatted_plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in formatted
        assert "PushedFilters: [IsNotNull(anomesdia), EqualTo(anomesdia," in formatted
    # The deduplicated diff is one sort-merge full outer join over two shuffles.
    formatted = _formatted_plan(delta_establishment(spark, folder))
    shuffles = formatted.count("Exchange (") - formatted.count("BroadcastExchange (")
    assert shuffles == 2 and "SortMergeJoin FullOuter" in formatted, formatted
