"""Customer groups, master records and snapshot summaries, on hand-written rows and against brute force."""

import datetime as dt
import os

import pytest

from conftest import tables_root
from oracle import duckdb_rows
from snapdiff.plans import customers, summaries
from snapdiff.sources.tables import read_lake


def code(x):
    """Zero padding removed from a string of digits."""
    return (x.lstrip("0") or "0") if x and x.isascii() and x.isdigit() else x


def plain_groups(snapshot) -> list[tuple]:
    """The same groups by relabelling until nothing changes."""
    companies, accounts = {}, {}
    for r in snapshot:
        if r.num_cpfcnpj14 is None:
            continue
        who = code(r.num_cpfcnpj14)
        companies.setdefault(who, set()).add(code(r.num_cpfcnpj))
        number = None if None in (r.num_conta, r.num_conta_dac) else r.num_conta + r.num_conta_dac
        account = (code(r.num_agencia), code(number))
        if all(p and p.isascii() and p.isdigit() for p in account):
            accounts.setdefault(account, set()).add(who)
    group = {c: c for c in companies}
    changed = True
    while changed:
        changed = False
        for tied in accounts.values():
            low = min(group[c] for c in tied)
            for c in tied:
                changed |= group[c] != low
                group[c] = low
    out = []
    for c, g in group.items():
        together = [m for m in group if group[m] == g]
        out.append((c, g, len(together), len(set().union(*(companies[m] for m in together)) - {None})))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_equal_brute_force(spark, scale):
    folder = os.path.join(tables_root(), scale)
    table = read_lake(spark, folder)
    latest = table.agg({"anomesdia": "max"}).first()[0]
    snapshot = table.where(table.anomesdia == latest).collect()
    assert sorted(tuple(r[c] for c in ("customer", "group_id", "group_customers", "group_companies")) for r in customers.customer_groups(spark, folder).collect()) == plain_groups(snapshot)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overlap_is_close_to_exact_counts(spark, scale):
    folder = os.path.join(tables_root(), scale)
    _, exact = duckdb_rows(folder, summaries.SNAPSHOT_OVERLAP_EXACT_SQL)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in summaries.snapshot_overlap(spark, folder).collect()}
    assert len(found) == len(exact) > 0
    for entity, older, newer, *want in exact:
        either = sum(want)
        for got, true, error in zip(found[entity, older, newer], want, (0.02, 0.005, 0.005), strict=True):
            assert abs(got - true) <= error * either


def test_overlap_of_more_keys_than_a_summary_holds(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2)]
    keys = spark.range(60_000).selectExpr("CAST(id AS STRING) AS num_cpfcnpj", "explode(array(0, 1)) AS day").where("(day = 0 AND num_cpfcnpj < 50000) OR (day = 1 AND num_cpfcnpj >= 6000)")
    table = keys.selectExpr("*", "num_cpfcnpj AS num_cpfcnpj14", "'' AS num_agencia", "num_cpfcnpj AS num_conta", "NULL AS num_conta_dac", f"date_add(DATE '{days[0]}', day) AS anomesdia")
    found = {r.entity: r for r in summaries.compare_summaries(summaries.key_summaries(table, bits=13)).collect()}
    assert abs(found["CNPJ9"].kept - 44_000) < 0.02 * 60_000 and abs(found["CNPJ14"].removed - 6_000) < 0.01 * 60_000
    assert found["CONTA"].kept == found["CONTA"].added == 0
