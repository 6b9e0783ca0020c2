"""Pairs of nearly equal names, against a plain version that compares all of them."""

import os

import numpy as np
import pytest

from conftest import tables_root
from oracle import duckdb_rows
from snapdiff.plans import entities as E
from snapdiff.plans.history import SNAPSHOT_DIFF_ESTABLISHMENT_SQL
from snapdiff.plans.renumbered import changed_tax_ids, clean_name, pair_renumbered
from snapdiff.plans.sql import norm, order_by


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_pairs(old, new):
    """The closest first, none twice."""
    named = lambda rows: [(i, clean_name(n)) for i, n in rows if clean_name(n)]
    close = [
        (d, i, j) for i, a in named(old) for j, b in named(new)
        if 9 * max(len(a), len(b)) <= 10 * min(len(a), len(b)) and 10 * (d := edits(a, b)) <= max(len(a), len(b))
    ]
    used, kept = set(), []
    for d, i, j in sorted(close):
        if ("o", i) not in used and ("n", j) not in used:
            used |= {("o", i), ("n", j)}
            kept.append((i, j, d))
    return sorted(kept)


def test_pairs_equal_plain_version(spark):
    # made-up company names with typing errors
    rng = np.random.default_rng(21)
    words = ["Padaria", "São", "José", "Comércio", "de", "Peças", "Norte", "Sul", "Transportes", "Água", "LTDA", "ME", "S/A", "Irmãos"]
    names = [" ".join(rng.choice(words, rng.integers(1, 8))) for _ in range(60)] + ["Ab", "A", "---", "", None, "X" * 120]

    def typed(name):
        if not name:
            return name
        letters = list(name)
        for _ in range(rng.integers(0, 1 + len(name) // 9)):
            at = rng.integers(0, len(letters))
            letters[at] = rng.choice(["", "q", letters[at] * 2])
        return "".join(letters)

    old = [(f"{i}", n) for i, n in enumerate(names * 2)]
    new = [(f"{900 - i}", typed(n)) for i, n in enumerate(names + names[:30])]
    frame = lambda rows: spark.createDataFrame(rows, "id string, name string")
    found = pair_renumbered(frame(old), frame(new)).collect()
    want = plain_pairs(old, new)
    assert sorted((r.old_id, r.new_id, r.distance) for r in found) == want
    assert sum(d > 0 for _, _, d in want) > 5 and all(dict(old)[r.old_id] == r.old_name and dict(new)[r.new_id] == r.new_name for r in found)


def test_clean_names():
    assert clean_name(" Açaí & Cia. (Sul)  nº_2\t") == clean_name("ACAI CIA SUL Nº 2") == "ACAI CIA SUL Nº 2"


SURVIVORS = f"""
SELECT anomesdia, num_cpfcnpj14, des_nome_cliente_razao_social FROM customer_lake WHERE num_cpfcnpj14 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY anomesdia, {norm("num_cpfcnpj14")} ORDER BY {order_by(E.ESTABLISHMENT.dedupe_order)}) = 1
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changed_ids_of_the_latest_snapshots(spark, scale):
    folder = os.path.join(tables_root(), scale)
    _, changes = duckdb_rows(folder, SNAPSHOT_DIFF_ESTABLISHMENT_SQL)
    gone, fresh = ({r[0] for r in changes if r[1] == s} for s in "DI")
    _, held = duckdb_rows(folder, SURVIVORS)
    before, latest = sorted({r[0] for r in held})[-2:]
    old = [(i, n) for d, i, n in held if d == before and i in gone]
    new = [(i, n) for d, i, n in held if d == latest and i in fresh]
    assert len(old) == len(gone) and len(new) == len(fresh)
    assert sorted((r.old_id, r.new_id, r.distance) for r in changed_tax_ids(spark, folder).collect()) == plain_pairs(old, new)
