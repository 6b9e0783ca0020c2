"""Removal of repeated passages, against a brute-force version on made-up documents."""

import numpy as np
import pytest

from snapdiff.llm import repeated_passages


def plain_removal(rows, window):
    """Words kept of every row, judged run by run."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict = {}
    for i, w in words:
        for at in range(len(w) - window + 1):
            run = tuple(w[at : at + window])
            if i is not None:
                first[run] = min(first.get(run, i), i)
    out = []
    for i, w in words:
        gone = set()
        for at in range(len(w) - window + 1):
            if i is not None and first[tuple(w[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}é" for i in range(400)])
    draw = lambda n: " ".join(rng.choice(words, n))
    shared, long = draw(60), draw(5_000)
    texts = [draw(rng.integers(0, 90)) for _ in range(40)]
    texts += [f"{draw(rng.integers(0, 20))} {shared} {draw(9)}" for _ in range(20)]
    texts += [shared] * 12 + [long, long + " x", long.replace(" ", "\t\n ", 50), None, None, "", " \x0b ", "a\xa0b " * 30, "one two " * 40]
    texts += [" ".join(shared.split()[:13]), " ".join(shared.split()[:12]), " ".join([*shared.split()[5:18], "gap", *shared.split()[30:43]])]
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)]
    # rows without an id, repeated rows, and two texts under one id
    return rows + [(None, shared), (None, None), rows[45], rows[3], (rows[44][0], texts[50])]


def test_equals_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS text_key", "2 AS spans", "3 AS anchor").repartition(5)
    found = repeated_passages.drop_repeats(docs).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in found), key=repr) == plain_removal(rows, 13)
    assert sum(e - s for r in found for s, e in r.removed or []) == sum(r.n_removed for r in found) > 5_000


@pytest.mark.parametrize("window", [1, 4, 6])
def test_other_window_lengths(spark, rows, window):
    some = [r for r in rows if len(r[1] or "") < 2_000]
    found = repeated_passages.drop_repeats(spark.createDataFrame(some, "doc_id long, text string"), window).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in found), key=repr) == plain_removal(some, window)


def test_no_documents(spark):
    assert repeated_passages.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_merge_into_maximal_spans():
    assert repeated_passages.merge_runs(np.array([40, 3, 4, 5, 16, 31]), 13) == [(3, 29), (31, 53)]
    assert repeated_passages.merge_runs(np.array([0, 13]), 13) == [(0, 26)]
    assert repeated_passages.merge_runs(np.array([], int), 13) == []
