"""Every stage of the corpus pipeline on made-up documents, odd ones included."""

import numpy as np
import pytest

import corpus_pipeline as pipeline
from snapdiff.llm import secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up credential, and a made-up word that stands for an insult.
KEY = "AKIA" + "Q7Z2" * 4
INSULT = "blorgat"


def made_up_documents() -> tuple[list[tuple], list[tuple]]:
    rng = np.random.default_rng(14)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ten", "su", "ra", "vel", "po"], rng.integers(1, 4)))
    texts = [" ".join(word() for _ in range(40)) for _ in range(150)]
    toxic = [i % 3 == 0 for i in range(150)]
    texts = [f"{t}. you {INSULT}. such {INSULT} {INSULT} " + word() if bad else t for t, bad in zip(texts, toxic, strict=True)]
    texts += [texts[1], texts[1] + "\n", f"the id is {KEY} for now", "", None, "one"]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    return rows, [(i, 1, int(bad)) for i, bad in enumerate(toxic)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows, labels = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = {r.doc_id: r.text for r in docs.collect()}
    stages = dict(pipeline.STAGES)

    harmless = stages["toxicity"](spark, docs, folder)
    assert harmless.columns == docs.columns
    kept = {r.doc_id for r in harmless.collect()}
    assert kept == {i for i, t in text.items() if INSULT not in (t or "")}

    single = {r.doc_id for r in stages["near copies"](spark, docs, folder).collect()}
    assert {150, 151} & single == set() and {1, 2, 152} <= single
    assert len({153, 154} & single) == 1  # texts without words are copies of each other

    clean = {r.doc_id: r for r in stages["secrets"](spark, docs, folder).collect()}
    assert KEY not in clean[152].text and clean[152].n_chars == len(clean[152].text)
    assert {i: r.text for i, r in clean.items() if i != 152} == {i: t for i, t in text.items() if i != 152}

    mixed = stages["source mix"](spark, docs, folder)
    assert mixed.columns == docs.columns and {r.source for r in mixed.select("source").distinct().collect()} == {"a", "b", None}


def test_whole_pipeline_and_no_documents(spark, folder):
    packed = pipeline.run(spark, folder)
    assert packed.where("length > 0").count() == packed.count() > 0
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_secrets_equal_an_independent_scan(spark):
    # made-up credentials among other text
    rng = np.random.default_rng(15)
    parts = ["password=", "Token : ", "api_key'= \"", KEY, "deadbeef" * 3, "0123abcd", "hunter2", "x" * 14, " ", "\n", "é", ",", "AKIA", "secret"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 14))) for _ in range(300)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS spans")
    found = {r.doc_id: r for r in secret_scan.scan_secrets(rows).collect()}

    def runs(text, letters, least, start=""):
        """Maximal runs of ``letters``, one character after the other."""
        at, out = 0, []
        while at < len(text):
            end = at + len(start) if text.startswith(start, at) else at
            while end < len(text) and text[end] in letters and text.startswith(start, at):
                end += 1
            if end - at >= least:
                out.append((at, end))
            at = max(end, at + 1)
        return out

    for i, text in enumerate(texts):
        text = text or ""
        capitals = runs(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 18, "AKIA")
        assert (found[i].n_hex, found[i].n_access) == (len(runs(text, "0123456789abcdef", 16)), len(capitals)), text
        assert all(f"access:{a}:{b}" in found[i].spans for a, b in capitals)
