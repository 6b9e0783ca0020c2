"""Corpus operators on small made-up rows, against brute force, exact round trips and planted cases."""

import base64
import re
import textwrap
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapdiff.llm import (
    embedding_dedup,
    fingerprints,
    languages,
    licences,
    mixing,
    near_copies,
    packing,
    samples,
    secret_scan,
    staging,
    token_counts,
    tokens,
    toxicity,
)

# Invented texts: NULL, empty, white space only, very long, repeated rows, equal texts, odd white space.
LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(9_000))
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog.\nIt ran away,  twice!", "a"),
    (2, "The quick brown fox jumps over the lazy dog.\nIt ran away,  twice!", "a"),
    (3, None, "b"),
    (4, "", None),
    (5, " \t\n ", "b"),
    (6, LONG, "a"),
    (7, LONG + " changed ending", "c"),
    (8, "Ünïcödé Straße naïve café <|endoftext|> don't 12,345 \x1c end", "c"),
    (9, "    indented():\n        return  x\r\n", "c"),
    (9, "    indented():\n        return  x\r\n", "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_near_copies_match_brute_force(docs, nothing):
    rows = near_copies.near_copy_groups(docs).collect()
    assert len(rows) == len(ROWS)
    prints = {i: near_copies.shingle_fingerprint(t) for i, t, _ in ROWS}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    kept = [r.doc_id for r in near_copies.drop_near_copies(docs).collect()]
    assert sorted(kept) == sorted(set(group.values()))
    assert near_copies.near_copy_groups(nothing).count() == 0


def test_fingerprint_links_connect_what_is_near(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**62, 60)
    values = np.unique([*base, *(b ^ (1 << int(k)) for b in base[:20] for k in rng.integers(0, 60, 4)), 0, 1, 3, 7])
    found = near_copies.fingerprint_links(spark.createDataFrame([(int(v),) for v in values], "bits long"), "bits").collect()
    place = {int(v): i for i, v in enumerate(values)}
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    want = near_copies.unite(np.arange(len(values)), *np.nonzero(near))
    got = near_copies.unite(np.arange(len(values)), np.array([place[r.a] for r in found]), np.array([place[r.b] for r in found]))
    assert (want == got).all()


def test_secrets_are_found_and_blotted_out():
    # all credentials here are made up
    key = "AKIA" + "Q7Z2" * 4
    text = f"é password = 'hunter2hunter2' id {key} sum 0123456789abcdef0123 token: short"
    spans = secret_scan.secret_spans(text)
    assert [secret_scan.KINDS[s.kind] for s in spans] == ["assign", "access", "hex"]
    assert text[spans[1].start : spans[1].end] == key
    clean = secret_scan.redact(text)
    assert key not in clean and "hunter2" not in clean and clean.endswith("token: short")
    novel = "Authorization bearer header holds qZ8vR2mK9xW4tB7nL1cY6dF3gH5jP0sA today"
    assert secret_scan.describe(secret_scan.secret_spans(novel)).startswith("novel:")
    plain = "the session uses access-token-refresh-token-access-token-Refresh in words"
    assert not secret_scan.secret_spans(plain)
    assert secret_scan.secret_spans(None) == [] and secret_scan.redact(None) is None


def test_novel_secrets_beside_names_and_words():
    # all credentials here are made up
    mixed, padded, lower = "qZ8vR2mK9xW4tB7nL1cY6dF3gH5jP0sA", "Zk3vQ8xT1mB7rW5nY2cL9dH4gJ6pS0fAuE==", "xqzjvkwpyhgbfqumtzoxcjrdwvkq"
    texts = {
        f"STRIPE_PRIVATE_KEY={mixed}": mixed,
        f"AccountName=store;AccountKey={padded};Suffix=net": padded,
        f"please use {mixed} as the login key": mixed,
        f"the login key is {lower} for now": lower,
        f"PRODUCTION_STORAGE_PRIVATE_KEY={mixed} # rotate": mixed,
    }
    for text, secret in texts.items():
        assert secret_scan.redact(text) == text.replace(secret, "<novel secret>")


def test_mix_meets_targets(spark, docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(ROWS)
    total = sum(r["size"] for r in rows)
    by_source = defaultdict(list)
    source = {i: s for i, _, s in ROWS}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        by_source[source[r.doc_id]].append(r)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(min(1.5 * total, 2 * total))
    for group in by_source.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 2
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.encode().split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_sources(nothing).count() == 0


def test_rest_that_rounds_to_the_whole_source_is_taken(spark):
    rows = spark.createDataFrame([(1, "word", "a")], "doc_id long, text string, source string")
    assert [r.taken for r in mixing.mix_sources(rows, total_share=0.6).collect()] == [1]
    assert [r.taken for r in mixing.mix_sources(rows, total_share=1.6).collect()] == [2]
    assert [r.taken for r in mixing.mix_sources(rows, total_share=0.4).collect()] == [0]


def test_token_counts_equal_the_tokenizer(docs, nothing):
    tokenizer = tokens.load_tokenizer(tokens.tokenizer_text(token_counts.TOKENIZER))
    want = sorted((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in ROWS)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect()) == want
    assert token_counts.count_tokens(nothing).count() == 0


def test_packing_round_trip(docs, nothing):
    tokenizer = tokens.load_tokenizer(tokens.tokenizer_text(packing.TOKENIZER))
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"])).collect()
    texts = defaultdict(list)
    places = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(texts[p.doc_id]) == p.start
        texts[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        places[p.sequence_id].append((p.offset, p.length))
    assert texts == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in ROWS}
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(nothing).count() == 0


def test_edited_documents_stay_near(docs, nothing):
    unique = docs.dropDuplicates(["doc_id"])
    text = {i: t or "" for i, t, _ in ROWS}
    ids = sorted(text)
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(unique, ranges=3).collect()}
    assert sorted(rows) == ids
    for i, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        edited = fingerprints.splice(text[i], text[after])
        assert rows[i].edited_fingerprint == fingerprints.word_votes(edited).tobytes().hex()
        assert rows[i].near_next == fingerprints.likeness(fingerprints.word_votes(text[i]), fingerprints.word_votes(text[after]))
    assert fingerprints.compare_with_edits(nothing).count() == 0


def test_fingerprint_search_is_exact(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 256, (5, 32), np.uint8)
    prints = [base[i % 5].copy() for i in range(60)]
    for i, p in enumerate(prints):
        for bit in rng.choice(256, i % 16, replace=False):
            p[bit // 8] ^= 1 << (bit % 8)
    text = [p.tobytes().hex() for p in prints]
    table = spark.createDataFrame([(t,) for t in text] + [(text[0],)] * 5 + [(None,)], "fingerprint string")
    rows = [*prints, *[prints[0]] * 5]
    for tile, radius in ((4_096, fingerprints.RADIUS), (7, fingerprints.RADIUS), (7, 3)):
        monkeypatch.setattr(fingerprints, "TILE", tile)
        got = {r.fingerprint: r.n_near for r in fingerprints.count_near(table, table, radius).collect()}
        assert got == {t: sum(np.bitwise_count(p ^ q).sum() <= radius for q in rows) for t, p in zip(text, prints, strict=True)}
    assert fingerprints.count_near(table, table.limit(0)).agg({"n_near": "max"}).first()[0] == 0


def test_every_search_plan_counts_each_match_once():
    rng = np.random.default_rng(12)
    centre = rng.integers(0, 256, 32, np.uint8)
    found = np.tile(centre, (300, 1))
    for i, p in enumerate(found):
        for bit in rng.choice(256, i % 60, replace=False):
            p[bit // 8] ^= 1 << (7 - bit % 8)
    near = sum(np.bitwise_count(found ^ centre).sum(axis=1) <= 35)
    plans = {fingerprints.search_plan(10**n // 50, 10**n, 35) for n in range(2, 13)}
    assert len(plans) > 1
    for count, flips in plans:
        borders = [i * 256 // count for i in range(count + 1)]
        keys = fingerprints.block_keys(np.vstack([centre, found]), borders)
        total = 0
        for table in range(count):
            meet = np.bitwise_count(keys[1:, table] ^ keys[0, table]) <= flips
            if meet.any():
                total += fingerprints.count_tile(centre[None], found[meet], np.ones(meet.sum(), np.int64), table, borders, flips, 35)[0]
        assert total == near


def test_fingerprint_search_reaches_near_copies(spark):
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(400)]
    copies = [" ".join(w if rng.random() > 0.01 else f"new{i}x{k}" for k, w in enumerate(words)) for i in range(12)]
    prints = [fingerprints.word_votes(text) for text in copies] + [rng.integers(0, 256, 32, np.uint8) for _ in range(20)]
    distances = np.array([[np.bitwise_count(p ^ q).sum() for q in prints] for p in prints])
    assert (distances[:12, :12] > 11).any()
    table = spark.createDataFrame([(p.tobytes().hex(),) for p in prints], "fingerprint string")
    for radius in (3, 20, 35, 36):
        found = fingerprints.count_near(table, table, radius).agg({"n_near": "sum"}).first()[0]
        assert found == (distances <= radius).sum()
    # the default radius finds nine of ten copies at least, and nothing else
    assert 0.9 * 12 * 12 <= fingerprints.count_near(table, table).agg({"n_near": "sum"}).first()[0] - 20 <= 12 * 12


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = [(i, (centres[i % 12] + 0.12 * rng.standard_normal(16)).tolist()) for i in range(80)]
    vectors += [(100, vectors[0][1]), (101, vectors[0][1]), (200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None, 1.0]), (204, [])]
    rows = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect()}
    assert len(rows) == len(vectors)
    good = [i for i, v in vectors if i < 200]
    units = np.array([np.float32(v) for i, v in vectors if i < 200], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    top = near_copies.unite(np.arange(len(good)), *np.nonzero(near))
    right = sum(rows[i].n_links == near[k].sum() - 1 for k, i in enumerate(good))
    assert right >= 0.9 * len(good)
    assert sum(rows[i].component_id == good[top[k]] for k, i in enumerate(good)) >= 0.9 * len(good)
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(200, 205))


def test_embeddings_without_an_id_and_of_different_length_keep_their_rows(spark):
    vectors = [(None, [1.0, 0.0]), (None, [0.0, 1.0]), (1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [1.0, 0.01]), (4, [1.0, 0.01, 0.0]), (5, [1e300, 1e298])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in vectors], "vec_id long, embedding array<double>, point string")
    found = embedding_dedup.near_duplicates(table)
    assert sorted(map(tuple, found.filter("vec_id is not null").collect())) == [
        (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (4, 0, 4, True), (5, 3, 1, False),
    ]
    assert list(map(tuple, found.filter("vec_id is null").collect())) == [(None, 0, None, False)] * 2
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_licences_by_wording(spark, nothing):
    texts = [(1, "intro\nreleased under  the MIT license\nmore"), (2, licences.TEMPLATES[3][1].replace(" copy, ", "\ncopy, ")), (3, "nothing here"), (4, None)]
    found = licences.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (2, "MIT")}
    assert licences.scan_licences(nothing).count() == 0
    again = spark.createDataFrame([(1, "Licensed under CC BY 4.0.")] * 2, "doc_id long, text string")
    assert licences.scan_licences(again).count() == 2


def test_licences_inside_longer_passages(spark):
    # made-up surroundings
    mit, gpl = licences.TEMPLATES[3][1], next(w for n, w in licences.TEMPLATES if n == "GPL-3.0" and "redistribute" in w).translate({91: None, 93: None})
    header = ["Copyright 2020 The Authors of Something", "", *textwrap.wrap(gpl, 60), "", "You should have received a copy of it, see the web page."]
    sentence = "Source code is available on the project page and is licensed under the MIT License. "
    texts = [
        (1, "\n".join(f"# {line}" for line in header)),
        (2, f"import x /* Copyright (c) 2021 Somebody Else. All rights reserved. {mit} The above notice stays. */ x.run()"),
        (3, sentence),
        (4, sentence * 2 + "Texts: licensed under CC BY-SA 4.0, as ever."),
        (5, "This project is licensed under the terms of the Fancy Fruit license. We like the license."),
    ]
    found = licences.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "GPL-3.0"), (2, "MIT"), (3, "MIT"), (4, "CC-BY-SA-4.0"), (4, "MIT"), (4, "MIT")]
    text = dict(texts)
    assert all(text[r.doc_id][r.start :].startswith(r.passage) for r in found)
    assert {r.passage for r in found if r.doc_id == 3} == {"licensed under the MIT License"}


def test_related_licences_are_told_apart(spark):
    gnu = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
        "by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        "LGPL-2.1": gnu.format("library", "Lesser General", "2.1"),
        "LGPL-3.0": gnu.format("library", "Lesser General", "3"),
        "AGPL-3.0": gnu.format("program", "Affero General", "3"),
        "GPL-2.0": gnu.format("program", "General", "2"),
        "GPL-3.0": gnu.format("program", "General", "3"),
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)",
    }
    found = licences.scan_licences(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == sorted((name, name) for name in texts)
    every = [(f"{i} {name}", wording) for i, (name, wording) in enumerate(licences.TEMPLATES)]
    found = licences.scan_licences(spark.createDataFrame(every, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == sorted((key, key.split()[1]) for key, _ in every)


def test_passages_alike_enough_have_a_telling_word():
    rng = np.random.default_rng(3)
    for _, wording in licences.TEMPLATES:
        telling = licences.telling_words(wording, licences.MIN_DICE)
        words = re.findall(r"[^\W_]+", wording.lower())
        own = set(zip(words, words[1:], strict=False))
        for _ in range(200):
            cut = [w for w in words if rng.random() < 0.9 and (w not in telling or rng.random() < 0.3)]
            shared = len(own & set(zip(cut, cut[1:], strict=False)))
            if 2 * shared / max(1, len(words) + len(cut) - 2) >= licences.MIN_DICE:
                assert telling & set(cut)


def test_toxic_words_are_learned_with_gaps():
    # made-up labelled sentences; "blorgat" stands for an insult
    rng = np.random.default_rng(4)
    syllables = ["ka", "lo", "mi", "ten", "su", "ra", "vel", "po"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    texts = [" ".join(word() for _ in range(30)) for _ in range(120)]
    labels = [int(i % 4 == 0) for i in range(120)]
    texts = [t + ". you blorgat " + word() if label else t for t, label in zip(texts, labels, strict=True)]
    model = toxicity.train(texts, labels)
    judged = dict(zip(["blorgat", "blor.gat", "bloorgat", "kalomi"], model.judge(["blorgat", "blor.gat", "bloorgat", "kalomi"]), strict=True))
    assert min(judged["blorgat"], judged["blor.gat"], judged["bloorgat"]) > judged["kalomi"] + 0.5
    scores = model.score([texts[0], texts[1], None, ""], {})
    assert scores[0] > 0.7 > max(scores[1:])
    assert (toxicity.train(["a b"], [0]).score(["a b"], {}) < 0.7).all()


def test_more_toxic_words_never_lower_a_score():
    rng = np.random.default_rng(9)
    labels = np.arange(90) % 3 == 0
    evidence = np.column_stack([labels * rng.random(90), rng.random(90) - labels])  # the second column speaks for the other side
    scale = toxicity.fit_scale(evidence, labels)
    assert scale[1] > 0 and scale[2] == 0


def test_extracts_come_from_the_whole_text():
    text = "".join(f"Sentence number {i} is here. " for i in range(2_000))
    drawn = samples.draw_passages(text, 5_000)
    numbers = [int(n) for n in re.findall(r"number (\d+) is here", drawn)]
    assert 4_000 < len(drawn) <= 5_000 and numbers == sorted(numbers) and min(numbers) < 200 and max(numbers) > 1_800
    assert samples.draw_passages("short", 5) == "short"
    assert 0 < len(samples.draw_passages("x" * 10_000, 5_000)) <= 5_000


def test_parts_have_the_tokenizers_ids():
    rng = np.random.default_rng(10)
    letters = list("abzAZ019 .,'\n-_é") + ["İ", "ı", "ß", "Σ", "ς", "ǅ", "\u0307", "ﬁ", "漢", "ك", "Å", "\xa0", "\u200d", "😀"]
    texts = ["İstanbul", "Σίσυφος İİ, x.", *("".join(rng.choice(letters, rng.integers(1, 12))) for _ in range(3_000))]
    for name, cut, lower in ((packing.TOKENIZER, packing.lines_and_words, True), (token_counts.TOKENIZER, token_counts.words_with_space, False)):
        encoder = tokens.PartEncoder(tokens.tokenizer_text(name), cut, packing.id_bytes, lower=lower)
        whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        wrong = [t for t, w in zip(texts, whole, strict=True) if b"".join(encoder.parts(t)) != packing.id_bytes(w.ids)]
        assert not wrong, (name, wrong[:5])


def test_long_data_is_no_secret():
    rng = np.random.default_rng(11)
    for _ in range(6):
        data = base64.b64encode(rng.bytes(40_000)).decode()
        for text in (f'<img src="data:image/png;base64,{data}">', "\n".join(["a picture:", *textwrap.wrap(data, 76)])):
            assert not [s for s in secret_scan.secret_spans(text) if s.kind == 3]


def test_languages_by_word():
    # two invented languages
    rng = np.random.default_rng(6)
    make = lambda parts: " ".join("".join(rng.choice(parts, 2)) for _ in range(60))
    first, second = ["ka", "ro", "ti"], ["esch", "ung", "bel"]
    texts = [make(first if i % 2 else second) for i in range(60)]
    model = languages.train(texts, ["xa" if i % 2 else "xb" for i in range(60)])
    mixed = make(first) + " " + " ".join(make(second).split()[:20])
    found, score, spans = languages.judge_texts(model, [make(first), make(second), None, "12 !", mixed], {}, [])
    assert found == ["xa", "xb", "und", "und", "xa"]
    assert score[0] > 0.9 and score[2] == 0 and score[4] < score[0]
    span = lambda start, end, lang: {"start": start, "end": end, "lang": lang}
    assert spans.to_pylist() == [[span(0, 60, "xa")], [span(0, 60, "xb")], [], [], [span(0, 60, "xa"), span(60, 80, "xb")]]


def test_word_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(8)
    steps, count = 5, 3
    factors, transitions = rng.random((steps, 1, count)), rng.random((count, count))
    want = np.zeros((steps, count))
    for labels in product(range(count), repeat=steps):
        weight = np.prod([factors[t, 0, label] for t, label in enumerate(labels)])
        weight *= np.prod([transitions[a, b] for a, b in zip(labels, labels[1:])])
        want[np.arange(steps), labels] += weight
    found, _ = languages.forward_backward(factors, transitions)
    np.testing.assert_allclose(found[:, 0], want / want.sum(axis=1, keepdims=True))


def test_language_spans_of_a_table(spark):
    model = languages.train(["ka ro ti ka"] * 9 + ["ung bel esch ung"] * 9, ["xa"] * 9 + ["xb"] * 9)
    rows = [(1, "ka " * 100 + "ung " * 100), (2, None), (3, ""), (4, "ung"), (4, "ung"), (None, "ka" * 5_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("clash"))
    found = languages.identify_languages(docs, model).collect()
    by_id = {r.doc_id: [tuple(s) for s in r.spans] for r in found}
    assert len(found) == len(rows) and by_id[2] == by_id[3] == []
    assert by_id[1] == [(0, 100, "xa"), (100, 200, "xb")] and by_id[4] == [(0, 1, "xb")]
    assert by_id[None][0][:2] == (0, 1)
    assert languages.identify_languages(docs.limit(0), model).count() == 0


def test_caches_keep_no_long_strings():
    # texts without spaces are one part each, however long
    lines = ["x" * 1_000 + str(i) + " end" for i in range(50)]
    encoder = tokens.PartEncoder(tokens.tokenizer_text(token_counts.TOKENIZER), token_counts.words_with_space, len)
    assert all(sum(encoder.parts(line)) == len(encoder.tokenizer.encode(line).ids) for line in lines)
    assert max(map(len, encoder.values)) <= staging.LONGEST_CACHED
    seen, words, model = {}, {}, languages.train(["ka ro"] * 5, ["xa"] * 5)
    table: list = []
    for line in lines:
        assert languages.judge_texts(model, [line, "ka"], words, table)[0] == ["xa", "xa"]
    assert sorted(words) == ["end", "ka"]
    toxic = toxicity.train(["you zorgle bad zorgle."] * 8 + ["a kind word for you."] * 8, [1] * 8 + [0] * 8)
    toxic.score([*lines, "kind"], seen)
    assert all(len(word) <= staging.LONGEST_CACHED for word in seen)
