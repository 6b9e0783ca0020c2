"""The filter audit against filters applied one after the other, on made-up documents."""

from itertools import permutations

from snapdiff.llm import filter_audit


def fails(row, rows):
    """Names of the filters that remove a document."""
    doc_id, text, _ = row
    text = text or ""
    words = text.encode().split()
    out = "A" if len(words) < 100 else ""
    out += "B" if 100 * len(set(words)) < 80 * len(words) else ""
    out += "C" if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text) else ""
    out += "D" if set(text) & set("#$%&*|") else ""
    return out + ("E" if any(i < doc_id and (t or "") == text for i, t, _ in rows) else "")


def apply_in_order(rows, labels):
    """The report, by removing documents filter by filter."""
    failed = {row[0]: fails(row, rows) for row in rows}
    out = {}
    for part in {lang or "" for _, _, lang in rows}:
        ids = {i for i, _, lang in rows if (lang or "") == part}
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                hit = {i for i in ids if name in failed[i]}
                removed = left & hit
                left = left - hit
                share[name] += len(removed)
                only = sum(failed[i] == name for i in ids)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in removed) for k in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(removed), len(hit - removed), only, *lost]
        for (where, order, step), row in out.items():
            if where == part:
                row.append(share[order[step - 1]])
    return out


def test_equals_filters_applied_in_order(spark):
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [
        plain, plain, plain + " $", plain.upper(), "same " * 150, "SAME " * 150 + "|", "short", "", None, "Short #1", "É" * 10, plain + "\xa0x",
        "a\tb\n" * 60, plain, " ".join(f"Word{i}" for i in range(99)), " ".join(f"word{i}" for i in range(100)), None, " \r\n ", "ABCDE abcde" * 4,
        " ".join(f"w{i % 80}" for i in range(100)), " ".join(f"w{i % 79}" for i in range(100)), "x" * 200_000, "A" + "b" * 9,
    ]
    rows = [(100 - 3 * i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts)]
    labels = {100 - 3 * i: (i % 2, int(i % 3 == 0)) for i in range(0, len(texts), 2)} | {5000: (1, 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "7 AS good", "'x' AS part", "1 AS failed")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs.repartition(4), marks.unionByName(marks)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == apply_in_order(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "twin", "en"), (1, "twin", "en"), (None, "twin", "en"), (None, None, None)]
    found = filter_audit.audit_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    first = {r.part: r for r in found.filter("step = 1 and filter_order = 'EABCD'").collect()}
    assert (first["en"].kept, first["en"].removed) == (1, 2)
    assert (first[""].kept, first[""].removed) == (1, 0)


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_filters(nothing, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
