"""Filter text of the CRM against hand-decided records."""

import pytest

from snapdiff.sources.crm_filters import FilterError, read_filter

# made-up records: name, state, since, flag
RECORDS = [
    ("a", "Alfa LTDA", "0", "2024-01-01T00:00:00Z", "true"),
    ("b", "D'Avila", "1", "2023-12-31T21:00:00-03:00", "false"),
    ("c", None, None, None, None),
    ("d", "alfa", "10", "2023-06-30", "x"),
]
CASES = {
    "state eq 0": "a",
    "state ne 0": "bcd",
    "state eq null": "c",
    "null ne state": "abd",
    "state gt 1": "d",
    "2 ge state": "ab",
    "state lt 1.5e0": "ab",
    "not (state ge 1)": "ac",
    "not state ge 1": "ac",
    "name eq 'D''Avila'": "b",
    "contains(name,'lfa')": "ad",
    "not contains(name, 'lfa')": "bc",
    "contains(name,'%')": "",
    "since ge 2024-01-01T00:00:00Z": "ab",
    "since lt 2024-01-01": "d",
    "since eq 2024-01-01T03:00:00+03:00": "ab",
    "flag eq true": "a",
    "flag eq false or flag eq null": "bc",
    "state eq 0 or state eq 1 and flag eq true": "a",
    "(state eq 0 or state eq 1) and flag ne true": "b",
    "not flag eq true and state eq 1 or name eq 'alfa'": "bd",
    "name eq name": "abcd",
    "id gt 'b'": "cd",
    "name le 'Z'": "ab",
}


def test_filters_select_records(spark):
    records = spark.createDataFrame(RECORDS, "id string, name string, state string, since string, flag string")
    for text, ids in CASES.items():
        condition, _ = read_filter(text)
        assert "".join(sorted(r.id for r in records.where(condition).collect())) == ids, text
    assert read_filter("a eq 1 and (b eq a or contains(c,'x'))")[1] == ["a", "b", "c"]


@pytest.mark.parametrize(
    "text",
    ["", " ", "state", "state eq", "eq 0", "state eq 0 and", "(state eq 0", "state eq 0)", "state = 0", "name eq 'x", "state eq 0 state eq 1",
     "contains(name)", "contains name, 'x'", "not", "state eq 0 or or state eq 1", "state eq 12abc", "name eq \"x\""],
)
def test_malformed_filters_are_refused(spark, text):
    with pytest.raises(FilterError):
        read_filter(text)
