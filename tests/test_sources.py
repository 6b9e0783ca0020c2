"""Sources and sinks on small made-up inputs: CRM pages, CSV files, text tables, versioned tables."""

import datetime as dt
import json
import os

import pytest
from snapdiff.sources.versioned import read_current, write_version

PAGE_SCHEMA = {"page_id": "bigint", "page_no": "int", "fetched_at": "timestamp"}


def _page(records, next_link=True):
    body = {"@odata.context": "https://crm.example.invalid/$metadata#accounts", "value": records}
    if next_link:
        body["@odata.nextLink"] = "https://crm.example.invalid/accounts?$skiptoken=x"
    return body


# Made-up CRM records.
REC_A = {"@odata.etag": 'W/"1"', "accountid": "a-1", "name": "Ação Ltda", "accountnumber": "00012345000199",
         "statecode": 0, "statuscode": 1, "modifiedon": "2024-01-02T03:04:05Z", "address1_city": "Recife"}
REC_B = {"@odata.etag": 'W/"2"', "accountid": "b-2", "name": None, "accountnumber": "00099999000100",
         "statecode": 1, "statuscode": 2, "modifiedon": "2023-05-06T07:08:09Z"}
REC_C = {"accountid": "c-3", "name": "Sem Estado", "modifiedon": "2022-01-01T00:00:00Z", "extra": {"x": 1}}


def test_a_later_version_of_a_table_counts_whatever_its_name(spark, tmp_path):
    root = str(tmp_path / "table")
    for value, name in enumerate(["b", "a", "c", "a"]):
        write_version(spark.range(value, value + 1), root, name)
        assert read_current(spark, root, spark.range(1).schema).first().id == value
