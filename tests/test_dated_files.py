"""Deliveries whose columns are ordered differently, on hand-written files."""

import datetime as dt

import pytest
from snapdiff.sources.dated_files import read_dated_files

COLUMNS = ("name", "code", "anomesdia", "segment")
OLD, NEW = dt.date(2024, 10, 20), dt.date(2024, 10, 30)


def deliver(folder, day: dt.date, name: str, text: str) -> None:
    place = folder / f"anomesdia={day}"
    place.mkdir(exist_ok=True)
    (place / name).write_text(text, encoding="utf-8")


def test_other_header_inside_a_folder_is_an_error(spark, tmp_path):
    deliver(tmp_path, NEW, "a.csv", "name,code\nx,1\n")
    deliver(tmp_path, NEW, "b.csv", "code,name\n1,x\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_dated_files(spark, str(tmp_path), COLUMNS).collect()


def test_no_deliveries(spark, tmp_path):
    assert read_dated_files(spark, str(tmp_path), COLUMNS).count() == 0
