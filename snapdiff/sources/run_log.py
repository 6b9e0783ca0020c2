"""Which runs are complete: one small record per published run.

A run writes its tables into folders of its own, which nobody reads yet.  Its
record is written last, under another name, and then renamed.  So a reader finds
either everything a run has written or nothing of it.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from snapdiff.sources.versioned import filesystem

SUFFIX = ".json"


def published_runs(spark: SparkSession, root: str) -> list[dict]:
    """The records of all complete runs under ``root``, in the order of their names."""
    fs, folder = filesystem(spark, f"{root.rstrip('/')}/_published")
    if not fs.exists(folder):
        return []
    files = sorted((s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().endswith(SUFFIX)), key=lambda p: p.getName())
    return [json.loads(_read(spark, fs, path)) for path in files]


def publish_run(spark: SparkSession, root: str, name: str, record: dict) -> None:
    """Make a run visible.  A run that is already published stays as it is, and publishing it again is an error."""
    fs, path = filesystem(spark, f"{root.rstrip('/')}/_published/{name}{SUFFIX}")
    draft = path.suffix(".draft")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps(record), "utf-8"))
    out.close()
    if fs.exists(path) or not fs.rename(draft, path):
        raise FileExistsError(f"run {name} is already published")


def _read(spark: SparkSession, fs, path) -> str:
    stream = fs.open(path)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
