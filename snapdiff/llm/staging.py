"""Intermediate tables and per-process caches shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame

from snapdiff.sources.workspace import new_run_id, workspace_path

#: Entries after which a cache starts anew, and the longest string it keeps: together they bound a worker's memory.
CACHE_LIMIT = 800_000
LONGEST_CACHED = 64
_caches: dict[Hashable, dict] = {}


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared workspace and read it back.

    The written copy replaces the lineage, so later steps neither repeat the
    work nor depend on any executor staying alive.
    """
    path = workspace_path(df.sparkSession, "corpus", new_run_id(name))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def process_cache(key: Hashable, make: Callable[[], dict] = dict) -> dict:
    """A dictionary that outlives single tasks of a worker process; only the latest key keeps one."""
    if key not in _caches:
        _caches.clear()
        _caches[key] = make()
    return _caches[key]
