"""Run statistics: rows per entity and status, and their JSON summary."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.operators.rules import CHANGES
from snapdiff.operators.spec import STATUS


def status_counts(deltas: Mapping[str, DataFrame]) -> DataFrame:
    """``(entity, status, n)`` for every entity and status that occurs.

    The deltas are unioned first, so one aggregation (partial counts per map
    task, then one small shuffle) serves all entities.
    """
    frames = [df.select(F.lit(name).alias("entity"), F.col(STATUS)) for name, df in deltas.items()]
    union = reduce(DataFrame.unionByName, frames)
    return union.groupBy("entity", STATUS).agg(F.count(F.lit(1)).alias("n"))


def run_summary(counts: DataFrame) -> DataFrame:
    """One row per entity with at least one change: a status->rows map and its JSON.

    Only I, U and D are summarised; keys are in ascending order, e.g.
    ``{"D":16,"I":12,"U":17}``.
    """
    changes = counts.where(F.col(STATUS).isin(*CHANGES))
    per_entity = changes.groupBy("entity").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(STATUS), F.col("n"))))).alias("counts")
    )
    return per_entity.withColumn("summary_json", F.to_json("counts"))
