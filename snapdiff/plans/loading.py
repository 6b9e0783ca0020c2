"""Changes as writes that the downstream system can carry out."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.codes import is_digit_code, normalize_code
from snapdiff.operators.diff import diff
from snapdiff.operators.snapshot import select_snapshot
from snapdiff.operators.spec import STATUS, state
from snapdiff.plans import entities as E
from snapdiff.plans.deltas import ESTABLISHMENT_ALIGNED_SQL, STATUS_BY_KEY_CASE
from snapdiff.plans.sql import norm
from snapdiff.sources.tables import read_lake, read_table

_DELTA_COLUMNS = ("num_cpfcnpj14", "num_cpfcnpj", "hash")


def establishment_load_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which establishment record to create, update or delete, and under which company record.

    The company is the stored root with the establishment's root tax id; of
    several the one with the smallest id.  Deletes name no company.
    """
    columns = tuple((name, expr) for name, expr in E.ESTABLISHMENT.outputs if name in _DELTA_COLUMNS)
    spec = replace(E.ESTABLISHMENT, outputs=(("record_id", lambda: state("id")), *columns))
    changes = diff(select_snapshot(read_lake(spark, tables_dir)), read_table(spark, tables_dir, "state_establishment"), spec)
    roots = read_table(spark, tables_dir, "state_root").where(is_digit_code("numerocnpj9"))
    companies = roots.groupBy(normalize_code("numerocnpj9").alias("__root")).agg(F.min("id").alias("parent_id"))
    # rows that need no company get a key of their own, which matches nothing and spreads them over all tasks
    wanted = F.when(F.col(STATUS) != "D", normalize_code("num_cpfcnpj"))
    root = F.coalesce(wanted, F.concat(F.lit("none:"), "num_cpfcnpj14"))
    operation = F.when(F.col(STATUS) == "I", "create").when(F.col(STATUS) == "U", "update").otherwise("delete")
    return changes.join(companies, root == F.col("__root"), "left").select(
        operation.alias("operation"), "record_id", "num_cpfcnpj14", "parent_id", "hash"
    )


ESTABLISHMENT_LOAD_PLAN_SQL = f"""
WITH j AS ({ESTABLISHMENT_ALIGNED_SQL}),
t AS (SELECT *, {STATUS_BY_KEY_CASE} AS status, coalesce(num_cpfcnpj, {norm("cnpj9")}) AS company FROM j),
r AS (
  SELECT {norm("numerocnpj9")} AS root, min(id) AS parent FROM state_root
  WHERE regexp_full_match(numerocnpj9, '[0-9]+') GROUP BY ALL
)
SELECT CASE status WHEN 'I' THEN 'create' WHEN 'U' THEN 'update' ELSE 'delete' END AS operation, id AS record_id,
       coalesce(num_cpfcnpj14, sk) AS num_cpfcnpj14, CASE WHEN status <> 'D' THEN parent END AS parent_id,
       coalesce(lake_hash, cache_hash) AS hash
FROM t LEFT JOIN r ON {norm("company")} = root WHERE status IN ('I', 'U', 'D')
"""
