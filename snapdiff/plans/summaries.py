"""One record per establishment out of conflicting rows, and snapshots compared by small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.codes import normalize_code
from snapdiff.functions.keys import key_is_complete
from snapdiff.operators.snapshot import SNAPSHOT_COLUMN, select_snapshot
from snapdiff.plans import entities as E
from snapdiff.plans.sql import LATEST_LAKE, norm
from snapdiff.sources.sinks import write_table
from snapdiff.sources.tables import read_lake
from snapdiff.sources.workspace import new_run_id, workspace_path

MASTER_COLUMNS = (
    "id_chave_cliente",
    "num_cpfcnpj",
    "des_nome_cliente_razao_social",
    "cod_hierarquia_gq_segmento",
    "des_segmentacao",
    "des_cpfcnpj14_status",
    "cliente_desde",
)


def most_frequent_values(rows: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per ``key``: in each column the value that most rows have, of equally frequent ones the smallest.

    NULL counts only where there is nothing else.  Values are counted before they
    are compared, so a key with very many rows is reduced on every task first.
    """
    values = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).alias("value")) for i, c in enumerate(columns)])
    counted = rows.select(key, F.explode(values).alias("v")).groupBy(key, "v.place", "v.value").agg(F.count("*").alias("n"))
    rank = F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("order"), "value"))
    best = [F.min(F.when(F.col("place") == i, rank)).getField("value").alias(c) for i, c in enumerate(columns)]
    return counted.groupBy(key).agg(*best)


def establishment_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master record of every establishment in the latest snapshot; rows that repeat exactly count once."""
    rows = select_snapshot(read_lake(spark, tables_dir)).where(F.col("num_cpfcnpj14").isNotNull()).distinct()
    return most_frequent_values(rows.withColumn("establishment_key", normalize_code("num_cpfcnpj14")), "establishment_key", MASTER_COLUMNS)


def _most_frequent_sql(column: str) -> str:
    return f"(SELECT {column} FROM r WHERE r.k = m.k AND {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"


ESTABLISHMENT_MASTER_SQL = f"""
WITH r AS (SELECT *, {norm("num_cpfcnpj14")} AS k FROM (SELECT DISTINCT * FROM ({LATEST_LAKE})) WHERE num_cpfcnpj14 IS NOT NULL)
SELECT k AS establishment_key, {", ".join(f"{_most_frequent_sql(c)} AS {c}" for c in MASTER_COLUMNS)} FROM (SELECT DISTINCT k FROM r) m
"""


# --- overlap of snapshots ---------------------------------------------------------------

ENTITY_KEYS = {E.CNPJ9: ("num_cpfcnpj",), E.CNPJ14: ("num_cpfcnpj14",), E.CONTA: ("num_agencia", "num_conta", "num_conta_dac")}

# A summary keeps the smallest 2**16 hashes of its keys: at most half a megabyte, whatever the lake's size.
SUMMARY_BITS = 16


def key_summaries(lake: DataFrame, bits: int = SUMMARY_BITS) -> DataFrame:
    """``(anomesdia, entity, summary)``: a theta sketch of the distinct keys of each snapshot and entity."""
    hashes = {e: F.when(key_is_complete(columns), F.xxhash64(*columns)) for e, columns in ENTITY_KEYS.items()}
    sketched = lake.groupBy(SNAPSHOT_COLUMN).agg(*[F.theta_sketch_agg(h, bits).alias(e) for e, h in hashes.items()])
    named = F.array(*[F.struct(F.lit(e).alias("entity"), F.col(e).alias("summary")) for e in ENTITY_KEYS])
    return sketched.select(SNAPSHOT_COLUMN, F.explode(named).alias("s")).select(SNAPSHOT_COLUMN, "s.*")


def compare_summaries(summaries: DataFrame) -> DataFrame:
    """Estimated keys kept, added and removed between any two snapshots, from their summaries alone."""
    names = summaries.select("entity", SNAPSHOT_COLUMN)
    older = names.withColumnRenamed(SNAPSHOT_COLUMN, "older_date")
    newer = names.withColumnRenamed(SNAPSHOT_COLUMN, "newer_date")
    pairs = older.join(newer, "entity").where("older_date < newer_date")
    for side in ("older", "newer"):
        held = summaries.select("entity", F.col(SNAPSHOT_COLUMN).alias(f"{side}_date"), F.col("summary").alias(side))
        pairs = pairs.join(held, ["entity", f"{side}_date"])
    size = F.theta_sketch_estimate
    return pairs.select(
        "entity", "older_date", "newer_date",
        size(F.theta_intersection("older", "newer")).alias("kept"),
        size(F.theta_difference("newer", "older")).alias("added"),
        size(F.theta_difference("older", "newer")).alias("removed"),
    )


def snapshot_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What any two snapshots share, gained and lost: the lake is read once to store the summaries, which answer every pair."""
    path = workspace_path(spark, "key_summaries", new_run_id())
    found = key_summaries(read_lake(spark, tables_dir))
    write_table(found, path)
    return compare_summaries(spark.read.schema(found.schema).parquet(path))


# Exact counts, which the estimates approach.
def _overlap_sql(entity: str, columns: tuple[str, ...]) -> str:
    return f"""
SELECT '{entity}' AS entity, a.d AS older_date, b.d AS newer_date, len(list_intersect(a.k, b.k)) AS kept,
       len(b.k) - len(list_intersect(a.k, b.k)) AS added, len(a.k) - len(list_intersect(a.k, b.k)) AS removed
FROM (SELECT anomesdia AS d, list(DISTINCT ({", ".join(columns)})) FILTER ({" AND ".join(f"{c} IS NOT NULL" for c in columns)}) AS k FROM customer_lake GROUP BY d) a
JOIN (SELECT anomesdia AS d, list(DISTINCT ({", ".join(columns)})) FILTER ({" AND ".join(f"{c} IS NOT NULL" for c in columns)}) AS k FROM customer_lake GROUP BY d) b ON a.d < b.d
"""


SNAPSHOT_OVERLAP_EXACT_SQL = " UNION ALL ".join(_overlap_sql(e, columns) for e, columns in ENTITY_KEYS.items())
