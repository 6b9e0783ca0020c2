"""Snapshot history: changes between lake snapshots, replays, and entity links.

These compare the lake with itself rather than with the downstream state:
what changed between two snapshots, how the downstream state would evolve if
each snapshot were loaded in turn, and how the links between entities
(company-portfolio, account-customer, ...) change from one snapshot to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions.codes import normalize_code
from snapdiff.functions.keys import account_number, key_is_complete
from snapdiff.operators.compare import compare_consecutive
from snapdiff.operators.dedupe import dedupe_by_key
from snapdiff.operators.next_state import apply_labelled, labelled_alignment
from snapdiff.operators.rules import CHANGES, DELETE, INSERT
from snapdiff.operators.snapshot import SNAPSHOT_COLUMN, SnapshotNotFound, snapshot_dates
from snapdiff.operators.spec import STATUS
from snapdiff.plans import entities as E
from snapdiff.plans.sql import norm, order_by, sha
from snapdiff.sources.sinks import write_table
from snapdiff.sources.tables import read_lake
from snapdiff.sources.workspace import new_run_id, workspace_path

ESTABLISHMENT_HASHED = ("des_nome_cliente_razao_social", "cod_hierarquia_gq_segmento", "des_cpfcnpj14_status")


def establishment_changes(lake: DataFrame, dates: Sequence) -> DataFrame:
    """Establishment changes between each of ``dates`` and the one before it."""
    return compare_consecutive(
        lake,
        dates,
        key=normalize_code("num_cpfcnpj14"),
        order=E.ESTABLISHMENT.dedupe_order,
        hash_columns=ESTABLISHMENT_HASHED,
        value_column="num_cpfcnpj14",
        key_inputs=("num_cpfcnpj14",),
    )


def snapshot_diff_establishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments that appeared, changed or vanished between the two latest snapshots."""
    lake = read_lake(spark, tables_dir)
    latest_two = snapshot_dates(lake)[-2:]
    return establishment_changes(lake, latest_two).drop(SNAPSHOT_COLUMN)


def _survivors_sql(date_filter: str) -> str:
    return f"""
SELECT anomesdia, k, num_cpfcnpj14, {sha(list(ESTABLISHMENT_HASHED))} AS h FROM (
  SELECT *, row_number() OVER (PARTITION BY anomesdia, k ORDER BY {order_by(list(E.ESTABLISHMENT.dedupe_order))}) AS rn
  FROM (SELECT *, {norm("num_cpfcnpj14")} AS k FROM customer_lake WHERE {date_filter}) WHERE k IS NOT NULL
) WHERE rn = 1
"""


def consecutive_changes_sql(date_filter: str) -> str:
    """Changes between consecutive snapshots (among those passing ``date_filter``) as DuckDB SQL."""
    return f"""
WITH s AS ({_survivors_sql(date_filter)}),
d AS (SELECT anomesdia, lag(anomesdia) OVER (ORDER BY anomesdia) AS prev
      FROM (SELECT DISTINCT anomesdia FROM customer_lake WHERE {date_filter})),
n AS (SELECT s.*, d.prev FROM s JOIN d USING (anomesdia) WHERE d.prev IS NOT NULL),
o AS (SELECT s.*, d.anomesdia AS cmp FROM s JOIN d ON s.anomesdia = d.prev),
j AS (
  SELECT coalesce(n.anomesdia, o.cmp) AS anomesdia, coalesce(n.num_cpfcnpj14, o.num_cpfcnpj14) AS num_cpfcnpj14,
         n.k IS NOT NULL AS in_new, o.k IS NOT NULL AS in_old, n.h AS new_hash, o.h AS old_hash
  FROM n FULL OUTER JOIN o ON n.anomesdia = o.cmp AND n.k = o.k
)
SELECT anomesdia, num_cpfcnpj14,
       CASE WHEN in_new AND NOT in_old THEN 'I' WHEN in_old AND NOT in_new THEN 'D'
            WHEN new_hash IS NOT NULL AND old_hash IS NOT NULL AND new_hash <> old_hash THEN 'U' END AS status,
       new_hash, old_hash
FROM j WHERE status IS NOT NULL
"""


SNAPSHOT_DIFF_ESTABLISHMENT_SQL = f"""
SELECT num_cpfcnpj14, status, new_hash, old_hash FROM ({consecutive_changes_sql(
    "anomesdia IN (SELECT DISTINCT anomesdia FROM customer_lake ORDER BY anomesdia DESC LIMIT 2)")})
"""

STREAM_ESTABLISHMENT_CHANGES_SQL = consecutive_changes_sql("true")


# --- replay -------------------------------------------------------------------------

_ESTABLISHMENT_STATE_SCHEMA = (
    "id string, cnpj string, cnpj9 string, cnpj9id string, hash string, status string, datacriacao string"
)
_REPLAY_SPEC = E.ESTABLISHMENT
_REPLAY_UPDATES = {"hash": lambda: F.col("__lake_hash")}
_REPLAY_INSERTS = {
    "cnpj": lambda: F.col("num_cpfcnpj14"),
    "cnpj9": lambda: F.col("num_cpfcnpj"),
    "hash": lambda: F.col("__lake_hash"),
}


def _replay(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[tuple]]:
    """Load every snapshot in date order into an initially empty establishment state; the final state and all counts.

    Each step diffs one snapshot against the state left by the previous step
    and applies the delta.  The state is written to the shared workspace after
    every step, which cuts the lineage (a lost executor recomputes one step,
    not the whole replay).  Counts per status are observed while the state is
    written, so each step reads its inputs once.
    """
    lake = read_lake(spark, tables_dir)
    dates = snapshot_dates(lake)
    root = workspace_path(spark, "replay", new_run_id())
    current = spark.createDataFrame([], _ESTABLISHMENT_STATE_SCHEMA)
    counts: list[tuple] = []
    for i, d in enumerate(dates):
        snapshot = lake.where(F.col(SNAPSHOT_COLUMN) == F.lit(d))
        labelled = labelled_alignment(snapshot, current, _REPLAY_SPEC)
        obs = Observation(f"replay_{i}_{new_run_id()}")
        labelled = labelled.observe(obs, *[F.count_if(F.col(STATUS) == F.lit(s)).alias(s) for s in CHANGES])
        step_path = f"{root}/state/step={i:05d}"
        write_table(apply_labelled(labelled, current, _REPLAY_SPEC, _REPLAY_UPDATES, _REPLAY_INSERTS), step_path)
        counts.extend((d, s, int(n)) for s, n in obs.get.items() if n)
        current = spark.read.schema(_ESTABLISHMENT_STATE_SCHEMA).parquet(step_path)
    return current, counts


def replay_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per snapshot and status when all snapshots are loaded one after the other."""
    return spark.createDataFrame(_replay(spark, tables_dir)[1], f"{SNAPSHOT_COLUMN} date, status string, n bigint")


def next_state_replay_establishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored establishments after all snapshots were loaded one after the other."""
    return _replay(spark, tables_dir)[0]


# --- versions over time -----------------------------------------------------------------


def establishment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name, segment and status each establishment had from when to when.

    A version lasts over successive snapshots with the same values;
    ``valid_to`` is the first snapshot without it, NULL for current versions.
    An establishment that vanishes and returns starts a new version.  Windows
    are per establishment and hold one row per snapshot.
    """
    lake = read_lake(spark, tables_dir)
    dates = F.array(*[F.lit(d) for d in snapshot_dates(lake)]).cast("array<date>")
    keyed = lake.where(F.col("num_cpfcnpj14").isNotNull()).withColumn("establishment_key", normalize_code("num_cpfcnpj14"))
    held = dedupe_by_key(keyed, [SNAPSHOT_COLUMN, "establishment_key"], E.ESTABLISHMENT.dedupe_order)
    values = F.struct(*ESTABLISHMENT_HASHED)
    over_time = Window.partitionBy("establishment_key").orderBy("place")
    placed = held.select("establishment_key", values.alias("values"), F.array_position(dates, F.col(SNAPSHOT_COLUMN)).cast("int").alias("place"))
    goes_on = (F.lag("place").over(over_time) == F.col("place") - 1) & F.lag("values").over(over_time).eqNullSafe(F.col("values"))
    numbered = placed.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("version", F.sum("starts").over(over_time))
    versions = numbered.groupBy("establishment_key", "version", "values").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    return versions.select(
        "establishment_key", "values.*", F.get(dates, F.col("first") - 1).alias("valid_from"), F.get(dates, F.col("last")).alias("valid_to")
    )


ESTABLISHMENT_HISTORY_SQL = f"""
WITH d AS (SELECT anomesdia, row_number() OVER (ORDER BY anomesdia) AS n FROM (SELECT DISTINCT anomesdia FROM customer_lake)),
s AS (
  SELECT {norm("num_cpfcnpj14")} AS k, des_nome_cliente_razao_social AS a, cod_hierarquia_gq_segmento AS b,
         des_cpfcnpj14_status AS c, n
  FROM customer_lake JOIN d USING (anomesdia) WHERE num_cpfcnpj14 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n, k ORDER BY {order_by(list(E.ESTABLISHMENT.dedupe_order))}) = 1
),
v AS (SELECT *, n - row_number() OVER (PARTITION BY k, a, b, c ORDER BY n) AS run FROM s)
SELECT k AS establishment_key, a AS des_nome_cliente_razao_social, b AS cod_hierarquia_gq_segmento,
       c AS des_cpfcnpj14_status, (SELECT anomesdia FROM d WHERE d.n = min(v.n)) AS valid_from,
       (SELECT anomesdia FROM d WHERE d.n = max(v.n) + 1) AS valid_to
FROM v GROUP BY k, a, b, c, run
"""


# --- entity links ------------------------------------------------------------------


def _portfolio_parts() -> list[tuple[str, Column]]:
    return [
        ("segmentonegocio", F.col("des_segmentacao")),
        ("segmento", F.col("cod_hierarquia_gq_segmento")),
        ("plataforma", normalize_code("cod_hierarquia_plataforma")),
        ("numero", normalize_code("cod_hierarquia_gerente")),
    ]


def _account_parts() -> list[tuple[str, Column]]:
    return [
        ("agencia", normalize_code("num_agencia")),
        ("numeroconta", normalize_code(account_number("num_conta", "num_conta_dac"))),
    ]


LINKS = {
    "root_portfolio": lambda: [("num_cpfcnpj", normalize_code("num_cpfcnpj")), *_portfolio_parts()],
    "account_customer": lambda: [*_account_parts(), ("id_chave_cliente", F.col("id_chave_cliente"))],
    "customer_portfolio": lambda: [("num_cpfcnpj14", normalize_code("num_cpfcnpj14")), *_portfolio_parts()],
    "portfolio_account": lambda: [*_portfolio_parts(), *_account_parts()],
}


def link_changes(lake: DataFrame, old_date, new_date, parts: Sequence[tuple[str, Column]]) -> DataFrame:
    """Links present in only one of two snapshots: I (new link) or D (removed link).

    A link is a distinct combination of the key parts; rows with a NULL part
    hold no link.  Both snapshots are aggregated together in one grouped
    aggregate (partial, then one shuffle), so repeated rows and hot links are
    collapsed map-side.
    """
    names = [n for n, _ in parts]
    both = lake.where(F.col(SNAPSHOT_COLUMN).isin(old_date, new_date)).select(
        *[c.alias(n) for n, c in parts], (F.col(SNAPSHOT_COLUMN) == F.lit(new_date)).alias("__is_new")
    )
    both = both.where(key_is_complete(names))
    seen = both.groupBy(*names).agg(
        F.max(F.col("__is_new")).alias("__in_new"), F.max(~F.col("__is_new")).alias("__in_old")
    )
    status = F.when(F.col("__in_new") & ~F.col("__in_old"), F.lit(INSERT)).when(
        F.col("__in_old") & ~F.col("__in_new"), F.lit(DELETE)
    )
    return seen.select(*names, status.alias(STATUS)).where(F.col(STATUS).isNotNull())


def delta_link(spark: SparkSession, tables_dir: str, link: str) -> DataFrame:
    """Changes of one link between the two latest lake snapshots."""
    lake = read_lake(spark, tables_dir)
    dates = snapshot_dates(lake)
    if not dates:
        raise SnapshotNotFound("the lake has no snapshot")
    if len(dates) < 2:
        old_date, new_date = None, dates[-1]
    else:
        old_date, new_date = dates[-2], dates[-1]
    return link_changes(lake, old_date, new_date, LINKS[link]())


def delta_root_portfolio_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-portfolio links created or removed in the latest snapshot."""
    return delta_link(spark, tables_dir, "root_portfolio")


def delta_account_customer_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-customer links created or removed in the latest snapshot."""
    return delta_link(spark, tables_dir, "account_customer")


def delta_customer_portfolio_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment-portfolio links created or removed in the latest snapshot."""
    return delta_link(spark, tables_dir, "customer_portfolio")


def delta_portfolio_account_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio-account links created or removed in the latest snapshot."""
    return delta_link(spark, tables_dir, "portfolio_account")


def _link_sql(parts: Sequence[tuple[str, str]]) -> str:
    sel = ", ".join(f"{expr} AS {name}" for name, expr in parts)
    names = ", ".join(n for n, _ in parts)
    complete = " AND ".join(f"{n} IS NOT NULL" for n, _ in parts)
    return f"""
WITH d AS (SELECT DISTINCT anomesdia FROM customer_lake ORDER BY anomesdia DESC LIMIT 2),
l AS (SELECT {sel}, anomesdia = (SELECT max(anomesdia) FROM d) AS is_new
      FROM customer_lake WHERE anomesdia IN (SELECT anomesdia FROM d)),
g AS (SELECT {names}, bool_or(is_new) AS in_new, bool_or(NOT is_new) AS in_old FROM l WHERE {complete} GROUP BY ALL)
SELECT {names}, CASE WHEN in_new AND NOT in_old THEN 'I' ELSE 'D' END AS status FROM g WHERE in_new <> in_old
"""


_PORTFOLIO_SQL_PARTS = [
    ("segmentonegocio", "des_segmentacao"),
    ("segmento", "cod_hierarquia_gq_segmento"),
    ("plataforma", norm("cod_hierarquia_plataforma")),
    ("numero", norm("cod_hierarquia_gerente")),
]
_ACCOUNT_SQL_PARTS = [("agencia", norm("num_agencia")), ("numeroconta", norm("num_conta || num_conta_dac"))]

DELTA_ROOT_PORTFOLIO_LINK_SQL = _link_sql([("num_cpfcnpj", norm("num_cpfcnpj")), *_PORTFOLIO_SQL_PARTS])
DELTA_ACCOUNT_CUSTOMER_LINK_SQL = _link_sql([*_ACCOUNT_SQL_PARTS, ("id_chave_cliente", "id_chave_cliente")])
DELTA_CUSTOMER_PORTFOLIO_LINK_SQL = _link_sql([("num_cpfcnpj14", norm("num_cpfcnpj14")), *_PORTFOLIO_SQL_PARTS])
DELTA_PORTFOLIO_ACCOUNT_LINK_SQL = _link_sql([*_PORTFOLIO_SQL_PARTS, *_ACCOUNT_SQL_PARTS])
