"""Entity deltas over a folder of tables: the queries a user runs.

Each ``delta_*`` function takes a session and the folder holding the lake and
state tables, selects the latest lake snapshot and returns the entity's
changes as a lazy DataFrame.  The ``*_SQL`` constants state the same results
in DuckDB SQL over the tables as views; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.diff import diff
from snapdiff.operators.rules import StatusRule
from snapdiff.operators.snapshot import select_snapshot
from snapdiff.operators.spec import EntitySpec
from snapdiff.plans import entities as E
from snapdiff.plans.sql import LATEST_LAKE, norm, norm_strict, order_by, sha
from snapdiff.sources.bucketed import read_buckets, store_in_buckets
from snapdiff.sources.sliced import diff_slices, store_lake_slices, store_state_slices
from snapdiff.sources.tables import read_lake, read_table
from snapdiff.sources.workspace import new_run_id, workspace_path


def entity_delta(
    spark: SparkSession,
    tables_dir: str,
    spec: EntitySpec,
    state_table: str,
    *,
    snapshot: dt.date | None = None,
    include_unchanged: bool = False,
    rule: StatusRule | None = None,
    snapshot_checked: bool = False,
) -> DataFrame:
    """Delta of one entity: the lake snapshot (latest by default) against its state table.

    A given ``snapshot`` date must have rows; ``snapshot_checked=True`` skips
    that check when the date was just resolved from the same lake.
    """
    lake = select_snapshot(read_lake(spark, tables_dir), snapshot, checked=snapshot_checked)
    state = read_table(spark, tables_dir, state_table)
    return diff(lake, state, spec, include_unchanged=include_unchanged, rule=rule)


def delta_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies inserted, updated or deleted, each represented by its head-office row."""
    return entity_delta(spark, tables_dir, E.ROOT, "state_root")


def delta_root_exact_head_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company changes with the strict head-office test (branch 0001 exactly)."""
    return entity_delta(spark, tables_dir, E.ROOT_EXACT_HEAD_OFFICE, "state_root")


def delta_establishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments (full tax ids) inserted, updated or deleted."""
    return entity_delta(spark, tables_dir, E.ESTABLISHMENT, "state_establishment")


def delta_establishment_with_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aligned establishment row, unchanged ones labelled N."""
    return entity_delta(spark, tables_dir, E.ESTABLISHMENT, "state_establishment", include_unchanged=True)


def delta_establishment_bucketed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The establishment delta against a state stored in buckets, which stays where it lies."""
    name = f"{new_run_id('held').replace('-', '_')}.state_establishment"
    store_in_buckets(read_table(spark, tables_dir, "state_establishment"), E.ESTABLISHMENT, name)
    state, spec = read_buckets(spark, name, E.ESTABLISHMENT)
    return diff(select_snapshot(read_lake(spark, tables_dir)), state, spec)


def delta_establishment_by_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The establishment delta, joined only where checksums of the stored sides differ."""
    path = workspace_path(spark, "slices", new_run_id("establishment"))
    lake = store_lake_slices(select_snapshot(read_lake(spark, tables_dir)), E.ESTABLISHMENT, f"{path}/lake")
    state = store_state_slices(read_table(spark, tables_dir, "state_establishment"), E.ESTABLISHMENT, f"{path}/state")
    return diff_slices(lake, state, E.ESTABLISHMENT)


def delta_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolios that appeared (I) or vanished (D), with their type."""
    return entity_delta(spark, tables_dir, E.PORTFOLIO, "state_portfolio")


def delta_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts inserted, updated or deleted; every lake row counts."""
    return entity_delta(spark, tables_dir, E.ACCOUNT, "state_account")


def delta_account_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account changes with one lake row per account key."""
    return entity_delta(spark, tables_dir, E.ACCOUNT_DEDUPED, "state_account")


def delta_account_presence_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account diff under a rule of the caller's own: only accounts that one side lacks, whatever the hashes."""

    def one_side_lacks_it(in_lake: Column, in_state: Column, lake_hash: Column, state_hash: Column) -> Column:
        return F.when(in_lake != in_state, F.when(in_lake, "I").otherwise("D"))

    return entity_delta(spark, tables_dir, E.ACCOUNT, "state_account", rule=one_side_lacks_it)


def delta_root_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_delta(spark, tables_dir, E.ROOT_LEGACY, "state_root")


def delta_establishment_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_delta(spark, tables_dir, E.ESTABLISHMENT_LEGACY, "state_establishment_legacy")


def delta_portfolio_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_delta(spark, tables_dir, E.PORTFOLIO_LEGACY, "state_portfolio")


def delta_account_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_delta(spark, tables_dir, E.ACCOUNT_LEGACY, "state_account_legacy")


# --- expected results as SQL -------------------------------------------------------------

STATUS_BY_KEY_CASE = """CASE WHEN in_lake AND NOT in_state THEN 'I'
       WHEN in_state AND NOT in_lake THEN 'D'
       WHEN lake_hash IS NOT NULL AND cache_hash IS NOT NULL AND lake_hash <> cache_hash THEN 'U'
       ELSE 'N' END"""

_STATUS_BY_HASH = """CASE WHEN cache_hash IS NULL THEN 'I'
       WHEN lake_hash IS NULL THEN 'D'
       WHEN lake_hash <> cache_hash THEN 'U' END"""


def _root_sql(head_office: str, state_filter: str, status: str, keep: str = "status IN ('I', 'U', 'D')") -> str:
    return f"""
WITH lake AS ({LATEST_LAKE}),
l AS (
  SELECT *, {sha(["id_chave_cliente", "des_nome_cliente_razao_social", "des_cpfcnpj_status"])} AS lake_hash
  FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY
      {order_by(["des_cpfcnpj_status", "des_nome_cliente_razao_social", "id_chave_cliente", "num_cpfcnpj14", "num_cpfcnpj"])}) AS rn
    FROM (SELECT *, {norm("num_cpfcnpj")} AS k FROM lake WHERE {head_office})
    WHERE k IS NOT NULL
  ) WHERE rn = 1
),
s AS (
  SELECT *, {norm("numerocnpj9")} AS sk, hash AS cache_hash FROM state_root
  WHERE {state_filter} AND {norm("numerocnpj9")} IS NOT NULL
),
j AS (
  SELECT l.*, s.id, s.sk, s.nome, s.empresaprincipalid, s.cache_hash,
         l.k IS NOT NULL AS in_lake, s.sk IS NOT NULL AS in_state
  FROM l FULL OUTER JOIN s ON l.k = s.sk
),
t AS (SELECT *, {status} AS status FROM j)
SELECT id, coalesce(num_cpfcnpj, sk) AS num_cpfcnpj,
       coalesce(des_nome_cliente_razao_social, nome) AS des_nome_cliente_razao_social,
       coalesce(id_chave_cliente, empresaprincipalid) AS id_chave_cliente,
       des_cpfcnpj_status, coalesce(lake_hash, cache_hash) AS hash, status
FROM t WHERE {keep}
"""


_LOOSE_HEAD_OFFICE = "coalesce(contains(right(num_cpfcnpj14, 6), '0001'), false)"
_EXACT_HEAD_OFFICE = "coalesce(length(num_cpfcnpj14) >= 6 AND substr(num_cpfcnpj14, length(num_cpfcnpj14) - 5, 4) = '0001', false)"

DELTA_ROOT_SQL = _root_sql(_LOOSE_HEAD_OFFICE, f"{norm_strict('numerocnpj9')} IS NOT NULL", STATUS_BY_KEY_CASE)
DELTA_ROOT_WITH_UNCHANGED_SQL = _root_sql(
    _LOOSE_HEAD_OFFICE, f"{norm_strict('numerocnpj9')} IS NOT NULL", STATUS_BY_KEY_CASE, "status IS NOT NULL"
)
DELTA_ROOT_LEGACY_SQL = _root_sql(_LOOSE_HEAD_OFFICE, "true", _STATUS_BY_HASH)
DELTA_ROOT_EXACT_HEAD_OFFICE_SQL = _root_sql(
    _EXACT_HEAD_OFFICE, f"{norm_strict('numerocnpj9')} IS NOT NULL", STATUS_BY_KEY_CASE
)


def establishment_aligned_sql(state_table: str, order: list[str], hash_parts: list[str]) -> str:
    """Aligned establishment rows (survivor, keys, hashes, presence) as DuckDB SQL."""
    return f"""
WITH lake AS ({LATEST_LAKE}),
l AS (
  SELECT *, {sha(hash_parts)} AS lake_hash
  FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY {order_by(order)}) AS rn
    FROM (SELECT *, {norm("num_cpfcnpj14")} AS k FROM lake) WHERE k IS NOT NULL
  ) WHERE rn = 1
),
s AS (
  SELECT id, cnpj, cnpj9, cnpj9id, hash AS cache_hash, {norm("cnpj")} AS sk
  FROM {state_table} WHERE cnpj IS NOT NULL
)
SELECT l.*, s.*, l.k IS NOT NULL AS in_lake, s.sk IS NOT NULL AS in_state
FROM l FULL OUTER JOIN s ON l.k = s.sk
"""


ESTABLISHMENT_ALIGNED_SQL = establishment_aligned_sql(
    "state_establishment",
    list(E.ESTABLISHMENT.dedupe_order),
    ["des_nome_cliente_razao_social", "cod_hierarquia_gq_segmento", "des_cpfcnpj14_status"],
)


def _establishment_sql(aligned: str, status: str, keep: str, with_segment: bool) -> str:
    segment = "cod_hierarquia_gq_segmento, " if with_segment else ""
    return f"""
WITH j AS ({aligned}),
t AS (SELECT *, {status} AS status FROM j)
SELECT coalesce(id_chave_cliente, id) AS id_chave_cliente,
       coalesce(num_cpfcnpj14, sk) AS num_cpfcnpj14, cnpj9id,
       coalesce(num_cpfcnpj, {norm("cnpj9")}) AS num_cpfcnpj,
       des_nome_cliente_razao_social, des_cpfcnpj14_status, {segment}
       coalesce(lake_hash, cache_hash) AS hash, status
FROM t WHERE {keep}
"""


DELTA_ESTABLISHMENT_SQL = _establishment_sql(
    ESTABLISHMENT_ALIGNED_SQL, STATUS_BY_KEY_CASE, "status IN ('I', 'U', 'D')", True
)
DELTA_ESTABLISHMENT_WITH_UNCHANGED_SQL = _establishment_sql(
    ESTABLISHMENT_ALIGNED_SQL, STATUS_BY_KEY_CASE, "status IS NOT NULL", True
)
DELTA_ESTABLISHMENT_LEGACY_SQL = _establishment_sql(
    establishment_aligned_sql(
        "state_establishment_legacy",
        list(E.ESTABLISHMENT_LEGACY.dedupe_order),
        ["id_chave_cliente", "des_nome_cliente_razao_social", "des_cpfcnpj14_status"],
    ),
    _STATUS_BY_HASH,
    "status IN ('I', 'U', 'D')",
    False,
)


DELTA_PORTFOLIO_SQL = f"""
WITH lake AS ({LATEST_LAKE}),
l AS (
  SELECT *, CASE
      WHEN coalesce(cod_hierarquia_plataforma, '') <> '' AND coalesce(cod_hierarquia_gerente, '') <> '' THEN 'CO'
      WHEN coalesce(cod_celu_digl_ated, '') <> '' AND coalesce(cod_crtr_asst_celu_digl, '') <> '' THEN 'SD'
      WHEN coalesce(cod_plat_invt_clie, '') <> '' AND coalesce(cod_crtr_epct_invt, '') <> '' THEN 'PA'
      ELSE '' END AS tipo_carteira
  FROM (
    SELECT *, row_number() OVER (PARTITION BY k1, k2, k3, k4 ORDER BY {order_by(list(E.PORTFOLIO.dedupe_order))}) AS rn
    FROM (SELECT *, des_segmentacao AS k1, cod_hierarquia_gq_segmento AS k2,
                 {norm("cod_hierarquia_plataforma")} AS k3, {norm("cod_hierarquia_gerente")} AS k4 FROM lake)
    WHERE k1 IS NOT NULL AND k2 IS NOT NULL AND k3 IS NOT NULL AND k4 IS NOT NULL
  ) WHERE rn = 1
),
s AS (
  SELECT id, regiao, tipo, segmentonegocio AS s1, segmento AS s2, {norm("plataforma")} AS s3, {norm("numero")} AS s4
  FROM state_portfolio
  WHERE segmentonegocio IS NOT NULL AND segmento IS NOT NULL AND plataforma IS NOT NULL AND numero IS NOT NULL
)
SELECT CAST(NULL AS BIGINT) AS id, l.des_segmentacao AS segmentonegocio, l.cod_hierarquia_gq_segmento AS segmento,
       l.cod_hierarquia_plataforma AS plataforma, l.cod_hierarquia_gerente AS numero,
       l.cod_hierarquia_regiao AS regiao, l.tipo_carteira AS tipo, 'I' AS status
FROM l ANTI JOIN s ON l.k1 = s.s1 AND l.k2 = s.s2 AND l.k3 = s.s3 AND l.k4 = s.s4
UNION ALL
SELECT s.id, s1, s2, s3, s4, s.regiao, s.tipo, 'D'
FROM s ANTI JOIN l ON l.k1 = s.s1 AND l.k2 = s.s2 AND l.k3 = s.s3 AND l.k4 = s.s4
"""


DELTA_PORTFOLIO_LEGACY_SQL = f"""
WITH lake AS ({LATEST_LAKE}),
l AS (
  SELECT *, {sha(["cod_hierarquia_gq_segmento", "cod_hierarquia_plataforma", "cod_hierarquia_gerente"])} AS lake_hash
  FROM (
    SELECT *, row_number() OVER (PARTITION BY k2, k3, k4 ORDER BY {order_by(list(E.PORTFOLIO_LEGACY.dedupe_order))}) AS rn
    FROM (SELECT *, cod_hierarquia_gq_segmento AS k2,
                 {norm("cod_hierarquia_plataforma")} AS k3, {norm("cod_hierarquia_gerente")} AS k4 FROM lake)
    WHERE k2 IS NOT NULL AND k3 IS NOT NULL AND k4 IS NOT NULL
  ) WHERE rn = 1
),
s AS (
  SELECT id, hash AS cache_hash, segmento AS s2, {norm("plataforma")} AS s3, {norm("numero")} AS s4
  FROM state_portfolio WHERE segmento IS NOT NULL AND plataforma IS NOT NULL AND numero IS NOT NULL
),
j AS (SELECT l.*, s.*, l.k2 IS NOT NULL AS in_lake, s.s2 IS NOT NULL AS in_state
      FROM l FULL OUTER JOIN s ON l.k2 = s.s2 AND l.k3 = s.s3 AND l.k4 = s.s4),
t AS (SELECT *, {_STATUS_BY_HASH} AS status FROM j)
SELECT id, des_segmentacao, coalesce(cod_hierarquia_gq_segmento, s2) AS cod_hierarquia_gq_segmento,
       coalesce(cod_hierarquia_plataforma, s3) AS cod_hierarquia_plataforma,
       coalesce(cod_hierarquia_gerente, s4) AS cod_hierarquia_gerente, cod_hierarquia_regiao,
       coalesce(lake_hash, cache_hash) AS hash, status
FROM t WHERE status IN ('I', 'U', 'D')
"""


def account_aligned_sql(state_table: str, hash_parts: list[str], dedupe_order: list[str] | None) -> str:
    """Aligned account rows as DuckDB SQL; lake rows optionally deduplicated."""
    lake_rows = f"SELECT *, {norm('num_agencia')} AS k1, {norm('num_conta || num_conta_dac')} AS k2 FROM lake"
    if dedupe_order:
        lake_rows = f"""SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY k1, k2 ORDER BY {order_by(dedupe_order)}) AS rn
      FROM ({lake_rows}) WHERE k1 IS NOT NULL AND k2 IS NOT NULL) WHERE rn = 1"""
    return f"""
WITH lake AS ({LATEST_LAKE}),
l AS (SELECT *, {sha(hash_parts)} AS lake_hash FROM ({lake_rows}) WHERE k1 IS NOT NULL AND k2 IS NOT NULL),
s AS (
  SELECT id, hash AS cache_hash, {norm("agencia")} AS s1, {norm("numeroconta")} AS s2
  FROM {state_table} WHERE agencia IS NOT NULL AND numeroconta IS NOT NULL
)
SELECT l.*, s.*, l.k1 IS NOT NULL AS in_lake, s.s1 IS NOT NULL AS in_state
FROM l FULL OUTER JOIN s ON l.k1 = s.s1 AND l.k2 = s.s2
"""


_ACCOUNT_HASH = ["cod_hierarquia_gq_segmento", "des_segmentacao", "id_chave_cliente", "cod_conta_gestora"]
ACCOUNT_ALIGNED_SQL = account_aligned_sql("state_account", _ACCOUNT_HASH, None)


def _account_sql(aligned: str, status: str, keep: str = "status IN ('I', 'U', 'D')") -> str:
    return f"""
WITH j AS ({aligned}),
t AS (SELECT *, {status} AS status FROM j)
SELECT id_chave_conta, coalesce(num_agencia, s1) AS agencia,
       coalesce(num_conta || num_conta_dac, s2) AS numeroconta,
       cod_hierarquia_gq_segmento, des_segmentacao, dat_inicio_relacionamento_harmonizado,
       cod_conta_gestora, coalesce(lake_hash, cache_hash) AS hash, status
FROM t WHERE {keep}
"""


DELTA_ACCOUNT_SQL = _account_sql(ACCOUNT_ALIGNED_SQL, STATUS_BY_KEY_CASE)
DELTA_ACCOUNT_WITH_UNCHANGED_SQL = _account_sql(ACCOUNT_ALIGNED_SQL, STATUS_BY_KEY_CASE, "status IS NOT NULL")
DELTA_ACCOUNT_DEDUPED_SQL = _account_sql(
    account_aligned_sql("state_account", _ACCOUNT_HASH, list(E.ACCOUNT_DEDUPED.dedupe_order)), STATUS_BY_KEY_CASE
)
DELTA_ACCOUNT_PRESENCE_ONLY_SQL = _account_sql(
    ACCOUNT_ALIGNED_SQL, "CASE WHEN in_lake AND NOT in_state THEN 'I' WHEN in_state AND NOT in_lake THEN 'D' END"
)

DELTA_ACCOUNT_LEGACY_SQL = f"""
WITH j AS ({account_aligned_sql("state_account_legacy", ["des_segmentacao", "des_conta_status"], None)}),
t AS (SELECT *, {_STATUS_BY_HASH} AS status FROM j)
SELECT id, des_segmentacao, coalesce(num_agencia, s1) AS num_agencia,
       coalesce(num_conta || num_conta_dac, s2) AS numeroconta, des_conta_status,
       coalesce(lake_hash, cache_hash) AS hash, status
FROM t WHERE status IN ('I', 'U', 'D')
"""
