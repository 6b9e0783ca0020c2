"""The diff's individual steps, each runnable on its own over a folder of tables.

These expose what the entity deltas do internally (filters, keys,
fingerprints, normalisation, alignment, status rules, deduplication) so that
each step can be inspected and checked separately.  Every function reads the
tables, applies one step and returns a lazy DataFrame; the ``*_SQL``
constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.codes import is_digit_code, normalize_code
from snapdiff.functions.fingerprint import concat_fingerprint, json_fingerprint
from snapdiff.functions.keys import account_number as account_number_expr
from snapdiff.functions.keys import composite_key as composite_key_expr
from snapdiff.functions.keys import is_head_office, key_is_complete
from snapdiff.functions.portfolio import PORTFOLIO_TYPE_RULES, portfolio_type
from snapdiff.operators.dedupe import dedupe_by_key as dedupe_rows
from snapdiff.operators.diff import align, label
from snapdiff.operators.rules import CHANGES, StatusRule, by_hash, by_key, by_presence
from snapdiff.operators.snapshot import select_snapshot
from snapdiff.operators.spec import (
    IN_LAKE,
    IN_STATE,
    LAKE_HASH,
    STATE_HASH,
    STATUS,
    lake_key,
    state,
    state_key,
)
from snapdiff.plans import entities as E
from snapdiff.plans.deltas import (
    ACCOUNT_ALIGNED_SQL,
    DELTA_ESTABLISHMENT_WITH_UNCHANGED_SQL,
    ESTABLISHMENT_ALIGNED_SQL,
    delta_establishment_with_unchanged,
)
from snapdiff.plans.sql import LATEST_LAKE, norm, norm_strict, order_by, sha
from snapdiff.sources.tables import read_lake, read_table


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_snapshot(read_lake(spark, tables_dir))


# --- projections and filters ---------------------------------------------------


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored root state narrowed to the diff's columns, its hash renamed ``cache_hash``."""
    st = read_table(spark, tables_dir, "state_root")
    return st.select("id", "numerocnpj9", "nome", "empresaprincipalid", F.col("hash").alias("cache_hash"))


PROJECT_RENAME_SQL = "SELECT id, numerocnpj9, nome, empresaprincipalid, hash AS cache_hash FROM state_root"


def filter_head_office(spark: SparkSession, tables_dir: str, exact: bool = False) -> DataFrame:
    """Latest-snapshot lake rows whose tax id looks like a head office (loose test by default)."""
    lake = _latest(spark, tables_dir)
    return lake.where(is_head_office("num_cpfcnpj14", exact=exact)).select("num_cpfcnpj", "num_cpfcnpj14", "filial")


def filter_head_office_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-snapshot lake rows whose tax id has branch 0001 exactly."""
    return filter_head_office(spark, tables_dir, exact=True)


FILTER_HEAD_OFFICE_SQL = f"""
SELECT num_cpfcnpj, num_cpfcnpj14, filial FROM ({LATEST_LAKE})
WHERE contains(right(num_cpfcnpj14, 6), '0001')
"""

FILTER_HEAD_OFFICE_EXACT_SQL = f"""
SELECT num_cpfcnpj, num_cpfcnpj14, filial FROM ({LATEST_LAKE})
WHERE length(num_cpfcnpj14) >= 6 AND substr(num_cpfcnpj14, length(num_cpfcnpj14) - 5, 4) = '0001'
"""


def filter_valid_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored roots whose code is a digit string, with the code's normalised key."""
    st = read_table(spark, tables_dir, "state_root")
    return st.where(is_digit_code("numerocnpj9")).select(
        "id", "numerocnpj9", normalize_code("numerocnpj9", strict=True).alias("root_key")
    )


FILTER_VALID_KEY_SQL = f"""
SELECT id, numerocnpj9, {norm_strict("numerocnpj9")} AS root_key FROM state_root
WHERE {norm_strict("numerocnpj9")} IS NOT NULL
"""


def keep_changes(df: DataFrame) -> DataFrame:
    """Only inserts, updates and deletes; unchanged and unlabelled rows go."""
    return df.where(F.col(STATUS).isin(*CHANGES))


def filter_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full establishment comparison reduced to its changes."""
    return keep_changes(delta_establishment_with_unchanged(spark, tables_dir))


FILTER_CHANGES_SQL = f"SELECT * FROM ({DELTA_ESTABLISHMENT_WITH_UNCHANGED_SQL}) WHERE status IN ('I', 'U', 'D')"


def classify_portfolio_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latest-snapshot row's portfolio type from its first populated column pair."""
    cols = [c for _, pair in PORTFOLIO_TYPE_RULES for c in pair]
    return _latest(spark, tables_dir).select(*cols, portfolio_type().alias("tipo_carteira"))


CLASSIFY_PORTFOLIO_TYPE_SQL = f"""
SELECT cod_hierarquia_plataforma, cod_hierarquia_gerente, cod_celu_digl_ated, cod_crtr_asst_celu_digl,
       cod_plat_invt_clie, cod_crtr_epct_invt,
       CASE WHEN coalesce(cod_hierarquia_plataforma, '') <> '' AND coalesce(cod_hierarquia_gerente, '') <> '' THEN 'CO'
            WHEN coalesce(cod_celu_digl_ated, '') <> '' AND coalesce(cod_crtr_asst_celu_digl, '') <> '' THEN 'SD'
            WHEN coalesce(cod_plat_invt_clie, '') <> '' AND coalesce(cod_crtr_epct_invt, '') <> '' THEN 'PA'
            ELSE '' END AS tipo_carteira
FROM ({LATEST_LAKE})
"""


# --- scalar column operators ---------------------------------------------------


def composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per four-part portfolio key; parts never run into each other."""
    parts = [
        ("segmentonegocio", F.col("des_segmentacao")),
        ("segmento", F.col("cod_hierarquia_gq_segmento")),
        ("plataforma", normalize_code("cod_hierarquia_plataforma")),
        ("numero", normalize_code("cod_hierarquia_gerente")),
    ]
    lake = _latest(spark, tables_dir)
    keyed = lake.where(key_is_complete([c for _, c in parts])).select(composite_key_expr(parts).alias("portfolio_key"))
    return keyed.groupBy("portfolio_key").agg(F.count(F.lit(1)).alias("n_rows"))


COMPOSITE_KEY_SQL = f"""
SELECT {{'segmentonegocio': des_segmentacao, 'segmento': cod_hierarquia_gq_segmento,
        'plataforma': {norm("cod_hierarquia_plataforma")}, 'numero': {norm("cod_hierarquia_gerente")}}} AS portfolio_key,
       count(*) AS n_rows
FROM ({LATEST_LAKE})
WHERE des_segmentacao IS NOT NULL AND cod_hierarquia_gq_segmento IS NOT NULL
  AND cod_hierarquia_plataforma IS NOT NULL AND cod_hierarquia_gerente IS NOT NULL
GROUP BY ALL
"""


def account_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lake account number with its check digit appended."""
    lake = _latest(spark, tables_dir)
    return lake.select(
        "id_chave_conta", "num_conta", "num_conta_dac", account_number_expr("num_conta", "num_conta_dac").alias("contadac")
    )


ACCOUNT_NUMBER_SQL = f"""
SELECT id_chave_conta, num_conta, num_conta_dac, num_conta || num_conta_dac AS contadac FROM ({LATEST_LAKE})
"""

_ESTABLISHMENT_HASHED = ["des_nome_cliente_razao_social", "cod_hierarquia_gq_segmento", "des_cpfcnpj14_status"]


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment rows fingerprinted with the stored-hash recipe."""
    lake = _latest(spark, tables_dir)
    return lake.select("num_cpfcnpj14", concat_fingerprint(_ESTABLISHMENT_HASHED).alias("lake_hash"))


ROW_FINGERPRINT_SQL = f"SELECT num_cpfcnpj14, {sha(_ESTABLISHMENT_HASHED)} AS lake_hash FROM ({LATEST_LAKE})"


def row_fingerprint_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment rows fingerprinted with the unambiguous, NULL-safe JSON recipe."""
    lake = _latest(spark, tables_dir)
    return lake.select("num_cpfcnpj14", json_fingerprint(_ESTABLISHMENT_HASHED).alias("lake_hash_json"))


ROW_FINGERPRINT_JSON_SQL = f"""
SELECT num_cpfcnpj14,
       sha256(to_json([des_nome_cliente_razao_social, cod_hierarquia_gq_segmento, des_cpfcnpj14_status])::VARCHAR)
         AS lake_hash_json
FROM ({LATEST_LAKE})
"""


def _stored_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources = [
        ("state_root", "numerocnpj9"),
        ("state_account", "agencia"),
        ("state_account", "numeroconta"),
        ("state_portfolio", "plataforma"),
    ]
    frames = [read_table(spark, tables_dir, t).select(F.col(c).alias("code")) for t, c in sources]
    return reduce(DataFrame.unionByName, frames).where(F.col("code").isNotNull()).distinct()


def normalize_code_values(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every distinct stored code with its normalised form."""
    codes = _stored_codes(spark, tables_dir)
    return codes.select("code", normalize_code("code", strict=strict).alias("norm_code"))


def normalize_code_strict_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_code_values(spark, tables_dir, strict=True)


_STORED_CODES_SQL = """
SELECT DISTINCT code FROM (
  SELECT numerocnpj9 AS code FROM state_root UNION ALL SELECT agencia FROM state_account
  UNION ALL SELECT numeroconta FROM state_account UNION ALL SELECT plataforma FROM state_portfolio
) WHERE code IS NOT NULL
"""
NORMALIZE_CODE_SQL = f"SELECT code, {norm('code')} AS norm_code FROM ({_STORED_CODES_SQL})"
NORMALIZE_CODE_STRICT_SQL = f"SELECT code, {norm_strict('code')} AS norm_code FROM ({_STORED_CODES_SQL})"


# --- alignment, coalescing and status rules ---------------------------------------


def _aligned_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align(_latest(spark, tables_dir), read_table(spark, tables_dir, "state_root"), E.ROOT)


def coalesce_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned roots with one identity each: the lake's values, else the stored ones."""
    aligned = _aligned_root(spark, tables_dir)
    return aligned.select(
        F.coalesce(F.col("num_cpfcnpj"), state_key("root")).alias("num_cpfcnpj"),
        F.coalesce(F.col("des_nome_cliente_razao_social"), state("nome")).alias("des_nome_cliente_razao_social"),
        F.coalesce(F.col("id_chave_cliente"), state("empresaprincipalid")).alias("id_chave_cliente"),
        F.col(IN_LAKE).alias("in_lake"),
        F.col(IN_STATE).alias("in_state"),
    )


COALESCE_SIDES_SQL = f"""
WITH lake AS ({LATEST_LAKE}),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY {order_by(list(E.ROOT.dedupe_order))}) AS rn
    FROM (SELECT *, {norm("num_cpfcnpj")} AS k FROM lake WHERE contains(right(num_cpfcnpj14, 6), '0001'))
    WHERE k IS NOT NULL) WHERE rn = 1
),
s AS (SELECT *, {norm_strict("numerocnpj9")} AS sk FROM state_root WHERE {norm_strict("numerocnpj9")} IS NOT NULL)
SELECT coalesce(l.num_cpfcnpj, s.sk) AS num_cpfcnpj,
       coalesce(l.des_nome_cliente_razao_social, s.nome) AS des_nome_cliente_razao_social,
       coalesce(l.id_chave_cliente, s.empresaprincipalid) AS id_chave_cliente,
       l.k IS NOT NULL AS in_lake, s.sk IS NOT NULL AS in_state
FROM l FULL OUTER JOIN s ON l.k = s.sk
"""


def _aligned_establishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align(_latest(spark, tables_dir), read_table(spark, tables_dir, "state_establishment"), E.ESTABLISHMENT)


def full_join_single_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated lake establishments aligned with stored ones on the tax id."""
    aligned = _aligned_establishment(spark, tables_dir)
    return aligned.select(
        lake_key("establishment").alias("lake_key"),
        state_key("establishment").alias("state_key"),
        state("id").alias("id"),
        F.col(LAKE_HASH).alias("lake_hash"),
        F.col(STATE_HASH).alias("cache_hash"),
        F.col(IN_LAKE).alias("in_lake"),
        F.col(IN_STATE).alias("in_state"),
    )


FULL_JOIN_SINGLE_KEY_SQL = f"""
SELECT k AS lake_key, sk AS state_key, id, lake_hash, cache_hash, in_lake, in_state
FROM ({ESTABLISHMENT_ALIGNED_SQL})
"""


def full_join_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake account rows aligned with stored accounts on a two-part key spelled differently per side."""
    aligned = align(_latest(spark, tables_dir), read_table(spark, tables_dir, "state_account"), E.ACCOUNT)
    return aligned.select(
        lake_key("agencia").alias("lake_agencia"),
        lake_key("conta").alias("lake_conta"),
        state_key("agencia").alias("state_agencia"),
        state_key("conta").alias("state_conta"),
        F.col("id_chave_conta"),
        state("id").alias("id"),
        F.col(LAKE_HASH).alias("lake_hash"),
        F.col(STATE_HASH).alias("cache_hash"),
        F.col(IN_LAKE).alias("in_lake"),
        F.col(IN_STATE).alias("in_state"),
    )


FULL_JOIN_COMPOSITE_KEY_SQL = f"""
SELECT k1 AS lake_agencia, k2 AS lake_conta, s1 AS state_agencia, s2 AS state_conta,
       id_chave_conta, id, lake_hash, cache_hash, in_lake, in_state
FROM ({ACCOUNT_ALIGNED_SQL})
"""


def establishment_status(spark: SparkSession, tables_dir: str, rule: StatusRule) -> DataFrame:
    """Every aligned establishment row labelled by ``rule`` (NULL labels kept)."""
    labelled = label(_aligned_establishment(spark, tables_dir), E.ESTABLISHMENT, rule)
    return labelled.select(
        F.coalesce(F.col("num_cpfcnpj14"), state_key("establishment")).alias("num_cpfcnpj14"),
        state("id").alias("id"),
        F.col(STATUS),
    )


def status_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return establishment_status(spark, tables_dir, by_key)


def status_by_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return establishment_status(spark, tables_dir, by_hash)


def status_by_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return establishment_status(spark, tables_dir, by_presence)


def _establishment_status_sql(status: str) -> str:
    return f"""
SELECT coalesce(num_cpfcnpj14, sk) AS num_cpfcnpj14, id, {status} AS status
FROM ({ESTABLISHMENT_ALIGNED_SQL})
"""


STATUS_BY_KEY_SQL = _establishment_status_sql(
    "CASE WHEN in_lake AND NOT in_state THEN 'I' WHEN in_state AND NOT in_lake THEN 'D' "
    "WHEN lake_hash IS NOT NULL AND cache_hash IS NOT NULL AND lake_hash <> cache_hash THEN 'U' ELSE 'N' END"
)
STATUS_BY_HASH_SQL = _establishment_status_sql(
    "CASE WHEN cache_hash IS NULL THEN 'I' WHEN lake_hash IS NULL THEN 'D' WHEN lake_hash <> cache_hash THEN 'U' END"
)
STATUS_BY_PRESENCE_SQL = _establishment_status_sql(
    "CASE WHEN in_lake AND NOT in_state THEN 'I' WHEN in_state AND NOT in_lake THEN 'D' END"
)


# --- deduplication ------------------------------------------------------------------


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One deterministic latest-snapshot row per establishment key."""
    lake = _latest(spark, tables_dir).where(F.col("num_cpfcnpj14").isNotNull())
    keyed = lake.withColumn("establishment_key", normalize_code("num_cpfcnpj14"))
    survivors = dedupe_rows(keyed, ["establishment_key"], E.ESTABLISHMENT.dedupe_order)
    return survivors.select(
        "establishment_key",
        "num_cpfcnpj14",
        "num_cpfcnpj",
        "id_chave_cliente",
        "des_nome_cliente_razao_social",
        "des_cpfcnpj14_status",
        "cod_hierarquia_gq_segmento",
    )


DEDUPE_BY_KEY_SQL = f"""
SELECT k AS establishment_key, num_cpfcnpj14, num_cpfcnpj, id_chave_cliente, des_nome_cliente_razao_social,
       des_cpfcnpj14_status, cod_hierarquia_gq_segmento
FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY {order_by(list(E.ESTABLISHMENT.dedupe_order))}) AS rn
  FROM (SELECT *, {norm("num_cpfcnpj14")} AS k FROM ({LATEST_LAKE}) WHERE num_cpfcnpj14 IS NOT NULL)
) WHERE rn = 1
"""
