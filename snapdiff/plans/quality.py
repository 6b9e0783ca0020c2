"""Data quality: quarantined rows and reports on the defects that change diff results.

Rejects are the rows a diff cannot use because a key part is NULL (or, for
stored roots, the code is not a digit string); they are returned instead of
silently vanishing.  The reports count repeated rows, missing tax ids,
conflicting duplicates and keys held by several downstream records.

All reports are grouped aggregates with a partial (map-side) phase, so a key
or snapshot holding a large share of the rows is pre-aggregated before any
shuffle; no report collects a group into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.codes import is_digit_code, normalize_code
from snapdiff.functions.keys import account_number, key_is_complete
from snapdiff.operators.snapshot import SNAPSHOT_COLUMN, select_snapshot
from snapdiff.plans import entities as E
from snapdiff.plans.sql import LATEST_LAKE, norm
from snapdiff.sources.tables import read_lake, read_table

# --- rejects -------------------------------------------------------------------------

_PORTFOLIO_LAKE_PARTS = ("des_segmentacao", "cod_hierarquia_gq_segmento", "cod_hierarquia_plataforma", "cod_hierarquia_gerente")
_PORTFOLIO_STATE_PARTS = ("segmentonegocio", "segmento", "plataforma", "numero")


def rejects_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake and state rows whose portfolio key has a NULL part ('' is a valid part)."""
    lake = select_snapshot(read_lake(spark, tables_dir))
    state = read_table(spark, tables_dir, "state_portfolio")
    from_lake = lake.where(~key_is_complete(_PORTFOLIO_LAKE_PARTS)).select(
        F.lit("lake").alias("side"),
        F.lit(None).cast("bigint").alias("id"),
        F.col("id_chave_cliente"),
        *[F.col(l).alias(s) for l, s in zip(_PORTFOLIO_LAKE_PARTS, _PORTFOLIO_STATE_PARTS)],
    )
    from_state = state.where(~key_is_complete(_PORTFOLIO_STATE_PARTS)).select(
        F.lit("state").alias("side"),
        F.col("id").cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("id_chave_cliente"),
        *_PORTFOLIO_STATE_PARTS,
    )
    return from_lake.unionByName(from_state)


REJECTS_PORTFOLIO_SQL = f"""
SELECT 'lake' AS side, CAST(NULL AS BIGINT) AS id, id_chave_cliente, des_segmentacao AS segmentonegocio,
       cod_hierarquia_gq_segmento AS segmento, cod_hierarquia_plataforma AS plataforma, cod_hierarquia_gerente AS numero
FROM ({LATEST_LAKE})
WHERE des_segmentacao IS NULL OR cod_hierarquia_gq_segmento IS NULL OR cod_hierarquia_plataforma IS NULL
   OR cod_hierarquia_gerente IS NULL
UNION ALL
SELECT 'state', id, NULL, segmentonegocio, segmento, plataforma, numero FROM state_portfolio
WHERE segmentonegocio IS NULL OR segmento IS NULL OR plataforma IS NULL OR numero IS NULL
"""


def rejects_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake and state account rows whose two-part key has a NULL part."""
    lake = select_snapshot(read_lake(spark, tables_dir))
    state = read_table(spark, tables_dir, "state_account")
    from_lake = lake.where(~key_is_complete(["num_agencia", "num_conta", "num_conta_dac"])).select(
        F.lit("lake").alias("side"),
        F.col("id_chave_conta").alias("id"),
        F.col("num_agencia").alias("agencia"),
        account_number("num_conta", "num_conta_dac").alias("numeroconta"),
    )
    from_state = state.where(~key_is_complete(["agencia", "numeroconta"])).select(
        F.lit("state").alias("side"), "id", "agencia", "numeroconta"
    )
    return from_lake.unionByName(from_state)


REJECTS_ACCOUNT_SQL = f"""
SELECT 'lake' AS side, id_chave_conta AS id, num_agencia AS agencia, num_conta || num_conta_dac AS numeroconta
FROM ({LATEST_LAKE}) WHERE num_agencia IS NULL OR num_conta IS NULL OR num_conta_dac IS NULL
UNION ALL
SELECT 'state', id, agencia, numeroconta FROM state_account WHERE agencia IS NULL OR numeroconta IS NULL
"""


def rejects_state_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored roots whose code is NULL, '' or not made of ASCII digits only."""
    state = read_table(spark, tables_dir, "state_root")
    return state.where(~F.coalesce(is_digit_code("numerocnpj9"), F.lit(False)))


REJECTS_STATE_ROOT_SQL = (
    "SELECT * FROM state_root WHERE numerocnpj9 IS NULL OR NOT regexp_full_match(numerocnpj9, '[0-9]+')"
)


# --- lake reports ----------------------------------------------------------------------

_VERSION_COLUMNS = ("des_nome_cliente_razao_social", "cod_hierarquia_gq_segmento", "des_cpfcnpj14_status", "id_chave_cliente")


def lake_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: rows, repeated rows, NULL tax ids, conflicting establishments, rows without an account key.

    Distinct rows are counted by grouping on the snapshot and a SHA-256 digest
    of the row's compact JSON encoding (unambiguous, NULL-safe), so the shuffle
    carries 32 bytes per row instead of every column; identical rows share
    their flags, which ride along as boolean maxima.  A tax id conflicts when
    it has two or more distinct versions of its tracked values: distinct
    versions, then versions per tax id, both hash aggregates with map-side
    phases (no sort, no collected group).  This measured faster than taking
    the smallest and greatest version per tax id (a sort-based aggregate).
    """
    lake = read_lake(spark, tables_dir)
    text_columns = [c for c in lake.columns if c != SNAPSHOT_COLUMN]
    digest = F.unhex(F.sha2(F.to_json(F.array(*[F.col(c) for c in text_columns])), 256))
    no_account_key = ~key_is_complete(["num_agencia", "num_conta", "num_conta_dac"])
    per_row = lake.groupBy(SNAPSHOT_COLUMN, digest.alias("__row")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.col("num_cpfcnpj14").isNull()).alias("__null_tax_id"),
        F.max(no_account_key).alias("__no_account_key"),
    )
    rows = per_row.groupBy(SNAPSHOT_COLUMN).agg(
        F.sum("__n").alias("n_rows"),
        (F.sum("__n") - F.count(F.lit(1))).alias("n_repeated_rows"),
        F.sum(F.when(F.col("__null_tax_id"), F.col("__n")).otherwise(0)).alias("n_null_tax_id"),
        F.sum(F.when(F.col("__no_account_key"), F.col("__n")).otherwise(0)).alias("n_rows_without_account_key"),
    )
    conflicts = (
        lake.where(F.col("num_cpfcnpj14").isNotNull())
        .select(SNAPSHOT_COLUMN, "num_cpfcnpj14", *_VERSION_COLUMNS)
        .distinct()
        .groupBy(SNAPSHOT_COLUMN, "num_cpfcnpj14")
        .agg(F.count(F.lit(1)).alias("__versions"))
        .groupBy(SNAPSHOT_COLUMN)
        .agg(F.count_if(F.col("__versions") >= 2).alias("n_conflicting_establishments"))
    )
    joined = rows.join(conflicts, SNAPSHOT_COLUMN, "left")
    return joined.select(
        SNAPSHOT_COLUMN,
        F.col("n_rows").cast("bigint"),
        F.col("n_repeated_rows").cast("bigint"),
        F.col("n_null_tax_id").cast("bigint"),
        F.coalesce(F.col("n_conflicting_establishments"), F.lit(0)).cast("bigint").alias("n_conflicting_establishments"),
        F.col("n_rows_without_account_key").cast("bigint"),
    )


LAKE_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT anomesdia, count(*) AS n_rows,
         count(*) FILTER (WHERE num_cpfcnpj14 IS NULL) AS n_null_tax_id,
         count(*) FILTER (WHERE num_agencia IS NULL OR num_conta IS NULL OR num_conta_dac IS NULL)
           AS n_rows_without_account_key
  FROM customer_lake GROUP BY anomesdia
),
u AS (SELECT anomesdia, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM customer_lake) GROUP BY anomesdia),
v AS (
  SELECT anomesdia, num_cpfcnpj14,
         count(DISTINCT (des_nome_cliente_razao_social, cod_hierarquia_gq_segmento, des_cpfcnpj14_status,
                         id_chave_cliente)) AS n_versions
  FROM customer_lake WHERE num_cpfcnpj14 IS NOT NULL GROUP BY ALL
),
c AS (SELECT anomesdia, count(*) FILTER (WHERE n_versions > 1) AS n_conflicting_establishments FROM v GROUP BY ALL)
SELECT r.anomesdia, n_rows, n_rows - n_distinct AS n_repeated_rows, n_null_tax_id,
       coalesce(n_conflicting_establishments, 0) AS n_conflicting_establishments, n_rows_without_account_key
FROM r JOIN u USING (anomesdia) LEFT JOIN c USING (anomesdia)
"""


def lake_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment keys whose latest-snapshot rows disagree on tracked values.

    Two aggregates: rows per (key, version) first, then versions per key.
    Both have partial phases, so a key with millions of rows is reduced to a
    few versions per map task before it is shuffled.
    """
    lake = select_snapshot(read_lake(spark, tables_dir)).where(F.col("num_cpfcnpj14").isNotNull())
    keyed = lake.select(normalize_code("num_cpfcnpj14").alias("establishment_key"), F.struct(*_VERSION_COLUMNS).alias("__v"))
    per_version = keyed.groupBy("establishment_key", "__v").agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_version.groupBy("establishment_key").agg(
        F.sum("__n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions")
    )
    return per_key.where(F.col("n_versions") >= 2)


LAKE_KEY_CONFLICTS_SQL = f"""
WITH k AS (
  SELECT {norm("num_cpfcnpj14")} AS establishment_key,
         (des_nome_cliente_razao_social, cod_hierarquia_gq_segmento, des_cpfcnpj14_status, id_chave_cliente) AS v
  FROM ({LATEST_LAKE}) WHERE num_cpfcnpj14 IS NOT NULL
)
SELECT establishment_key, count(*) AS n_rows, count(DISTINCT v) AS n_versions FROM k
GROUP BY establishment_key HAVING count(DISTINCT v) >= 2
"""


def state_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by two or more downstream records, per entity.

    The four states are unioned into ``(entity, key, id)`` first, so two
    aggregates (rows per key and id, then per key) serve every entity.
    """
    keyed = [
        (E.CNPJ9, "state_root", [normalize_code("numerocnpj9")]),
        (E.CNPJ14, "state_establishment", [normalize_code("cnpj")]),
        (
            E.CARTEIRA,
            "state_portfolio",
            [F.col("segmentonegocio"), F.col("segmento"), normalize_code("plataforma"), normalize_code("numero")],
        ),
        (E.CONTA, "state_account", [normalize_code("agencia"), normalize_code("numeroconta")]),
    ]
    frames = [
        read_table(spark, tables_dir, table)
        .where(key_is_complete(parts))
        .select(F.lit(entity).alias("entity"), F.array(*parts).alias("key"), F.col("id").cast("string").alias("id"))
        for entity, table, parts in keyed
    ]
    per_id = reduce(DataFrame.unionByName, frames).groupBy("entity", "key", "id").agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_id.groupBy("entity", "key").agg(
        F.sum("__n").cast("bigint").alias("n_rows"), F.count("id").cast("bigint").alias("n_ids")
    )
    return per_key.where(F.col("n_rows") >= 2)


STATE_KEY_DUPLICATES_SQL = f"""
WITH k AS (
  SELECT 'CNPJ9' AS entity, [{norm("numerocnpj9")}] AS key, id FROM state_root WHERE numerocnpj9 IS NOT NULL
  UNION ALL SELECT 'CNPJ14', [{norm("cnpj")}], id FROM state_establishment WHERE cnpj IS NOT NULL
  UNION ALL SELECT 'CARTEIRA', [segmentonegocio, segmento, {norm("plataforma")}, {norm("numero")}], CAST(id AS VARCHAR)
    FROM state_portfolio
    WHERE segmentonegocio IS NOT NULL AND segmento IS NOT NULL AND plataforma IS NOT NULL AND numero IS NOT NULL
  UNION ALL SELECT 'CONTA', [{norm("agencia")}, {norm("numeroconta")}], id FROM state_account
    WHERE agencia IS NOT NULL AND numeroconta IS NOT NULL
)
SELECT entity, key, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM k GROUP BY entity, key HAVING count(*) >= 2
"""


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct companies, establishments and accounts per snapshot.

    HyperLogLog++ sketches (``approx_count_distinct``) are merged map-side and
    shuffled as fixed-size buffers, so the cost does not grow with the number
    of distinct keys.  ``rsd`` is the relative standard deviation; 0.01 keeps
    the estimates well inside 5% of the exact counts.
    """
    lake = read_lake(spark, tables_dir)
    account = F.when(
        key_is_complete(["num_agencia", "num_conta", "num_conta_dac"]),
        F.struct("num_agencia", "num_conta", "num_conta_dac"),
    )
    per_snapshot = lake.groupBy(SNAPSHOT_COLUMN).agg(
        F.approx_count_distinct("num_cpfcnpj", rsd).alias(E.CNPJ9),
        F.approx_count_distinct("num_cpfcnpj14", rsd).alias(E.CNPJ14),
        F.approx_count_distinct(account, rsd).alias(E.CONTA),
    )
    return per_snapshot.select(
        SNAPSHOT_COLUMN,
        F.expr(f"stack(3, 'CNPJ9', {E.CNPJ9}, 'CNPJ14', {E.CNPJ14}, 'CONTA', {E.CONTA}) AS (entity, approx_keys)"),
    ).select(SNAPSHOT_COLUMN, "entity", F.col("approx_keys").cast("bigint"))


# Exact counts; the estimates must lie within 5% of them.
APPROX_DISTINCT_KEYS_EXACT_SQL = """
SELECT anomesdia, 'CNPJ9' AS entity, count(DISTINCT num_cpfcnpj) AS approx_keys FROM customer_lake GROUP BY ALL
UNION ALL SELECT anomesdia, 'CNPJ14', count(DISTINCT num_cpfcnpj14) FROM customer_lake GROUP BY ALL
UNION ALL SELECT anomesdia, 'CONTA', count(DISTINCT (num_agencia, num_conta, num_conta_dac)) FROM customer_lake
  WHERE num_agencia IS NOT NULL AND num_conta IS NOT NULL AND num_conta_dac IS NOT NULL GROUP BY ALL
"""


# --- referential integrity of the stored state ----------------------------------------

ROOT_UNSET = "ROOT_UNSET"
ROOT_MISSING = "ROOT_MISSING"
ROOT_MISMATCH = "ROOT_MISMATCH"


def state_orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored establishments whose link to their stored root is broken.

    Each distinct stored establishment row is checked against the stored
    roots through its ``cnpj9id``: the first problem found is reported, a link
    that is not set, a root id the state does not hold, or a root whose code
    differs from the establishment's root (after zero padding is removed).
    Copies of a row are reported once.
    """
    establishments = read_table(spark, tables_dir, "state_establishment").select(
        "id", "cnpj", "cnpj9", "cnpj9id"
    ).distinct()
    roots = (
        read_table(spark, tables_dir, "state_root")
        .select(F.col("id").alias("__root_id"), normalize_code("numerocnpj9").alias("__root_code"))
        .distinct()
    )
    # rows without a link need no root, so they stay out of the join
    unset = establishments.where(F.col("cnpj9id").isNull()).withColumn("issue", F.lit(ROOT_UNSET))
    linked = establishments.where(F.col("cnpj9id").isNotNull()).join(roots, F.col("cnpj9id") == F.col("__root_id"), "left")
    issue = (
        F.when(F.col("__root_id").isNull(), F.lit(ROOT_MISSING))
        .when(~F.coalesce(normalize_code("cnpj9") == F.col("__root_code"), F.lit(False)), F.lit(ROOT_MISMATCH))
    )
    broken = linked.select("id", "cnpj", "cnpj9", "cnpj9id", issue.alias("issue")).where(F.col("issue").isNotNull())
    return broken.unionByName(unset)


STATE_ORPHAN_LINKS_SQL = f"""
WITH e AS (SELECT DISTINCT id, cnpj, cnpj9, cnpj9id FROM state_establishment),
r AS (SELECT DISTINCT id AS root_id, {norm("numerocnpj9")} AS root_code FROM state_root),
j AS (SELECT e.*, r.root_id, r.root_code FROM e LEFT JOIN r ON e.cnpj9id = r.root_id),
t AS (
  SELECT id, cnpj, cnpj9, cnpj9id,
         CASE WHEN cnpj9id IS NULL THEN 'ROOT_UNSET'
              WHEN root_id IS NULL THEN 'ROOT_MISSING'
              WHEN NOT coalesce({norm("cnpj9")} = root_code, false) THEN 'ROOT_MISMATCH' END AS issue
  FROM j
)
SELECT * FROM t WHERE issue IS NOT NULL
"""
