"""Next downstream states: each entity's state after applying its delta.

The result is written to a new folder under the shared workspace (never over
the input state) and read back, so the next run can diff against it.  The
law every next state satisfies: diffing the same snapshot against it again
yields no inserts, updates or deletes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.keys import account_number
from snapdiff.operators.next_state import next_state
from snapdiff.operators.snapshot import select_snapshot
from snapdiff.operators.spec import LAKE_HASH, EntitySpec, Expr
from snapdiff.plans import entities as E
from snapdiff.plans.sql import LATEST_LAKE, norm, norm_strict, order_by, sha
from snapdiff.sources.sinks import write_table
from snapdiff.sources.tables import read_lake, read_table
from snapdiff.sources.workspace import new_run_id, workspace_path


def _lake(name: str) -> Expr:
    return lambda: F.col(name)


def _lake_hash() -> Expr:
    return lambda: F.col(LAKE_HASH)


def next_state_written(
    spark: SparkSession,
    tables_dir: str,
    spec: EntitySpec,
    state_table: str,
    updates: dict[str, Expr],
    inserts: dict[str, Expr],
) -> DataFrame:
    """Apply the latest snapshot's delta to a state table; write and return the result."""
    lake = select_snapshot(read_lake(spark, tables_dir))
    state = read_table(spark, tables_dir, state_table)
    result = next_state(lake, state, spec, updates, inserts)
    path = workspace_path(spark, "next_state", new_run_id(), state_table)
    write_table(result, path)
    return spark.read.schema(result.schema).parquet(path)


@dataclass(frozen=True)
class Upkeep:
    """How an entity's state table takes its changes: state column -> lake expression, for updated and for new rows."""

    spec: EntitySpec
    updates: dict[str, Expr]
    inserts: dict[str, Expr]


_ROOT_VALUES = {
    "nome": _lake("des_nome_cliente_razao_social"),
    "empresaprincipalid": _lake("id_chave_cliente"),
    "hash": _lake_hash(),
}

UPKEEP = {
    E.CNPJ9: Upkeep(E.ROOT, updates=_ROOT_VALUES, inserts={"numerocnpj9": _lake("num_cpfcnpj")} | _ROOT_VALUES),
    E.CNPJ14: Upkeep(
        E.ESTABLISHMENT,
        updates={"hash": _lake_hash()},
        inserts={"cnpj": _lake("num_cpfcnpj14"), "cnpj9": _lake("num_cpfcnpj"), "hash": _lake_hash()},
    ),
    E.CARTEIRA: Upkeep(
        E.PORTFOLIO,
        updates={},
        inserts={
            "segmentonegocio": _lake("des_segmentacao"),
            "segmento": _lake("cod_hierarquia_gq_segmento"),
            "plataforma": _lake("cod_hierarquia_plataforma"),
            "numero": _lake("cod_hierarquia_gerente"),
            "regiao": _lake("cod_hierarquia_regiao"),
            "tipo": _lake("tipo_carteira"),
        },
    ),
    # one lake row per account key, so that shared accounts are stored once
    E.CONTA: Upkeep(
        E.ACCOUNT_DEDUPED,
        updates={"hash": _lake_hash()},
        inserts={
            "agencia": _lake("num_agencia"),
            "numeroconta": lambda: account_number("num_conta", "num_conta_dac"),
            "hash": _lake_hash(),
        },
    ),
}


def _entity_next_state(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    kept = UPKEEP[entity]
    return next_state_written(spark, tables_dir, kept.spec, E.CURRENT_STATE_TABLES[entity], kept.updates, kept.inserts)


def next_state_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored roots after the root delta: updates take the lake's name, head office and hash."""
    return _entity_next_state(spark, tables_dir, E.CNPJ9)


def next_state_establishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored establishments after the establishment delta (an upsert with deletes)."""
    return _entity_next_state(spark, tables_dir, E.CNPJ14)


def next_state_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The portfolio catalogue after new portfolios are added and vanished ones removed."""
    return _entity_next_state(spark, tables_dir, E.CARTEIRA)


def next_state_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored accounts after the account changes, one lake row per account key."""
    return _entity_next_state(spark, tables_dir, E.CONTA)


# --- expected results as SQL ------------------------------------------------------------

_U = "(l.lake_hash IS NOT NULL AND s.hash IS NOT NULL AND l.lake_hash <> s.hash)"


def _survivors_sql(key_parts: list[str], order: list[str], where: str, hash_sql: str, extra: str = "") -> str:
    keys = ", ".join(f"{expr} AS k{i}" for i, expr in enumerate(key_parts))
    part = ", ".join(f"k{i}" for i in range(len(key_parts)))
    complete = " AND ".join(f"k{i} IS NOT NULL" for i in range(len(key_parts)))
    return f"""
SELECT *, {hash_sql} AS lake_hash {extra} FROM (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order_by(order)}) AS rn
  FROM (SELECT *, {keys} FROM ({LATEST_LAKE}) WHERE {where}) WHERE {complete}
) WHERE rn = 1
"""


NEXT_STATE_ROOT_SQL = f"""
WITH l AS ({_survivors_sql([norm("num_cpfcnpj")], list(E.ROOT.dedupe_order),
                           "coalesce(contains(right(num_cpfcnpj14, 6), '0001'), false)",
                           sha(["id_chave_cliente", "des_nome_cliente_razao_social", "des_cpfcnpj_status"]))}),
v AS (SELECT *, {norm_strict("numerocnpj9")} AS sk FROM state_root WHERE {norm_strict("numerocnpj9")} IS NOT NULL)
SELECT s.id, s.numerocnpj9,
       CASE WHEN {_U} THEN l.des_nome_cliente_razao_social ELSE s.nome END AS nome,
       CASE WHEN {_U} THEN l.id_chave_cliente ELSE s.empresaprincipalid END AS empresaprincipalid,
       CASE WHEN {_U} THEN l.lake_hash ELSE s.hash END AS hash, s.status, s.datacriacao
FROM v s JOIN l ON l.k0 = s.sk
UNION ALL
SELECT NULL, l.num_cpfcnpj, l.des_nome_cliente_razao_social, l.id_chave_cliente, l.lake_hash, NULL, NULL
FROM l ANTI JOIN v ON l.k0 = v.sk
UNION ALL
SELECT * FROM state_root WHERE {norm_strict("numerocnpj9")} IS NULL
"""

NEXT_STATE_ESTABLISHMENT_SQL = f"""
WITH l AS ({_survivors_sql([norm("num_cpfcnpj14")], list(E.ESTABLISHMENT.dedupe_order), "true",
                           sha(["des_nome_cliente_razao_social", "cod_hierarquia_gq_segmento", "des_cpfcnpj14_status"]))}),
v AS (SELECT *, {norm("cnpj")} AS sk FROM state_establishment WHERE cnpj IS NOT NULL)
SELECT s.id, s.cnpj, s.cnpj9, s.cnpj9id, CASE WHEN {_U} THEN l.lake_hash ELSE s.hash END AS hash,
       s.status, s.datacriacao
FROM v s JOIN l ON l.k0 = s.sk
UNION ALL
SELECT NULL, l.num_cpfcnpj14, l.num_cpfcnpj, NULL, l.lake_hash, NULL, NULL FROM l ANTI JOIN v ON l.k0 = v.sk
UNION ALL
SELECT * FROM state_establishment WHERE cnpj IS NULL
"""

_TYPE_SQL = """, CASE
      WHEN coalesce(cod_hierarquia_plataforma, '') <> '' AND coalesce(cod_hierarquia_gerente, '') <> '' THEN 'CO'
      WHEN coalesce(cod_celu_digl_ated, '') <> '' AND coalesce(cod_crtr_asst_celu_digl, '') <> '' THEN 'SD'
      WHEN coalesce(cod_plat_invt_clie, '') <> '' AND coalesce(cod_crtr_epct_invt, '') <> '' THEN 'PA'
      ELSE '' END AS tipo_carteira"""

NEXT_STATE_PORTFOLIO_SQL = f"""
WITH l AS ({_survivors_sql(["des_segmentacao", "cod_hierarquia_gq_segmento", norm("cod_hierarquia_plataforma"),
                            norm("cod_hierarquia_gerente")], list(E.PORTFOLIO.dedupe_order), "true", "NULL", _TYPE_SQL)}),
v AS (
  SELECT *, segmentonegocio AS s0, segmento AS s1, {norm("plataforma")} AS s2, {norm("numero")} AS s3
  FROM state_portfolio
  WHERE segmentonegocio IS NOT NULL AND segmento IS NOT NULL AND plataforma IS NOT NULL AND numero IS NOT NULL
)
SELECT s.id, s.segmentonegocio, s.segmento, s.plataforma, s.numero, s.regiao, s.tipo, s.hash, s.status, s.datacriacao
FROM v s SEMI JOIN l ON l.k0 = s.s0 AND l.k1 = s.s1 AND l.k2 = s.s2 AND l.k3 = s.s3
UNION ALL
SELECT NULL, l.des_segmentacao, l.cod_hierarquia_gq_segmento, l.cod_hierarquia_plataforma, l.cod_hierarquia_gerente,
       l.cod_hierarquia_regiao, l.tipo_carteira, NULL, NULL, NULL
FROM l ANTI JOIN v ON l.k0 = v.s0 AND l.k1 = v.s1 AND l.k2 = v.s2 AND l.k3 = v.s3
UNION ALL
SELECT * FROM state_portfolio
WHERE segmentonegocio IS NULL OR segmento IS NULL OR plataforma IS NULL OR numero IS NULL
"""

NEXT_STATE_ACCOUNT_SQL = f"""
WITH l AS ({_survivors_sql([norm("num_agencia"), norm("num_conta || num_conta_dac")], list(E.ACCOUNT_DEDUPED.dedupe_order),
                           "true", sha(["cod_hierarquia_gq_segmento", "des_segmentacao", "id_chave_cliente",
                                        "cod_conta_gestora"]))}),
v AS (SELECT *, {norm("agencia")} AS s0, {norm("numeroconta")} AS s1 FROM state_account
      WHERE agencia IS NOT NULL AND numeroconta IS NOT NULL)
SELECT s.id, s.agencia, s.numeroconta, CASE WHEN {_U} THEN l.lake_hash ELSE s.hash END AS hash, s.status, s.datacriacao
FROM v s JOIN l ON l.k0 = s.s0 AND l.k1 = s.s1
UNION ALL
SELECT NULL, l.num_agencia, l.num_conta || l.num_conta_dac, l.lake_hash, NULL, NULL
FROM l ANTI JOIN v ON l.k0 = v.s0 AND l.k1 = v.s1
UNION ALL
SELECT * FROM state_account WHERE agencia IS NULL OR numeroconta IS NULL
"""
