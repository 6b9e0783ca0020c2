"""What the downstream holds of the links between entities, after their changes are applied.

The links (company and portfolio, account and customer, customer and portfolio,
portfolio and account) are entities of their own: see ``link_spec`` in
``snapdiff.plans.entities`` for how the lake and the stored tables are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.spec import LAKE_HASH, lake_key
from snapdiff.plans import entities as E
from snapdiff.plans.sql import LATEST_LAKE, norm
from snapdiff.plans.states import next_state_written


def next_state_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four stored link tables after their deltas, each written to a new folder, in one view.

    New links have no id, status or creation date yet.
    """
    views = []
    for entity, spec in E.LINK_SPECS.items():
        taken = {"hash": lambda: F.col(LAKE_HASH)}
        parts = {p.state_inputs[0]: (lambda name=p.name: lake_key(name)) for p in spec.key}
        held = next_state_written(spark, tables_dir, spec, E.LINK_STATE_TABLES[entity], updates=taken, inserts=parts | taken)
        key = F.array(*[F.col(c) for c in spec.key_columns]).alias("key")
        views.append(held.select(F.lit(entity).alias("entity"), "id", key, "hash", "status", "datacriacao"))
    return reduce(DataFrame.unionByName, views)


# --- expected results as SQL ----------------------------------------------------------------

# State column of each key part, with the lake's spelling.
PORTFOLIO_SIDES = {
    "segmentonegocio": "des_segmentacao",
    "segmento": "cod_hierarquia_gq_segmento",
    "plataforma": "cod_hierarquia_plataforma",
    "numero": "cod_hierarquia_gerente",
}
ACCOUNT_SIDES = {"agencia": "num_agencia", "numeroconta": "num_conta || num_conta_dac"}
LINK_SIDES = {
    E.CNPJ9_CARTEITA: {"numerocnpj9": "num_cpfcnpj"} | PORTFOLIO_SIDES,
    E.CONTA_CLIENTE: ACCOUNT_SIDES | {"cnpj": "num_cpfcnpj14"},
    E.CLIENTE_CARTEIRA: {"cnpj": "num_cpfcnpj14"} | PORTFOLIO_SIDES,
    E.CARTEIRA_CONTA: PORTFOLIO_SIDES | ACCOUNT_SIDES,
}
_AS_TEXT = ("segmentonegocio", "segmento")


def _sides_sql(entity: str) -> str:
    """Common table expressions ``l`` (the lake's links with their hash) and ``s`` (usable stored links), keyed by k0, k1, ..."""
    code = lambda column, value: value if column in _AS_TEXT else norm(value)
    sides = LINK_SIDES[entity]
    keys = [f"k{i}" for i in range(len(sides))]
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    lake = ", ".join(f"{code(c, value)} AS {k}" for k, (c, value) in zip(keys, sides.items(), strict=True))
    stored = ", ".join(f"{code(c, 't.' + c)} AS {k}" for k, c in zip(keys, sides, strict=True))
    return f"""
l AS (SELECT *, sha256({" || ".join(keys)}) AS h, true AS held FROM (SELECT DISTINCT {lake} FROM ({LATEST_LAKE})) WHERE {complete}),
s AS (SELECT * FROM (SELECT t.*, {stored} FROM {E.LINK_STATE_TABLES[entity]} t) WHERE {complete})
"""


def link_delta_sql(entity: str) -> str:
    """Changes of one link entity against its stored table."""
    sides = LINK_SIDES[entity]
    values = ", ".join(f"coalesce(l.k{i}, s.k{i}) AS {c}" for i, c in enumerate(sides))
    same = " AND ".join(f"l.k{i} = s.k{i}" for i in range(len(sides)))
    return f"""
WITH {_sides_sql(entity)}
SELECT s.id, {values}, coalesce(l.h, s.hash) AS hash,
       CASE WHEN s.id IS NULL THEN 'I' WHEN l.held IS NULL THEN 'D' WHEN l.h <> s.hash THEN 'U' END AS status
FROM l FULL JOIN s ON {same} WHERE s.id IS NULL OR l.held IS NULL OR l.h <> s.hash
"""


def _next_state_sql(entity: str) -> str:
    sides = list(LINK_SIDES[entity])
    same = " AND ".join(f"l.k{i} = s.k{i}" for i in range(len(sides)))
    return f"""
SELECT * FROM (
WITH {_sides_sql(entity)}
SELECT '{entity}' AS entity, s.id, [{", ".join(f"s.{c}" for c in sides)}] AS key,
       CASE WHEN l.h <> s.hash THEN l.h ELSE s.hash END AS hash, s.status, s.datacriacao FROM s JOIN l ON {same}
UNION ALL SELECT '{entity}', NULL, [{", ".join(f"l.k{i}" for i in range(len(sides)))}], l.h, NULL, NULL FROM l ANTI JOIN s ON {same}
UNION ALL SELECT '{entity}', id, [{", ".join(sides)}], hash, status, datacriacao FROM {E.LINK_STATE_TABLES[entity]}
  WHERE {" OR ".join(f"{c} IS NULL" for c in sides)}
)"""


NEXT_STATE_LINKS_SQL = " UNION ALL ".join(map(_next_state_sql, LINK_SIDES))
