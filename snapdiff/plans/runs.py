"""The batch job: reconcile the selected entities, write their deltas, report counts.

``reconcile`` is the library entry point; ``reconcile_entities`` and
``reconcile_entities_legacy`` run it over a folder of tables.  A run:

1. trims and validates the entity list, rejecting unknown names before any
   data is read;
2. resolves the latest snapshot and reads it once for all selected entities,
   narrowed to the columns they use.  It is kept in memory, spilling to disk,
   and a lost block is recomputed from the scan.  ``share_snapshot=False``
   lets each entity scan its own columns instead;
3. diffs each selected entity against its state, in a fixed order, and writes
   the delta to ``<root>/<run_id>/<entity>/status=X``; counts per status are
   observed during that write;
4. stops at the first failing entity, skipping later ones;
5. writes the rows that cannot be keyed, from the snapshot and from the state,
   to ``<root>/<run_id>/_rejects/<entity>``;
6. writes the counts per entity and status, with their JSON rendering, next
   to the deltas (``_summary``).

Writing with ``overwrite`` per entity folder means a rerun of the same run id
replaces what an interrupted attempt left, never appends to it.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdiff.operators.counts import run_summary as summarise_counts
from snapdiff.operators.counts import status_counts as count_statuses
from snapdiff.operators.diff import diff, lake_rejects, state_rejects
from snapdiff.operators.snapshot import latest_snapshot_date
from snapdiff.operators.snapshot import select_snapshot as select_lake_snapshot
from snapdiff.operators.spec import STATUS, EntitySpec
from snapdiff.plans import entities as E
from snapdiff.plans.deltas import (
    DELTA_ACCOUNT_LEGACY_SQL,
    DELTA_ACCOUNT_SQL,
    DELTA_ACCOUNT_WITH_UNCHANGED_SQL,
    DELTA_ESTABLISHMENT_LEGACY_SQL,
    DELTA_ESTABLISHMENT_SQL,
    DELTA_ESTABLISHMENT_WITH_UNCHANGED_SQL,
    DELTA_PORTFOLIO_LEGACY_SQL,
    DELTA_PORTFOLIO_SQL,
    DELTA_ROOT_LEGACY_SQL,
    DELTA_ROOT_SQL,
    DELTA_ROOT_WITH_UNCHANGED_SQL,
    delta_establishment,
    entity_delta,
)
from snapdiff.plans.links import ACCOUNT_SIDES, LINK_SIDES, PORTFOLIO_SIDES, link_delta_sql
from snapdiff.plans.sql import LATEST_LAKE
from snapdiff.sources.sinks import delta_path, read_delta, write_delta, write_table
from snapdiff.sources.tables import read_lake, read_table
from snapdiff.sources.workspace import new_run_id, workspace_path

log = logging.getLogger(__name__)

# Schema of the combined view of a run's deltas.
COMBINED_COLUMNS = "entity string, key array<string>, status string, hash string"
REJECTED = "R"


class UnknownEntity(ValueError):
    """The entity list names an entity the job does not know."""


class EntityFailed(RuntimeError):
    """An entity failed; later entities of the run were skipped."""

    def __init__(self, entity: str, report: "RunReport", cause: BaseException):
        super().__init__(f"entity {entity} failed: {cause}")
        self.entity = entity
        self.report = report


def parse_entity_list(names: str, known: Sequence[str] = E.ENTITY_ORDER) -> list[str]:
    """Selected entities in run order.  Names are comma-separated, trimmed and case-sensitive."""
    wanted = [n.strip() for n in names.split(",") if n.strip()]
    unknown = [n for n in wanted if n not in known]
    if unknown:
        raise UnknownEntity(f"unknown entities {unknown}; known: {list(known)}")
    return [n for n in known if n in wanted]


@dataclass
class RunReport:
    run_id: str
    root: str
    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    completed: list[str] = field(default_factory=list)

    def summary_json(self) -> dict[str, str]:
        """Per entity, the compact JSON of its change counts with sorted keys."""
        return {
            e: json.dumps({s: n for s, n in sorted(c.items()) if s != "N"}, separators=(",", ":"))
            for e, c in self.counts.items()
            if any(s != "N" for s in c)
        }


def combined_view(delta: DataFrame, entity: str, spec: EntitySpec) -> DataFrame:
    """``(entity, key, status, hash)`` rows of one entity's delta."""
    hash_col = F.col("hash") if "hash" in spec.output_names else F.lit(None).cast("string")
    key = F.array(*[F.col(c).cast("string") for c in spec.key_columns])
    return delta.select(F.lit(entity).alias("entity"), key.alias("key"), F.col(STATUS), hash_col.alias("hash"))


def _spelled_key(spec: EntitySpec, side: str) -> Column:
    """The key parts as one side spells them, in the order of the delta's key; NULL where a part is missing."""
    inputs = [p.lake_inputs if side == "lake" else p.state_inputs for p in spec.key]
    return F.array(*[F.concat(*[F.col(c).cast("string") for c in columns]) for columns in inputs])


def rejected_view(rows: DataFrame, entity: str, spec: EntitySpec, side: str) -> DataFrame:
    """Rows that could not be keyed, in the shape of ``combined_view`` with status R and their side."""
    nothing = F.lit(None).cast("string")
    return rows.select(
        F.lit(entity).alias("entity"), _spelled_key(spec, side).alias("key"), F.lit(REJECTED).alias(STATUS), nothing.alias("hash"), F.lit(side).alias("side")
    )


def reconcile(
    spark: SparkSession,
    lake: DataFrame,
    load_state: Callable[[str], DataFrame],
    entities: str,
    root: str,
    run_id: str,
    specs: Mapping[str, EntitySpec] = E.CURRENT_SPECS,
    share_snapshot: bool = True,
    snapshot_date: dt.date | None = None,
    with_rejects: bool = False,
) -> tuple[DataFrame, RunReport]:
    """Run the job; return the combined view of the written deltas and the run report.

    ``specs`` are the known entities in running order.  ``with_rejects`` adds
    the rows that could not be keyed, with status R, and a column ``side``.

    ``share_snapshot=False`` lets each entity's plan scan its own columns
    instead of reading the snapshot once for all.
    ``snapshot_date`` selects a snapshot other than the latest (it must have rows).
    """
    selected = parse_entity_list(entities, tuple(specs))
    report = RunReport(run_id=run_id, root=root)
    if not selected:
        _write_summary(spark, report)
        return spark.createDataFrame([], COMBINED_COLUMNS + (", side string" if with_rejects else "")), report
    needed = list(dict.fromkeys(c for e in selected for c in specs[e].lake_columns))
    snapshot = select_lake_snapshot(lake, snapshot_date).select(*needed)
    if share_snapshot:
        snapshot = snapshot.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written, rejected = _run_entities(spark, snapshot, load_state, selected, specs, report)
    finally:
        if share_snapshot:
            snapshot.unpersist()
    _write_summary(spark, report)
    changes = reduce(DataFrame.unionByName, written)
    if with_rejects:
        changes = reduce(DataFrame.unionByName, [changes.withColumn("side", F.lit(None).cast("string")), *rejected])
    return changes, report


def _run_entities(
    spark: SparkSession,
    snapshot: DataFrame,
    load_state: Callable[[str], DataFrame],
    selected: Sequence[str],
    specs: Mapping[str, EntitySpec],
    report: RunReport,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Views of the written deltas and of the written rejects."""
    written: list[DataFrame] = []
    rejected: list[DataFrame] = []
    for entity in selected:
        spec = specs[entity]
        try:
            state = load_state(entity)
            delta = diff(snapshot, state, spec)
            path = delta_path(report.root, report.run_id, entity)
            report.counts[entity] = write_delta(delta, path)
            report.schemas[entity] = delta.schema
            for side, rows in (("lake", lake_rejects(snapshot, spec)), ("state", state_rejects(state, spec))):
                rejects = f"{report.root}/{report.run_id}/_rejects/{entity}/{side}"
                write_table(rows, rejects)
                rejected.append(rejected_view(spark.read.schema(rows.schema).parquet(rejects), entity, spec, side))
        except Exception as exc:
            log.error("entity %s failed, skipping the rest of run %s: %s", entity, report.run_id, exc)
            raise EntityFailed(entity, report, exc) from exc
        report.completed.append(entity)
        log.info("entity %s: %s", entity, report.counts[entity])
        written.append(combined_view(read_delta(spark, path, delta.schema), entity, spec))
    return written, rejected


def _write_summary(spark: SparkSession, report: RunReport) -> None:
    """One small JSON table per run: per entity, its counts by status and their JSON."""
    rows = [(e, s, n) for e, c in report.counts.items() for s, n in sorted(c.items())]
    counts = spark.createDataFrame(rows, "entity string, status string, n bigint")
    summary = summarise_counts(counts)
    summary.coalesce(1).write.mode("overwrite").json(f"{report.root}/{report.run_id}/_summary")
    log.info("run %s summary: %s", report.run_id, report.summary_json())


def _state_loader(spark: SparkSession, tables_dir: str, tables: Mapping[str, str]) -> Callable[[str], DataFrame]:
    return lambda entity: read_table(spark, tables_dir, tables[entity])


def reconcile_entities(
    spark: SparkSession, tables_dir: str, entities: str = "CNPJ9,CNPJ14,CARTEIRA,CONTA", run_id: str | None = None
) -> DataFrame:
    """The main job over a folder of tables, writing under the shared workspace.

    Give the ``run_id`` of a run that was stopped to replace what it left.
    """
    selected = parse_entity_list(entities)  # validate before touching any data
    combined, _ = reconcile(
        spark,
        read_lake(spark, tables_dir),
        _state_loader(spark, tables_dir, E.CURRENT_STATE_TABLES),
        ",".join(selected),
        workspace_path(spark, "runs"),
        run_id or new_run_id(),
    )
    return combined


def reconcile_entities_legacy(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """The older job version: all four entities with the legacy rules."""
    combined, _ = reconcile(
        spark,
        read_lake(spark, tables_dir),
        _state_loader(spark, tables_dir, E.LEGACY_STATE_TABLES),
        ",".join(E.ENTITY_ORDER),
        workspace_path(spark, "legacy_runs"),
        run_id or new_run_id("legacy"),
        specs=E.LEGACY_SPECS,
    )
    return combined


def sync_all_entities(spark: SparkSession, tables_dir: str, entities: str = ",".join(E.ALL_SPECS), run_id: str | None = None) -> DataFrame:
    """One full run over entities and the links between them: all changes, and the rows that cannot be keyed.

    Give the ``run_id`` of a run that was stopped to replace what it left.
    """
    parse_entity_list(entities, tuple(E.ALL_SPECS))  # validate before touching any data
    combined, _ = reconcile(
        spark,
        read_lake(spark, tables_dir),
        _state_loader(spark, tables_dir, E.ALL_STATE_TABLES),
        entities,
        workspace_path(spark, "full_runs"),
        run_id or new_run_id("full"),
        specs=E.ALL_SPECS,
        with_rejects=True,
    )
    return combined.select("entity", STATUS, "side", "key", "hash")


RECONCILE_ENTITIES_SQL = f"""
SELECT 'CNPJ9' AS entity, [num_cpfcnpj] AS key, status, hash FROM ({DELTA_ROOT_SQL})
UNION ALL SELECT 'CNPJ14', [num_cpfcnpj14], status, hash FROM ({DELTA_ESTABLISHMENT_SQL})
UNION ALL SELECT 'CARTEIRA', [segmentonegocio, segmento, plataforma, numero], status, NULL FROM ({DELTA_PORTFOLIO_SQL})
UNION ALL SELECT 'CONTA', [agencia, numeroconta], status, hash FROM ({DELTA_ACCOUNT_SQL})
"""

RECONCILE_ENTITIES_LEGACY_SQL = f"""
SELECT 'CNPJ9' AS entity, [num_cpfcnpj] AS key, status, hash FROM ({DELTA_ROOT_LEGACY_SQL})
UNION ALL SELECT 'CNPJ14', [num_cpfcnpj14], status, hash FROM ({DELTA_ESTABLISHMENT_LEGACY_SQL})
UNION ALL SELECT 'CARTEIRA', [cod_hierarquia_gq_segmento, cod_hierarquia_plataforma, cod_hierarquia_gerente], status, hash
  FROM ({DELTA_PORTFOLIO_LEGACY_SQL})
UNION ALL SELECT 'CONTA', [num_agencia, numeroconta], status, hash FROM ({DELTA_ACCOUNT_LEGACY_SQL})
"""


_HEAD_OFFICE_SQL = "coalesce(contains(right(num_cpfcnpj14, 6), '0001'), false)"


def _rejects_sql(entity: str, lake_parts: Sequence[str], state_parts: Sequence[str], where: str = "true") -> str:
    """Rows of both sides with a NULL key part, or only those of the lake if the state has its own rule."""
    missing = lambda parts: " OR ".join(f"{p} IS NULL" for p in parts)
    state = f"""
UNION ALL SELECT '{entity}', 'R', 'state', [{", ".join(state_parts)}], NULL FROM {E.ALL_STATE_TABLES[entity]} WHERE {missing(state_parts)}"""
    return f"""
UNION ALL SELECT '{entity}', 'R', 'lake', [{", ".join(lake_parts)}], NULL FROM ({LATEST_LAKE}) WHERE {where} AND ({missing(lake_parts)})
""" + (state if entity != E.CNPJ9 else "")


SYNC_ALL_ENTITIES_SQL = (
    f"SELECT entity, status, NULL::VARCHAR AS side, key, hash FROM ({RECONCILE_ENTITIES_SQL})"
    + "".join(
        f" UNION ALL SELECT '{entity}', status, NULL, [{', '.join(sides)}], hash FROM ({link_delta_sql(entity)})"
        for entity, sides in LINK_SIDES.items()
    )
    + _rejects_sql(E.CNPJ9, ["num_cpfcnpj"], ["numerocnpj9"], _HEAD_OFFICE_SQL)
    + " UNION ALL SELECT 'CNPJ9', 'R', 'state', [numerocnpj9], NULL FROM state_root "
    + "WHERE NOT coalesce(regexp_full_match(numerocnpj9, '[0-9]+'), false)"
    + _rejects_sql(E.CNPJ14, ["num_cpfcnpj14"], ["cnpj"])
    + _rejects_sql(E.CARTEIRA, list(PORTFOLIO_SIDES.values()), list(PORTFOLIO_SIDES))
    + _rejects_sql(E.CONTA, list(ACCOUNT_SIDES.values()), list(ACCOUNT_SIDES))
    + "".join(_rejects_sql(entity, list(sides.values()), list(sides)) for entity, sides in LINK_SIDES.items())
)


# --- counts and summary as queries ------------------------------------------------


def _deltas_with_unchanged(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four current deltas with unchanged rows kept, over one resolved snapshot date."""
    latest = {"snapshot": latest_snapshot_date(read_lake(spark, tables_dir)), "snapshot_checked": True}
    return {
        E.CNPJ9: entity_delta(spark, tables_dir, E.ROOT, "state_root", include_unchanged=True, **latest),
        E.CNPJ14: entity_delta(
            spark, tables_dir, E.ESTABLISHMENT, "state_establishment", include_unchanged=True, **latest
        ),
        E.CARTEIRA: entity_delta(spark, tables_dir, E.PORTFOLIO, "state_portfolio", **latest),
        E.CONTA: entity_delta(spark, tables_dir, E.ACCOUNT, "state_account", include_unchanged=True, **latest),
    }


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per entity and status as the run log reports them, unchanged ones included."""
    return count_statuses(_deltas_with_unchanged(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change counts of every entity, each as a map and as a JSON object."""
    return summarise_counts(count_statuses(_deltas_with_unchanged(spark, tables_dir)))


_COUNTED = f"""
SELECT 'CNPJ9' AS entity, status FROM ({DELTA_ROOT_WITH_UNCHANGED_SQL})
UNION ALL SELECT 'CNPJ14', status FROM ({DELTA_ESTABLISHMENT_WITH_UNCHANGED_SQL})
UNION ALL SELECT 'CARTEIRA', status FROM ({DELTA_PORTFOLIO_SQL})
UNION ALL SELECT 'CONTA', status FROM ({DELTA_ACCOUNT_WITH_UNCHANGED_SQL})
"""

STATUS_COUNTS_SQL = f"SELECT entity, status, count(*) AS n FROM ({_COUNTED}) GROUP BY entity, status"

RUN_SUMMARY_SQL = f"""
WITH c AS (
  SELECT entity, status, count(*) AS n FROM ({_COUNTED}) WHERE status IN ('I', 'U', 'D') GROUP BY entity, status
)
SELECT entity, map_from_entries(list((status, n) ORDER BY status)) AS counts,
       '{{' || string_agg('"' || status || '":' || n, ',' ORDER BY status) || '}}' AS summary_json
FROM c GROUP BY entity
"""


# --- delivery and snapshot selection as queries --------------------------------------


def write_delta_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The establishment delta written to a fresh run folder, split by status, and read back."""
    delta = delta_establishment(spark, tables_dir)
    path = delta_path(workspace_path(spark, "deliveries"), new_run_id(), E.CNPJ14)
    write_delta(delta, path)
    return read_delta(spark, path, delta.schema)


WRITE_DELTA_SQL = DELTA_ESTABLISHMENT_SQL


def select_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lake row of the latest snapshot."""
    return select_lake_snapshot(read_lake(spark, tables_dir))


SELECT_SNAPSHOT_SQL = "SELECT * FROM customer_lake WHERE anomesdia = (SELECT max(anomesdia) FROM customer_lake)"
