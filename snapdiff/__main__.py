"""Run the reconcile job from the command line.

    spark-submit --py-files snapdiff.zip -m snapdiff --tables /data/tables \\
        --entities CNPJ9,CNPJ14,CARTEIRA,CONTA

The tables folder holds ``customer_lake.parquet`` and the ``state_*.parquet``
tables.  Instead, the lake can come from a catalog table (``--lake-table
db.customer_lake``) and each entity's state from its own file
(``--state CNPJ9=/path/state_root.csv``; ``.csv`` files are read as text
with a header, anything else as Parquet).  Deltas, counts and the run
summary are written under ``spark.checkpoint.dir``; the summary is printed
as one JSON line.  ``--entities`` also takes the links between entities
(``CNPJ9_CARTEITA``, ``CONTA_CLIENTE``, ``CLIENTE_CARTEIRA``, ``CARTEIRA_CONTA``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from snapdiff.plans import entities as E
from snapdiff.plans.runs import parse_entity_list, reconcile
from snapdiff.sources.lake_tables import latest_partition_date, read_catalog_table, read_state_csv
from snapdiff.sources.tables import read_lake, read_table
from snapdiff.sources.workspace import new_run_id, workspace_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="snapdiff", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", help="folder with customer_lake.parquet and the state tables")
    parser.add_argument("--lake-table", help="two-part catalog name of the lake, instead of the folder's lake")
    parser.add_argument(
        "--state", action="append", default=[], metavar="ENTITY=PATH",
        help="state of one entity from its own CSV or Parquet path (repeatable)",
    )
    parser.add_argument("--entities", default=",".join(E.ENTITY_ORDER), help="comma-separated entity names")
    parser.add_argument("--legacy", action="store_true", help="use the older rule set and state tables")
    parser.add_argument("--run-id", default=None, help="rerun (and replace) an earlier run")
    parser.add_argument("--share-snapshot", action=argparse.BooleanOptionalAction, default=True, help="read the lake snapshot once for all entities")
    parser.add_argument("--snapshot", type=dt.date.fromisoformat, default=None,
                        help="snapshot date (YYYY-MM-DD) to reconcile instead of the latest; it must have rows")
    args = parser.parse_args(argv)

    specs = E.LEGACY_SPECS if args.legacy else E.ALL_SPECS
    tables = E.LEGACY_STATE_TABLES if args.legacy else E.ALL_STATE_TABLES
    selected = parse_entity_list(args.entities, tuple(specs))  # reject unknown names before starting Spark work
    state_paths = dict(_entity_path(item) for item in args.state)
    missing = [e for e in selected if e not in state_paths and not args.tables]
    if missing or (not args.tables and not args.lake_table):
        parser.error("give --tables, or --lake-table and a --state for every selected entity")
    spark = SparkSession.builder.appName("snapdiff").getOrCreate()
    run_id = args.run_id or new_run_id("legacy" if args.legacy else "run")
    lake = read_catalog_table(spark, args.lake_table) if args.lake_table else read_lake(spark, args.tables)
    # A catalog lake finds its latest snapshot from the partition list instead of a scan.
    day = args.snapshot
    if day is None and args.lake_table:
        day = latest_partition_date(spark, args.lake_table)

    def load_state(entity: str):
        path = state_paths.get(entity)
        if path is None:
            return read_table(spark, args.tables, tables[entity])
        return read_state_csv(spark, path) if path.lower().endswith(".csv") else spark.read.parquet(path)

    _, report = reconcile(
        spark,
        lake,
        load_state,
        ",".join(selected),
        workspace_path(spark, "legacy_runs" if args.legacy else "runs"),
        run_id,
        specs=specs,
        share_snapshot=args.share_snapshot,
        snapshot_date=day,
    )
    print(json.dumps({"run_id": run_id, "root": report.root, "counts": report.counts,
                      "summary": report.summary_json()}, sort_keys=True))


def _entity_path(item: str) -> tuple[str, str]:
    entity, sep, path = item.partition("=")
    if not sep or not path:
        raise SystemExit(f"--state takes ENTITY=PATH, got {item!r}")
    parse_entity_list(entity, tuple(E.ALL_SPECS))
    return entity.strip(), path


if __name__ == "__main__":
    main()
