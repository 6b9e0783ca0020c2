"""The command-line entry of the reconcile job."""

import json
import os

import pytest

from conftest import tables_root
from snapdiff.__main__ import main


def test_cli_runs_selected_entities_and_prints_counts(spark, capsys, tmp_path):
    folder = os.path.join(tables_root(), "sf0.001")
    state_csv = tmp_path / "state_establishment"
    spark.read.parquet(os.path.join(folder, "state_establishment.parquet")).coalesce(1).write.option(
        "header", "true"
    ).csv(str(state_csv))
    csv_file = next(p for p in state_csv.iterdir() if p.suffix == ".csv")
    main(["--tables", folder, "--entities", " CNPJ14 ,CONTA"])
    from_parquet = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    main(["--tables", folder, "--entities", "CNPJ14", "--state", f"CNPJ14={csv_file}"])
    from_csv = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(from_parquet["counts"]) == {"CNPJ14", "CONTA"}
    assert from_csv["counts"]["CNPJ14"] == from_parquet["counts"]["CNPJ14"]


def test_cli_rejects_unknown_entities_before_work():
    from snapdiff.plans.runs import UnknownEntity

    with pytest.raises(UnknownEntity):
        main(["--tables", "unused", "--entities", "CNPJ9,nope"])


def test_cli_reconciles_an_older_snapshot_and_rejects_a_missing_one(spark, capsys):
    from snapdiff.operators.snapshot import SnapshotNotFound

    folder = os.path.join(tables_root(), "sf0.001")
    main(["--tables", folder, "--entities", "CNPJ14", "--snapshot", "2024-10-20"])
    older = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    main(["--tables", folder, "--entities", "CNPJ14"])
    latest = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert older["counts"] != latest["counts"]
    with pytest.raises(SnapshotNotFound):
        main(["--tables", folder, "--entities", "CNPJ14", "--snapshot", "1999-01-01"])
