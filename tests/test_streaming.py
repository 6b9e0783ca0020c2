"""Streaming jobs on small made-up files: late rows, retried pages, restarts."""

import datetime as dt
import json
import random
from snapdiff.plans.crm import scan_paged_json
from snapdiff.plans.streams import stream_crm_pages, stream_establishment_changes
from snapdiff.sources.tables import read_table

D10, D20, D30 = dt.date(2024, 10, 10), dt.date(2024, 10, 20), dt.date(2024, 10, 30)


def _est(key, name, day, seg="A"):
    return dict(num_cpfcnpj14=key, num_cpfcnpj=key and key[:2], des_nome_cliente_razao_social=name,
                cod_hierarquia_gq_segmento=seg, des_cpfcnpj14_status="ATIVO", anomesdia=day)


def _land(df, staging, source):
    """Write ``df`` as one file and copy it into the stream's source folder, as an upstream delivery would."""
    df.coalesce(1).write.parquet(str(staging))
    source.mkdir(exist_ok=True)
    for part in staging.glob("part-*.parquet"):
        (source / f"{staging.name}-{part.name}").write_bytes(part.read_bytes())


def test_streams_read_folder_tables_and_replaced_files(spark, tiny_dir, tmp_path):
    pages = read_table(spark, tiny_dir, "crm_pages").orderBy("page_no")
    first, everything = pages.limit(1).toPandas(), pages.toPandas()
    want = scan_paged_json(spark, tiny_dir).count()
    # a single file, then a fuller file in its place
    (tmp_path / "file").mkdir()
    first.to_parquet(tmp_path / "file" / "crm_pages.parquet", coerce_timestamps="us")
    assert stream_crm_pages(spark, str(tmp_path / "file")).count() < want
    everything.to_parquet(tmp_path / "file" / "crm_pages.parquet", coerce_timestamps="us")
    assert stream_crm_pages(spark, str(tmp_path / "file")).count() == want
    # a folder of part files, one of which lands later
    folder = str(tmp_path / "parts" / "crm_pages.parquet")
    pages.limit(1).write.parquet(folder)
    stream_crm_pages(spark, str(tmp_path / "parts"))
    pages.join(pages.limit(1).select("page_id"), "page_id", "left_anti").repartition(2).write.mode("append").parquet(folder)
    assert stream_crm_pages(spark, str(tmp_path / "parts")).count() == want
