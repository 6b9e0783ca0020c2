"""Streaming ingestion of CRM result pages into a table of records.

Pages arrive as rows (page number, fetch time, JSON body).  A retried fetch
repeats a page number, so pages are deduplicated on ``(entity_set, page_no)``
with streaming state; the state holds one small entry per page number (it
grows with the number of pages, not records) and lives in the checkpoint, so
a restart neither loses nor repeats pages.  Records are exploded and typed
exactly as the batch reader does, and appended through Spark's file sink,
whose commit log makes each micro-batch's output visible exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapdiff.sources.crm import explode_records, typed_account_records


def page_records_stream(
    pages: DataFrame, entity_set: str = "accounts", retry_window: str | None = None
) -> DataFrame:
    """Typed records of a stream of pages, each page number counted once.

    By default every page number seen is remembered, so a retry is dropped
    however late it arrives.  ``retry_window`` (e.g. ``"1 day"``) bounds that
    state instead: page numbers are forgotten once the fetch-time watermark
    passes them, and a retry arriving later than that would be counted again.
    """
    accounts = pages.where(F.col("entity_set") == F.lit(entity_set))
    if retry_window is None:
        unique = accounts.dropDuplicates(["entity_set", "page_no"])
    else:
        unique = accounts.withWatermark("fetched_at", retry_window).dropDuplicatesWithinWatermark(
            ["entity_set", "page_no"]
        )
    return typed_account_records(explode_records(unique))


def start_page_ingestion(
    pages: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    retry_window: str | None = None,
) -> StreamingQuery:
    """Start appending the records of a page stream to a Parquet table.

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running and picks up new page files as they land.
    """
    writer = (
        page_records_stream(pages, retry_window=retry_window)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
