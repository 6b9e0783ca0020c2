"""Reading exported CRM result pages.

A crawl of the CRM's web API stores one row per result page: the entity set,
the page number, when it was fetched and the raw JSON body.  A body is
``{"@odata.context": ..., "value": [records], "@odata.nextLink": url}``; error
bodies have no ``value``.  Instead of following ``nextLink`` one page at a
time on one machine, every stored page is parsed in parallel against a
declared schema (no inference, unknown fields ignored) and its ``value``
array exploded into records.

A page fetched twice (a retry) counts once: pages are reduced to one per
``(entity_set, page_no)`` before their records are exploded, keeping the
earliest fetch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.sources.crm_filters import read_filter

ETAG_FIELD = "@odata.etag"

# Record fields as the CRM's accounts entity set returns them.
ACCOUNT_RECORD_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    (ETAG_FIELD, T.StringType()),
    ("accountid", T.StringType()),
    ("name", T.StringType()),
    ("accountnumber", T.StringType()),
    ("statecode", T.IntegerType()),
    ("statuscode", T.IntegerType()),
    ("modifiedon", T.StringType()),
    ("address1_city", T.StringType()),
)

PAGE_COLUMNS = ("page_id", "entity_set", "page_no", "fetched_at", "body")


def record_schema(fields: Sequence[str] | None = None) -> T.StructType:
    """Schema of the records, narrowed to ``fields`` so the parser skips the rest."""
    wanted = None if fields is None else set(fields)
    return T.StructType(
        [T.StructField(n, t, True) for n, t in ACCOUNT_RECORD_FIELDS if wanted is None or n in wanted]
    )


def page_schema(fields: Sequence[str] | None = None) -> T.StructType:
    return T.StructType([T.StructField("value", T.ArrayType(record_schema(fields), True), True)])


def explode_records(pages: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per record of each page, with the page's columns and the record as ``r``.

    A page whose body has no ``value`` array (an error body) or an empty one
    adds no rows.  ``\\uXXXX`` escapes and raw UTF-8 decode to the same text.
    """
    parsed = pages.withColumn("__page", F.from_json("body", page_schema(fields)))
    return parsed.select(
        *[c for c in pages.columns if c != "body"], F.explode(F.col("__page.value")).alias("r")
    )


def set_records(pages: DataFrame, entity_set: str, fields: str | T.StructType) -> DataFrame:
    """Every record ``r`` of any entity set, with its page's ``page_id`` and ``fetched_at`` and its ``place`` there.

    ``fields`` is the schema of the wanted record fields; the parser skips the
    rest.  Pages fetched again are not removed, so page bodies are not shuffled:
    callers keep the version of a record that they want.
    """
    record = fields if isinstance(fields, T.StructType) else T.StructType.fromDDL(fields)
    page = T.StructType([T.StructField("value", T.ArrayType(record))])
    parsed = pages.where(F.col("entity_set") == entity_set).withColumn("page", F.from_json("body", page))
    return parsed.select("page_id", "fetched_at", F.posexplode("page.value").alias("place", "r"))


def unique_records(pages: DataFrame, entity_set: str = "accounts", fields: Sequence[str] | None = None) -> DataFrame:
    """Records ``r`` of the earliest fetch of every page, with the page's columns.

    Bodies are parsed before repeated pages are removed, so only the wanted
    fields are shuffled.
    """
    return first_fetches(pages, entity_set, record_schema(fields))


def first_fetches(pages: DataFrame, entity_set: str, record: T.StructType) -> DataFrame:
    """As ``unique_records``, for the records of any entity set."""
    page = T.StructType([T.StructField("value", T.ArrayType(record))])
    records = F.from_json("body", page).getField("value").alias("records")
    fetched = pages.where(F.col("entity_set") == F.lit(entity_set)).select(
        "entity_set", "page_no", F.struct("fetched_at", "page_id", records).alias("page")
    )
    first = fetched.groupBy("entity_set", "page_no").agg(F.min("page").alias("page"))
    return first.select("entity_set", "page_no", "page.fetched_at", "page.page_id", F.explode("page.records").alias("r"))


def parse_timestamp(col: Column) -> Column:
    """ISO-8601 UTC text to a timestamp; unparseable text gives NULL in any ANSI mode."""
    return F.try_to_timestamp(col)


def account_records(pages: DataFrame, entity_set: str = "accounts") -> DataFrame:
    """All account records of the stored pages, typed."""
    return typed_account_records(unique_records(pages, entity_set))


def typed_account_records(records: DataFrame) -> DataFrame:
    """Typed columns of exploded account records (see ``explode_records``)."""
    return records.select(
        F.col("page_no").cast("int").alias("page_no"),
        F.col("r.accountid").alias("accountid"),
        F.col("r.name").alias("name"),
        F.col("r.accountnumber").alias("accountnumber"),
        F.col("r.statecode").alias("statecode"),
        F.col("r.statuscode").alias("statuscode"),
        parse_timestamp(F.col("r.modifiedon")).alias("modifiedon"),
        F.col("r.address1_city").alias("address1_city"),
        F.col(f"r.`{ETAG_FIELD}`").alias("etag"),
    )


def select_records(
    pages: DataFrame,
    fields: Sequence[str],
    condition: Column | None = None,
    condition_fields: Sequence[str] = (),
    entity_set: str = "accounts",
) -> DataFrame:
    """Chosen fields of the records matching ``condition``, as a remote select and filter would.

    ``condition`` refers to record fields by name; ``condition_fields`` names
    the fields it reads so that the parser extracts only what is needed.
    """
    needed = list(dict.fromkeys([*fields, *condition_fields]))
    records = unique_records(pages, entity_set, needed).select(
        *[F.col(f"r.`{f}`").alias(f) for f in needed]
    )
    if condition is not None:
        records = records.where(F.coalesce(condition, F.lit(False)))
    return records.select(*fields)


def answer_request(pages: DataFrame, entity_set: str, fields: Sequence[str], filter_text: str | None = None) -> DataFrame:
    """The named ``fields``, as text, of the records of ``entity_set`` for which ``filter_text`` is true.

    The filter is written as for the CRM's own service, see
    ``snapdiff.sources.crm_filters``; malformed text raises before any page is
    read.  The parser extracts only the fields that are returned or compared.
    """
    condition, compared = read_filter(filter_text) if filter_text else (F.lit(True), [])
    needed = list(dict.fromkeys([*fields, *compared]))
    record = T.StructType([T.StructField(f, T.StringType()) for f in needed])
    rows = first_fetches(pages, entity_set, record).where("r is not null").select(*[F.col(f"r.`{f}`").alias(f) for f in needed])
    return rows.where(condition).select(*[F.col(f"`{f}`") for f in fields])


def read_page_files(spark, path: str, entity_set: str = "accounts", page_number_pattern: str = r"(\d+)") -> DataFrame:
    """Exported result pages stored one JSON body per file, in the shape of the page table.

    Files are read in parallel, each whole; the page number is the first run of
    digits in the file name (``page-00042.json`` is page 42), the fetch time is
    the file's modification time and the page id a hash of its path.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.lit(entity_set).alias("entity_set"),
        F.regexp_extract(F.col("_metadata.file_name"), page_number_pattern, 1).cast("int").alias("page_no"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
