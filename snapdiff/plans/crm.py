"""CRM records from exported result pages: scans, filtered pulls and a latest-version table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.codes import normalize_code
from snapdiff.operators.snapshot import select_snapshot
from snapdiff.plans.sql import norm
from snapdiff.sources.crm import account_records, answer_request, parse_timestamp, select_records, set_records, unique_records
from snapdiff.sources.crm_filters import read_filter
from snapdiff.sources.sinks import write_table
from snapdiff.sources.tables import read_lake, read_table
from snapdiff.sources.versioned import read_current, write_version
from snapdiff.sources.workspace import LAYOUT_VERSION, new_run_id, source_tag, workspace_path

PAGES_TABLE = "crm_pages"


def scan_paged_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every stored accounts page, typed."""
    return account_records(read_table(spark, tables_dir, PAGES_TABLE))


def scan_paged_json_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account id and number of inactive accounts (statecode 1), parsing only those fields."""
    pages = read_table(spark, tables_dir, PAGES_TABLE)
    return select_records(
        pages, ["accountid", "accountnumber"], F.col("statecode") == F.lit(1), condition_fields=["statecode"]
    )


def fetch_crm_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and account number of the CRM's active accounts, written as a table and read back."""
    pages = read_table(spark, tables_dir, PAGES_TABLE)
    active = select_records(pages, ["name", "accountnumber"], F.col("statecode") == F.lit(0), condition_fields=["statecode"])
    path = workspace_path(spark, "crm", "active_accounts", new_run_id())
    write_table(active, path)
    return spark.read.schema(active.schema).parquet(path)


_LATEST_COLUMNS = ("accountid", "name", "accountnumber", "statecode", "modifiedon")


def latest_records(records: DataFrame) -> DataFrame:
    """One row per account id: the greatest ``modifiedon`` (NULL loses), then the
    later page fetch, then the greater page number.

    ``max`` over a struct led by those fields is a partially aggregated
    reduction, so an account repeated on many pages is reduced map-side.
    """
    ranked = F.struct(
        F.col("modifiedon").isNotNull().alias("__has_modified"),
        F.col("modifiedon"),
        F.col("fetched_at"),
        F.col("page_no"),
        *[F.col(c) for c in _LATEST_COLUMNS if c not in ("accountid", "modifiedon")],
    )
    best = records.where(F.col("accountid").isNotNull()).groupBy("accountid").agg(F.max(ranked).alias("__best"))
    return best.select(
        "accountid",
        *[F.col(f"__best.{c}").alias(c) for c in ("name", "accountnumber", "statecode", "modifiedon", "fetched_at", "page_no")],
    )


def upsert_latest(spark: SparkSession, root: str, records: DataFrame, version: str) -> DataFrame:
    """Merge records into the keyed table at ``root``; returns the new version's rows."""
    incoming = latest_records(records)
    current = read_current(spark, root, incoming.schema)
    merged = incoming if current is None else latest_records(current.unionByName(incoming))
    path = write_version(merged, root, version)
    return spark.read.schema(merged.schema).parquet(path)


def crm_pages_records(pages: DataFrame) -> DataFrame:
    """Account records with the fetch time and page number of their page."""
    records = unique_records(pages)
    return records.select(
        F.col("r.accountid").alias("accountid"),
        F.col("r.name").alias("name"),
        F.col("r.accountnumber").alias("accountnumber"),
        F.col("r.statecode").alias("statecode"),
        parse_timestamp(F.col("r.modifiedon")).alias("modifiedon"),
        F.col("fetched_at"),
        F.col("page_no").cast("int").alias("page_no"),
    )


def crm_accounts_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every CRM account, upserted into a table keyed by account id."""
    pages = read_table(spark, tables_dir, PAGES_TABLE)
    root = workspace_path(spark, "crm", LAYOUT_VERSION, "accounts_by_version", source_tag(tables_dir))
    table = upsert_latest(spark, root, crm_pages_records(pages), new_run_id())
    return table.select(*_LATEST_COLUMNS)


# --- contacts ---------------------------------------------------------------------------

SET_PAGES_TABLE = "crm_set_pages"
CONTACT_FIELDS = (
    "contactid string, fullname string, emailaddress1 string, telephone1 string, _parentcustomerid_value string, "
    "statecode int, modifiedon string"
)


def crm_contact_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active contact with the tax id of its customer, written as a table and read back.

    A contact edited during the crawl occurs on several pages: its latest
    version decides, so one that was deactivated since is left out.
    """
    records = set_records(read_table(spark, tables_dir, SET_PAGES_TABLE), "contacts", CONTACT_FIELDS)
    edited = parse_timestamp(F.col("r.modifiedon"))
    version = F.struct(edited.isNotNull(), edited, F.col("fetched_at"), F.col("page_id"), F.col("place"), F.col("r").alias("r"))
    latest = records.where("r.contactid is not null").groupBy("r.contactid").agg(F.max(version).getField("r").alias("r"))
    active = latest.where("r.statecode = 0").select(
        "contactid", "r.fullname", "r.emailaddress1", "r.telephone1", F.col("r._parentcustomerid_value").alias("accountid")
    )
    customers = read_table(spark, tables_dir, "state_establishment").groupBy(F.col("id").alias("__id")).agg(F.min("cnpj").alias("cnpj"))
    # contacts without a customer get a key of their own, which matches nothing and spreads them over all tasks
    customer = F.coalesce("accountid", F.concat(F.lit("none:"), "contactid"))
    directory = active.join(customers, customer == F.col("__id"), "left").drop("__id")
    path = workspace_path(spark, "crm", "contact_directory", new_run_id())
    write_table(directory, path)
    return spark.read.schema(directory.schema).parquet(path)


CRM_CONTACT_DIRECTORY_SQL = """
WITH p AS (
  SELECT fetched_at, page_id, from_json(body, '{"value":[{"contactid":"VARCHAR","fullname":"VARCHAR",
    "emailaddress1":"VARCHAR","telephone1":"VARCHAR","_parentcustomerid_value":"VARCHAR","statecode":"INTEGER",
    "modifiedon":"VARCHAR"}]}').value AS v
  FROM crm_set_pages WHERE entity_set = 'contacts'
),
r AS (SELECT fetched_at, page_id, unnest(v) AS rec, generate_subscripts(v, 1) AS place FROM p),
latest AS (
  SELECT rec FROM r WHERE rec.contactid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rec.contactid ORDER BY CAST(rec.modifiedon AS TIMESTAMPTZ) DESC NULLS LAST,
                             fetched_at DESC, page_id DESC, place DESC) = 1
)
SELECT rec.contactid, rec.fullname, rec.emailaddress1, rec.telephone1, rec._parentcustomerid_value AS accountid, cnpj
FROM latest LEFT JOIN (SELECT id, min(cnpj) AS cnpj FROM state_establishment GROUP BY id) ON rec._parentcustomerid_value = id
WHERE rec.statecode = 0
"""


# Requests as users of the CRM write them: entity set, fields, filter text.
REQUESTS = (
    ("accounts", "name,accountnumber", "statecode eq 0 and contains(name,'LTDA')"),
    ("accounts", "accountid", "not (statecode eq 0 or accountnumber eq null)"),
    ("contacts", "fullname,emailaddress1", "telephone1 eq null or modifiedon ge 2024-01-01T00:00:00Z and statecode ne 0"),
    ("systemusers", "fullname", "isdisabled eq false and fullname ne 'D''Avila'"),
)


def answer_crm_requests(spark: SparkSession, tables_dir: str, requests: Sequence[tuple[str, str, str]] = REQUESTS) -> DataFrame:
    """``(request, values)``: the answers to numbered requests from the exported pages instead of the remote service."""
    for _, _, filter_text in requests:
        read_filter(filter_text)  # refuse malformed text before touching any data
    pages = read_table(spark, tables_dir, PAGES_TABLE).unionByName(read_table(spark, tables_dir, SET_PAGES_TABLE))
    answers = [spark.createDataFrame([], "request int, values array<string>")]
    for number, (entity_set, fields, filter_text) in enumerate(requests, 1):
        found = answer_request(pages, entity_set, fields.split(","), filter_text)
        answers.append(found.select(F.lit(number).alias("request"), F.array(*[F.col(f"`{f}`") for f in found.columns]).alias("values")))
    return reduce(DataFrame.unionByName, answers)


ANSWER_CRM_REQUESTS_SQL = """
WITH p AS (
  SELECT entity_set, from_json(body, '{"value":["JSON"]}').value AS v
  FROM (SELECT * FROM crm_pages UNION ALL SELECT * FROM crm_set_pages)
  QUALIFY row_number() OVER (PARTITION BY entity_set, page_no ORDER BY fetched_at, page_id) = 1
),
r AS (SELECT entity_set, unnest(v) AS j FROM p),
f AS (
  SELECT entity_set, j ->> 'name' AS name, j ->> 'accountnumber' AS accountnumber, j ->> 'accountid' AS accountid,
         j ->> 'statecode' AS statecode, j ->> 'fullname' AS fullname, j ->> 'emailaddress1' AS mail, j ->> 'telephone1' AS phone,
         j ->> 'isdisabled' AS disabled, CAST(j ->> 'modifiedon' AS TIMESTAMPTZ) AS modified
  FROM r
)
SELECT 1 AS request, [name, accountnumber] AS values FROM f WHERE entity_set = 'accounts' AND statecode = '0' AND contains(name, 'LTDA')
UNION ALL SELECT 2, [accountid] FROM f WHERE entity_set = 'accounts' AND statecode IS DISTINCT FROM '0' AND accountnumber IS NOT NULL
UNION ALL SELECT 3, [fullname, mail] FROM f WHERE entity_set = 'contacts'
  AND (phone IS NULL OR (coalesce(modified >= TIMESTAMPTZ '2024-01-01 00:00:00+00', false) AND statecode IS DISTINCT FROM '0'))
UNION ALL SELECT 4, [fullname] FROM f WHERE entity_set = 'systemusers' AND disabled = 'false' AND fullname IS DISTINCT FROM 'D''Avila'
"""


_RECORD_TYPE = (
    '{"value":[{"@odata.etag":"VARCHAR","accountid":"VARCHAR","name":"VARCHAR","accountnumber":"VARCHAR",'
    '"statecode":"INTEGER","statuscode":"INTEGER","modifiedon":"VARCHAR","address1_city":"VARCHAR"}]}'
)

CRM_RECORDS_SQL = f"""
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_set, page_no ORDER BY fetched_at, page_id) AS rn
    FROM crm_pages WHERE entity_set = 'accounts') WHERE rn = 1
)
SELECT page_no, fetched_at, unnest(from_json(body, '{_RECORD_TYPE}').value) AS rec FROM p
"""

SCAN_PAGED_JSON_SQL = f"""
SELECT page_no, rec.accountid, rec.name, rec.accountnumber, rec.statecode, rec.statuscode,
       CAST(CAST(rec.modifiedon AS TIMESTAMPTZ) AS TIMESTAMP) AS modifiedon, rec.address1_city,
       rec."@odata.etag" AS etag
FROM ({CRM_RECORDS_SQL})
"""

STREAM_CRM_PAGES_SQL = SCAN_PAGED_JSON_SQL

SCAN_PAGED_JSON_SUBSET_SQL = f"""
SELECT rec.accountid, rec.accountnumber FROM ({CRM_RECORDS_SQL}) WHERE rec.statecode = 1
"""

FETCH_CRM_ACCOUNTS_SQL = f"""
SELECT rec.name, rec.accountnumber FROM ({CRM_RECORDS_SQL}) WHERE rec.statecode = 0
"""

CRM_ACCOUNTS_LATEST_SQL = f"""
WITH r AS (
  SELECT rec.accountid, rec.name, rec.accountnumber, rec.statecode,
         CAST(CAST(rec.modifiedon AS TIMESTAMPTZ) AS TIMESTAMP) AS modifiedon, fetched_at, page_no
  FROM ({CRM_RECORDS_SQL}) WHERE rec.accountid IS NOT NULL
)
SELECT accountid, name, accountnumber, statecode, modifiedon FROM (
  SELECT *, row_number() OVER (PARTITION BY accountid
                               ORDER BY modifiedon DESC NULLS LAST, fetched_at DESC, page_no DESC) AS rn FROM r
) WHERE rn = 1
"""


# --- CRM against the stored establishments and the lake -------------------------------

NO_STATE_RECORD = "NO_STATE_RECORD"
NO_TAX_ID = "NO_TAX_ID"
TAX_ID_MISMATCH = "TAX_ID_MISMATCH"
NOT_IN_LAKE = "NOT_IN_LAKE"


def crm_establishment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active CRM accounts whose link to the stored establishment or to the lake is broken.

    Each current CRM account (latest version per account id, statecode 0) is
    looked up by its id among the stored establishments and, through the stored
    tax id, among the establishments of the latest lake snapshot.  The first
    problem found is reported: no stored record with that id, no tax id in the
    CRM, a tax id different from the stored one (after zero padding is
    removed), or a stored establishment the latest snapshot no longer has.
    """
    pages = read_table(spark, tables_dir, PAGES_TABLE)
    current = latest_records(crm_pages_records(pages)).where(F.col("statecode") == F.lit(0))
    stored = (
        read_table(spark, tables_dir, "state_establishment")
        .select(F.col("id").alias("__sid"), F.col("cnpj"))
        .distinct()
    )
    lake_keys = (
        select_snapshot(read_lake(spark, tables_dir))
        .where(F.col("num_cpfcnpj14").isNotNull())
        .select(normalize_code("num_cpfcnpj14").alias("__lake_key"))
        .distinct()
    )
    # the stored establishments meet the lake first, those without a tax id aside: no join has NULL keys
    keyed = stored.withColumn("__state_key", normalize_code("cnpj"))
    in_lake = keyed.where(F.col("cnpj").isNotNull()).join(lake_keys, F.col("__state_key") == F.col("__lake_key"), "left")
    known = in_lake.unionByName(keyed.where(F.col("cnpj").isNull()), allowMissingColumns=True)
    checked = current.join(known, F.col("accountid") == F.col("__sid"), "left")
    issue = (
        F.when(F.col("__sid").isNull(), F.lit(NO_STATE_RECORD))
        .when(F.col("accountnumber").isNull(), F.lit(NO_TAX_ID))
        .when(
            ~F.coalesce(normalize_code("accountnumber") == F.col("__state_key"), F.lit(False)),
            F.lit(TAX_ID_MISMATCH),
        )
        .when(F.col("__lake_key").isNull(), F.lit(NOT_IN_LAKE))
    )
    return checked.select("accountid", "accountnumber", "cnpj", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


CRM_ESTABLISHMENT_DRIFT_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY accountid
                                 ORDER BY modifiedon DESC NULLS LAST, fetched_at DESC, page_no DESC) AS rn
    FROM (SELECT rec.accountid, rec.accountnumber, rec.statecode,
                 CAST(CAST(rec.modifiedon AS TIMESTAMPTZ) AS TIMESTAMP) AS modifiedon, fetched_at, page_no
          FROM ({CRM_RECORDS_SQL}) WHERE rec.accountid IS NOT NULL)
  ) WHERE rn = 1 AND statecode = 0
),
stored AS (SELECT DISTINCT id AS sid, cnpj FROM state_establishment),
lake_keys AS (
  SELECT DISTINCT {norm("num_cpfcnpj14")} AS lake_key FROM customer_lake
  WHERE anomesdia = (SELECT max(anomesdia) FROM customer_lake) AND num_cpfcnpj14 IS NOT NULL
),
j AS (
  SELECT l.accountid, l.accountnumber, s.cnpj, s.sid, {norm("s.cnpj")} AS state_key, k.lake_key
  FROM latest l LEFT JOIN stored s ON l.accountid = s.sid
  LEFT JOIN lake_keys k ON {norm("s.cnpj")} = k.lake_key
),
t AS (
  SELECT accountid, accountnumber, cnpj,
         CASE WHEN sid IS NULL THEN 'NO_STATE_RECORD'
              WHEN accountnumber IS NULL THEN 'NO_TAX_ID'
              WHEN NOT coalesce({norm("accountnumber")} = state_key, false) THEN 'TAX_ID_MISMATCH'
              WHEN lake_key IS NULL THEN 'NOT_IN_LAKE' END AS issue
  FROM j
)
SELECT * FROM t WHERE issue IS NOT NULL
"""
