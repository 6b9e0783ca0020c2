"""Customers among themselves and over time: groups that share accounts, and moves between portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.codes import is_digit_code, normalize_code
from snapdiff.functions.keys import account_number, key_is_complete
from snapdiff.operators.components import connected_components
from snapdiff.operators.snapshot import SNAPSHOT_COLUMN, select_snapshot, snapshot_dates
from snapdiff.plans.sql import norm
from snapdiff.sources.tables import read_lake

PORTFOLIO_COLUMNS = ("des_segmentacao", "cod_hierarquia_gq_segmento", "cod_hierarquia_plataforma", "cod_hierarquia_gerente")


def group_customers(snapshot: DataFrame) -> DataFrame:
    """``(customer, group_id, group_customers, group_companies)``: customers tied by shared accounts, directly or through others.

    Everyone on an account is linked to its first customer, so an account of many
    customers gives one link for each instead of all their pairs.  Text that is no
    code names no account.  ``group_id`` is the group's smallest customer.
    """
    rows = snapshot.where(F.col("num_cpfcnpj14").isNotNull()).select(
        normalize_code("num_cpfcnpj14").alias("customer"),
        normalize_code("num_cpfcnpj").alias("company"),
        normalize_code("num_agencia").alias("branch"),
        normalize_code(account_number("num_conta", "num_conta_dac")).alias("number"),
    )
    held = rows.where(is_digit_code("branch") & is_digit_code("number")).select("branch", "number", "customer").distinct()
    shared = held.groupBy("branch", "number").agg(F.min("customer").alias("first"), F.max("customer").alias("last"))
    links = held.join(shared.where("first < last"), ["branch", "number"]).where("customer <> first").select("customer", "first").distinct()
    tied = connected_components(links, "customer", "first").withColumnRenamed("node", "customer")
    members = rows.select("customer", "company").distinct().join(tied, "customer", "left")
    members = members.withColumn("component", F.coalesce("component", "customer"))
    groups = members.groupBy("component").agg(
        F.min("customer").alias("group_id"),
        F.count_distinct("customer").alias("group_customers"),
        F.count_distinct("company").alias("group_companies"),
    )
    return members.select("customer", "component").distinct().join(groups, "component").drop("component")


def customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customers tied by shared accounts in the latest snapshot; groups of several companies are worth a look."""
    return group_customers(select_snapshot(read_lake(spark, tables_dir)))


def portfolio_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers moved from one portfolio to another between each snapshot and the one before it.

    Newcomers move from NULL and leavers to NULL.  A customer that left several
    portfolios or joined several moves from each to each.
    """
    lake = read_lake(spark, tables_dir)
    dates = snapshot_dates(lake)
    places = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    segment_name, segment, platform, manager = PORTFOLIO_COLUMNS
    portfolio = F.array(F.col(segment_name), F.col(segment), normalize_code(platform), normalize_code(manager))
    held = (
        lake.where(key_is_complete(["num_cpfcnpj14", *PORTFOLIO_COLUMNS]))
        .select(F.array_position(places, F.col(SNAPSHOT_COLUMN)).alias("place"), normalize_code("num_cpfcnpj14").alias("customer"), portfolio.alias("portfolio"))
        .distinct()
    )
    # each snapshot is the newer one of its own comparison and the older one of the next
    roles = F.array(F.struct("place", F.lit(True).alias("newer")), F.struct((F.col("place") + 1).alias("place"), F.lit(False).alias("newer")))
    compared = held.select("customer", "portfolio", F.explode(roles).alias("role")).where(F.col("role.place").between(2, len(dates)))
    changed = compared.groupBy("role.place", "customer", "portfolio").agg(F.min("role.newer").alias("joined"), F.max("role.newer").alias("stayed"))
    changed = changed.where(F.col("joined") == F.col("stayed"))
    left = changed.where(~F.col("joined")).select("place", "customer", F.col("portfolio").alias("from_portfolio"))
    joined = changed.where("joined").select("place", "customer", F.col("portfolio").alias("to_portfolio"))
    moves = left.join(joined, ["place", "customer"], "full_outer").groupBy("place", "from_portfolio", "to_portfolio").agg(F.count("*").alias("customers"))
    return moves.select(F.get(places, F.col("place") - 1).alias(SNAPSHOT_COLUMN), "from_portfolio", "to_portfolio", "customers")


PORTFOLIO_MOVES_SQL = f"""
WITH d AS (SELECT anomesdia, lag(anomesdia) OVER (ORDER BY anomesdia) AS before FROM (SELECT DISTINCT anomesdia FROM customer_lake)),
h AS (
  SELECT DISTINCT anomesdia, {norm("num_cpfcnpj14")} AS customer,
         [des_segmentacao, cod_hierarquia_gq_segmento, {norm("cod_hierarquia_plataforma")}, {norm("cod_hierarquia_gerente")}] AS p
  FROM customer_lake WHERE num_cpfcnpj14 IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in PORTFOLIO_COLUMNS)}
),
n AS (SELECT d.anomesdia, customer, p FROM h JOIN d USING (anomesdia) WHERE before IS NOT NULL),
o AS (SELECT d.anomesdia, customer, p FROM h JOIN d ON h.anomesdia = before),
j AS (SELECT * FROM n EXCEPT SELECT * FROM o),
l AS (SELECT * FROM o EXCEPT SELECT * FROM n)
SELECT anomesdia, l.p AS from_portfolio, j.p AS to_portfolio, count(DISTINCT customer) AS customers
FROM l FULL JOIN j USING (anomesdia, customer) GROUP BY ALL
"""
