"""Establishments that probably only changed their tax id between two snapshots.

A diff reports them as a delete and an unrelated insert.  Here vanished and new
establishments are paired by name, the closest first, and each takes part in one
pair at most.

Names within the allowed distance share a piece.  A vanished establishment's name is
cut into pieces of four characters, of which so many are looked up among the new names
that edits cannot have touched them all; the rarest pieces are chosen, since endings
like the legal form say little.  Establishments of one name are paired in the order of
their ids, without comparing all of them.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.codes import normalize_code
from snapdiff.operators.dedupe import dedupe_by_key
from snapdiff.operators.snapshot import SNAPSHOT_COLUMN, snapshot_dates
from snapdiff.plans import entities as E
from snapdiff.sources.sinks import written
from snapdiff.sources.tables import read_lake

PIECE = 4
SHARE = 10  # one edit is allowed for so many characters of the longer name
PAIR = "old_id string, new_id string, old_name string, new_name string, distance int"


def clean_name(name: str | None) -> str:
    """The name in capitals without accents and punctuation."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c) != "Mn").upper()
    return " ".join("".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain).split())


def pieces(name: str) -> list[tuple[str, int]]:
    """The name's pieces and their numbers; a name shorter than one is its own piece."""
    return [(name[i : i + PIECE], i // PIECE) for i in range(0, len(name) - PIECE + 1, PIECE)] or [("=" + name, 0)]


def places(name: str) -> list[tuple[str, int]]:
    """Every piece that another name within the allowed distance may share with this one."""
    edits = len(name) // (SHARE - 1)
    found = {
        (name[at : at + PIECE], number)
        for at in range(len(name) - PIECE + 1)
        for number in range(max(0, -((edits - at) // PIECE)), (at + edits) // PIECE + 1)
    }
    return sorted(found) or [("=" + name, 0)]


def _clean(name: Column) -> Column:
    @F.arrow_udf(T.StringType())
    def clean(names: pa.Array) -> pa.Array:
        return pa.array([clean_name(n) for n in names.to_pylist()], pa.string())

    return clean(name)


def _cut(name: Column, how) -> Column:
    piece = T.ArrayType(T.StructType([T.StructField("piece", T.StringType()), T.StructField("number", T.IntegerType())]))

    @F.arrow_udf(piece)
    def cut(names: pa.Array) -> pa.Array:
        return pa.array([[{"piece": p, "number": n} for p, n in how(name)] for name in names.to_pylist()], pa.list_(pa.struct([("piece", pa.string()), ("number", pa.int32())])))

    return cut(name)


def close_names(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(old_id, new_id, distance)`` of all rows ``(id, clean)`` whose names are close enough."""
    wanted = new.select("id", "clean", F.explode(_cut(F.col("clean"), places)).alias("p")).select("id", "clean", "p.*")
    common = wanted.groupBy("piece", "number").agg(F.count("*").alias("n"))
    offered = old.select("id", "clean", F.explode(_cut(F.col("clean"), pieces)).alias("p")).select("id", "clean", "p.*")
    rarest = Window.partitionBy("id").orderBy(F.coalesce("n", F.lit(0)), "number")
    ranked = offered.join(common, ["piece", "number"], "left").withColumn("rank", F.row_number().over(rarest))
    chosen = ranked.where(F.col("rank") <= F.floor(F.length("clean") / (SHARE - 1)) + 1).drop("n", "rank")
    met = chosen.withColumnsRenamed({"id": "old_id", "clean": "old"}).join(wanted.withColumnsRenamed({"id": "new_id", "clean": "new"}), ["piece", "number"])
    close = met.select("old_id", "new_id", "old", "new").distinct().withColumn("distance", F.levenshtein("old", "new"))
    return close.where(F.col("distance") * SHARE <= F.greatest(F.length("old"), F.length("new"))).select("old_id", "new_id", "distance")


def pair_closest(pairs: DataFrame) -> DataFrame:
    """Of ``(old_id, new_id, distance)`` the pairs kept when the closest go first and no id is used twice.

    A pair that comes first for both its ids is kept whatever happens elsewhere, so
    all such pairs are kept at once, and the rest is looked at again without them.
    """
    rank = F.struct("distance", "old_id", "new_id")
    left, kept = written(pairs, "close-names"), pairs.limit(0)
    while not left.isEmpty():
        first_old = left.groupBy("old_id").agg(F.min(rank).alias("best")).select("best.*")
        first_new = left.groupBy("new_id").agg(F.min(rank).alias("best")).select("best.*")
        sure = written(first_old.join(first_new, ["old_id", "new_id", "distance"], "left_semi"), "sure-pairs")
        kept = kept.unionByName(sure)
        left = written(left.join(sure.select("old_id"), "old_id", "left_anti").join(sure.select("new_id"), "new_id", "left_anti"), "open-pairs")
    return kept


def pair_renumbered(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs of vanished and new establishments ``(id, name)`` with nearly the same name.

    Rows without a name, or with one of punctuation only, take no part.
    """
    named = lambda rows, tag: written(rows.withColumn("clean", _clean(F.col("name"))).where("clean <> ''"), tag)
    old, new = named(old, "vanished"), named(new, "appeared")
    turn = F.row_number().over(Window.partitionBy("clean").orderBy("id"))
    one, other = old.select("clean", F.col("id").alias("old_id"), turn.alias("turn")), new.select("clean", F.col("id").alias("new_id"), turn.alias("turn"))
    same = written(one.join(other, ["clean", "turn"]).select("old_id", "new_id", F.lit(0).alias("distance")), "same-names")
    rest_old = old.join(same.select(F.col("old_id").alias("id")), "id", "left_anti")
    rest_new = new.join(same.select(F.col("new_id").alias("id")), "id", "left_anti")
    found = same.unionByName(pair_closest(close_names(rest_old, rest_new)))
    names = lambda rows, side: rows.select(F.col("id").alias(f"{side}_id"), F.col("name").alias(f"{side}_name"))
    return found.join(names(old, "old"), "old_id").join(names(new, "new"), "new_id").select("old_id", "new_id", "old_name", "new_name", "distance")


def changed_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments of the two latest snapshots that probably only changed their tax id."""
    lake = read_lake(spark, tables_dir)
    days = snapshot_dates(lake)[-2:]
    if len(days) < 2:
        return spark.createDataFrame([], PAIR)
    keyed = lake.where(F.col(SNAPSHOT_COLUMN).isin(*days) & F.col("num_cpfcnpj14").isNotNull()).withColumn("key", normalize_code("num_cpfcnpj14"))
    held = dedupe_by_key(keyed, [SNAPSHOT_COLUMN, "key"], E.ESTABLISHMENT.dedupe_order)
    row = F.struct(SNAPSHOT_COLUMN, F.col("num_cpfcnpj14").alias("id"), F.col("des_nome_cliente_razao_social").alias("name"))
    alone = written(held.groupBy("key").agg(F.count("*").alias("n"), F.min(row).alias("row")).where("n = 1").select("row.*"), "one-sided")
    old, new = (alone.where(F.col(SNAPSHOT_COLUMN) == F.lit(d)).select("id", "name") for d in days)
    return pair_renumbered(old, new)
