"""Mixing sources to target weights.

Each source gets a share of the mix by its weight, but never more than a
number of repetitions of what it holds; what such a source cannot take goes to
the others by weight, until every target is feasible.  The documents of a
source then repeat whole as often as its target allows, and a seeded order of
its documents decides which of them fill the remaining fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
SEED = 17
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """``(source, source_size, target)``: the water level at which capped shares add up to the wanted total.

    ``sizes`` has ``source`` and ``size``.  Sources take the weights in turn,
    ordered by code point with NULL last.  Sources are sorted by the level at
    which they reach their cap; the level is the one that the sources behind
    can still share.  The windows run over one small row per source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.lit([float(w) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * total_share - F.col("clamped")) / F.col("open_weight")
    return (
        total.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("clamped", F.sum("cap").over(by_cap) - F.col("cap"))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(by_cap) + F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))
    )


def _draw(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(doc_id, F.lit(seed))


def mixing_plan(sizes: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """Per source: size, target, whole repetitions, and the draw up to which documents repeat once more.

    ``sizes`` has ``source``, ``draw`` and ``size``.  Sizes are added up over
    slices of the draws first, so that only the one slice in which the target
    is reached is put in order; a source with most of the documents costs no
    task more than others.
    """
    targets = source_targets(sizes, **shares)
    cut = targets.withColumn("whole", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))).withColumn(
        "rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    )
    # a rest that rounds up to the whole source is one more repetition
    full = (F.col("rest") == F.col("source_size")) & (F.col("rest") > 0)
    cut = cut.withColumns({"whole": F.col("whole") + full.cast("long"), "rest": F.when(full, F.lit(0)).otherwise(F.col("rest")).cast("long")})
    cut = stage(cut, "targets")
    named = lambda df: df.withColumnRenamed("source", "of")
    slice_of = F.shiftright("draw", 64 - BUCKET_BITS)
    slices = sizes.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    last = (
        slices.withColumn("upto", upto)
        .join(named(cut), F.col("source").eqNullSafe(F.col("of")))
        .filter("upto > rest and upto - size <= rest")
        .select("of", "slice", (F.col("rest") - F.col("upto") + F.col("size")).alias("room"))
    )
    inside = sizes.withColumn("own_slice", slice_of).join(
        last, F.col("source").eqNullSafe(F.col("of")) & (F.col("own_slice") == F.col("slice"))
    )
    draws = inside.groupBy("of", "draw", "room").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("of").orderBy("draw"))
    edge = (
        draws.withColumn("upto", upto)
        .filter("upto > room and upto - size <= room")
        .select("of", F.col("draw").alias("edge"), ((F.col("room") - F.col("upto") + F.col("size")) / F.col("size")).alias("part"))
    )
    return cut.join(edge, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def once_more(size: Column, draw: Column) -> Column:
    """Words taken of a document beyond its whole repetitions, given its source's plan on the same row."""
    part = F.floor(size * F.col("part"))
    return F.when(draw < F.col("edge"), size).when(draw == F.col("edge"), part).otherwise(F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs``.

    The words taken of a source add up to its target; at most one document per
    source is taken in part.  NULL texts and texts without words have size 0
    and nothing is taken of them; documents without a source form a source of
    their own; rows that repeat an id share its draw.  The same input always
    gives the same mix.
    """
    sizes = stage(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(F.col("doc_id"), seed).alias("draw")), "sizes"
    )
    plan = stage(mixing_plan(sizes, seed, **shares), "plan").withColumnRenamed("source", "of")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + once_more(F.col("size"), F.col("draw"))).alias("taken")
    )


def mixed_documents(docs: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """The mix itself: every document as often as taken, with the columns of ``docs``.

    A document taken in part keeps that many of its words, joined by spaces.
    Documents of which nothing is taken are left out.
    """
    texts = docs.select(F.struct(*docs.columns).alias("doc"))
    text, source = F.col("doc.text"), F.col("doc.source")
    sized = texts.withColumn("size", word_count(text)).withColumn("draw", _draw(F.col("doc.doc_id"), seed))
    sizes = stage(sized.select(source.alias("source"), "size", "draw"), "sizes")
    plan = stage(mixing_plan(sizes, seed, **shares), "plan")
    size, words = F.col("size"), F.col("words")
    copies = F.concat(F.array_repeat(size, F.col("whole").cast("int")), F.array(once_more(size, F.col("draw"))))
    part = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), words.cast("int")), " ")
    mixed = (
        sized.join(plan, source.eqNullSafe(F.col("source")))
        .withColumn("words", F.explode(copies))
        .filter("words > 0")
        .withColumn("doc", F.when(words == size, F.col("doc")).otherwise(F.col("doc").withField("text", part)))
    )
    return mixed.select("doc.*")
