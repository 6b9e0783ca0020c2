"""How the filters of a text corpus interact: what each removes in every order, and its fair share.

Filters form a game: a coalition of filters is worth the documents that at
least one of them removes.  The Hart-Mas-Colell potential of a coalition
follows from its worth and the potentials of the coalitions with one filter
less.  A filter's Shapley value is the potential of all filters minus that of
all others.  What a filter removes at a step of an order is the difference in
worth between two coalitions.

Documents are reduced to counts per part and set of failed filters before
anything else, so the recursion runs on at most 32 rows a part.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
ORDERS = 120
WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
MARKUP = r"[#$%&*|]"
MEASURES = ("documents", "good", "toxic")
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column, words: Column) -> Column:
    """Which filters a text fails by itself, as bits: A too short, B repetitive, C capitals, D markup characters."""
    size = F.size(words)
    fails = [
        size < MIN_WORDS,
        F.size(F.array_distinct(words)) * 100 < size * MIN_DISTINCT_PERCENT,
        F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * MAX_CAPITALS_PERCENT,
        text.rlike(MARKUP),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, documents, good, toxic)``: documents per language and set of failed filters.

    A copy (filter E) is a document whose text one with a smaller id has.  Only
    the first document of each text is no copy, so those are counted and the
    copies are the difference to all documents: thousands of equal texts
    collapse before any shuffle.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    marked = marked.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    marked = marked.select("doc_id", "part", F.sha2("text", 256).alias("digest"), text_failures(F.col("text"), F.col("words")).alias("failed"))
    known = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = marked.join(known, "doc_id", "left").withColumns({m: F.coalesce(m, F.lit(0)) for m in ("good", "toxic")})
    kind = ["part", "failed", "good", "toxic"]
    # of equal texts the smallest id comes first, and rows without an id last
    first = marked.groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *kind)).alias("first"))
    everyone = marked.groupBy(kind).agg(F.count("*").alias("all"))
    originals = first.select("first.*").groupBy(kind).agg(F.count("*").alias("originals"))
    both = everyone.join(originals, kind, "left").withColumn("originals", F.coalesce("originals", F.lit(0)))
    copied = F.array(
        F.struct(F.col("failed"), F.col("originals").alias("n")),
        F.struct((F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"), (F.col("all") - F.col("originals")).alias("n")),
    )
    split = both.select("part", "good", "toxic", F.explode(copied).alias("c")).select("part", "good", "toxic", "c.*")
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def coalition_worths(failed: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For every coalition of filters the documents that at least one of them removes."""
    coalitions = np.arange(ALL + 1)
    return ((coalitions[:, None] & failed) > 0) @ count


def potentials(worth: np.ndarray) -> np.ndarray:
    """The Hart-Mas-Colell potential of every coalition, times the number of orders, which keeps it whole."""
    out = np.zeros_like(worth)
    for coalition in range(1, len(worth)):
        members = [1 << i for i in range(coalition.bit_length()) if coalition >> i & 1]
        out[coalition] = (ORDERS * worth[coalition] + sum(out[coalition - m] for m in members)) // len(members)
    return out


def order_report(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of the filters for one part."""
    part, failed = counts["part"].iloc[0], counts["failed"].to_numpy()
    worth, good, toxic = (coalition_worths(failed, counts[m].to_numpy(np.int64)) for m in MEASURES)
    total, potential = int(counts["documents"].sum()), potentials(worth)
    rows = []
    for order in permutations(range(len(FILTERS))):
        before, name = 0, "".join(FILTERS[i] for i in order)
        for step, i in enumerate(order, 1):
            after, others = before | 1 << i, ALL - (1 << i)
            removed = worth[after] - worth[before]
            rows.append((
                part, name, step, total - worth[after], removed, worth[1 << i] - removed, worth[ALL] - worth[others],
                good[after] - good[before], toxic[after] - toxic[before], potential[ALL] - potential[others],
            ))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the five filters and step, with what the step's filter does there.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  A NULL text counts as empty and a NULL language
    as the part ''.  Documents without a label are neither good nor toxic; of
    repeated labels any 1 counts.  Of rows that repeat an id and a text one is
    the original and the others are copies.  Rows without an id have no label
    and count as later than all others.  Other columns are ignored, and an
    empty table gives an empty result.  ``shapley`` is the filter's Shapley
    value times the 120 orders.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(order_report, REPORT)
