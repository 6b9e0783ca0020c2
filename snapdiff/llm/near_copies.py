"""Near copies of documents: SimHash fingerprints of word shingles, compared exactly in tiles.

A fingerprint has 64 bits; a bit is set when more than half of the hashes of
the document's shingles have it set.  Documents whose fingerprints differ in
few bits are near copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.staging import stage
from snapdiff.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PARTS = 4
PART_BITS = 64 // PARTS
TILE = 16_384
BLOCK = 1 << 17


def shingle_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased text's word shingles as an unsigned number; 0 without words."""
    from xxhash import xxh64_intdigest

    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words)), strict=False) if len(tokens) >= words else [tokens]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((shingle_fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[i]`` and ``b[i]`` for every i; ``parent`` maps each member to its group's first."""
    while True:
        top_a, top_b = parent[a], parent[b]
        apart = top_a != top_b
        if not apart.any():
            return parent
        a, b, top_a, top_b = a[apart], b[apart], top_a[apart], top_b[apart]
        np.minimum.at(parent, np.maximum(top_a, top_b), np.minimum(top_a, top_b))
        while not np.array_equal(above := parent[parent], parent):
            parent = above


def tile_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles that lie within ``max_bits``, at most one per fingerprint."""
    parent = None
    rows = max(1, BLOCK // len(right))
    for start in range(0, len(left), rows):
        near = np.bitwise_count(left[start : start + rows, None] ^ right) <= max_bits
        if near.any():
            i, j = np.nonzero(near)
            if parent is None:
                parent = np.arange(len(left) + len(right))
            parent = unite(parent, i + start, j + len(left))
    if parent is None:
        return left[:0], left[:0]
    both = np.concatenate([left, right])
    a, b = both, both[parent]
    return a[a != b], b[a != b]


def fingerprint_links(fingerprints: DataFrame, column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links that connect exactly the distinct fingerprints reachable in steps of ``max_bits``.

    Fingerprints are laid out in tiles by the population counts of their four
    16-bit parts.  Two fingerprints can only be within the radius if those
    counts differ by no more than it in total, so only such tile pairs meet,
    and there every pair is compared.  A tile holds about ``TILE`` fingerprints
    at most: crowded counts get several tiles.  The counts have at most 17**4
    combinations, which bounds the broadcast table of tiles per combination.
    """
    bits = F.col(column)
    part = [F.bit_count(F.shiftrightunsigned(bits, PART_BITS * i).bitwiseAND((1 << PART_BITS) - 1)) for i in range(PARTS)]
    base = PART_BITS + 1 + max_bits  # so wide that a step beyond a part's range meets no code
    code = sum((p * base**i for i, p in enumerate(part)), F.lit(0)).cast("int")
    rows = fingerprints.select(bits.alias("bits"), code.alias("counts"))
    crowd = rows.groupBy("counts").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    crowd = stage(crowd, "tile-counts")
    tiles = (
        rows.join(F.broadcast(crowd), "counts")
        .groupBy("counts", F.pmod(F.xxhash64("bits"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list("bits").alias("members"))
    )
    tiles = stage(tiles, "tiles")
    near = [d for d in product(range(-max_bits, max_bits + 1), repeat=PARTS) if sum(map(abs, d)) <= max_bits]
    steps = sorted(step for d in near if (step := sum(n * base**i for i, n in enumerate(d))) >= 0)
    partners = (
        tiles.select(F.col("counts").alias("own"), F.col("tile").alias("own_tile"), F.col("members").alias("left"), F.explode(F.lit(steps)).alias("step"))
        .withColumn("counts", F.col("own") + F.col("step"))
        .join(F.broadcast(crowd), "counts")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .filter("own <> counts or own_tile <= tile")
        .join(tiles.withColumnRenamed("members", "right"), ["counts", "tile"])
        .select("left", "right")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.split(side.values.to_numpy().view(np.uint64), side.offsets.to_numpy())[1:-1] for side in batch.columns
            )
            found = [tile_links(a, b, max_bits) for a, b in zip(left, right, strict=True)]
            ends = [np.concatenate([pair[side] for pair in found]).view(np.int64) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    return partners.mapInArrow(compare, "a long, b long")


def near_copy_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row: the smallest id reachable through near copies.

    NULL and empty texts have fingerprint 0 and link like any other.  A row
    without an id keeps a NULL id and gets its group's smallest id.  Rows that
    repeat an id each keep their row.  An empty table gives an empty result.
    """
    rows = stage(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint_column(F.col(text_column), words).alias("bits")), "fingerprints"
    )
    firsts = stage(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stage(fingerprint_links(firsts, "bits", max_bits), "near-copies")
    group = connected_components(links, "a", "b").withColumnRenamed("node", "bits")
    grouped = firsts.join(group, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("bits", "component_id")
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Documents without an id stay; of rows that repeat an id, one stays.
    """
    groups = stage(near_copy_groups(docs, words=words, max_bits=max_bits).filter("doc_id is not null"), "groups")
    copies = groups.filter("doc_id <> component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    repeated = stage(repeated.filter("rows > 1"), "repeated-ids")
    single = docs.join(copies.unionByName(repeated.select("doc_id")), "doc_id", "left_anti")
    again = docs.join(repeated.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return single.unionByName(again.dropDuplicates(["doc_id"])).select(docs.columns)
