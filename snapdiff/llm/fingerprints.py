"""SimHash fingerprints of whole documents, and a search for near ones.

Every distinct word of a text votes on each bit of the fingerprint with the
bits of its hash, long words more than short ones, which are common.  Texts
that share much of their vocabulary agree in most bits.  The search cuts
fingerprints into blocks; whatever lies within the radius differs in few bits of
some block.  With one table per block, a query finds every match under its own
blocks and those with that few bits flipped.  What meets under a block is compared
in the task, tile by tile, and only counts leave it.  The larger the index, the
longer the blocks, so that unrelated fingerprints rarely meet.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.staging import CACHE_LIMIT, process_cache, stage

BITS = 256
LONGS = BITS // 64
#: Of 44 pairs of texts that share four fifths of their five-word passages or more, half differed in up to 17 bits and all
#: but one in up to 35.
RADIUS = 35
MOST_FLIPS = 3
LEAST_BLOCKS = 5  # so that a block and its number fit a long
TILE = 4_096
COMPARISON = 0.02  # what comparing two fingerprints costs, as a share of moving one
PAIRS_AT_ONCE = 1 << 18
DOCS_PER_RANGE = 1_500


class WordHashes(dict):
    """256 hash bits of each word."""

    def __missing__(self, word: str) -> bytes:
        from xxhash import xxh3_128_digest

        data = word.encode("utf-8", "replace")
        self[word] = value = xxh3_128_digest(data, 1) + xxh3_128_digest(data, 2)
        return value


def word_votes(text: str | None) -> np.ndarray:
    """The fingerprint of a text as bytes; all zero without words."""
    hashes = process_cache("word-hashes", WordHashes)
    if len(hashes) > CACHE_LIMIT:
        hashes.clear()
    words = list(set((text or "").split()))
    if not words:
        return np.zeros(BITS // 8, np.uint8)
    bits = np.unpackbits(np.frombuffer(b"".join(map(hashes.__getitem__, words)), np.uint8).reshape(-1, BITS // 8), axis=1)
    weight = np.fromiter(map(len, words), np.float32, len(words)) ** 2
    return np.packbits(weight @ bits.astype(np.float32) * 2 > weight.sum())


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal bits."""
    return 1 - int(np.bitwise_count(a ^ b).sum()) / BITS


def splice(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_next(docs: DataFrame, ranges: int | None = None) -> tuple[DataFrame, int]:
    """Rows ``(range, guest, doc_id, text)``: id ranges that each end with the first row of the range after them.

    Range borders are ids that occur, taken from the ids' quantiles, so a
    range's first document is known without looking for it.  The last range
    gets the very first document.
    """
    rows = docs.select("doc_id", "text").filter("doc_id is not null")
    ranges = ranges or max(1, rows.count() // DOCS_PER_RANGE)
    cuts = [i / ranges for i in range(ranges)]
    found = rows.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", cuts, max(10_000, 20 * ranges)).alias("cuts")).first()
    borders = np.unique(np.array([found["first"], *(found["cuts"] or [])] if found["first"] is not None else [0], np.int64))

    @F.arrow_udf(T.IntegerType())
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, ids.to_numpy(zero_copy_only=False), "right") - 1, pa.int32())

    @F.arrow_udf(T.BooleanType())
    def is_border(ids: pa.Array) -> pa.Array:
        return pa.array(np.isin(ids.to_numpy(zero_copy_only=False), borders))

    own = range_of(F.col("doc_id"))
    placed = rows.withColumn("own", own).withColumn("border", is_border(F.col("doc_id")))
    before = F.pmod(F.col("own") - 1, F.lit(len(borders)))
    visits = F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("guest")), F.struct(before.alias("range"), F.lit(True).alias("guest")))
    spread = placed.withColumn("visit", F.explode(F.when(F.col("border"), visits).otherwise(F.slice(visits, 1, 1))))
    return spread.select("visit.range", "visit.guest", "doc_id", "text"), len(borders)


def compare_with_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """How well fingerprints recognise edited documents: each against a spliced copy and against the next document.

    The next document is the one with the next id; after the last comes the
    first.  NULL texts count as empty; rows that repeat an id follow each other
    in the order of their texts; rows without an id have no next one and are
    left out.
    """
    placed, _ = with_next(docs, ranges)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["guest"].to_pylist(), table["doc_id"].to_pylist(), ("" if t is None else t for t in table["text"].to_pylist()), strict=True))
        prints = [word_votes(text) for _, _, text in rows]
        out = []
        for i, (guest, doc_id, text) in enumerate(rows):
            if guest:
                break
            edited = splice(text, rows[i + 1][2])
            changed = word_votes(edited)
            digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
            out.append((doc_id, len(text), digest, prints[i].tobytes().hex(), changed.tobytes().hex(), likeness(prints[i], changed), likeness(prints[i], prints[i + 1])))
        types = [table["doc_id"].type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = zip(*out, strict=True) if out else ([] for _ in names)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return placed.groupBy("range").applyInArrow(
        compare,
        f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def search_plan(asked: int, size: int, radius: int) -> tuple[int, int]:
    """``(blocks, flips)``: the cheapest search for everything within ``radius`` bits of ``asked`` among ``size`` fingerprints.

    Of so many blocks at least one differs in no more than ``flips`` bits.
    """

    def cost(flips: int) -> float:
        blocks = max(radius // (flips + 1) + 1, LEAST_BLOCKS)
        bits = BITS // blocks
        visits = asked * blocks * sum(math.comb(bits, k) for k in range(flips + 1))
        return size * blocks + visits * (1 + COMPARISON * size / 2**bits)

    flips = min(range(MOST_FLIPS + 1), key=cost)
    return max(radius // (flips + 1) + 1, LEAST_BLOCKS), flips


def block_keys(prints: np.ndarray, borders: list[int]) -> np.ndarray:
    """The bits of every fingerprint between neighbouring borders, as numbers."""
    bits = np.unpackbits(prints, axis=1)
    return np.stack([bits[:, a:b] @ (1 << np.arange(b - a)) for a, b in zip(borders, borders[1:], strict=False)], axis=1)


def count_tile(queries: np.ndarray, found: np.ndarray, copies: np.ndarray, table: int, borders: list[int], flips: int, radius: int) -> np.ndarray:
    """For each query the copies of fingerprints within ``radius`` that it did not already meet in an earlier table."""
    total = np.zeros(len(queries), np.int64)
    before = np.zeros((table, BITS), np.uint8)
    for i in range(table):
        before[i, borders[i] : borders[i + 1]] = 1
    masks = np.packbits(before, axis=1).view(np.uint64)
    left, right = queries.view(np.uint64), found.view(np.uint64)
    rows = max(1, PAIRS_AT_ONCE // len(right))
    for at in range(0, len(left), rows):
        differ = left[at : at + rows, None] ^ right
        i, j = np.nonzero(np.bitwise_count(differ).sum(axis=2, dtype=np.uint16) <= radius)
        new = np.ones(len(i), bool)
        for mask in masks:
            new &= np.bitwise_count(differ[i, j] & mask).sum(axis=1) > flips
        np.add.at(total, at + i[new], copies[j[new]])
    return total


def count_near(queries: DataFrame, index: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(fingerprint, n_near)``: for every distinct fingerprint of ``queries``, the rows of ``index`` within ``radius`` bits.

    Both tables have a column ``fingerprint``.  The search is exact and counts
    every row once.  Rows without a fingerprint neither ask nor count.
    """
    known = index.filter("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("copies"))
    asked = queries.select("fingerprint").dropna().distinct().withColumn("copies", F.lit(1).cast("long"))
    count, flips = search_plan(asked.count(), known.count(), radius)
    borders = [i * BITS // count for i in range(count + 1)]

    def keyed(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
        masks = [[0, *(sum(1 << k for k in c) for n in range(1, most + 1) for c in combinations(range(b - a), n))] for a, b in zip(borders, borders[1:], strict=False)]
        table = np.repeat(np.arange(count), [len(m) for m in masks])
        flip = np.concatenate(masks).astype(np.int64)
        for batch in batches:
            step = max(1, PAIRS_AT_ONCE // len(flip))
            for part in (batch.slice(at, step) for at in range(0, len(batch), step)):
                prints = np.frombuffer(bytes.fromhex("".join(part.column(0).to_pylist())), np.uint8).reshape(len(part), -1)
                keys = (block_keys(prints, borders)[:, table] ^ flip) * count + table
                row = pa.array(np.repeat(np.arange(len(part)), len(flip)))
                binary = pa.array([p.tobytes() for p in prints], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), binary.take(row), part.column(1).take(row)], ["block", "print", "copies"])

    schema = "block long, print binary, copies long"
    asked_keys = asked.mapInArrow(lambda batches: keyed(batches, flips), schema)
    known_keys = known.mapInArrow(lambda batches: keyed(batches, 0), schema)
    # crowded blocks get several tiles, and queries visit each of them
    crowd = known_keys.groupBy("block").count().filter(F.col("count") > TILE).select("block", F.ceil(F.col("count") / TILE).alias("tiles"))
    crowd = stage(crowd, "crowded-blocks")
    tiles, some = F.coalesce("tiles", F.lit(1)), F.xxhash64("print")
    members = F.collect_list(F.struct("print", "copies"))
    placed = known_keys.join(crowd, "block", "left").withColumn("tile", F.pmod(some, tiles))
    visits = asked_keys.join(crowd, "block", "left").select("block", "print", "copies", F.pmod(some, tiles).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("tile"))
    known_tiles = placed.groupBy("block", "tile").agg(members.alias("members"))
    met = visits.groupBy("block", "tile", "part").agg(members.alias("asked")).join(known_tiles, ["block", "tile"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpack(rows: pa.ListScalar) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            prints, copies = rows.values.flatten()
            return prints, np.frombuffer(b"".join(prints.to_pylist()), np.uint8).reshape(len(prints), -1), copies.to_numpy()

        for batch in batches:
            out: list[tuple[pa.Array, np.ndarray]] = [(pa.array([], pa.binary()), np.empty(0, np.int64))]
            for block, left, right in zip(batch.column("block").to_pylist(), batch.column("asked"), batch.column("members"), strict=True):
                names, queries, _ = unpack(left)
                _, found, copies = unpack(right)
                near = count_tile(queries, found, copies, block % count, borders, flips, radius)
                seen = np.flatnonzero(near)
                out.append((names.take(pa.array(seen)), near[seen]))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([n for n, _ in out]), pa.array(np.concatenate([c for _, c in out]))], ["print", "near"])

    counted = met.mapInArrow(compare, "print binary, near long").groupBy("print").agg(F.sum("near").alias("n_near"))
    named = counted.select(F.lower(F.hex("print")).alias("fingerprint"), "n_near")
    return asked.select("fingerprint").join(named, "fingerprint", "left").select("fingerprint", F.coalesce("n_near", F.lit(0)).alias("n_near"))
