"""Near-duplicate embeddings: hashing by random hyperplanes, exact cosines, connected components.

The signs of a vector's products with random directions form one key per
table.  Vectors that share a key in any table are compared exactly.  The number
of tables follows from the wanted chance of finding a pair at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.near_copies import unite
from snapdiff.llm.staging import stage
from snapdiff.operators.components import connected_components

MIN_COSINE = 0.9
RECALL = 0.995
BUCKET = 256
TILE = 1_024
SEED = 11


def unit_vectors(rows: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision and scaled to length 1."""
    vectors = rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def hash_plan(vectors: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """``(bits, tables)``: enough bits for buckets of about ``BUCKET`` vectors, enough tables for the recall."""
    bits = min(31, max(4, math.ceil(math.log2(max(1, vectors / BUCKET)))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def find_links(left: np.ndarray, right: np.ndarray, left_keys: np.ndarray, right_keys: np.ndarray, min_cosine: float):
    """Pairs ``(i, j)`` of unit vectors at or above the threshold whose keys in the earlier tables all differ."""
    i, j = np.nonzero(left @ right.T >= min_cosine)
    new = ~(left_keys[i] == right_keys[j]).any(axis=1)
    return i[new], j[new]


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Equal vectors are one point with a count, so thousands of copies cost no
    more than one vector.  Vectors that are NULL, zero, or hold NULL or
    non-finite components link with nothing; vectors of different length do not
    link.  Repeated rows count as separate vectors with the same id.  A row
    without an id links with nothing and has no component.
    """
    size = lambda x: F.abs(x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (size(x) < math.inf)) & F.exists("embedding", lambda x: x != 0)
    sound = F.coalesce(F.col("vec_id").isNotNull() & sound, F.lit(False))
    # single precision stays as it is, which halves what is shuffled; adding zero makes -0.0 and 0.0 equal
    kind = "float" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "double"
    usable = vectors.filter(sound).withColumn("embedding", F.transform("embedding", lambda x: x.cast(kind) + F.lit(0.0).cast(kind)))
    points = stage(usable.groupBy("embedding").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies")), "points")
    bits, tables = hash_plan(points.count(), min_cosine, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(0)).to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
                planes = np.random.default_rng([SEED, length]).standard_normal((length, tables * bits))
                signs = (unit_vectors(rows.column(0)) @ planes > 0).reshape(len(rows), tables, bits)
                keys = (signs @ (1 << np.arange(bits))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(keys), pa.list_(pa.int32()))], ["embedding", "point", "copies", "keys"])

    kept = stage(points.mapInArrow(hashed, f"embedding array<{kind}>, point long, copies long, keys array<int>"), "hashed")
    keyed = kept.select("*", F.size("embedding").alias("length"), F.posexplode("keys").alias("table", "key"))
    bucket = ["length", "table", "key"]
    crowd = stage(keyed.groupBy(bucket).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")), "buckets")
    # the keys of earlier tables tell which pairs have met before
    member = F.struct("embedding", "point", "copies", F.slice("keys", F.lit(1), F.col("table")).alias("earlier"))
    tiles = stage(
        keyed.join(crowd, bucket)
        .groupBy(*bucket, "tiles", F.pmod(F.xxhash64("point"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list(member).alias("members")),
        "tiles",
    )
    alone = tiles.select(F.col("members").alias("a"), F.lit(None).cast(tiles.schema["members"].dataType).alias("b"))
    crowded = tiles.filter("tiles > 1")
    other = crowded.select(*bucket, F.col("tile").alias("with"), F.col("members").alias("b"))
    across = crowded.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).filter("tile < with").join(other, [*bucket, "with"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpack(rows: pa.ListScalar) -> tuple[np.ndarray, ...]:
            embedding, point, copies, earlier = rows.values.flatten()
            return unit_vectors(embedding), point.to_numpy(), copies.to_numpy(), earlier.flatten().to_numpy().reshape(len(rows), -1)

        for batch in batches:
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64),) * 3]
            for a, b in zip(batch.column(0), batch.column(1), strict=True):
                left = unpack(a)
                right = unpack(b) if b.is_valid else left
                i, j = find_links(left[0], right[0], left[3], right[3], min_cosine)
                if not b.is_valid:
                    once = i < j
                    i, j = i[once], j[once]
                if not len(i):
                    continue
                shift = len(left[1]) if b.is_valid else 0
                ids, copies = (np.concatenate([left[k], right[k]]) if shift else left[k] for k in (1, 2))
                links = np.bincount(i, copies[j + shift], len(ids)) + np.bincount(j + shift, copies[i], len(ids))
                top = unite(np.arange(len(ids)), i, j + shift)
                linked = links > 0
                out.append((ids[linked], ids[top[linked]], links[linked].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out, strict=True)], ["point", "near", "links"])

    pairs = alone.unionByName(across.select(F.col("members").alias("a"), "b"))
    links = stage(pairs.mapInArrow(compare, "point long, near long, links long"), "links")
    group = connected_components(links, "point", "near").withColumnRenamed("node", "point")
    lowest = group.groupBy("component").agg(F.min("point").alias("component_id"))
    group = group.join(lowest, "component").select("point", "component_id")
    counted = links.groupBy("point").agg(F.sum("links").alias("links"))
    named = (
        points.join(counted, "point", "left")
        .join(group, "point", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "point").alias("component_id"))
    )
    found = usable.select("vec_id", "embedding").join(named, "embedding").select("vec_id", "n_links", "component_id")
    unusable = vectors.filter(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(unusable).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
