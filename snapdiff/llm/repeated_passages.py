"""Passages that an earlier document already holds, cut out word by word.

Every run of ``WINDOW`` words has a Rabin-Karp hash.  A run that also occurs in
a document with a smaller id is removed, and runs that overlap or touch merge
into maximal spans.

Most runs occur once, so they are not all shuffled.  Each run is represented by
its anchor, the least hash among its five-word runs.  Equal runs have equal
anchors, and neighbouring runs mostly share theirs, which leaves about one
anchor per five words.  Anchors are counted first.  Only runs whose anchor
occurs in several documents can repeat, and only those are counted in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.staging import stage

WINDOW = 13
ANCHOR_WORDS = 5
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
DOCS_AT_ONCE = 256
SPANS = "array<struct<start: int, end: int>>"


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def word_hashes(text: str | None) -> np.ndarray:
    from xxhash import xxh64_intdigest

    words = split_words(text)
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` words: differences of one running polynomial, modulo 2**64."""
    runs = len(words) - length + 1
    if runs < 1:
        return words[:0]
    powers = np.multiply.accumulate(np.full(len(words), BASE, np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    back = np.multiply.accumulate(np.full(runs, INVERSE, np.uint64))
    hashes = (total[length:] - total[:runs]) * back
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(BASE)


def run_anchors(words: np.ndarray, length: int) -> np.ndarray:
    """For every run of ``length`` words the least hash among its short runs."""
    least, short = run_hashes(words, min(ANCHOR_WORDS, length)), min(ANCHOR_WORDS, length)
    seen, wanted = 1, length - short + 1
    if len(least) < wanted:
        return words[:0]
    while seen < wanted:
        step = min(seen, wanted - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    return least


def merge_runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal spans ``(start, end)`` covered by runs of ``length`` words that begin at ``starts``."""
    starts = np.unique(starts)
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > length)
    first, last = starts[np.r_[0, gaps + 1]], starts[np.r_[gaps, len(starts) - 1]]
    return list(zip(first.tolist(), (last + length).tolist(), strict=True))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), DOCS_AT_ONCE):
            yield batch.slice(at, DOCS_AT_ONCE)


def _spread(values: pa.Array, counts: list[int]) -> pa.Array:
    """Each value as often as its count says."""
    return values.take(pa.array(np.repeat(np.arange(len(counts)), counts)))


def find_repeats(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text_key, spans)``: the word spans of each document that documents with smaller ids hold too.

    ``rows`` has ``doc_id``, ``text`` and ``text_key``, which tells apart texts
    under one id.  Documents without such spans are left out.
    """
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.filter("doc_id is not null")

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = [np.unique(run_anchors(word_hashes(text), window)) for text in batch.column(1).to_pylist()]
            ids = _spread(batch.column(0), [len(a) for a in found])
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "anchor"])

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            starts, hashes = [], []
            for text, shared in zip(batch.column(2).to_pylist(), batch.column(3), strict=True):
                words = word_hashes(text)
                at = np.flatnonzero(np.isin(run_anchors(words, window), shared.values.to_numpy().view(np.uint64)))
                starts.append(at.astype(np.int32))
                hashes.append(run_hashes(words, window)[at].view(np.int64))
            counts = [len(s) for s in starts]
            names = [_spread(batch.column(i), counts) for i in (0, 1)]
            columns = [*names, pa.array(np.concatenate(starts)), pa.array(np.concatenate(hashes))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "run"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"start": a, "end": b} for a, b in merge_runs(s.values.to_numpy(), window)] for s in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, span)], ["doc_id", "text_key", "spans"])

    anchors = rows.select("doc_id", "text").mapInArrow(anchors_of, f"doc_id {id_type}, anchor long")
    shared = anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    hints = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    likely = rows.join(hints, "doc_id").select("doc_id", "text_key", "text", "anchors")
    runs = stage(likely.mapInArrow(windows_of, f"doc_id {id_type}, text_key long, start int, run long"), "likely-repeats")
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    later = runs.join(first.select("run", "first"), "run").filter("doc_id > first")
    starts = later.groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts"))
    return starts.mapInArrow(merged, f"doc_id {id_type}, text_key long, spans {SPANS}")


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, removed, text)`` per row: the text without passages that earlier documents hold.

    ``removed`` has the word spans that went (end exclusive), and the words
    left are joined by single spaces.  All decisions are made on the texts as
    given, so what is removed elsewhere does not matter.  NULL, empty and short
    texts lose nothing.  A row without an id neither loses words nor takes them
    from others.  Rows that repeat an id do not count as earlier than each
    other.  Other columns are ignored.  An empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    repeats = stage(find_repeats(rows, window), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            n_words, n_removed, texts = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = split_words(text)
                n_words.append(len(words))
                for span in reversed(spans or []):
                    del words[span["start"] : span["end"]]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode())
            columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), batch.column(2), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "removed", "text"])

    known = rows.join(repeats, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")
    return known.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, removed {SPANS}, text string")
