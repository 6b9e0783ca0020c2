"""Packing documents into training sequences of near-equal length.

Whole sequences are cut off long documents first.  What remains is cut into
pieces and shared among windows by multiway differencing: the two partial
partitions with the largest imbalance are merged so that the fullest windows of
one meet the emptiest of the other, until one partition is left.  If a window
exceeds the capacity, there will be more windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.tokens import PartEncoder, tokenizer_text

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
PIECE_TOKENS = 512
BUNDLE_PIECES = 400
BUNDLE_BYTES = 32 << 20


def share_out(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by Karmarkar-Karp differencing into ``windows`` near-equal sums."""
    parent = np.arange(len(lengths))
    order = count()
    sums, first = np.zeros((len(lengths), windows), np.int64), np.full((len(lengths), windows), -1)
    sums[:, 0], first[:, 0] = lengths, parent
    heap = [(-int(n), next(order), sums[i], first[i]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, full, full_first = heapq.heappop(heap)
        _, _, other, other_first = heapq.heappop(heap)
        other, other_first = other[::-1], other_first[::-1]
        both = (full_first >= 0) & (other_first >= 0)
        parent[other_first[both]] = full_first[both]
        merged = full + other
        members = np.maximum(full_first, np.where(both, -1, other_first))
        ranked = np.argsort(-merged, kind="stable")
        merged = merged[ranked]
        heapq.heappush(heap, (int(merged[-1] - merged[0]), next(order), merged, members[ranked]))
    while not np.array_equal(above := parent[parent], parent):
        parent = above
    window = np.empty(len(lengths), np.int64)
    members = heap[0][3]
    window[members[members >= 0]] = np.flatnonzero(members >= 0)
    return window[parent]


def fill_windows(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The window of each piece; as few windows as differencing can keep within the capacity."""
    windows = -(-int(lengths.sum()) // capacity)
    while True:
        window = share_out(lengths, windows)
        fullest = np.bincount(window, lengths).max()
        if fullest <= capacity:
            return window
        windows += max(1, int(windows * (fullest - capacity) / capacity / 2))


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def lines_and_words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, piece: int = PIECE_TOKENS, id_column: str = "doc_id"
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence and its token ids.

    ``tokenizer`` is the text of a tokenizer file that drops white space.  Every
    document is its ids and an end id, so NULL and empty texts have one token;
    repeated rows are packed each.  Columns: ``doc_id``, ``start`` (the
    document's ids before the piece), ``length``, ``ids`` (little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Tasks pack what they read, a bounded bundle at a time, so nothing is
    shuffled and no bundle depends on another.
    """
    tokenizer = tokenizer or tokenizer_text(TOKENIZER)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PartEncoder(tokenizer, lines_and_words, id_bytes, lower=True)
        sequence = TaskContext.get().partitionId() << 40
        end = id_bytes([END_ID])

        def rows(pieces: list[tuple], window: np.ndarray) -> pa.RecordBatch:
            nonlocal sequence
            order = np.argsort(window, kind="stable")
            ids, start, total, tokens = zip(*(pieces[i] for i in order), strict=True)
            lengths, window = np.array([len(t) // 4 for t in tokens]), window[order]
            before = np.cumsum(lengths) - lengths
            opens = np.concatenate([[True], window[1:] != window[:-1]])
            number = np.cumsum(opens) - 1
            columns = [pa.array(ids, id_type), start, lengths, pa.array(tokens, pa.binary()), total, sequence + number, before - before[opens][number]]
            sequence += int(number[-1]) + 1
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names)

        rest: list[tuple] = []
        for batch in batches:
            id_type = batch.column(0).type
            whole: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = b"".join(encoder.parts(text.as_py() or "")) + end
                total = len(ids) // 4
                cut = total - total % capacity
                whole += [(doc_id, at, total, ids[4 * at : 4 * (at + capacity)]) for at in range(0, cut, capacity)]
                rest += [(doc_id, at, total, ids[4 * at : 4 * min(at + piece, total)]) for at in range(cut, total, piece)]
                held += len(ids)
                if len(rest) >= BUNDLE_PIECES:
                    yield rows(rest, fill_windows(np.array([len(p[3]) // 4 for p in rest]), capacity))
                    rest = []
                if held >= BUNDLE_BYTES and whole:
                    yield rows(whole, np.arange(len(whole)))
                    whole, held = [], 0
            if whole:
                yield rows(whole, np.arange(len(whole)))
        if rest:
            yield rows(rest, fill_windows(np.array([len(p[3]) // 4 for p in rest]), capacity))

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col("text"))
    id_name = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        pack, f"doc_id {id_name}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
