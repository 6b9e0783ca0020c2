"""Token counts of whole texts, by looking up the lengths of their parts.

A compact table of the most frequent parts travels to every task; each worker
process remembers what else it has encoded.  Texts are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.staging import LONGEST_CACHED
from snapdiff.llm.tokens import PartEncoder, tokenizer_text

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SAMPLE_DOCS = 2_000
FREQUENT_PARTS = 50_000

CROWDED = re.compile(r"\s\s|\0")
BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


def words_with_space(text: str) -> list[str]:
    """Parts of a text that a byte-level tokenizer encodes on their own: words with the space before them.

    Longer runs of white space stay inside a part.
    """
    if CROWDED.search(text):
        return BEFORE_WORD.split(text)
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")


def frequent_parts(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, size: int = FREQUENT_PARTS) -> list[str]:
    """The most frequent parts of a random sample of about ``sample_docs`` texts.

    The sample only decides what is looked up fast, never what is counted.
    Long parts are left out, so the table's size in bytes has a limit too.
    """
    fraction = min(1.0, sample_docs / max(1, docs.count()))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                parts.update(part for part in words_with_space(text.as_py() or "") if len(part) <= LONGEST_CACHED)
        yield pa.RecordBatch.from_arrays([pa.array(parts.keys(), pa.string()), pa.array(parts.values(), pa.int64())], ["part", "n"])

    counted = docs.select("text").sample(fraction, seed=1).mapInArrow(tally, "part string, n long")
    top = counted.groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(size)
    return [row.part for row in top.select("part").collect()]


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT, id_column: str = "doc_id") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row.

    ``tokenizer`` is the text of a byte-level tokenizer file.  NULL and empty
    texts have no bytes and no tokens; repeated rows are counted each.
    """
    tokenizer = tokenizer or tokenizer_text(TOKENIZER)
    encoder = PartEncoder(tokenizer, words_with_space, len)
    lengths = {part: encoder.values[part] for part in frequent_parts(docs)}
    known = docs.sparkSession.sparkContext.broadcast(lengths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PartEncoder(tokenizer, words_with_space, len, known=known.value)
        for batch in batches:
            tokens = [sum(encoder.parts(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_column).alias("doc_id"), "text", n_bytes.alias("n_bytes"))
    counted = rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
