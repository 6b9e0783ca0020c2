"""Secrets in text: fixed patterns, plus strings that a primed compressor finds new.

Three patterns always count: credentials assigned to a telling name, cloud
access keys and long hexadecimal runs.  Other long strings count when they
have a sensitive word in them or on either side and zstandard, primed with
common identifiers and the text around them, can hardly compress them: words,
identifiers and repetitions of the surroundings cost few extra bytes, random
keys cost nearly their full length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{16}")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16

MIN_NOVEL = 20
#: A long string with its padding; what stands before an inner "=" is a string of its own, as a rule the value's name.
NOVEL = re.compile(r"[A-Za-z0-9+/_-]{%d,}(?:=+(?![A-Za-z0-9+/_-]))?" % MIN_NOVEL)
NAME = re.compile(r"[A-Za-z/_-]+|[A-Z0-9]+(?:_[A-Z0-9]+)+")
SENSITIVE = re.compile(
    r"pass|pwd|secret|token|key|auth|bearer|credential|private|signature|session|cookie|jwt|login", re.IGNORECASE | re.ASCII
)
#: A sensitive word as a part of a longer name; in one case throughout, as random data hardly ever has it.
NAME_PART = re.compile(
    "(?:^|[^A-Za-z0-9+/])(?:{0}|{1}|{2})(?:$|[^A-Za-z0-9+/])".format(
        *("|".join(map(case, SENSITIVE.pattern.split("|"))) for case in (str.lower, str.upper, str.title))
    )
)
DATA_URI = ";base64,"
CONTEXT = 48
SURROUNDINGS = 256
MIN_NOVELTY = 0.62

#: Names and fragments that are common in code and settings, and so are no news to the compressor.
IDENTIFIERS = """
authorization authentication password username credentials certificate connection configuration environment
application development production staging repository organization database container registry service account
access_key secret_key private_key public_key api_key client_id client_secret refresh_token access_token session_id
get set put post delete update create insert select from where import return function class public static final
string integer boolean double float object array list map dict value name type index count length size offset
http https localhost example com org net io www index html json yaml xml utf-8 application/json content-type
ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 00000000 11111111 ffffffff xxxxxxxx --------
""".encode()


class Span(NamedTuple):
    start: int
    kind: int
    end: int


@lru_cache(maxsize=1)
def _compressor():
    from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

    primed = ZstdCompressionDict(IDENTIFIERS, dict_type=DICT_TYPE_RAWCONTENT)
    return ZstdCompressor(level=9, dict_data=primed, write_content_size=False, write_checksum=False)


def novelty(candidate: str, before: str, after: str) -> float:
    """Extra compressed bytes per character that ``candidate`` costs next to its surroundings."""
    around = f"{after}\n{before}".encode("utf-8", "replace")
    compress = _compressor().compress
    return (len(compress(around + candidate.encode("utf-8", "replace"))) - len(compress(around))) / len(candidate)


def is_sensitive(before: str, candidate: str, after: str) -> bool:
    """Whether a sensitive word stands beside a candidate or is a part of its name.

    Long data holds short words by chance, so in data, the candidate's or a
    neighbour's, only whole parts of names count.
    """
    if before.endswith(DATA_URI):
        return False
    around = f"{before[-CONTEXT:]} {after[:CONTEXT]}"
    if SENSITIVE.search(NOVEL.sub(lambda m: m[0] if NAME.fullmatch(m[0]) else " ", around)):
        return True
    return bool(NAME_PART.search(candidate) or NAME_PART.search(around))


def secret_spans(text: str | None) -> list[Span]:
    """All secrets of a text in order; positions count code points, ``end`` is exclusive."""
    if not text:
        return []
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    long_words = [w for w in text.split() if len(w) >= MIN_HEX]
    if not long_words:
        return found
    if any("AKIA" in w for w in long_words):
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    if any(map(LONG_HEX.search, long_words)):
        found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= MIN_HEX]
    known = sorted((s.start, s.end) for s in found)
    place = 0
    for word in long_words:
        place = text.index(word, place)
        for m in NOVEL.finditer(word) if len(word) >= MIN_NOVEL else ():
            start, end = place + m.start(), place + m.end()
            if any(a < end and start < b for a, b in known) or (text[end : end + 1] == "=" and NAME.fullmatch(m[0])):
                continue
            before, after = text[max(0, start - SURROUNDINGS) : start], text[end : end + SURROUNDINGS]
            if not is_sensitive(before, m[0], after):
                continue
            if novelty(m[0], before, after) >= MIN_NOVELTY:
                found.append(Span(start, 3, end))
        place += len(word)
    return sorted(found)


def describe(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by a marker naming its kind; overlapping secrets share one."""
    spans = secret_spans(text)
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"<{KINDS[span.kind]} secret>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: counts by kind, a digest of the pattern-based spans, and all spans.

    NULL and empty texts have no spans.  Repeated rows are scanned like others
    and an empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [secret_spans(t.as_py()) for t in batch.column(1)]
            counts = [pa.array([sum(s.kind == k for s in row) for row in spans], pa.int64()) for k in range(len(KINDS))]
            base = [hashlib.sha256(describe([s for s in row if s.kind < 3]).encode()).hexdigest() for row in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts[:3], pa.array(base, pa.string()), pa.array(map(describe, spans), pa.string()), counts[3]],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_novel long"
    )


def redacted(text: Column) -> Column:
    """A text column with its secrets replaced by markers."""

    @F.arrow_udf(T.StringType())
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    return clean(text)
