"""Row fingerprints used to detect changed rows without comparing every column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions._col import ColumnOrName, to_col


def concat_fingerprint(cols: Sequence[ColumnOrName]) -> Column:
    """SHA-256 (lowercase hex) of the UTF-8 columns joined with no separator.

    This is the recipe the downstream system stored its hashes with, so it is
    kept byte for byte: values are hashed as stored (no trimming, case folding
    or Unicode normalisation) and one NULL input makes the fingerprint NULL.
    Its weakness is that ('ab', 'c') and ('a', 'bc') collide; use
    ``json_fingerprint`` for new specifications.
    """
    return F.sha2(F.concat(*[to_col(c) for c in cols]), 256)


def json_fingerprint(cols: Sequence[ColumnOrName]) -> Column:
    """SHA-256 of the compact JSON array of the columns; never NULL.

    NULL is written as ``null`` and strings are quoted with only the quote,
    backslash and control characters escaped, so the encoding is unambiguous:
    ('ab', 'c') and ('a', 'bc') differ, and a value turning NULL changes it.
    """
    return F.sha2(F.to_json(F.array(*[to_col(c).cast("string") for c in cols])), 256)
