"""Code normalisation.

Downstream systems store numeric codes (tax ids, branches, account numbers,
platforms) sometimes zero-padded and sometimes not, while the lake spells
them as they arrive.  Two spellings of the same code must compare equal, so
every key part that holds a code goes through ``normalize_code`` on both
sides before a join.

The rule is purely textual and never depends on a session setting (ANSI mode
or casts): a non-empty string of ASCII digits loses its leading zeros
(``'0010'`` -> ``'10'``, ``'000'`` -> ``'0'``) with no numeric range limit;
any other text is left alone, or becomes NULL under ``strict=True``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions._col import ColumnOrName, to_col

# A whole string of ASCII digits.  ``\z`` anchors at the very end of the
# input; ``$`` would also accept a trailing line break.
DIGITS_ONLY = r"^[0-9]+\z"

# Leading zeros, keeping the last digit of an all-zero code.
LEADING_ZEROS = r"^0+(?=[0-9])"


def is_digit_code(col: ColumnOrName) -> Column:
    """True when the value is a non-empty string of ASCII digits, else false (NULL for NULL)."""
    return to_col(col).rlike(DIGITS_ONLY)


def normalize_code(col: ColumnOrName, strict: bool = False) -> Column:
    """Strip zero padding from a digit code; other text stays, or is NULL when ``strict``."""
    c = to_col(col)
    stripped = F.regexp_replace(c, LEADING_ZEROS, "")
    if strict:
        return F.when(is_digit_code(c), stripped)
    return F.when(is_digit_code(c), stripped).otherwise(c)
