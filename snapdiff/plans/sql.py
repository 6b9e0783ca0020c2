"""Building blocks for SQL statements of expected results, which tests compare the Spark plans with.

The SQL is written for DuckDB over the same tables registered as views under
their own names.  It states each result directly (window ``row_number`` for
survivors, plain joins), independently of the Spark implementation.
"""

from __future__ import annotations

from collections.abc import Sequence


def norm(x: str) -> str:
    """Zero padding removed from an ASCII digit string; other text unchanged."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]+') "
        f"THEN coalesce(nullif(ltrim({x}, '0'), ''), '0') ELSE {x} END)"
    )


def norm_strict(x: str) -> str:
    """Zero padding removed from an ASCII digit string; other text gives NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]+') "
        f"THEN coalesce(nullif(ltrim({x}, '0'), ''), '0') END)"
    )


def sha(parts: Sequence[str]) -> str:
    """SHA-256 hex of the parts joined with nothing; NULL when a part is NULL."""
    return f"sha256({' || '.join(parts)})"


def order_by(cols: Sequence[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


LATEST_LAKE = (
    "SELECT * FROM customer_lake "
    "WHERE anomesdia = (SELECT max(anomesdia) FROM customer_lake)"
)
