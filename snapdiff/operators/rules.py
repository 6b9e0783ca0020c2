"""Status rules: how an aligned lake/state pair is labelled.

A rule is any callable ``(in_lake, in_state, lake_hash, state_hash) -> Column``
returning a status string or NULL.  Rows whose status is NULL, or ``N`` when
only changes are wanted, are dropped by the diff.  Callers may pass their own
rule; it is evaluated once on the Spark driver to build a Catalyst expression, so a
custom rule costs nothing per row beyond the expression it returns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INSERT = "I"
UPDATE = "U"
DELETE = "D"
UNCHANGED = "N"
CHANGES = (INSERT, UPDATE, DELETE)

StatusRule = Callable[[Column, Column, Column, Column], Column]


def by_key(in_lake: Column, in_state: Column, lake_hash: Column, state_hash: Column) -> Column:
    """Key presence gives I or D; two non-NULL, different hashes give U; else N."""
    return (
        F.when(in_lake & ~in_state, F.lit(INSERT))
        .when(~in_lake & in_state, F.lit(DELETE))
        .when(
            lake_hash.isNotNull() & state_hash.isNotNull() & (lake_hash != state_hash),
            F.lit(UPDATE),
        )
        .otherwise(F.lit(UNCHANGED))
    )


def by_hash(in_lake: Column, in_state: Column, lake_hash: Column, state_hash: Column) -> Column:
    """The older hash-driven rule, first match wins.

    A NULL stored hash gives I (also for state-only rows without a hash), a
    NULL lake hash gives D (so every other state-only row), different hashes
    give U, and equal hashes give NULL.
    """
    return (
        F.when(state_hash.isNull(), F.lit(INSERT))
        .when(lake_hash.isNull(), F.lit(DELETE))
        .when(lake_hash != state_hash, F.lit(UPDATE))
    )


def by_presence(in_lake: Column, in_state: Column, lake_hash: Column, state_hash: Column) -> Column:
    """Only which side holds the key: I, D, or NULL when both do."""
    return F.when(in_lake & ~in_state, F.lit(INSERT)).when(~in_lake & in_state, F.lit(DELETE))
