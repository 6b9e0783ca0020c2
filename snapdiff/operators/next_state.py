"""Applying a delta to the downstream state.

The next state is what the downstream system holds after it applies a delta:
updated rows take the lake's tracked values, deleted rows go, inserted keys
arrive with no downstream id yet, and every state row that took no part in
the comparison (invalid or NULL keys) stays as it is.

It is computed in one pass over the labelled alignment: each aligned row
yields at most one next-state row (its state row, possibly updated, or the
inserted lake row), so the labelled rows are read once and can be counted
with ``observe`` on the way.  Rows that took no part are added back from the
state input.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.operators.diff import align, label, state_key_present
from snapdiff.operators.rules import DELETE, INSERT, UPDATE
from snapdiff.operators.spec import IN_STATE, STATUS, EntitySpec, Expr, state


def _excluded_state(state_df: DataFrame, spec: EntitySpec) -> DataFrame:
    """State rows that take no part in the alignment: filtered out or with a NULL key part."""
    cond = state_key_present(spec)
    if spec.state_filter is not None:
        cond = cond & spec.state_filter()
    return state_df.where(~F.coalesce(cond, F.lit(False)))


def labelled_alignment(lake: DataFrame, state_df: DataFrame, spec: EntitySpec) -> DataFrame:
    """The aligned rows with their status, carrying every state column."""
    full = replace(spec, state_columns=())
    return label(align(lake, state_df, full), full)


def apply_labelled(
    labelled: DataFrame,
    state_df: DataFrame,
    spec: EntitySpec,
    updates: Mapping[str, Expr],
    inserts: Mapping[str, Expr],
) -> DataFrame:
    """Next state from a labelled alignment (see ``labelled_alignment``).

    updates: state column -> lake expression taken by rows labelled U.
    inserts: state column -> lake expression for rows labelled I; state
             columns not named are NULL on inserted rows.
    """
    columns = state_df.columns
    status = F.col(STATUS)
    is_update = F.coalesce(status == F.lit(UPDATE), F.lit(False))
    out: list[Column] = []
    for c in columns:
        kept = state(c)
        if c in updates:
            kept = F.when(is_update, updates[c]()).otherwise(kept)
        inserted = inserts[c]() if c in inserts else F.lit(None)
        typ = state_df.schema[c].dataType
        out.append(F.when(F.col(IN_STATE), kept).otherwise(inserted).cast(typ).alias(c))
    surviving = labelled.where(
        F.col(IN_STATE) & ~F.coalesce(status == F.lit(DELETE), F.lit(False))
        | F.coalesce(status == F.lit(INSERT), F.lit(False))
    )
    return surviving.select(*out).unionByName(_excluded_state(state_df, spec))


def next_state(
    lake: DataFrame,
    state_df: DataFrame,
    spec: EntitySpec,
    updates: Mapping[str, Expr],
    inserts: Mapping[str, Expr],
) -> DataFrame:
    """The downstream state after applying the entity's delta."""
    return apply_labelled(labelled_alignment(lake, state_df, spec), state_df, spec, updates, inserts)
