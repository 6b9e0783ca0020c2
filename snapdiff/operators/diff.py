"""The diff operator: lake snapshot vs downstream state -> inserts, updates, deletes.

Plan shape for a deduplicated entity (two exchanges in all)::

    lake  -> filter -> drop NULL keys -> key -> sort + group limit 1 -> Exchange(key)
          -> sort + group limit 1 -> row_number = 1 -> hash --------------+
                                                                         +-> SortMergeJoin FullOuter
    state -> filter -> drop NULL keys -> key -> Exchange(key) -> sort ----+      -> status -> project

NULL keys are removed on both sides before the shuffle: they can never match,
and keeping them would send every NULL-key row to one reducer.  The lake side
is deduplicated with a per-task group limit before the shuffle (see
``dedupe``), so hot keys are reduced map-side, and its output partitioning and
ordering are reused by the join.
Presence on each side is a literal flag, so a matched row is told apart from
an unmatched one even when the values are NULL.  Entities whose lake side is
not deduplicated use a left outer join plus an anti join instead, so that
adaptive execution can split a hot key (see ``align``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.keys import key_is_complete
from snapdiff.operators.dedupe import dedupe_by_key
from snapdiff.operators.rules import CHANGES, StatusRule
from snapdiff.operators.spec import (
    IN_LAKE,
    IN_STATE,
    LAKE_HASH,
    LAKE_KEY_PREFIX,
    STATE_HASH,
    STATE_KEY_PREFIX,
    STATE_PREFIX,
    STATUS,
    EntitySpec,
)


def lake_key_present(spec: EntitySpec) -> Column:
    """True when no lake key part is NULL, tested on source columns where declared."""
    return key_is_complete([c for p in spec.key for c in (p.lake_inputs or (p.lake(),))])


def state_key_present(spec: EntitySpec) -> Column:
    """True when no state key part is NULL, tested on source columns where declared."""
    return key_is_complete([c for p in spec.key for c in (p.state_inputs or (p.state(),))])


def keyed_lake(lake: DataFrame, spec: EntitySpec, complete_keys: bool = False) -> DataFrame:
    """Lake rows after the entity filter, with key parts (only complete keys when asked)."""
    df = lake
    if spec.lake_filter is not None:
        df = df.where(spec.lake_filter())
    if complete_keys:
        df = df.where(lake_key_present(spec))
    return df.select(
        *[F.col(c) for c in spec.lake_payload],
        *[p.lake().alias(LAKE_KEY_PREFIX + p.name) for p in spec.key],
    )


def keyed_state(state: DataFrame, spec: EntitySpec, complete_keys: bool = False) -> DataFrame:
    """State rows after the entity filter, with key parts (only complete keys when asked)."""
    df = state
    if spec.state_filter is not None:
        df = df.where(spec.state_filter())
    if complete_keys:
        df = df.where(state_key_present(spec))
    cols = spec.state_columns or tuple(df.columns)
    return df.select(
        *[F.col(c) for c in cols],
        *[p.state().alias(STATE_KEY_PREFIX + p.name) for p in spec.key],
    )


def lake_rejects(lake: DataFrame, spec: EntitySpec) -> DataFrame:
    """Lake rows of the entity that no delta can use, because a key part is NULL."""
    rows = lake if spec.lake_filter is None else lake.where(spec.lake_filter())
    return rows.where(~lake_key_present(spec)).select(*spec.lake_columns)


def state_rejects(state: DataFrame, spec: EntitySpec) -> DataFrame:
    """Stored rows that no delta can use: a key part is NULL or the entity's filter refuses them."""
    usable = state_key_present(spec)
    if spec.state_filter is not None:
        usable = usable & spec.state_filter()
    return state.where(~F.coalesce(usable, F.lit(False)))


def prepare_lake(lake: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keyed, deduplicated and fingerprinted lake side, ready to align."""
    key_cols = [LAKE_KEY_PREFIX + n for n in spec.key_names]
    df = keyed_lake(lake, spec, complete_keys=True)
    if spec.dedupe_order is not None:
        df = dedupe_by_key(df, key_cols, spec.dedupe_order, spec.lake_payload, pre_distinct=spec.few_keys)
    for name, expr in spec.lake_derived:
        df = df.withColumn(name, expr())
    lake_hash = spec.lake_hash() if spec.lake_hash is not None else F.lit(None).cast("string")
    return df.withColumn(LAKE_HASH, lake_hash).withColumn(IN_LAKE, F.lit(True))


def prepare_state(state: DataFrame, spec: EntitySpec) -> DataFrame:
    """Keyed state side with its stored fingerprint; state columns get a prefix."""
    df = keyed_state(state, spec, complete_keys=True)
    stored = F.col(spec.state_hash) if spec.state_hash is not None else F.lit(None).cast("string")
    renamed = [
        F.col(c).alias(c if c.startswith(STATE_KEY_PREFIX) else STATE_PREFIX + c) for c in df.columns
    ]
    return df.select(*renamed, stored.alias(STATE_HASH), F.lit(True).alias(IN_STATE))


def _key_match(lake_side: DataFrame, state_side: DataFrame, spec: EntitySpec):
    cond = None
    for n in spec.key_names:
        c = lake_side[LAKE_KEY_PREFIX + n] == state_side[STATE_KEY_PREFIX + n]
        cond = c if cond is None else cond & c
    return cond


def align(lake: DataFrame, state: DataFrame, spec: EntitySpec) -> DataFrame:
    """Full outer join of the prepared sides on the key parts.

    One row per matched pair (m lake and k state rows of a key give m*k rows)
    and per unmatched row of either side.  ``__in_lake``/``__in_state`` tell
    which sides are present.

    When the lake side is deduplicated every key holds one lake row, and a
    single sort-merge full outer join is used.  Otherwise (accounts) a key may
    hold any share of the lake, and adaptive execution cannot split a skewed
    partition of a full outer join; the join is then written as a left outer
    join, whose skewed lake partitions adaptive execution splits (replicating
    the matching state rows), plus the state rows whose key the lake lacks
    (an anti join against the lake's distinct keys, so a hot key is collapsed
    map-side on that side too).  Measured cost: about 5% more.
    """
    return align_prepared(prepare_lake(lake, spec), prepare_state(state, spec), spec)


def align_prepared(lk: DataFrame, st: DataFrame, spec: EntitySpec) -> DataFrame:
    """``align`` for sides that ``prepare_lake`` and ``prepare_state`` have already made."""
    if spec.dedupe_order is not None:
        joined = lk.join(st, _key_match(lk, st, spec), "full_outer")
    else:
        matched = lk.join(st, _key_match(lk, st, spec), "left_outer")
        # Distinct keys: a hot key collapses map-side before this side shuffles.
        lake_keys = lk.select(*[LAKE_KEY_PREFIX + n for n in spec.key_names]).distinct()
        state_only = st.join(lake_keys, _key_match(lake_keys, st, spec), "left_anti")
        joined = matched.unionByName(state_only, allowMissingColumns=True)
    return joined.withColumn(IN_LAKE, F.coalesce(F.col(IN_LAKE), F.lit(False))).withColumn(
        IN_STATE, F.coalesce(F.col(IN_STATE), F.lit(False))
    )


def label(aligned: DataFrame, spec: EntitySpec, rule: StatusRule | None = None) -> DataFrame:
    """Add the status column given by ``rule`` (the spec's rule by default)."""
    rule = rule or spec.rule
    status = rule(F.col(IN_LAKE), F.col(IN_STATE), F.col(LAKE_HASH), F.col(STATE_HASH))
    return aligned.withColumn(STATUS, status)


def project(labelled: DataFrame, spec: EntitySpec) -> DataFrame:
    """The delta's output columns, in the spec's order, then status."""
    cols = [expr().alias(name) for name, expr in spec.outputs if name != STATUS]
    return labelled.select(*cols, F.col(STATUS))


def diff(
    lake: DataFrame,
    state: DataFrame,
    spec: EntitySpec,
    *,
    include_unchanged: bool = False,
    rule: StatusRule | None = None,
) -> DataFrame:
    """The entity's delta.

    By default only inserts, updates and deletes are returned; rows the rule
    labels NULL or ``N`` are dropped.  ``include_unchanged=True`` keeps every
    aligned row with a non-NULL status.
    """
    labelled = label(align(lake, state, spec), spec, rule)
    if include_unchanged:
        labelled = labelled.where(F.col(STATUS).isNotNull())
    else:
        labelled = labelled.where(F.col(STATUS).isin(*CHANGES))
    return project(labelled, spec)
