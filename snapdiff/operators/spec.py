"""Declarative description of one entity to reconcile.

An entity is derived from the lake, keyed, optionally deduplicated and
fingerprinted, then aligned with the downstream state on the same key.  The
spec only names columns and builds Column expressions; ``snapdiff.operators.diff``
turns it into one Spark plan.  Expressions are zero-argument callables because
Spark columns can only be built once a session exists.

Inside ``outputs``, ``rule`` inputs and ``lake_derived`` expressions, refer to
columns of the aligned frame with ``lake(name)``, ``state(name)``,
``lake_key(part)``, ``state_key(part)``, ``LAKE_HASH``, ``STATE_HASH``,
``IN_LAKE`` and ``IN_STATE``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.operators.rules import StatusRule, by_key

Expr = Callable[[], Column]

STATE_PREFIX = "__s_"
LAKE_KEY_PREFIX = "__lk_"
STATE_KEY_PREFIX = "__sk_"
LAKE_HASH = "__lake_hash"
STATE_HASH = "__state_hash"
IN_LAKE = "__in_lake"
IN_STATE = "__in_state"
STATUS = "status"


def lake(name: str) -> Column:
    """A lake column in the aligned frame."""
    return F.col(name)


def state(name: str) -> Column:
    """A state column in the aligned frame."""
    return F.col(STATE_PREFIX + name)


def lake_key(part: str) -> Column:
    return F.col(LAKE_KEY_PREFIX + part)


def state_key(part: str) -> Column:
    return F.col(STATE_KEY_PREFIX + part)


@dataclass(frozen=True)
class KeyPart:
    """One part of the join key, spelled for each side (already normalised).

    ``lake_inputs``/``state_inputs`` optionally name the columns the part is
    built from when the part is NULL exactly when one of them is.  The NULL-key
    test then reads those columns directly: a plain ``IsNotNull`` that Parquet
    can apply at the scan, and the part's expression is evaluated only once.
    """

    name: str
    lake: Expr
    state: Expr
    lake_inputs: tuple[str, ...] = ()
    state_inputs: tuple[str, ...] = ()


@dataclass(frozen=True)
class EntitySpec:
    """How one entity is derived, aligned and labelled.

    name:          entity name, e.g. ``CNPJ14``.
    key:           key parts; a row with a NULL part takes no part in the join.
    outputs:       ``(column, expression)`` pairs of the delta, in order.
    rule:          status rule, see ``snapdiff.operators.rules``.
    lake_filter:   lake predicate applied before deduplication.
    state_filter:  state predicate applied before alignment.
    dedupe_order:  when set, one lake row per key, the first in this order.
    lake_payload:  lake columns carried to the alignment.
    lake_derived:  lake columns computed after deduplication.
    lake_hash:     fingerprint of the lake row, or None.
    state_hash:    name of the stored fingerprint column, or None.
    key_columns:   delta columns that identify a row, for combined views.
    state_columns: state columns carried to the alignment (all when empty).
    lake_filter_columns: lake columns ``lake_filter`` reads.
    few_keys:      the entity has few distinct keys (and lake combinations)
                   compared with lake rows, so deduplication first collapses
                   repeated rows with a hash aggregate.
    """

    name: str
    key: tuple[KeyPart, ...]
    outputs: tuple[tuple[str, Expr], ...]
    rule: StatusRule = by_key
    lake_filter: Expr | None = None
    state_filter: Expr | None = None
    dedupe_order: tuple[str, ...] | None = None
    lake_payload: tuple[str, ...] = ()
    lake_derived: tuple[tuple[str, Expr], ...] = ()
    lake_hash: Expr | None = None
    state_hash: str | None = "hash"
    key_columns: tuple[str, ...] = ()
    state_columns: tuple[str, ...] = field(default=())
    lake_filter_columns: tuple[str, ...] = ()
    few_keys: bool = False

    @property
    def key_names(self) -> tuple[str, ...]:
        return tuple(p.name for p in self.key)

    @property
    def lake_columns(self) -> tuple[str, ...]:
        """Every lake column the entity reads (payload, key inputs, filter)."""
        cols = [*self.lake_payload, *self.lake_filter_columns]
        for p in self.key:
            cols.extend(p.lake_inputs)
        return tuple(dict.fromkeys(cols))

    @property
    def output_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.outputs)
