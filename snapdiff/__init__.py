"""snapdiff: change detection between a data-lake snapshot and a downstream system's state.

From a wide table of business customers (the lake) the library derives
entities (companies, establishments, portfolios, accounts), normalises their
keys, deduplicates and fingerprints them, and labels each entity's rows as
inserts, updates or deletes against what the downstream system holds.  All
work is expressed with Spark DataFrame operations, so the same code runs in a
local session or on a cluster.

The main building blocks are importable from here::

    from snapdiff import diff, select_snapshot, EntitySpec, KeyPart, entities
"""

from snapdiff.operators.diff import align, diff, label
from snapdiff.operators.next_state import next_state
from snapdiff.operators.rules import by_hash, by_key, by_presence
from snapdiff.operators.snapshot import SnapshotNotFound, latest_snapshot_date, select_snapshot
from snapdiff.operators.spec import EntitySpec, KeyPart
from snapdiff.plans import entities
from snapdiff.plans.runs import EntityFailed, UnknownEntity, reconcile

__version__ = "0.1.0"

__all__ = [
    "EntityFailed",
    "EntitySpec",
    "KeyPart",
    "SnapshotNotFound",
    "UnknownEntity",
    "align",
    "by_hash",
    "by_key",
    "by_presence",
    "diff",
    "entities",
    "label",
    "latest_snapshot_date",
    "next_state",
    "reconcile",
    "select_snapshot",
]
