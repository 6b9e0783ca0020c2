"""Deterministic deduplication.

The lake has no declared key: an establishment repeats once per account and
some rows conflict.  Keeping an arbitrary row per key makes results depend on
file order and partitioning, so the survivor is the first row in a declared
order (ascending, byte order, NULLs last).

``dedupe_by_key`` keeps ``row_number() = 1`` over a window partitioned by the
key.  Spark plans this with a ``WindowGroupLimit`` on each map task before the
shuffle, so a key holding a third of all rows is cut to one row per task
before it moves and no task ever sees the whole group; the window's output
is hash-partitioned and sorted by the key, which a following sort-merge join
on the same key reuses without another exchange or sort.

``first_by_order_struct`` expresses the same order as a struct whose ``min``
is the survivor, for aggregates that pick several survivors in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def _null_flag(name: str) -> str:
    return f"__null_{name}"


def first_by_order_struct(order: Sequence[str], payload: Sequence[str] = ()) -> Column:
    """``min`` of this struct is the first row by ``order`` (NULLs last)."""
    fields: list[Column] = []
    for c in order:
        # false sorts before true, so a NULL value loses to any value.
        fields.append(F.col(c).isNull().alias(_null_flag(c)))
        fields.append(F.col(c).alias(c))
    for c in dict.fromkeys(payload):
        if c not in order:
            fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
    pre_distinct: bool = False,
) -> DataFrame:
    """One row per ``keys``: the first by ``order``, each ascending, NULLs last.

    Returns the key columns, the ``order`` columns and any extra ``payload``
    columns of the surviving row.  Rows tied on every ``order`` column are
    resolved by the payload columns, so the result never depends on input
    order or partitioning.

    ``pre_distinct=True`` first removes repeated combinations with a hash
    aggregate (no sort, partial per map task).  It pays off when the
    combinations are far fewer than the rows, as for portfolios, whose number
    does not grow with the customers; it costs one more, small, exchange.
    Without ``order`` and ``payload`` the distinct keys are returned.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    extra = [c for c in dict.fromkeys(payload) if c not in order and c not in keys]
    rows = df.select(*keys, *order, *extra)
    if not order and not extra:
        return rows.distinct()
    if pre_distinct:
        rows = rows.distinct()
    ranking = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order + extra])
    ranked = rows.withColumn(_RANK, F.row_number().over(ranking))
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)
