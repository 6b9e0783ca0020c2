"""Keys and key predicates built from lake columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions._col import ColumnOrName, to_col

# Branch number of a company's head office inside a 14-digit tax id.
HEAD_OFFICE_BRANCH = "0001"


def composite_key(parts: Sequence[tuple[str, ColumnOrName]]) -> Column:
    """A struct of named key parts.

    Parts compare one by one, so ``('12', '345')`` never equals
    ``('123', '45')`` as it would after plain concatenation.  Note that two
    structs holding a NULL field compare equal in a join, so callers drop keys
    with a NULL part first (see ``key_is_complete``).
    """
    return F.struct(*[to_col(c).alias(name) for name, c in parts])


def key_is_complete(parts: Sequence[ColumnOrName]) -> Column:
    """True when no key part is NULL; '' is a valid part."""
    cond = F.lit(True)
    for c in parts:
        cond = cond & to_col(c).isNotNull()
    return cond


def account_number(number: ColumnOrName, check_digit: ColumnOrName) -> Column:
    """Account number followed by its check digit: '202' and '9' give '2029'.

    No separator, trimming or padding; NULL when either part is NULL.
    """
    return F.concat(to_col(number), to_col(check_digit))


def is_head_office(tax_id: ColumnOrName, exact: bool = False) -> Column:
    """Whether a 14-digit establishment tax id belongs to the head office.

    The loose test (default) accepts any id whose last six characters
    contain ``0001`` anywhere, so branch 1000 with check digits 12 passes.
    ``exact=True`` requires the four characters just before the two check
    digits to be ``0001``; ids shorter than six characters fail.  NULL fails
    both tests.
    """
    c = to_col(tax_id)
    if exact:
        return F.coalesce(
            (F.length(c) >= 6) & (F.substring(c, -6, 4) == F.lit(HEAD_OFFICE_BRANCH)),
            F.lit(False),
        )
    return F.coalesce(F.right(c, F.lit(6)).contains(HEAD_OFFICE_BRANCH), F.lit(False))
