"""Portfolio type classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions._col import ColumnOrName, to_col

# Portfolio types and the lake column pair that makes a row of that type,
# tested in this order: a commercial manager (CO), a digital-service cell
# (SD), then an investment platform (PA).
PORTFOLIO_TYPE_RULES: tuple[tuple[str, tuple[str, str]], ...] = (
    ("CO", ("cod_hierarquia_plataforma", "cod_hierarquia_gerente")),
    ("SD", ("cod_celu_digl_ated", "cod_crtr_asst_celu_digl")),
    ("PA", ("cod_plat_invt_clie", "cod_crtr_epct_invt")),
)


def is_populated(col: ColumnOrName) -> Column:
    """Non-NULL and not ''. No trimming: a single space counts as populated."""
    c = to_col(col)
    return c.isNotNull() & (c != F.lit(""))


def first_populated(
    rules: Sequence[tuple[str, Sequence[ColumnOrName]]], default: str = ""
) -> Column:
    """Label of the first rule whose columns are all populated, else ``default``."""
    expr = None
    for label, cols in rules:
        cond = F.lit(True)
        for c in cols:
            cond = cond & is_populated(c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def portfolio_type(rules: Sequence[tuple[str, Sequence[ColumnOrName]]] = PORTFOLIO_TYPE_RULES) -> Column:
    """The portfolio type of a lake row: CO, SD, PA or ''."""
    return first_populated(rules)
