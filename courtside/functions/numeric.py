"""Arithmetic helpers shared by every metric.

Spark runs with ANSI mode on, so a plain division by zero raises. Metrics
follow SQL's convention instead: a zero divisor or a NULL operand yields
NULL. Rounding is half-to-even on two decimals, done once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a, b) -> Column:
    """``a / b`` as a double; NULL when ``b`` is zero or either side is NULL."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def r2(x) -> Column:
    """Round to two decimals, halves to even: ``rint(x*100)/100``."""
    return F.rint(col(x) * F.lit(100.0)) / F.lit(100.0)


def sum0(c) -> Column:
    """Sum that skips NULLs and gives 0 when every value is NULL."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("bigint")
