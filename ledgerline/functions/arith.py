"""Arithmetic with the blank rules of business measures.

In a measure a missing (blank) side of a sum or difference counts as zero,
unless both sides are missing; a ratio is missing when its divisor is zero or
missing. These helpers express that with NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def blank_minus(a: str | Column, b: str | Column) -> Column:
    """``a - b`` with a NULL side taken as 0; NULL only when both are NULL."""
    a, b = _c(a), _c(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def blank_plus(a: str | Column, b: str | Column) -> Column:
    """``a + b`` with a NULL side taken as 0; NULL only when both are NULL."""
    a, b = _c(a), _c(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
