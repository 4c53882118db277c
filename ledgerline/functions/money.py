"""Money handling.

Extracts deliver money as unrounded doubles. Every amount is rounded half up to
cents once, on read, and then summed exactly as a decimal. Sums are widened to
``decimal(38,2)`` so that no realistic total overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of one stored amount, and of any total of amounts.
MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"


def cents(col: str | Column) -> Column:
    """Round a double amount half up to cents as ``decimal(18,2)``.

    Spark's double-to-decimal cast rounds half up on the shortest decimal
    form of the double, which is what a reader of the extract sees.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_sum(col: str | Column) -> Column:
    """Exact sum of cent amounts as ``decimal(38,2)``; NULL when all inputs are NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(TOTAL)
