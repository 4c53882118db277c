"""Keys that extracts write as floats (``20240131.0``, ``3.0``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_int(col: str | Column) -> Column:
    """The value as ``int`` when it is a whole number within int range, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.isNotNull() & (c == F.floor(c)) & (c >= -2147483648) & (c <= 2147483647)
    return F.when(ok, c.cast("int"))


def not_whole(col: str | Column) -> Column:
    """True for a non-NULL value that is not a whole number in int range."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & whole_int(c).isNull()
