"""Revenue bands and churn-risk bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges (strict) of the lifetime revenue bands, and the band labels in
# sort order; the labels use an en dash (U+2013).
REVENUE_BAND_EDGES = (1000, 5000, 10000, 50000, 200000)
REVENUE_BAND_LABELS = ("<1K", "1K–5K", "5K–10K", "10K–50K", "50K–200K", "200K+")

# Churn-risk bands, closed on the right: [0, 0.3], (0.3, 0.7], (0.7, 1].
RISK_BAND_EDGES = (0.3, 0.7, 1.0)
RISK_BAND_LABELS = ("Low (0–30%)", "Medium (30–70%)", "High (70–100%)")

# A customer is high risk at or above this probability.
HIGH_RISK = 0.7


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def revenue_band_sort(revenue: str | Column, edges=REVENUE_BAND_EDGES) -> Column:
    """1-based band number; a NULL revenue falls through to the last band."""
    r = _c(revenue)
    expr = F.lit(len(edges) + 1)
    for i in range(len(edges) - 1, -1, -1):
        expr = F.when(r < F.lit(edges[i]), F.lit(i + 1)).otherwise(expr)
    return expr.cast("int")


def revenue_band(revenue: str | Column, edges=REVENUE_BAND_EDGES, labels=REVENUE_BAND_LABELS) -> Column:
    """Band label matching :func:`revenue_band_sort`."""
    r = _c(revenue)
    expr = F.lit(labels[len(edges)])
    for i in range(len(edges) - 1, -1, -1):
        expr = F.when(r < F.lit(edges[i]), F.lit(labels[i])).otherwise(expr)
    return expr


def risk_band_sort(p: str | Column, edges=RISK_BAND_EDGES) -> Column:
    """1, 2 or 3 for a probability in [0, 1]; NULL for NULL or out of range."""
    p = _c(p)
    expr = F.when((p >= 0) & (p <= edges[0]), F.lit(1))
    for i in range(1, len(edges)):
        expr = expr.when((p > edges[i - 1]) & (p <= edges[i]), F.lit(i + 1))
    return expr.cast("int")


def risk_band(p: str | Column, edges=RISK_BAND_EDGES, labels=RISK_BAND_LABELS) -> Column:
    """Band label matching :func:`risk_band_sort`."""
    p = _c(p)
    expr = F.when((p >= 0) & (p <= edges[0]), F.lit(labels[0]))
    for i in range(1, len(edges)):
        expr = expr.when((p > edges[i - 1]) & (p <= edges[i]), F.lit(labels[i]))
    return expr
