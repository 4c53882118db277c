"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation.
"""

from ledgerline.functions.money import cents, money_sum, MONEY, TOTAL
from ledgerline.functions.arith import blank_minus, blank_plus, ratio
from ledgerline.functions.bands import (
    revenue_band,
    revenue_band_sort,
    risk_band,
    risk_band_sort,
    REVENUE_BAND_EDGES,
    REVENUE_BAND_LABELS,
    RISK_BAND_LABELS,
)
from ledgerline.functions.keys import whole_int

__all__ = [
    "cents",
    "money_sum",
    "MONEY",
    "TOTAL",
    "blank_minus",
    "blank_plus",
    "ratio",
    "revenue_band",
    "revenue_band_sort",
    "risk_band",
    "risk_band_sort",
    "REVENUE_BAND_EDGES",
    "REVENUE_BAND_LABELS",
    "RISK_BAND_LABELS",
    "whole_int",
]
