"""Measures that users define by name, beside the standard ones.

A :class:`MeasureBook` starts with the standard measures under their captions.
Defining a name again replaces its formula and folder, and every measure built
on that name follows::

    book = MeasureBook()
    book.define("Cost-Income Ratio", lambda m: ratio(m("Total OPEX"), m("Total Revenue")), "Financial", "0.0%")
    book.report(warehouse, ["Cost-Income Ratio"], ["year_month_key"])
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.arith import blank_minus, ratio
from ledgerline.operators import _sql
from ledgerline.operators import measures as ms

NUMBER, PERCENT = "#,0", "0.0%"
FRACTIONS = {
    "gross_margin_pct", "operating_margin_pct", "churn_rate_actual", "customer_gm_pct", "product_gm_pct",
    "avg_churn_probability", "high_risk_customer_pct",
}


@dataclass(frozen=True)
class Standard:
    """A measure of the library, by its name there."""

    name: str


@dataclass(frozen=True)
class LedgerCost:
    """Minus the sum of ledger postings on the accounts that a condition picks."""

    accounts: Column


Formula = Callable[[Callable[[str], Column]], Column]

# Standard measures that follow when a measure they are built on is redefined.
COMPOSED: dict[str, Formula] = {
    "Gross Margin": lambda m: blank_minus(m("Total Revenue"), m("Total COGS")),
    "Gross Margin %": lambda m: ratio(m("Gross Margin"), m("Total Revenue")),
    "Operating Profit": lambda m: blank_minus(m("Gross Margin"), m("Total OPEX")),
    "Operating Margin %": lambda m: ratio(m("Operating Profit"), m("Total Revenue")),
    "Customer GM %": lambda m: ratio(m("Avg Gross Margin Per Customer"), m("ARPU (Average Revenue Per Customer)")),
    "Product GM %": lambda m: ratio(m("Product Gross Margin"), m("Product Revenue")),
    "Avg Revenue Per High-Risk Customer": lambda m: ratio(m("Revenue at Risk"), m("High-Risk Customers")),
    "High-Risk Customer %": lambda m: ratio(m("High-Risk Customers"), m("Active Customers")),
}


@dataclass(frozen=True)
class Definition:
    formula: Formula | Standard | LedgerCost
    folder: str
    number_format: str


class MeasureBook:
    """Named measures with a folder and a number format each."""

    def __init__(self) -> None:
        self.definitions = {
            m.caption: Definition(
                COMPOSED.get(m.caption, Standard(m.name)), m.folder, PERCENT if m.name in FRACTIONS else NUMBER
            )
            for m in ms.MEASURES.values()
        }

    def define(self, name: str, formula: Formula | LedgerCost, folder: str, number_format: str = "") -> None:
        """Add a measure, or replace the one of exactly that name. An empty
        format keeps the earlier one. A formula gets a function that returns the
        value of any measure by name."""
        earlier = self.definitions.get(name)
        self.definitions[name] = Definition(formula, folder, number_format or (earlier.number_format if earlier else ""))

    def evaluate(self, wh, names: list[str], by: list[str] = (), where: dict | None = None) -> DataFrame:
        """The measures side by side, one column each, for the grouping columns
        and filters that :func:`measures.evaluate` takes. Raises ``ValueError``
        for unknown names and for measures defined by themselves."""
        leaves: dict[str, Standard | LedgerCost] = {}
        open_names: list[str] = []

        def value(name: str) -> Column:
            if name not in self.definitions:
                raise ValueError(f"unknown measure: {name}")
            if name in open_names:
                raise ValueError(f"measure defined by itself: {name}")
            formula = self.definitions[name].formula
            if not callable(formula):
                leaves[name] = formula
                return F.col(_quoted(name))
            open_names.append(name)
            result = formula(value)
            open_names.pop()
            return result

        columns = [value(n).alias(n) for n in names]
        by = list(by)
        standard = {leaf.name: n for n, leaf in leaves.items() if isinstance(leaf, Standard)}
        frame = ms.evaluate(wh, list(standard), by, where).withColumnsRenamed(standard) if standard else None
        for name, leaf in leaves.items():
            if isinstance(leaf, LedgerCost):
                frame = ms.with_ledger_cost(frame, wh, name, leaf.accounts, by, where)
        return frame.select(*by, *columns)

    def report(self, wh, names: list[str], by: list[str] = (), where: dict | None = None) -> DataFrame:
        """One row per group and measure with a value, beside the measure's
        folder and format."""
        rows = [
            F.struct(
                F.lit(n).alias("measure_name"), F.lit(self.definitions[n].folder).alias("folder"),
                F.lit(self.definitions[n].number_format).alias("format"), F.col(_quoted(n)).cast("double").alias("value"),
            )
            for n in names
        ]
        long = self.evaluate(wh, names, by, where).select(*by, F.inline(F.array(*rows)))
        return long.filter("value IS NOT NULL").select("measure_name", *by, "folder", "format", "value")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def cost_income_report(wh) -> DataFrame:
    """Operating cost against gross margin per month, with OPEX accounts
    recognised whatever the case and spaces of their type."""
    book = MeasureBook()
    book.define("Cost-Income Ratio", lambda m: ratio(m("Total OPEX"), m("Total Revenue")), "Financial", PERCENT)
    book.define("Total OPEX", LedgerCost(F.upper(F.trim("account_type")) == "OPEX"), "Financial")
    book.define("Cost-Income Ratio", lambda m: ratio(m("Total OPEX"), m("Gross Margin")), "Custom")
    return book.report(wh, ["Total OPEX", "Operating Profit", "Cost-Income Ratio"], ["year_month_key"])


COST_INCOME_REPORT_SQL = f"""WITH {_sql.SALES}, {_sql.CAL}, {_sql.POSTINGS},
margin AS (SELECT year_month_key AS ym, CASE WHEN count(net_revenue) + count(direct_cost) > 0
                  THEN coalesce(sum(net_revenue), 0) - coalesce(sum(direct_cost), 0) END AS g
           FROM s JOIN cal USING (date_key) GROUP BY 1),
opex AS (SELECT year_month_key AS ym, -sum(amount) AS o FROM gl JOIN cal USING (date_key)
         WHERE account_id IN (SELECT account_id FROM dim_account WHERE upper(trim(account_type)) = 'OPEX') GROUP BY 1),
both_sides AS (SELECT coalesce(margin.ym, opex.ym) AS ym, CAST(g AS DOUBLE) AS g, CAST(o AS DOUBLE) AS o
               FROM margin FULL JOIN opex ON opex.ym = margin.ym),
named AS (SELECT 'Total OPEX' AS measure_name, ym, 'Financial' AS folder, '#,0' AS format, o AS value FROM both_sides
          UNION ALL SELECT 'Operating Profit', ym, 'Financial', '#,0', coalesce(g, 0) - coalesce(o, 0)
          FROM both_sides WHERE g IS NOT NULL OR o IS NOT NULL
          UNION ALL SELECT 'Cost-Income Ratio', ym, 'Custom', '0.0%', o / NULLIF(g, 0) FROM both_sides)
SELECT measure_name, ym AS year_month_key, folder, format, value FROM named WHERE value IS NOT NULL"""
