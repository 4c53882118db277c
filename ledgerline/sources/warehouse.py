"""Typed access to the raw star-schema tables of one folder.

A :class:`Warehouse` opens ``<folder>/<table>.parquet`` (or, for tables
written by Spark such as the typed load, ``<folder>/<table>/``) lazily and
hands out typed frames: money rounded half up to cents as decimals, float-formatted
ledger keys turned into integers when whole, and the calendar extended with
its month labels. Nothing is read until an action runs, so column pruning and
filter pushdown reach the Parquet scans.

Joins against the small reference tables (calendar, accounts, cost centers,
weights, factors, products) are left to Spark's size-checked broadcast
(``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution): they are
broadcast while their scans are small and fall back to a shuffle join beyond
that. Growing tables (customers, sales, postings, scores) are never hinted.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.keys import whole_int
from ledgerline.functions.money import cents

# The seven tables of the star schema, in load order.
STAR_TABLES = (
    "dim_time",
    "dim_customer",
    "dim_product",
    "dim_account",
    "dim_cost_center",
    "fact_transactions",
    "fact_financials",
)

# Every table the jobs read.
TABLES = STAR_TABLES + ("opex_weights", "pricing_factors", "churn_scores")


@dataclass
class Warehouse:
    """The raw tables under one folder, plus typed views of them.

    ``frames`` may pre-set any table (for example small frames built in a
    test); missing tables are read from ``path``.
    """

    spark: SparkSession
    path: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    # "files": <folder>/<table>.parquet (raw extracts); "folders":
    # <folder>/<table>/ (tables written by Spark, such as the typed load).
    layout: str = "files"

    @classmethod
    def open(cls, spark: SparkSession, path: str, layout: str = "files") -> "Warehouse":
        if layout not in ("files", "folders"):
            raise ValueError(f"unknown layout {layout}")
        return cls(spark, path.rstrip("/"), layout=layout)

    def raw(self, name: str) -> DataFrame:
        """The table as stored."""
        if name not in self.frames:
            if self.path is None:
                raise KeyError(f"table {name} was not given and no folder is set")
            suffix = ".parquet" if self.layout == "files" else ""
            self.frames[name] = self.spark.read.parquet(f"{self.path}/{name}{suffix}")
        return self.frames[name]

    # Dimensions -----------------------------------------------------------

    def calendar(self) -> DataFrame:
        """``dim_time`` plus ``year_month_key``, ``year_month_label`` and ``month_name``."""
        t = self.raw("dim_time")
        return t.withColumns(
            {
                "year_month_key": (F.col("year") * 100 + F.col("month")).cast("int"),
                "year_month_label": F.date_format("date", "yyyy-MM"),
                "month_name": F.date_format("date", "MMM"),
            }
        )

    def customers(self) -> DataFrame:
        return self.raw("dim_customer")

    def products(self) -> DataFrame:
        return self.raw("dim_product")

    def accounts(self) -> DataFrame:
        return self.raw("dim_account")

    def cost_centers(self) -> DataFrame:
        return self.raw("dim_cost_center")

    def weights(self) -> DataFrame:
        return self.raw("opex_weights")

    def pricing_factors(self) -> DataFrame:
        return self.raw("pricing_factors")

    # Facts ----------------------------------------------------------------

    def sales(self) -> DataFrame:
        """Sale lines with ``net_revenue`` and ``direct_cost`` in cents."""
        return self.raw("fact_transactions").withColumns(
            {"net_revenue": cents("net_revenue"), "direct_cost": cents("direct_cost")}
        )

    def postings(self) -> DataFrame:
        """Ledger postings with integer ``date_key`` and ``cost_center_id`` (NULL
        when the stored float is not whole) and ``amount`` in cents."""
        return self.raw("fact_financials").withColumns(
            {
                "date_key": whole_int("date_key"),
                "cost_center_id": whole_int("cost_center_id"),
                "amount": cents("amount"),
            }
        )

    def scores(self) -> DataFrame:
        """Published churn scores of all runs."""
        return self.raw("churn_scores")

    def with_scores(self, predictions: DataFrame) -> "Warehouse":
        """The same tables with other churn scores, such as the predictions that
        the churn job published, for measures and reports on them."""
        scores = predictions.select("customer_id", "run_date", "churn_probability")
        return replace(self, frames={**self.frames, "churn_scores": scores})
