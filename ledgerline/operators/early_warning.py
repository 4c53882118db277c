"""Churn forecasts from what was known at a cut-off date.

The in-sample scores of ``model`` mark customers who already left, because
tenure stops at churn. Here a customer is described as of a cut-off: segment,
region, risk score, time on book and the sales dated up to that day. The label
is what the six months after it brought. A forest that learns at one cut-off
scores the customers on book at a later one, so it never sees their outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import model
from ledgerline.operators.features import CATEGORICAL_FEATURES

HORIZON_MONTHS = 6
#: Spans before the cut-off in which sales are also counted by themselves.
RECENT_DAYS = {"quarter": 91, "year": 365}
SALES_FEATURES = [
    "lines", "revenue", *[f"{part}_{span}" for span in RECENT_DAYS for part in ("lines", "revenue")], "days_since_sale",
]
NUMERIC_FEATURES = ["days_on_book", *SALES_FEATURES]
# Few customers leave in any half year; shallow trees generalise from them.
MAX_DEPTH = 8
#: Training rows per task. The layout of the training rows decides which of them each tree
#: draws, so it follows from their number and ids alone, not from files or cluster size.
TASK_ROWS = 20_000


def outcome_day(cutoff: dt.date) -> dt.date:
    """The last day of the six months after ``cutoff``."""
    months = cutoff.year * 12 + cutoff.month + HORIZON_MONTHS
    return dt.date(months // 12, months % 12 + 1, 1) - dt.timedelta(days=1)


def _sales_until(cutoff: dt.date, name: str) -> Column:
    """Sales features as of one cut-off, from rows with ``date`` and ``net_revenue``."""
    day = F.lit(cutoff)

    def since(days: int | None) -> list[Column]:
        seen = F.col("date") <= day
        if days is not None:
            seen &= F.col("date") > F.date_sub(day, days)
        return [F.count_if(seen), F.coalesce(F.sum(F.when(seen, F.col("net_revenue"))).cast("double"), F.lit(0.0))]

    columns = [c for days in (None, *RECENT_DAYS.values()) for c in since(days)]
    columns.append(F.datediff(day, F.max(F.when(F.col("date") <= day, F.col("date")))))
    return F.struct(*[c.alias(n) for c, n in zip(columns, SALES_FEATURES)]).alias(name)


def as_of(customers: DataFrame, sales: DataFrame, cal: DataFrame, cutoffs: dict[str, dt.date]) -> dict[str, DataFrame]:
    """For each named cut-off, one row per customer on book that day: the features
    and ``churn_label``, 1 if the customer left within six months.

    All cut-offs are served by one pass over the sales, which reads no line
    after the last of them.
    """
    known = cal.filter(F.col("date") <= F.lit(max(cutoffs.values()))).select("date_key", "date")
    lines = sales.select("customer_id", "date_key", "net_revenue").join(known, "date_key")
    per_customer = lines.groupBy("customer_id").agg(*[_sales_until(day, f"at_{name}") for name, day in cutoffs.items()])
    facts = customers.select(
        "customer_id", *CATEGORICAL_FEATURES, F.col("risk_score").cast("double").alias("risk_score"), "acquisition_date", "churn_date"
    ).join(per_customer, "customer_id", "left").checkpoint()
    return {name: _on_book(facts, day, F.col(f"at_{name}")) for name, day in cutoffs.items()}


def _on_book(facts: DataFrame, cutoff: dt.date, sales: Column) -> DataFrame:
    day = F.lit(cutoff)
    on_book = (F.col("acquisition_date") <= day) & (F.col("churn_date").isNull() | (F.col("churn_date") > day))
    leaves = F.coalesce(F.col("churn_date") <= F.lit(outcome_day(cutoff)), F.lit(False))
    days = F.datediff(day, "acquisition_date")
    counts = [F.coalesce(sales[c].cast("double"), F.lit(0.0)).alias(c) for c in SALES_FEATURES if c != "days_since_sale"]
    return facts.filter(on_book).select(
        "customer_id", *CATEGORICAL_FEATURES, "risk_score", days.alias("days_on_book"), *counts,
        F.coalesce(sales["days_since_sale"], days).alias("days_since_sale"), leaves.cast("int").alias("churn_label"),
    )


def learn(rows: DataFrame, num_trees: int = model.NUM_TREES, seed: int = model.SEED) -> PipelineModel:
    """Fit the encoding and the forest on customers of one cut-off. The same
    customers give the same forest, in whatever order and files they come."""
    tasks = -(-rows.count() // TASK_ROWS)
    steady = rows.repartition(max(1, tasks), "customer_id").sortWithinPartitions("customer_id").checkpoint()
    stages = [*model.encoding_pipeline(NUMERIC_FEATURES).getStages(), model.forest(num_trees, MAX_DEPTH, seed)]
    return Pipeline(stages=stages).fit(steady)


def forecast(fitted: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(customer_id, churned, churn_probability)`` for customers of a later cut-off."""
    return model.class1_probability(fitted, rows).select(
        "customer_id", F.col("churn_label").alias("churned"), F.col("probability").alias("churn_probability")
    )
