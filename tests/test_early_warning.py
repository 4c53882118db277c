"""Churn forecasts as of a cut-off: right features, no facts from later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import early_warning
from ledgerline.plans import early_warning_job
from ledgerline.plans.early_warning_job import LEARN_AT, SCORE_AT
from ledgerline.sources.storage import ensure_checkpoint_dir
from ledgerline.sources.warehouse import Warehouse
from tests.helpers import data_dir


def _scores(run):
    return {r.customer_id: r.churn_probability for r in run.forecast.collect()}


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.open(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def run(wh, tmp_path_factory):
    return early_warning_job.warn(wh, str(tmp_path_factory.mktemp("warnings")), num_trees=20)


def test_forecast_covers_customers_on_book_with_their_outcome(wh, run):
    on_book = wh.customers().filter((F.col("acquisition_date") <= F.lit(SCORE_AT)) & (F.col("churn_date").isNull() | (F.col("churn_date") > F.lit(SCORE_AT))))
    expected = {r.customer_id: int(r.churn_date is not None and r.churn_date <= dt.date(2024, 12, 31)) for r in on_book.collect()}
    rows = run.forecast.collect()
    assert {r.customer_id: r.churned for r in rows} == expected and len(rows) == len(expected)
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    metrics = run.metrics.first()
    assert 0 <= metrics.roc_auc <= 1 and metrics.accuracy > 0.8


def test_later_facts_change_no_probability(spark, wh, run, scratch_dir):
    """More sales after the cut-off, later churn dates moved or cleared, other files."""
    sales, customers = wh.raw("fact_transactions"), wh.raw("dim_customer")
    later = sales.filter(F.col("date_key") <= 20240630).withColumn("date_key", F.lit(20240701))
    doubled = sales.withColumn("net_revenue", F.when(F.col("date_key") > 20240630, F.col("net_revenue") * 2).otherwise(F.col("net_revenue")))
    moved = F.when(F.col("customer_id") % 2 == 0, F.lit(dt.date(2024, 7, 1)))
    after = F.col("churn_date").isNull() | (F.col("churn_date") > F.lit(SCORE_AT))
    changed = Warehouse(spark, frames={
        "fact_transactions": doubled.unionByName(later).repartition(5),
        "dim_customer": customers.withColumns({
            "churn_date": F.when(after, moved).otherwise(F.col("churn_date")), "is_active": F.lit(0),
        }).repartition(3),
        "dim_time": wh.raw("dim_time"),
    })
    again = early_warning_job.warn(changed, scratch_dir, num_trees=20)
    assert _scores(again) == _scores(run)
    assert {r.churned for r in again.forecast.filter("customer_id % 2 = 0").collect()} == {1}


def test_features_as_of_each_cutoff(spark):
    """A made-up customer with sales before, between and after the cut-offs."""
    ensure_checkpoint_dir(spark)
    days = [dt.date(2022, 1, 10), dt.date(2023, 12, 1), dt.date(2024, 1, 5), dt.date(2024, 7, 1)]
    cal = spark.createDataFrame([(int(f"{d:%Y%m%d}"), d) for d in days], "date_key int, date date")
    sales = spark.createDataFrame([(1, int(f"{d:%Y%m%d}"), 10.0 * (k + 1)) for k, d in enumerate(days)], "customer_id long, date_key int, net_revenue double")
    people = [(1, dt.date(2022, 1, 1), dt.date(2024, 6, 30)), (2, dt.date(2023, 12, 31), None), (3, dt.date(2024, 1, 1), dt.date(2025, 1, 1))]
    customers = spark.createDataFrame(people, "customer_id long, acquisition_date date, churn_date date").selectExpr(
        "*", "'A' AS segment", "'N' AS region", "1.0 AS risk_score")
    rows = early_warning.as_of(customers, sales, cal, {"a": LEARN_AT, "b": SCORE_AT})
    a = {r.customer_id: r for r in rows["a"].collect()}
    assert set(a) == {1, 2} and {r.customer_id: r.churn_label for r in rows["b"].collect()} == {2: 0, 3: 0}
    assert [a[1][c] for c in early_warning.NUMERIC_FEATURES] == [729, 2, 30.0, 1, 20.0, 1, 20.0, 30]
    assert [a[2][c] for c in early_warning.NUMERIC_FEATURES] == [0, 0, 0.0, 0, 0.0, 0, 0.0, 0]
    assert (a[1].churn_label, a[2].churn_label) == (1, 0)


def test_outcomes_must_be_known_when_scoring(wh, scratch_dir):
    with pytest.raises(ValueError):
        early_warning_job.warn(wh, scratch_dir, dt.date(2024, 1, 31), SCORE_AT)
