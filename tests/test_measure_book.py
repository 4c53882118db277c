"""Measures that users define, and churn exposure by segment."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.arith import ratio
from ledgerline.operators import measures, scores
from ledgerline.operators.measure_book import LedgerCost, MeasureBook, Standard
from ledgerline.sources.warehouse import Warehouse
from tests.helpers import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.open(spark, data_dir("sf0.001"))


def test_composed_measures_equal_the_standard_ones(wh):
    captions = {m.caption: m.name for m in measures.MEASURES.values() if m.folder == "Financial"}
    book = MeasureBook()
    assert not all(isinstance(book.definitions[c].formula, Standard) for c in captions)
    ours = book.evaluate(wh, list(captions), ["year"])
    assert rows_of_spark(ours) == rows_of_spark(measures.evaluate(wh, list(captions.values()), ["year"]))


def test_redefined_measure_changes_those_built_on_it(wh):
    book = MeasureBook()
    book.define("Total OPEX", LedgerCost(F.lit(False)), "Custom")
    row = book.evaluate(wh, ["Total OPEX", "Operating Profit", "Gross Margin"]).first()
    assert row["Total OPEX"] is None
    assert row["Operating Profit"] == row["Gross Margin"]


def test_empty_format_keeps_the_earlier_one(wh):
    book = MeasureBook()
    book.define("Cost share", lambda m: ratio(m("Total COGS"), m("Total Revenue")), "Custom", "0.00%")
    book.define("Cost share", lambda m: ratio(m("Total COGS"), m("Gross Margin")), "Other")
    row = book.report(wh, ["Cost share"]).first()
    assert (row.measure_name, row.folder, row.format) == ("Cost share", "Other", "0.00%")


def test_unknown_and_circular_measures_are_refused(wh):
    book = MeasureBook()
    book.define("A", lambda m: m("B"), "Custom")
    with pytest.raises(ValueError, match="unknown measure: B"):
        book.evaluate(wh, ["A"])
    book.define("B", lambda m: m("A"), "Custom")
    with pytest.raises(ValueError, match="defined by itself"):
        book.evaluate(wh, ["A"])


def test_churn_exposure_counts_every_customer_once(spark):
    customers = spark.createDataFrame(
        [(1, "X", 1), (2, "X", 0), (3, None, 1)], "customer_id bigint, segment string, is_active int"
    )
    sales = spark.createDataFrame([(1, 10.0), (1, 5.0), (9, 7.0)], "customer_id bigint, net_revenue double").withColumn(
        "net_revenue", F.col("net_revenue").cast("decimal(18,2)")
    )
    predictions = spark.createDataFrame([(1, 0.7), (2, 0.9), (3, 0.1)], "customer_id bigint, churn_probability double")
    found = {r.segment: r for r in scores.churn_exposure_by_segment(sales, customers, predictions).collect()}
    assert (found["X"].customers, found["X"].active_customers, found["X"].high_risk_customers) == (2, 1, 2)
    assert (float(found["X"].revenue_at_risk), found["X"].avg_revenue_per_high_risk_customer) == (15.0, 7.5)
    assert found["X"].high_risk_customer_pct == 2.0
    assert (found[None].high_risk_customers, found[None].total_revenue, found[None].revenue_at_risk) == (None, None, None)
