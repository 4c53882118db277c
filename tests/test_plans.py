"""Physical plan checks: native expressions only, broadcast reference tables,
one scan of the sales table where one suffices, and pruned scans."""

import re

import pytest

from ledgerline import catalog
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    "vw_pnl_monthly", "vw_customer_profitability", "vw_customer_activity_monthly", "vw_product_profitability",
    "kpi_slice", "report_executive_summary", "roc_curve", "roc_auc", "feature_encoding", "driver_based_pricing",
    "revenue_postings", "cost_center_opex_allocation", "stratified_split", "probability_density",
    "monthly_cohort_retention", "variance_to_prior_month",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_pnl_scans_sales_once_and_broadcasts_calendar(spark):
    plan = _plan(catalog.vw_pnl_monthly(spark, data_dir("sf0.001")))
    assert plan.count("fact_transactions.parquet") == 1
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_product_profitability_scans_sales_once(spark):
    plan = _plan(catalog.vw_product_profitability(spark, data_dir("sf0.001")))
    assert plan.count("fact_transactions.parquet") == 1


def test_scans_read_only_needed_columns(spark):
    df = catalog.vw_revenue_daily(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "fact_transactions.parquet" in line][0]
    assert "ReadSchema: struct<date_key:int,net_revenue:double>" in scan


def test_no_cartesian_products(spark):
    for name in QUERIES:
        plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_feature_encoding_scans_sales_once(spark):
    plan = _plan(catalog.feature_encoding(spark, data_dir("sf0.001")))
    assert plan.count("fact_transactions.parquet") == 1


def test_pricing_reads_sales_once_beside_their_customer_ids(spark):
    plan = _plan(catalog.driver_based_pricing(spark, data_dir("sf0.001")))
    scans = re.findall(r"fact_transactions\.parquet.*?ReadSchema: struct<(.*?)>", plan)
    assert sum("product_id" in s for s in scans) == 1
    assert {s for s in scans if "product_id" not in s} <= {"", "customer_id:bigint"}


def test_growing_rows_join_on_customers_only(spark):
    """With customers too large to broadcast, no row is shuffled by a category,
    a feature name or a constant."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "2000")
    try:
        for name in ("feature_encoding", "feature_histograms", "probability_histogram"):
            plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
            joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
            assert not any("[segment#" in line or "[region#" in line or "[feature#" in line.replace("bin#", "") and
                           "bin#" not in line for line in joins), name
    finally:
        spark.conf.set(key, before)
