"""Publish the KPI views for SQL users and copy the reporting mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import kpi_views
from ledgerline.sources.loading import publish_finance_mart, read_raw
from ledgerline.sources.warehouse import STAR_TABLES, Warehouse

MART_VIEWS = ("vw_pnl_monthly", "vw_customer_profitability", "vw_product_profitability")


def register_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Register the sixteen views as temporary views of the session, replacing
    earlier ones of the same name, and return them by name."""
    views = kpi_views.all_views(wh)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def refresh_kpi_views(spark: SparkSession, source: str) -> DataFrame:
    """Register the views and count each one's rows through SQL.

    The sixteen counts run as one job over the registered names.
    """
    views = register_views(Warehouse.open(spark, source))
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in views
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_mart(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the seven base tables, three report views and the published churn
    scores (as ``predicted_churn``) to ``target``."""
    wh = Warehouse.open(spark, source)
    datasets = {t: read_raw(spark, source, t) for t in STAR_TABLES}
    datasets.update({v: lambda v=v: kpi_views.all_views(wh)[v] for v in MART_VIEWS})
    datasets["predicted_churn"] = wh.scores
    return publish_finance_mart(spark, datasets, list(STAR_TABLES), target)


VIEW_SQL = {
    "vw_revenue_daily": kpi_views.REVENUE_DAILY_SQL,
    "vw_cogs_daily": kpi_views.COGS_DAILY_SQL,
    "vw_margin_daily": kpi_views.MARGIN_DAILY_SQL,
    "vw_revenue_monthly": kpi_views.REVENUE_MONTHLY_SQL,
    "vw_cogs_monthly": kpi_views.COGS_MONTHLY_SQL,
    "vw_opex_monthly": kpi_views.OPEX_MONTHLY_SQL,
    "vw_pnl_monthly": kpi_views.PNL_MONTHLY_SQL,
    "vw_customer_profitability": kpi_views.CUSTOMER_PROFITABILITY_SQL,
    "vw_customer_activity_monthly": kpi_views.CUSTOMER_ACTIVITY_MONTHLY_SQL,
    "vw_segment_summary": kpi_views.SEGMENT_SUMMARY_SQL,
    "vw_product_pnl_monthly": kpi_views.PRODUCT_PNL_MONTHLY_SQL,
    "vw_total_revenue_monthly": kpi_views.TOTAL_REVENUE_MONTHLY_SQL,
    "vw_product_revenue_share": kpi_views.PRODUCT_REVENUE_SHARE_SQL,
    "vw_opex_total_monthly": kpi_views.OPEX_TOTAL_MONTHLY_SQL,
    "vw_product_opex_allocated": kpi_views.PRODUCT_OPEX_ALLOCATED_SQL,
    "vw_product_profitability": kpi_views.PRODUCT_PROFITABILITY_SQL,
}

# Row count of each view as its reference SQL states it.
REFRESH_KPI_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql}) v" for name, sql in VIEW_SQL.items()
)

_MART_ROWS = [f"SELECT '{t}' AS name, count(*) AS row_count, 'ok' AS status FROM {t}" for t in STAR_TABLES]
_MART_ROWS += [f"SELECT '{v}', count(*), 'ok' FROM ({VIEW_SQL[v]}) v" for v in MART_VIEWS]
_MART_ROWS += ["SELECT 'predicted_churn', count(*), 'ok' FROM churn_scores"]
PUBLISH_FINANCE_MART_SQL = "\nUNION ALL\n".join(_MART_ROWS)
