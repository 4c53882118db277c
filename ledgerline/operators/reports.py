"""Report tables behind the financial, product, customer and churn dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import blank_minus, ratio
from ledgerline.functions.keys import whole_int
from ledgerline.functions.money import TOTAL, money_sum
from ledgerline.operators import _sql, kpi_views, measures

EXECUTIVE_MEASURES = [
    "total_revenue", "gross_margin", "total_opex", "operating_profit",
    "active_customers", "churn_rate_actual", "revenue_at_risk",
]


def report_opex_by_cost_center(raw_postings: DataFrame, accounts: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """OPEX per cost center over the whole ledger, any date.

    Takes the postings as stored: the cost center is its float value as an
    integer when whole, and NULL or unknown centers keep rows of their own.
    """
    opex_accounts = accounts.filter(F.col("account_type") == "OPEX").select("account_id")
    per = (
        raw_postings.join(opex_accounts, "account_id", "left_semi")
        .groupBy(whole_int("cost_center_id").alias("cost_center_id"))
        .agg((-money_sum(F.col("amount").cast("decimal(18,2)"))).cast(TOTAL).alias("opex"))
    )
    return per.join(cost_centers.select("cost_center_id", "department"), "cost_center_id", "left").select(
        "cost_center_id", "department", "opex"
    )


def report_opex_by_cost_center_monthly(
    postings: DataFrame, cal: DataFrame, accounts: DataFrame, cost_centers: DataFrame
) -> DataFrame:
    """OPEX per cost center and calendar month, for the cost-center trend.

    Postings on accounts of type exactly ``OPEX`` whose whole date key is a
    calendar day; NULL and unknown cost centers keep rows of their own.
    """
    opex_accounts = accounts.filter(F.col("account_type") == "OPEX").select("account_id")
    per = (
        postings.join(opex_accounts, "account_id", "left_semi")
        .join(cal.select("date_key", "year_month_key"), "date_key")
        .groupBy("cost_center_id", "year_month_key")
        .agg((-F.sum("amount")).cast(TOTAL).alias("opex"))
    )
    return per.join(cost_centers.select("cost_center_id", "department"), "cost_center_id", "left").select(
        "cost_center_id", "department", "year_month_key", "opex"
    )


def report_product_mix(product_profitability: DataFrame) -> DataFrame:
    """Revenue, share of total, margin pct and allocated OPEX per product, over
    all months. The total is a window sum over one row per product, so the view
    is computed once."""
    per = product_profitability.groupBy("product_id", "product_name").agg(
        F.sum("product_revenue").cast(TOTAL).alias("revenue"),
        F.sum("product_gross_margin").cast(TOTAL).alias("gm"),
        F.sum("opex_allocated").alias("opex_allocated"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select(
        "product_id", "product_name", "revenue",
        ratio("revenue", total).alias("revenue_share"),
        ratio("gm", "revenue").alias("gm_pct"),
        "opex_allocated",
    )


def report_revenue_bands(profitability: DataFrame) -> DataFrame:
    """Buying customers and their revenue per lifetime revenue band, in band order."""
    return (
        profitability.groupBy("revenue_band", "revenue_band_sort")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("total_revenue").cast(TOTAL).alias("revenue"))
        .orderBy("revenue_band_sort")
    )


def report_segment_region(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, revenue per customer and customer margin pct per (segment,
    region) pair of the customer table; pairs without sales keep a row.

    Sales are summed per customer before the customer join, so a hot
    customer's lines never meet the join.
    """
    per_customer = sales.groupBy("customer_id").agg(
        F.sum("net_revenue").alias("r"), F.sum("direct_cost").alias("c")
    )
    rows = customers.select("customer_id", "segment", "region", "is_active").join(
        per_customer, "customer_id", "left"
    )
    # customer_id is the customer table's key, so rows count customers.
    agg = rows.groupBy("segment", "region").agg(
        F.sum("r").cast(TOTAL).alias("total_revenue"),
        F.sum("c").cast(TOTAL).alias("total_cogs"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_active") == 1).alias("active"),
    )
    arpu = ratio("total_revenue", "n")
    per_active = ratio(blank_minus("total_revenue", "total_cogs"), "active")
    return agg.select(
        "segment", "region", "total_revenue", arpu.alias("arpu"),
        ratio(per_active, arpu).alias("customer_gm_pct"),
    )


def report_executive_summary(wh) -> DataFrame:
    """One row of headline figures over the whole input."""
    return measures.evaluate(wh, EXECUTIVE_MEASURES)


REPORT_OPEX_BY_COST_CENTER_SQL = """WITH x AS (
  SELECT CASE WHEN f.cost_center_id = floor(f.cost_center_id) THEN CAST(f.cost_center_id AS INTEGER) END
           AS cost_center_id,
         CAST(f.amount AS DECIMAL(18,2)) AS amount
  FROM fact_financials f JOIN dim_account a ON a.account_id = f.account_id AND a.account_type = 'OPEX')
SELECT x.cost_center_id, cc.department, -sum(x.amount) AS opex
FROM x LEFT JOIN dim_cost_center cc ON cc.cost_center_id = x.cost_center_id
GROUP BY x.cost_center_id, cc.department"""

REPORT_REVENUE_BANDS_SQL = f"""WITH {_sql.SALES}, {_sql.BANDS},
spent AS (SELECT customer_id, n * sold AS total_revenue
          FROM (SELECT customer_id, sum(net_revenue) AS sold FROM s GROUP BY customer_id)
          JOIN (SELECT customer_id, count(*) AS n FROM dim_customer GROUP BY customer_id) USING (customer_id))
SELECT revenue_band, revenue_band_sort, count(*) AS customers, sum(total_revenue) AS revenue
FROM spent JOIN band ON {_sql.IN_BAND} GROUP BY ALL ORDER BY revenue_band_sort"""

REPORT_SEGMENT_REGION_SQL = f"""WITH {_sql.SALES},
pc AS (SELECT customer_id, sum(net_revenue) AS r, sum(direct_cost) AS c FROM s GROUP BY 1),
g AS (SELECT d.segment, d.region, sum(pc.r) AS total_revenue, sum(pc.c) AS total_cogs,
             count(DISTINCT d.customer_id) AS n,
             count(DISTINCT CASE WHEN d.is_active = 1 THEN d.customer_id END) AS active
      FROM dim_customer d LEFT JOIN pc ON pc.customer_id = d.customer_id GROUP BY 1, 2),
v AS (SELECT *, CAST(total_revenue AS DOUBLE) / NULLIF(n, 0) AS arpu,
             CAST(CASE WHEN total_revenue IS NULL AND total_cogs IS NULL THEN NULL
                       ELSE coalesce(total_revenue, 0) - coalesce(total_cogs, 0) END AS DOUBLE)
               / NULLIF(active, 0) AS gpa
      FROM g)
SELECT segment, region, total_revenue, arpu, gpa / NULLIF(arpu, 0) AS customer_gm_pct FROM v"""

REPORT_EXECUTIVE_SUMMARY_SQL = f"""WITH {_sql.SALES}, {_sql.CAL}, {_sql.POSTINGS}, {_sql.LATEST_P},
rc AS (SELECT sum(s.net_revenue) AS r, sum(s.direct_cost) AS c FROM s JOIN cal ON cal.date_key = s.date_key),
o AS (SELECT -sum(gl.amount) AS o FROM gl JOIN cal ON gl.date_key = cal.date_key
      JOIN dim_account a ON a.account_id = gl.account_id AND a.account_type = 'OPEX'),
n AS (SELECT NULLIF(count(DISTINCT CASE WHEN is_active = 1 THEN customer_id END), 0) AS a,
             NULLIF(count(DISTINCT CASE WHEN is_active = 0 THEN customer_id END), 0) AS ch FROM dim_customer),
rr AS (SELECT customer_id, sum(net_revenue) AS r FROM s GROUP BY 1),
rar AS (SELECT sum(rr.r) AS rar FROM latest JOIN rr ON rr.customer_id = latest.customer_id WHERE latest.p >= 0.7),
g AS (SELECT CASE WHEN r IS NULL AND c IS NULL THEN NULL ELSE coalesce(r, 0) - coalesce(c, 0) END AS g, r
      FROM rc)
SELECT g.r AS total_revenue, g.g AS gross_margin, o.o AS total_opex,
       CASE WHEN g.g IS NULL AND o.o IS NULL THEN NULL ELSE coalesce(g.g, 0) - coalesce(o.o, 0) END
         AS operating_profit,
       n.a AS active_customers,
       CAST(n.ch AS DOUBLE) / NULLIF(CASE WHEN n.a IS NULL AND n.ch IS NULL THEN NULL
                                          ELSE coalesce(n.a, 0) + coalesce(n.ch, 0) END, 0) AS churn_rate_actual,
       rar.rar AS revenue_at_risk
FROM g, o, n, rar"""

REPORT_PRODUCT_MIX_SQL = f"""WITH per AS (
  SELECT product_id, product_name, sum(product_revenue) AS revenue, sum(product_gross_margin) AS gm,
         sum(opex_allocated) AS opex_allocated
  FROM ({kpi_views.PRODUCT_PROFITABILITY_SQL}) v GROUP BY 1, 2)
SELECT product_id, product_name, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST((SELECT sum(revenue) FROM per) AS DOUBLE), 0) AS revenue_share,
       CAST(gm AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS gm_pct, opex_allocated
FROM per"""

REPORT_OPEX_BY_COST_CENTER_MONTHLY_SQL = f"""WITH {_sql.POSTINGS}, {_sql.CAL}
SELECT gl.cost_center_id, cc.department, cal.year_month_key, -sum(gl.amount) AS opex
FROM gl JOIN cal ON cal.date_key = gl.date_key
JOIN dim_account a ON a.account_id = gl.account_id AND a.account_type = 'OPEX'
LEFT JOIN dim_cost_center cc ON cc.cost_center_id = gl.cost_center_id
GROUP BY 1, 2, 3"""
