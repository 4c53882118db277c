"""Published churn scores: latest run, risk bands and churn exposure.

The latest run is the greatest ``run_date`` (ISO strings sort as dates). A
customer's score in that run is its highest non-NULL probability, for
customers of the customer table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.arith import ratio
from ledgerline.functions.bands import HIGH_RISK, risk_band, risk_band_sort
from ledgerline.functions.money import TOTAL, money_sum
from ledgerline.operators import _sql


def latest_run_rows(scores: DataFrame) -> DataFrame:
    """Rows of the latest scoring run, repeats kept."""
    latest = scores.agg(F.max("run_date")).scalar()
    return scores.filter(F.col("run_date") == latest)


def latest_customer_scores(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """``(customer_id, p)``: each known customer's highest non-NULL probability
    in the latest run; customers without one have no row."""
    rows = latest_run_rows(scores).filter(F.col("churn_probability").isNotNull())
    per = rows.groupBy("customer_id").agg(F.max("churn_probability").alias("p"))
    return per.join(customers.select("customer_id"), "customer_id", "left_semi")


def churn_risk_bands(scores: DataFrame, prob: str = "churn_probability") -> DataFrame:
    """Every score row with its risk band and band order."""
    return scores.withColumns(
        {"churn_probability_band": risk_band(prob), "churn_probability_band_sort": risk_band_sort(prob)}
    )


def churn_risk_by(scores: DataFrame, customers: DataFrame, attribute: str) -> DataFrame:
    """Mean latest-run score of scored customers per non-NULL ``attribute``,
    ascending (ties by the attribute)."""
    p = latest_customer_scores(scores, customers)
    cust = customers.select("customer_id", attribute).filter(F.col(attribute).isNotNull())
    return (
        p.join(cust, "customer_id")
        .groupBy(attribute)
        .agg(F.avg("p").alias("churn_probability"))
        .orderBy("churn_probability", attribute)
    )


def customer_revenue(sales: DataFrame) -> DataFrame:
    """``(customer_id, r)``: lifetime revenue of each customer id, any date."""
    return sales.groupBy("customer_id").agg(money_sum("net_revenue").alias("r"))


def revenue_at_risk_summary(activity: DataFrame, scores: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: high-risk customers, their revenue, total revenue and share.

    ``activity`` is the customer-month activity view; each customer's revenue
    is the sum of its months (0 without sales on calendar days).
    """
    r = activity.groupBy("customer_id").agg(F.sum("revenue").alias("r"))
    p = latest_customer_scores(scores, customers)
    per = (
        customers.select("customer_id")
        .join(r, "customer_id", "left")
        .join(p, "customer_id", "left")
        .withColumn("r", F.coalesce("r", F.lit(0)))
    )
    high = F.col("p") >= HIGH_RISK
    summary = per.agg(
        F.count_if(high).alias("high_risk_customers"),
        F.coalesce(F.sum(F.when(high, F.col("r"))), F.lit(0)).cast(TOTAL).alias("revenue_at_risk"),
        F.coalesce(F.sum("r"), F.lit(0)).cast(TOTAL).alias("total_revenue"),
    )
    return summary.withColumn(
        "share", F.try_divide(F.col("revenue_at_risk").cast("double"), F.col("total_revenue").cast("double"))
    )


def customer_risk_profitability(profitability: DataFrame, scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Buying customers' lifetime profitability beside their latest score and band."""
    p = latest_customer_scores(scores, customers)
    return (
        profitability.select("customer_id", "segment", "total_revenue", "gross_margin", "revenue_band")
        .join(p, "customer_id", "left")
        .join(customers.select("customer_id", "is_active"), "customer_id")
        .select(
            "customer_id", "segment", "total_revenue", "gross_margin", "revenue_band",
            F.col("p").alias("churn_probability"),
            risk_band("p").alias("churn_probability_band"),
            risk_band_sort("p").alias("churn_probability_band_sort"),
            "is_active",
        )
    )


def report_churn_bands(sales: DataFrame, scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, high-risk customers and revenue at risk per risk band."""
    p = latest_customer_scores(scores, customers)
    r = customer_revenue(sales)
    high = F.col("p") >= HIGH_RISK
    return (
        p.join(r, "customer_id", "left")
        .withColumns({"band": risk_band("p"), "band_sort": risk_band_sort("p")})
        .filter(F.col("band").isNotNull())
        .groupBy("band", "band_sort")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(high).alias("high_risk_customers"),
            F.coalesce(F.sum(F.when(high, F.col("r"))), F.lit(0)).cast(TOTAL).alias("revenue_at_risk"),
        )
        .select(
            F.col("band").alias("churn_probability_band"),
            F.col("band_sort").alias("churn_probability_band_sort"),
            "customers", "high_risk_customers", "revenue_at_risk",
        )
    )


def churn_exposure_by_segment(sales: DataFrame, customers: DataFrame, predictions: DataFrame) -> DataFrame:
    """The churn-risk measures of one scoring run per segment as stored.

    ``predictions`` holds the run's ``customer_id`` and ``churn_probability``.
    Every customer counts, bought or not; zero counts are NULL.
    """
    p = predictions.groupBy("customer_id").agg(F.max("churn_probability").alias("p"))
    per = customers.select("customer_id", "segment", "is_active").join(customer_revenue(sales), "customer_id", "left").join(
        p, "customer_id", "left"
    )
    high = F.col("p") >= HIGH_RISK
    totals = per.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.nullif(F.count_if(F.col("is_active") == 1), F.lit(0)).alias("active_customers"),
        money_sum("r").alias("total_revenue"),
        F.avg("p").alias("avg_churn_probability"),
        F.nullif(F.count_if(high), F.lit(0)).alias("high_risk_customers"),
        money_sum(F.when(high, F.col("r"))).alias("revenue_at_risk"),
        F.sum(F.col("r").cast("double") * F.col("p")).alias("churn_weighted_revenue"),
    )
    return totals.select(
        "segment", "customers", "active_customers", "total_revenue", "avg_churn_probability", "high_risk_customers",
        "revenue_at_risk", ratio("revenue_at_risk", "high_risk_customers").alias("avg_revenue_per_high_risk_customer"),
        "churn_weighted_revenue", ratio("high_risk_customers", "active_customers").alias("high_risk_customer_pct"),
    )


_BAND = """CASE WHEN {p} >= 0 AND {p} <= 0.3 THEN 'Low (0–30%)'
     WHEN {p} > 0.3 AND {p} <= 0.7 THEN 'Medium (30–70%)'
     WHEN {p} > 0.7 AND {p} <= 1 THEN 'High (70–100%)' END"""
_BAND_SORT = """CASE WHEN {p} >= 0 AND {p} <= 0.3 THEN 1
     WHEN {p} > 0.3 AND {p} <= 0.7 THEN 2
     WHEN {p} > 0.7 AND {p} <= 1 THEN 3 END"""

CHURN_RISK_BANDS_SQL = f"""SELECT customer_id, run_date, churn_probability,
       {_BAND.format(p="churn_probability")} AS churn_probability_band,
       {_BAND_SORT.format(p="churn_probability")} AS churn_probability_band_sort
FROM churn_scores"""

CHURN_RISK_BY_SEGMENT_SQL = f"""WITH {_sql.LATEST_P}
SELECT c.segment, avg(latest.p) AS churn_probability
FROM latest JOIN dim_customer c ON c.customer_id = latest.customer_id
WHERE c.segment IS NOT NULL GROUP BY c.segment ORDER BY churn_probability, c.segment"""

CHURN_RISK_BY_REGION_SQL = f"""WITH {_sql.LATEST_P}
SELECT c.region, avg(latest.p) AS churn_probability
FROM latest JOIN dim_customer c ON c.customer_id = latest.customer_id
WHERE c.region IS NOT NULL GROUP BY c.region ORDER BY churn_probability, c.region"""

REVENUE_AT_RISK_SUMMARY_SQL = f"""WITH {_sql.SALES}, {_sql.CAL}, {_sql.LATEST_P},
r AS (SELECT s.customer_id, sum(s.net_revenue) AS r FROM s JOIN cal ON cal.date_key = s.date_key
      WHERE s.customer_id IN (SELECT customer_id FROM dim_customer) GROUP BY 1),
per AS (SELECT c.customer_id, coalesce(r.r, 0) AS r, latest.p FROM dim_customer c
        LEFT JOIN r ON r.customer_id = c.customer_id LEFT JOIN latest ON latest.customer_id = c.customer_id),
x AS (SELECT count(*) FILTER (WHERE p >= 0.7) AS high_risk_customers,
             coalesce(sum(r) FILTER (WHERE p >= 0.7), 0) AS revenue_at_risk,
             coalesce(sum(r), 0) AS total_revenue FROM per)
SELECT *, CAST(revenue_at_risk AS DOUBLE) / NULLIF(CAST(total_revenue AS DOUBLE), 0) AS share FROM x"""

CUSTOMER_RISK_PROFITABILITY_SQL = f"""WITH {_sql.SALES}, {_sql.LATEST_P},
pr AS (SELECT c.customer_id, c.segment, c.is_active, sum(s.net_revenue) AS total_revenue,
              sum(s.net_revenue) - sum(s.direct_cost) AS gross_margin
       FROM s JOIN dim_customer c ON c.customer_id = s.customer_id GROUP BY 1, 2, 3)
SELECT pr.customer_id, pr.segment, pr.total_revenue, pr.gross_margin,
       CASE WHEN total_revenue < 1000 THEN '<1K' WHEN total_revenue < 5000 THEN '1K–5K'
            WHEN total_revenue < 10000 THEN '5K–10K' WHEN total_revenue < 50000 THEN '10K–50K'
            WHEN total_revenue < 200000 THEN '50K–200K' ELSE '200K+' END AS revenue_band,
       latest.p AS churn_probability,
       {_BAND.format(p="latest.p")} AS churn_probability_band,
       {_BAND_SORT.format(p="latest.p")} AS churn_probability_band_sort,
       pr.is_active
FROM pr LEFT JOIN latest ON latest.customer_id = pr.customer_id"""

REPORT_CHURN_BANDS_SQL = f"""WITH {_sql.SALES}, {_sql.LATEST_P},
r AS (SELECT customer_id, sum(net_revenue) AS r FROM s GROUP BY 1),
x AS (SELECT latest.customer_id, latest.p, r.r,
             {_BAND.format(p="latest.p")} AS band, {_BAND_SORT.format(p="latest.p")} AS band_sort
      FROM latest LEFT JOIN r ON r.customer_id = latest.customer_id)
SELECT band AS churn_probability_band, band_sort AS churn_probability_band_sort,
       count(*) AS customers, count(*) FILTER (WHERE p >= 0.7) AS high_risk_customers,
       coalesce(sum(r) FILTER (WHERE p >= 0.7), 0) AS revenue_at_risk
FROM x WHERE band IS NOT NULL GROUP BY 1, 2"""
