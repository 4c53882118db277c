"""Trend and calibration reports built on the views and scores.

- Month-over-month variance of the P&L lines.
- Calibration of published churn scores: mean score beside observed churn per
  score band.
- Retention of acquisition-month cohorts, month by month.
- Movement of customers between lifetime revenue bands, year by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import ratio
from ledgerline.functions.bands import revenue_band, revenue_band_sort
from ledgerline.functions.money import TOTAL
from ledgerline.operators import _sql, kpi_views

PNL_LINES = ["revenue", "cogs", "gross_margin", "opex", "operating_profit"]
CALIBRATION_BINS = 10


def _month_index(year, month):
    return year * 12 + month - 1


def variance_to_prior_month(pnl: DataFrame) -> DataFrame:
    """Each P&L line of each month beside the same line of the calendar month
    before: ``value``, ``prior_value``, ``change`` and ``change_pct`` (change
    over the absolute prior value; NULL when the prior is 0 or missing).

    Each month is offered to itself and, as prior values, to the month after;
    grouping by month then pairs them, so the P&L is computed once.
    """
    idx = _month_index(F.col("year"), F.col("month"))
    own = F.struct(idx.alias("i"), "year_month_key", *PNL_LINES, *[F.lit(None).cast(TOTAL).alias(f"prior_{c}") for c in PNL_LINES])
    after = F.struct(
        (idx + 1).alias("i"), F.lit(None).cast("int").alias("year_month_key"),
        *[F.lit(None).cast(TOTAL).alias(c) for c in PNL_LINES], *[F.col(c).alias(f"prior_{c}") for c in PNL_LINES],
    )
    values = ["year_month_key", *PNL_LINES, *[f"prior_{c}" for c in PNL_LINES]]
    paired = pnl.select(F.inline(F.array(own, after))).groupBy("i").agg(*[F.max(c).alias(c) for c in values])
    joined = paired.filter("year_month_key IS NOT NULL")
    stacked = ", ".join(f"'{c}', {c}, prior_{c}" for c in PNL_LINES)
    long = joined.selectExpr("year_month_key", f"stack({len(PNL_LINES)}, {stacked}) AS (line, value, prior_value)")
    change = (F.col("value") - F.col("prior_value")).cast(TOTAL)
    return long.select(
        "year_month_key", "line", "value", "prior_value", change.alias("change"),
        ratio(change, F.abs(F.col("prior_value"))).alias("change_pct"),
    )


def score_calibration(scored: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Per equal-width score bin over [0, 1] (the last bin includes 1): scored
    customers, their mean score and their observed churn rate. Empty bins are
    kept with 0 customers."""
    b = F.least(F.floor(F.col("p") * bins).cast("int") + 1, F.lit(bins))
    per = (
        scored.filter((F.col("p") >= 0) & (F.col("p") <= 1))
        .groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("p").alias("mean_probability"),
            F.avg(F.col("label").cast("double")).alias("observed_churn_rate"),
        )
    )
    grid = scored.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(per, "bin", "left").select(
        "bin",
        ((F.col("bin") - 1) / bins).alias("lower"),
        (F.col("bin") / bins).alias("upper"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        "mean_probability", "observed_churn_rate",
    )


def monthly_cohort_retention(spine: DataFrame, customers: DataFrame) -> DataFrame:
    """Per acquisition-month cohort and months since acquisition: cohort size,
    customers still on book that month (the churn month counts as on book)
    and their share. Built on the customer-month spine, which holds only
    calendar months."""
    cohort_month = _month_index(F.year("acquisition_date"), F.month("acquisition_date"))
    cust = customers.select(
        "customer_id",
        (F.year("acquisition_date") * 100 + F.month("acquisition_date")).cast("int").alias("cohort"),
        cohort_month.alias("ci"),
    )
    sizes = cust.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    on_book = (
        spine.join(cust, "customer_id")
        .select("cohort", (_month_index(F.col("year"), F.col("month")) - F.col("ci")).alias("k"), "customer_id")
        .groupBy("cohort", "k")
        .agg(F.countDistinct("customer_id").alias("retained_customers"))
    )
    return on_book.join(sizes, "cohort").select(
        F.col("cohort").alias("cohort_year_month_key"),
        F.col("k").cast("int").alias("months_since_acquisition"),
        "cohort_customers", "retained_customers",
        ratio("retained_customers", "cohort_customers").alias("retention_rate"),
    )


def customer_band_migration(activity: DataFrame, cal: DataFrame) -> DataFrame:
    """Customers moving between lifetime-to-date revenue bands from one year to
    the next.

    For each known customer with sales on calendar days, every year from its
    first sale year to the calendar's last year gets its cumulative revenue to
    that year's end and that total's band. Consecutive years of a customer are
    paired by an equi-join on (customer, year + 1) and the pairs are counted
    per (year, from band, to band). The cumulative window holds one customer's
    years only.
    """
    yearly = activity.groupBy("customer_id", "year").agg(F.sum("revenue").alias("r"))
    last_year = cal.agg(F.max("year")).scalar()
    first = yearly.groupBy("customer_id").agg(F.min("year").alias("y0"))
    years = first.select("customer_id", F.explode(F.sequence(F.col("y0"), last_year)).alias("year"))
    cum = Window.partitionBy("customer_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    banded = (
        years.join(yearly, ["customer_id", "year"], "left")
        .withColumn("ltd", F.sum(F.coalesce("r", F.lit(0))).over(cum).cast(TOTAL))
        .select("customer_id", "year", revenue_band("ltd").alias("band"), revenue_band_sort("ltd").alias("sort"))
    )
    nxt = banded.select(
        "customer_id", (F.col("year") - 1).alias("year"),
        F.col("band").alias("to_band"), F.col("sort").alias("to_band_sort"),
    )
    return (
        banded.join(nxt, ["customer_id", "year"])
        .groupBy("year", F.col("band").alias("from_band"), F.col("sort").alias("from_band_sort"),
                 "to_band", "to_band_sort")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select((F.col("year")).alias("from_year"), (F.col("year") + 1).alias("to_year"), "from_band",
                "from_band_sort", "to_band", "to_band_sort", "customers")
    )


_LINES_SQL = " UNION ALL ".join(
    f"SELECT c.year_month_key, '{x}' AS line, c.{x} AS value, p.{x} AS prior_value FROM pnl c "
    f"LEFT JOIN pnl p ON p.year * 12 + p.month = c.year * 12 + c.month - 1"
    for x in PNL_LINES
)

VARIANCE_TO_PRIOR_MONTH_SQL = f"""WITH pnl AS ({kpi_views.PNL_MONTHLY_SQL}),
l AS ({_LINES_SQL})
SELECT year_month_key, line, value, prior_value, value - prior_value AS change,
       CAST(value - prior_value AS DOUBLE) / NULLIF(abs(CAST(prior_value AS DOUBLE)), 0) AS change_pct
FROM l"""

SCORE_CALIBRATION_SQL = f"""WITH {_sql.LATEST_P},
sc AS (SELECT latest.p, CASE WHEN c.is_active = 0 THEN 1.0 ELSE 0.0 END AS label
       FROM latest JOIN dim_customer c ON c.customer_id = latest.customer_id WHERE p >= 0 AND p <= 1),
per AS (SELECT least(CAST(floor(p * 10) AS INTEGER) + 1, 10) AS bin, count(*) AS n, avg(p) AS mp, avg(label) AS cr
        FROM sc GROUP BY 1),
g AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS bin)
SELECT g.bin, (g.bin - 1) / 10.0 AS lower, g.bin / 10.0 AS upper, coalesce(per.n, 0) AS customers,
       per.mp AS mean_probability, per.cr AS observed_churn_rate
FROM g LEFT JOIN per ON per.bin = g.bin"""

MONTHLY_COHORT_RETENTION_SQL = f"""WITH spine AS (
  WITH h AS (SELECT max(date) AS hz FROM dim_time),
  b AS (SELECT customer_id, date_trunc('month', acquisition_date) AS s,
               date_trunc('month', coalesce(churn_date, h.hz)) AS e FROM dim_customer, h),
  m AS (SELECT customer_id, unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS m FROM b WHERE e >= s)
  SELECT customer_id, year(m) AS year, month(m) AS month FROM m
  WHERE EXISTS (SELECT 1 FROM dim_time t WHERE t.year = year(m) AND t.month = month(m))),
cust AS (SELECT customer_id, CAST(year(acquisition_date) * 100 + month(acquisition_date) AS INTEGER) AS cohort,
                year(acquisition_date) * 12 + month(acquisition_date) - 1 AS ci FROM dim_customer),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM cust GROUP BY 1),
ob AS (SELECT cust.cohort, CAST(spine.year * 12 + spine.month - 1 - cust.ci AS INTEGER) AS k,
              count(DISTINCT spine.customer_id) AS retained_customers
       FROM spine JOIN cust ON cust.customer_id = spine.customer_id GROUP BY 1, 2)
SELECT ob.cohort AS cohort_year_month_key, ob.k AS months_since_acquisition, sizes.cohort_customers,
       ob.retained_customers, CAST(ob.retained_customers AS DOUBLE) / sizes.cohort_customers AS retention_rate
FROM ob JOIN sizes ON sizes.cohort = ob.cohort"""


_BAND_OF = """CASE WHEN {x} < 1000 THEN '<1K' WHEN {x} < 5000 THEN '1K–5K' WHEN {x} < 10000 THEN '5K–10K'
     WHEN {x} < 50000 THEN '10K–50K' WHEN {x} < 200000 THEN '50K–200K' ELSE '200K+' END"""
_SORT_OF = """CASE WHEN {x} < 1000 THEN 1 WHEN {x} < 5000 THEN 2 WHEN {x} < 10000 THEN 3
     WHEN {x} < 50000 THEN 4 WHEN {x} < 200000 THEN 5 ELSE 6 END"""

CUSTOMER_BAND_MIGRATION_SQL = f"""WITH {_sql.SALES},
yearly AS (SELECT s.customer_id, t.year, sum(s.net_revenue) AS r
           FROM s JOIN dim_time t ON t.date_key = s.date_key
           WHERE s.customer_id IN (SELECT customer_id FROM dim_customer) GROUP BY 1, 2),
yrs AS (SELECT customer_id, unnest(range(min(year), (SELECT max(year) FROM dim_time) + 1)) AS year
        FROM yearly GROUP BY customer_id),
ltd AS (SELECT yrs.customer_id, yrs.year,
               sum(coalesce(yearly.r, 0)) OVER (PARTITION BY yrs.customer_id ORDER BY yrs.year) AS v
        FROM yrs LEFT JOIN yearly ON yearly.customer_id = yrs.customer_id AND yearly.year = yrs.year),
b AS (SELECT customer_id, year, {_BAND_OF.format(x="v")} AS band, {_SORT_OF.format(x="v")} AS sort FROM ltd)
SELECT a.year AS from_year, a.year + 1 AS to_year, a.band AS from_band, a.sort AS from_band_sort,
       n.band AS to_band, n.sort AS to_band_sort, count(*) AS customers
FROM b a JOIN b n ON n.customer_id = a.customer_id AND n.year = a.year + 1
GROUP BY 1, 2, 3, 4, 5, 6"""
