"""Calendar and customer-lifecycle preparation.

All scalar inputs (span ends, horizon) are scalar subqueries over the source
tables, so they are computed by Spark in one small job and inlined into the
plan; nothing passes through Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _calendar_columns(date: Column) -> dict[str, Column]:
    return {
        "date_key": F.date_format(date, "yyyyMMdd").cast("int"),
        "date": date,
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
        "year": F.year(date),
        # Spark's weekday is 0 for Monday through 6 for Sunday.
        "weekday": F.weekday(date),
        "is_month_end": (date == F.last_day(date)).cast("int"),
        "year_month_key": (F.year(date) * 100 + F.month(date)).cast("int"),
        "year_month_label": F.date_format(date, "yyyy-MM"),
        "month_name": F.date_format(date, "MMM"),
    }


def _days(span: DataFrame) -> DataFrame:
    # One row per day of the span; a calendar holds a few thousand days, so the
    # single exploded row is bounded by the span, not by any data volume.
    day = F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("d")
    cols = _calendar_columns(F.col("d"))
    return span.select(day).select(*[c.alias(n) for n, c in cols.items()])


def calendar_dimension(dates: DataFrame) -> DataFrame:
    """Calendar over the span of ``dates.date``, both ends included."""
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).filter(
        F.col("lo").isNotNull()
    )
    return _days(span)


def calendar_between(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar from ``start`` to ``end``, both included."""
    span = spark.range(1).select(F.lit(start).alias("lo"), F.lit(end).alias("hi"))
    return _days(span)


def horizon(cal: DataFrame) -> Column:
    """The latest calendar date, as a scalar subquery."""
    return cal.agg(F.max("date")).scalar()


def customer_active_flag(customers: DataFrame, cal: DataFrame) -> DataFrame:
    """Clear churn dates after the calendar horizon and recompute ``is_active``."""
    churn = F.when(F.col("churn_date") <= horizon(cal), F.col("churn_date"))
    return customers.select(
        "customer_id",
        churn.alias("churn_date"),
        churn.isNull().cast("int").alias("is_active"),
    )


def customer_month_spine(customers: DataFrame, cal: DataFrame) -> DataFrame:
    """Every calendar month from each customer's acquisition month through its
    churn month (or the horizon's month), limited to months of the calendar.

    Each customer expands to at most the months of its own lifetime, so the
    expansion is spread over the customer partitions.
    """
    start = F.trunc("acquisition_date", "month")
    end = F.trunc(F.coalesce(F.col("churn_date"), horizon(cal)), "month")
    months = (
        customers.filter(end >= start)
        .select("customer_id", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("m"))
        .select("customer_id", F.year("m").alias("year"), F.month("m").alias("month"))
    )
    cal_months = cal.select("year", "month").distinct()
    return months.join(cal_months, ["year", "month"], "left_semi").select("customer_id", "year", "month")


CALENDAR_DIMENSION_SQL = """WITH span AS (SELECT min(date) AS lo, max(date) AS hi FROM dim_time),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(year(date) AS INTEGER) AS year,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS is_month_end,
       CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month_key,
       strftime(date, '%Y-%m') AS year_month_label, strftime(date, '%b') AS month_name
FROM d"""

CUSTOMER_ACTIVE_FLAG_SQL = """WITH h AS (SELECT max(date) AS hz FROM dim_time)
SELECT customer_id, CASE WHEN churn_date <= h.hz THEN churn_date END AS churn_date,
       CASE WHEN churn_date <= h.hz THEN 0 ELSE 1 END AS is_active
FROM dim_customer, h"""

CUSTOMER_MONTH_SPINE_SQL = """WITH h AS (SELECT max(date) AS hz FROM dim_time),
b AS (SELECT customer_id, date_trunc('month', acquisition_date) AS s,
             date_trunc('month', coalesce(churn_date, h.hz)) AS e
      FROM dim_customer, h),
m AS (SELECT customer_id, unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS m FROM b WHERE e >= s)
SELECT customer_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
FROM m WHERE EXISTS (SELECT 1 FROM dim_time t WHERE t.year = year(m) AND t.month = month(m))"""
