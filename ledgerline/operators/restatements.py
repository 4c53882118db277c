"""How monthly sales revenue changed after the month's books closed.

A sale can be extracted several times. Its state at some time is the latest
version extracted before that time, and it counts in the month of that
version's day. After the close, late sales arrive and corrections change
amounts or move sales between months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL, money_sum
from ledgerline.operators import _sql
from ledgerline.streaming.ingest import LATEST_ORDER

# Books close at 00:00 UTC on this day of the next month.
CLOSE_DAY = 6


def closed_month_restatements(sales: DataFrame, cal: DataFrame, close_day: int = CLOSE_DAY) -> DataFrame:
    """Each month's revenue as of its close and now, and the change split into
    late sales and corrections.

    With the versions of a sale in order, a version is the one that counted at
    a close when it was extracted before it and the next version was not. So one
    sort per sale serves the closes of all months.
    """
    next_month = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    midnight = [F.lit(0)] * 3
    close = F.make_timestamp(F.year(next_month), F.month(next_month), F.lit(close_day), *midnight, F.lit("UTC"))
    months = cal.select("date_key", "year_month_key", close.alias("close"))

    versions = Window.partitionBy("transaction_id").orderBy(*LATEST_ORDER)
    ordered = sales.select("transaction_id", *LATEST_ORDER).withColumns(
        {
            "is_current": F.lead(F.lit(True)).over(versions).isNull(),
            "next_extract": F.lead("extracted_at").over(versions),
            "first_extract": F.min("extracted_at").over(versions),
        }
    )
    before_close = F.col("extracted_at") < F.col("close")
    flagged = ordered.join(months, "date_key").withColumns(
        {
            "at_close": F.coalesce(before_close & (F.col("is_current") | (F.col("next_extract") >= F.col("close"))), F.lit(False)),
            "is_late": F.col("is_current") & F.coalesce(F.col("first_extract") >= F.col("close"), F.lit(True)),
        }
    )
    zero = F.lit(0).cast(TOTAL)
    monthly = flagged.filter("at_close OR is_current").groupBy("year_month_key").agg(
        money_sum(F.when(F.col("at_close"), F.col("net_revenue"))).alias("closed_revenue"),
        money_sum(F.when(F.col("is_current"), F.col("net_revenue"))).alias("current_revenue"),
        F.coalesce(money_sum(F.when(F.col("is_late"), F.col("net_revenue"))), zero).alias("late_revenue"),
    )
    corrected = F.coalesce("current_revenue", zero) - F.coalesce("closed_revenue", zero) - F.col("late_revenue")
    return monthly.withColumn("corrected_revenue", corrected.cast(TOTAL))


_LATEST_FIRST = ", ".join(f"s.{c} DESC NULLS LAST" for c in LATEST_ORDER)

# Looks up every sale's state at every month's close.
CLOSED_MONTH_RESTATEMENTS_SQL = f"""WITH {_sql.SALES}, {_sql.CAL},
months AS (SELECT DISTINCT year_month_key AS ym,
                  epoch_us(CAST(make_date(year, month, 1) + INTERVAL 1 MONTH + INTERVAL {CLOSE_DAY - 1} DAY AS TIMESTAMP)) AS close
           FROM cal),
past AS (SELECT months.ym, s.date_key, s.net_revenue,
                row_number() OVER (PARTITION BY months.ym, s.transaction_id ORDER BY {_LATEST_FIRST}) AS place
         FROM s JOIN months ON epoch_us(s.extracted_at) < months.close),
closed AS (SELECT past.ym, sum(past.net_revenue) AS revenue
           FROM past JOIN cal ON cal.date_key = past.date_key AND cal.year_month_key = past.ym
           WHERE past.place = 1 GROUP BY past.ym),
present AS (SELECT s.date_key, s.net_revenue, epoch_us(min(s.extracted_at) OVER (PARTITION BY s.transaction_id)) AS seen,
                   row_number() OVER (PARTITION BY s.transaction_id ORDER BY {_LATEST_FIRST}) AS place
            FROM s),
latest AS (SELECT months.ym, sum(present.net_revenue) AS revenue,
                  coalesce(sum(present.net_revenue) FILTER (WHERE seen IS NULL OR seen >= months.close), 0) AS late
           FROM present JOIN cal ON cal.date_key = present.date_key JOIN months ON months.ym = cal.year_month_key
           WHERE present.place = 1 GROUP BY months.ym)
SELECT coalesce(closed.ym, latest.ym) AS year_month_key, closed.revenue AS closed_revenue, latest.revenue AS current_revenue,
       coalesce(late, 0) AS late_revenue,
       coalesce(latest.revenue, 0) - coalesce(closed.revenue, 0) - coalesce(late, 0) AS corrected_revenue
FROM closed FULL JOIN latest ON latest.ym = closed.ym"""
