"""Product rankings within customer segments and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import ratio
from ledgerline.functions.money import TOTAL, money_sum
from ledgerline.operators import _sql


def product_ranking(sales: DataFrame, cal: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every product name's revenue, margin and rank in each segment and year
    with sales. Names that sold nothing there rank as revenue 0.

    Sales are summed per customer before they meet the customer table, and read
    once: each segment and year then gets the missing names from the list of all
    names, which the product catalogue bounds.
    """
    lines = sales.join(cal.select("date_key", "year"), "date_key").join(
        products.select("product_id", "product_name"), "product_id"
    )
    per_customer = lines.groupBy("customer_id", "year", "product_name").agg(
        F.sum("net_revenue").alias("revenue"), F.sum("direct_cost").alias("cost")
    )
    sold = (
        per_customer.join(customers.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "year", "product_name")
        .agg(money_sum("revenue").alias("revenue"), money_sum("cost").alias("cost"))
    )
    nothing = F.lit(None).cast(TOTAL)
    names = products.select("product_name").distinct().agg(
        F.collect_list(F.struct("product_name", nothing.alias("revenue"), nothing.alias("cost")))
    )
    complete = (
        sold.groupBy("segment", "year")
        .agg(F.collect_list(F.struct("product_name", "revenue", "cost")).alias("names"))
        .select("segment", "year", F.inline(F.concat("names", names.scalar())))
        .groupBy("segment", "year", "product_name")
        .agg(F.max("revenue").alias("product_revenue"), F.max("cost").alias("cost"))
    )
    zero = F.lit(0).cast(TOTAL)
    by_revenue = Window.partitionBy("segment", "year").orderBy(F.desc(F.coalesce("product_revenue", zero)))
    return complete.select(
        "segment", "year", "product_name", "product_revenue",
        ratio(F.col("product_revenue") - F.coalesce("cost", zero), "product_revenue").alias("product_gm_pct"),
        F.rank().over(by_revenue).alias("product_rank"),
    )


PRODUCT_RANKING_SQL = f"""WITH {_sql.SALES},
sold AS (SELECT c.segment, t.year, p.product_name, s.net_revenue, s.direct_cost
         FROM s JOIN dim_time t ON t.date_key = s.date_key JOIN dim_customer c ON c.customer_id = s.customer_id
         JOIN dim_product p ON p.product_id = s.product_id),
slices AS (SELECT DISTINCT segment, year FROM sold),
names AS (SELECT DISTINCT product_name FROM dim_product),
x AS (SELECT slices.segment, slices.year, names.product_name, sum(net_revenue) AS r, coalesce(sum(direct_cost), 0) AS c
      FROM slices CROSS JOIN names LEFT JOIN sold ON sold.segment IS NOT DISTINCT FROM slices.segment
           AND sold.year = slices.year AND sold.product_name IS NOT DISTINCT FROM names.product_name
      GROUP BY ALL)
SELECT segment, year, product_name, r AS product_revenue, CAST(r - c AS DOUBLE) / NULLIF(CAST(r AS DOUBLE), 0) AS product_gm_pct,
       CAST(rank() OVER (PARTITION BY segment, year ORDER BY coalesce(r, 0) DESC) AS INTEGER) AS product_rank
FROM x"""
