"""Driver-based pricing: recompute each sale's revenue and cost from the list
price and the pricing drivers.

revenue = base price x segment factor x spend tier x quarter factor
          x year factor (1 when the year has none) x quantity
cost    = unrounded revenue x direct-cost ratio x segment cost factor

The factors are decimal. Every intermediate product is held at 16 decimal
places, which is exact as long as the decimals of all factors add up to no more
than that, and the two results are rounded half up to cents once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY
from ledgerline.operators.joins import hot_keys, salted_join

# Width of the intermediate products: 14 integer and 16 decimal digits.
EXACT = "decimal(30,16)"
FACTOR = "decimal(8,4)"
PRICE = "decimal(18,4)"


def _times(a: Column, b: Column) -> Column:
    return (a * b).cast(EXACT)


def _factors(factors: DataFrame, kind: str, key: str, rev: str, cost: str | None = None) -> DataFrame:
    cols = [F.col("factor_key").alias(key), F.col("revenue_factor").cast(FACTOR).alias(rev)]
    if cost:
        cols.append(F.col("cost_factor").cast(FACTOR).alias(cost))
    # Copies of a (kind, key) row are identical, so distinct keeps one.
    return factors.filter(F.col("factor_kind") == kind).select(*cols).distinct()


def driver_based_pricing(
    sales: DataFrame, customers: DataFrame, products: DataFrame, cal: DataFrame, factors: DataFrame
) -> DataFrame:
    """One row per sale line whose day, customer and product exist, with
    recomputed ``net_revenue`` and ``direct_cost``.

    Sales meet the small reference tables (calendar, products, factors) in
    broadcast joins. Each line needs its own customer's drivers, so the
    customer join is row-level; it deals the lines of large customers over
    copies of their row (see ``joins.salted_join``), so no task receives them all.
    """
    seg = _factors(factors, "segment", "segment", "seg_rev", "seg_cost")
    qtr = _factors(factors, "quarter", "quarter_key", "qtr_rev")
    yr = _factors(factors, "year", "year_key", "year_rev")
    cust = customers.select("customer_id", "segment", F.col("spend_tier").cast(FACTOR).alias("tier")).join(
        seg, "segment", "left"
    )
    days = cal.select(
        "date_key", F.col("quarter").cast("string").alias("quarter_key"), F.col("year").cast("string").alias("year_key")
    )
    priced = (
        sales.select("transaction_id", "date_key", "customer_id", "product_id", "quantity")
        .join(days, "date_key")
        .join(products.select("product_id", F.col("base_price").cast(PRICE).alias("base"),
                              F.col("direct_cost_ratio").cast(FACTOR).alias("ratio")), "product_id")
        .join(qtr, "quarter_key", "left")
        .join(yr, "year_key", "left")
    )
    lines = salted_join(priced, cust, "customer_id", hot_keys(sales.select("customer_id"), "customer_id"))
    revenue = _times(F.col("base"), F.col("quantity").cast("decimal(10,0)"))
    for f in (F.col("seg_rev"), F.col("tier"), F.col("qtr_rev"), F.coalesce(F.col("year_rev"), F.lit(1).cast(FACTOR))):
        revenue = _times(revenue, f)
    cost = _times(_times(revenue, F.col("ratio")), F.col("seg_cost"))
    return lines.select(
        "transaction_id", "date_key", "customer_id", "product_id", "quantity",
        F.round(revenue, 2).cast(MONEY).alias("net_revenue"),
        F.round(cost, 2).cast(MONEY).alias("direct_cost"),
    )


DRIVER_BASED_PRICING_SQL = """WITH f AS (SELECT DISTINCT factor_kind, factor_key,
                  CAST(revenue_factor AS DECIMAL(8,4)) AS rf, CAST(cost_factor AS DECIMAL(8,4)) AS cf
           FROM pricing_factors),
x AS (SELECT t.transaction_id, t.date_key, t.customer_id, t.product_id, t.quantity,
             CAST(p.base_price AS DECIMAL(18,4)) AS base, CAST(p.direct_cost_ratio AS DECIMAL(8,4)) AS ratio,
             CAST(c.spend_tier AS DECIMAL(8,4)) AS tier, fs.rf AS seg_rev, fs.cf AS seg_cost,
             fq.rf AS qtr_rev, coalesce(fy.rf, CAST(1 AS DECIMAL(8,4))) AS year_rev
      FROM fact_transactions t
      JOIN dim_time d ON d.date_key = t.date_key
      JOIN dim_product p ON p.product_id = t.product_id
      JOIN dim_customer c ON c.customer_id = t.customer_id
      LEFT JOIN f fs ON fs.factor_kind = 'segment' AND fs.factor_key = c.segment
      LEFT JOIN f fq ON fq.factor_kind = 'quarter' AND fq.factor_key = CAST(d.quarter AS VARCHAR)
      LEFT JOIN f fy ON fy.factor_kind = 'year' AND fy.factor_key = CAST(d.year AS VARCHAR)),
r AS (SELECT *, CAST(CAST(CAST(CAST(CAST(base * CAST(quantity AS DECIMAL(10,0)) AS DECIMAL(30,16))
                 * seg_rev AS DECIMAL(30,16)) * tier AS DECIMAL(30,16)) * qtr_rev AS DECIMAL(30,16))
                 * year_rev AS DECIMAL(30,16)) AS rev
      FROM x)
SELECT transaction_id, date_key, customer_id, product_id, quantity,
       CAST(round(rev, 2) AS DECIMAL(18,2)) AS net_revenue,
       CAST(round(CAST(CAST(rev * ratio AS DECIMAL(30,16)) * seg_cost AS DECIMAL(30,16)), 2) AS DECIMAL(18,2))
         AS direct_cost
FROM r"""
