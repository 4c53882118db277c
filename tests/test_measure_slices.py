"""The measure engine with several grouping columns and filters, against SQL."""

from pyspark.sql import functions as F

from ledgerline.operators import measures
from ledgerline.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, data_dir, duck

SALES = """s AS (SELECT date_key, customer_id, product_id, CAST(net_revenue AS DECIMAL(18,2)) AS r,
                  CAST(direct_cost AS DECIMAL(18,2)) AS c FROM fact_transactions)"""


def test_revenue_margin_and_customers_by_year_and_segment_in_one_region(spark):
    folder = data_dir("odd")
    wh = Warehouse.open(spark, folder)
    df = measures.evaluate(
        wh, ["total_revenue", "gross_margin", "active_customers", "arpu"], by=["year", "segment"],
        where={"region": ["North", "South"]},
    )
    sql = f"""WITH {SALES},
    cust AS (SELECT * FROM dim_customer WHERE region IN ('North', 'South')),
    rc AS (SELECT t.year, cu.segment, sum(s.r) AS r, sum(s.c) AS c
           FROM s JOIN dim_time t ON t.date_key = s.date_key JOIN cust cu ON cu.customer_id = s.customer_id
           GROUP BY 1, 2),
    n AS (SELECT segment, count(DISTINCT customer_id) AS n,
                 NULLIF(count(DISTINCT CASE WHEN is_active = 1 THEN customer_id END), 0) AS a
          FROM cust GROUP BY 1),
    v AS (SELECT rc.year, rc.segment, rc.r,
                 CASE WHEN rc.r IS NULL AND rc.c IS NULL THEN NULL
                      ELSE coalesce(rc.r, 0) - coalesce(rc.c, 0) END AS g,
                 n.a, CAST(rc.r AS DOUBLE) / NULLIF(n.n, 0) AS arpu
          FROM rc LEFT JOIN n ON n.segment IS NOT DISTINCT FROM rc.segment)
    SELECT * FROM v WHERE r IS NOT NULL OR g IS NOT NULL OR a IS NOT NULL OR arpu IS NOT NULL"""
    assert_same_rows(df, duck(folder), sql)


def test_opex_repeats_on_every_segment_row_of_its_year(spark):
    wh = Warehouse.open(spark, data_dir("sf0.001"))
    df = measures.evaluate(wh, ["total_revenue", "total_opex"], by=["year", "segment"])
    per_year = df.groupBy("year").agg(F.countDistinct("total_opex").alias("k")).collect()
    assert per_year and all(r.k <= 1 for r in per_year)
    yearly = {r.year: r.value for r in measures.measure(wh, "total_opex", ["year"]).collect()}
    for r in df.collect():
        assert r.total_opex == yearly.get(r.year)


def test_customer_filter_ignores_account_type_filter_for_opex(spark):
    wh = Warehouse.open(spark, data_dir("sf0.001"))
    plain = measures.evaluate(wh, ["total_opex"]).collect()[0][0]
    filtered = measures.evaluate(wh, ["total_opex"], where={"account_type": "Revenue"}).collect()[0][0]
    assert plain == filtered and plain is not None


def test_grouping_no_measure_spans_is_refused(spark):
    import pytest

    wh = Warehouse.open(spark, data_dir("sf0.001"))
    # OPEX does not reach customer segments and customer counts do not reach
    # months, so no measure is defined at the (month, segment) grain.
    with pytest.raises(ValueError):
        measures.evaluate(wh, ["total_opex", "active_customers"], by=["year_month_key", "segment"])
    with pytest.raises(ValueError):
        measures.evaluate(wh, ["no_such_measure"])


def test_opex_of_a_year_without_sales_keeps_its_row(spark):
    wh = Warehouse.open(spark, data_dir("sf0.001"))
    yearly = {r.year: r.value for r in measures.measure(wh, "total_opex", ["year"]).collect()}
    last = max(yearly)
    wh.frames["fact_transactions"] = wh.raw("fact_transactions").filter(F.col("date_key") < last * 10000)
    rows = measures.evaluate(wh, ["operating_profit", "total_opex"], by=["year", "segment"]).collect()
    assert [(r.segment, r.total_opex, r.operating_profit) for r in rows if r.year == last] == [
        (None, yearly[last], -yearly[last])]


def test_product_rank_beside_other_measures(spark):
    wh = Warehouse.open(spark, data_dir("sf0.001"))
    names = ["product_revenue", "product_rank_by_revenue"]
    alone = {r.product_name: r.value for r in measures.product_rank_by_revenue(wh).collect()}
    rows = measures.evaluate(wh, names, by=["product_name"]).collect()
    assert {r.product_name: r.product_rank_by_revenue for r in rows} == alone
    rows = measures.evaluate(wh, names, by=["year", "product_name"]).collect()
    sold = {(r.year, r.product_name): r.product_revenue for r in rows}
    for r in rows:
        # Names that sold nothing in the year count as 0.
        higher = [n for n in alone if sold.get((r.year, n), 0) > r.product_revenue]
        assert r.product_rank_by_revenue == 1 + len(higher)
    first = min(alone, key=lambda n: -alone[n])
    picked = measures.evaluate(wh, names, by=["product_name"], where={"product_name": first}).collect()
    assert [(r.product_name, r.product_rank_by_revenue) for r in picked] == [(first, alone[first])]
