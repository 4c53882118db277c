"""Accounting identities, brute-force checks and partition independence."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import features
from ledgerline.operators.numbering import number_rows, running_totals
from ledgerline.sources.warehouse import Warehouse
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.open(spark, data_dir("odd"))


def test_number_rows_matches_a_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = number_rows(df, F.floor(F.col("k") / 10), ["k", "v"], "n").select("k", "v", "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy("k", "v")).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(-5, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "t int, x int")
    got = {r.t: r.x_cum for r in running_totals(df, F.floor(F.col("t") / 17), ["t"], ["x"]).collect()}
    acc = 0
    for t, x in rows:
        acc += x
        assert got[t] == acc


def test_stratified_split_quotas_and_determinism(wh):
    labels = features.churn_label(wh.customers())
    split = features.stratified_split(labels)
    rows = split.collect()
    n = len(rows)
    test = [r for r in rows if r.split == "test"]
    assert len(test) == -(-n // 4)
    for lab in (0, 1):
        total = sum(r.churn_label == lab for r in rows)
        assert abs(sum(r.churn_label == lab for r in test) - 0.25 * total) < 1
    again = {r.customer_id: r.split for r in features.stratified_split(labels).collect()}
    assert again == {r.customer_id: r.split for r in rows}


def test_salted_join_equals_plain_join(spark):
    from ledgerline.operators.joins import hot_keys, salted_join

    # One hot key holding a third of the rows, plus keys missing from the dimension.
    facts = spark.createDataFrame(
        [(i, 7 if i % 3 == 0 else i % 50) for i in range(3000)], "id int, k int"
    )
    dim = spark.createDataFrame([(k, f"name {k}") for k in range(40)], "k int, name string")
    # With at most ten hot keys, a key is hot above a tenth of the rows.
    hot = hot_keys(facts, "k", max_hot=10)
    assert [tuple(r) for r in hot.collect()] == [(7, 4)]
    assert hot_keys(facts, "k").count() <= 1000
    got = salted_join(facts, dim, "k", hot).select("id", "k", "name")
    want = facts.join(dim, "k").select("id", "k", "name")
    assert sorted(got.collect()) == sorted(want.collect())


def test_rank_desc_matches_sql_rank(spark):
    from ledgerline.operators.numbering import rank_desc

    rnd = random.Random(5)
    rows = [(i, float(rnd.randint(0, 30))) for i in range(200)] + [(999, None)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = {r.id: r.r for r in rank_desc(df, "v", "r").collect()}
    for i, v in rows:
        want = None if v is None else 1 + sum(1 for _, w in rows if w is not None and w > v)
        assert got[i] == want


def test_histogram_bins_follow_their_edges(spark):
    from ledgerline.operators.profiling import probability_histogram

    rnd = random.Random(9)
    lo, hi = 0.12, 0.97
    w = (hi - lo) / 40
    # Values on the edges as reported, plus random ones and both ends.
    values = [lo + k * w for k in range(41)] + [rnd.uniform(lo, hi) for _ in range(300)] + [lo, hi]
    scored = spark.createDataFrame([(float(v),) for v in values], "p double")
    rows = {r.bin: r for r in probability_histogram(scored).collect()}
    assert sorted(rows) == list(range(1, 41)) and rows[40].upper == max(values)
    for b, r in rows.items():
        inside = [v for v in values if r.lower <= v < r.upper or (b == 40 and r.lower <= v <= r.upper)]
        assert r.n == len(inside), b
    assert sum(r.n for r in rows.values()) == len(values)
