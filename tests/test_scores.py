"""Density and ROC figures on made-up scores of awkward shapes."""

import math
import random

import pytest

from ledgerline.operators import profiling


@pytest.fixture(scope="module")
def crowded(spark):
    """99 % of the scores lie below 0.01."""
    r = random.Random(9)
    rows = [(k, int(r.random() < 0.1), r.random() * (1 if k % 100 == 0 else 0.01)) for k in range(30_000)]
    return rows, spark.createDataFrame(rows, "customer_id long, label int, p double").cache()


def test_density_equals_the_direct_sum(crowded):
    rows, scored = crowded
    values = [p for *_, p in rows]
    n, mean = len(values), sum(values) / len(values)
    h = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1)) * n**-0.2
    found = sorted(profiling.probability_density(scored, 40).collect())
    assert len(found) == 40 and found[0].x == min(values) and found[-1].x == max(values)
    for x, density in found:
        direct = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert density == pytest.approx(direct, rel=1e-9, abs=1e-9)


def test_density_needs_two_different_scores(spark):
    for scores in ([], [(0.5,)], [(0.5,), (0.5,)]):
        assert profiling.probability_density(spark.createDataFrame(scores, "p double")).count() == 0
