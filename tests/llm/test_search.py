"""Vector searches against brute force."""

import math
import random

import numpy as np
import pytest

from ledgerline.llm import partition_search
from ledgerline.llm.exact_search import best_products, search_products
from ledgerline.llm.partition_search import fit, search_cosine, unit
from ledgerline.llm.vectors import top

SCHEMA = "vec_id long, embedding array<float>, score double"


def _rows(n=300, dims=8):
    r = random.Random(4)
    rows = [(k, [float(np.float32(r.gauss(0, 0.3))) for _ in range(dims)], 1.0) for k in range(n)]
    same = rows[0][1]
    rows += [(n + k, same, None) for k in range(60)]
    odd = [None, [0.0] * dims, [float("nan")] * dims, [1.0, None] * (dims // 2), [float("inf")] + [0.0] * (dims - 1)]
    return rows + [(1000 + 50 * k, v, None) for k, v in enumerate(odd)] + [(None, same, None), rows[5]]


def _usable(zero):
    return {
        k: np.array(v, float) for k, v, _ in _rows()
        if k is not None and v is not None and None not in v and all(map(math.isfinite, v)) and (zero or any(v))
    }


def _best(vectors, query, k, score):
    found = sorted((-score(vectors[query], v), i) for i, v in vectors.items() if i != query)[:k]
    return [(rank + 1, i, -s) for rank, (s, i) in enumerate(found)]


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


def test_products_are_exact(spark):
    vectors = {k: np.floor(64 * v) for k, v in _usable(True).items()}
    expected = {q: _best(vectors, q, 20, lambda a, b: int(a @ b)) for q in vectors if q % 20 == 0}
    assert _found(search_products(spark.createDataFrame(_rows(), SCHEMA))) == expected


def test_nearest_of_a_small_table_are_exact(spark):
    vectors = {k: v / np.sqrt(v @ v) for k, v in _usable(False).items()}
    found = _found(search_cosine(spark.createDataFrame(_rows(), SCHEMA)))
    assert set(found) == {q for q in vectors if q % 50 == 0}
    for q, rows in found.items():
        expected = _best(vectors, q, 5, lambda a, b: round(float((a * b).sum()), 12))
        assert [i for _, i, _ in rows] == [i for _, i, _ in expected]
        assert [s for *_, s in rows] == pytest.approx([s for *_, s in expected])


def test_vectors_of_every_length_are_searched(spark):
    """Also where one length has several parts and the other has one."""
    assert (partition_search.parts_for(400), partition_search.parts_for(200)) == (2, 1)
    r = np.random.default_rng(6)
    vectors = {k: r.standard_normal(3 if k // 50 % 3 else 4) for k in range(600)} | {k: r.standard_normal(2) for k in (600, 601, 602)}
    found = _found(search_cosine(spark.createDataFrame([(k, v.tolist(), None) for k, v in vectors.items()], SCHEMA)))
    assert set(found) == set(range(0, 601, 50))
    for q, rows in found.items():
        assert len(rows) == (2 if q == 600 else 5)
        assert all(len(vectors[i]) == len(vectors[q]) for _, i, _ in rows)


@pytest.mark.parametrize("clusters", [30, 4000])
def test_most_of_the_nearest_are_found(spark, clusters):
    """Over several learned parts, with neighbourhoods and without."""
    r = np.random.default_rng(12)
    centres = r.standard_normal((clusters, 12)) * 2
    vectors = dict(enumerate(unit(centres[r.integers(0, clusters, 4000)] + r.standard_normal((4000, 12)) * 0.5)))
    assert partition_search.parts_for(len(vectors)) == 4
    found = _found(search_cosine(spark.createDataFrame([(k, v.tolist(), None) for k, v in vectors.items()], SCHEMA)))
    assert set(found) == set(range(0, 4000, 50))
    items = np.stack(list(vectors.values()))
    hits = 0
    for q, rows in found.items():
        near = items @ items[q]
        near[q] = -2
        hits += len({i for _, i, _ in rows} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)


@pytest.mark.parametrize("search", [search_products, search_cosine])
def test_few_or_no_candidates(spark, search):
    rows = [(0, [1.0, 0.5], None), (3, [0.5, 0.5], None)]
    assert [i for _, i, _ in _found(search(spark.createDataFrame(rows, SCHEMA)))[0]] == [3]
    assert search(spark.createDataFrame(rows[:0], SCHEMA)).count() == 0


def test_reading_deeper_finds_the_same_products():
    r = np.random.default_rng(3)
    items, ids = r.integers(-30, 30, (700, 12)).astype(float), np.arange(700)
    for query, (places, scores) in enumerate(best_products(ids[:40], items[:40], ids, items, 20)):
        exact = items @ items[query]
        exact[query] = -np.inf
        assert list(places) == list(top(ids, exact, 20)) and list(scores) == list(exact[places])


def test_learned_partitions_hold_the_neighbours():
    """Recall on vectors that were not in the fitted sample."""
    r = np.random.default_rng(8)
    centres = r.standard_normal((40, 16)) * 2
    rows = unit(centres[r.integers(0, 40, 6000)] + r.standard_normal((6000, 16)) * 0.5)
    router = fit(rows[:4000], 8)
    scores = router.scores(rows)
    home, probed = scores.argmax(1), np.argsort(-scores[5000:], axis=1)[:, : router.probes]
    near = rows[5000:] @ rows.T
    near[np.arange(1000), np.arange(5000, 6000)] = -2
    nearest = np.argsort(-near, axis=1)[:, :5]
    assert np.mean([np.isin(home[n], p).mean() for n, p in zip(nearest, probed)]) >= 0.9
    assert router.probes < 8 and np.bincount(home, minlength=8).max() < 2 * len(rows) / 8
