"""Exact best inner products by aggregating sorted lists.

Each dimension is a list of the items sorted by that component. A query reads
its lists in order, from the top where its own component is positive and from
the bottom where it is negative, and never looks an item up. What it has read
gives each item a lower and an upper bound: an unread component lies between
the last one read and the list's end. Once few items can still reach the k-th
best lower bound, reading stops and their scores are resolved.

All queries of a block read to the same depth, so a round of bounds is two
matrix products. Dense vectors need deep reading: the bounds only close when a
small part of each list is unread, so reading starts with long runs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import search_cells, top, usable

#: Shares of every list that are still unread after each round.
UNREAD = (1 / 16, 1 / 256, 0)
#: Reading stops for a query when at most so many times k items can qualify.
_OPEN = 16


def _bounds(queries: np.ndarray, items: np.ndarray, ordered: np.ndarray, unread: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all scores with ``unread`` items left in each list."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    low, high = ordered[unread], ordered[len(ordered) - 1 - unread]
    upper = up @ np.maximum(items, low).T + down @ np.minimum(items, high).T
    if not unread:
        return upper, upper
    lower = up @ np.where(items >= low, items, ordered[0]).T + down @ np.where(items <= high, items, ordered[-1]).T
    return lower, upper


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, items: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, places and scores of its ``k`` best items but itself."""
    exact_items, exact_queries = items.astype(np.int64), queries.astype(np.int64)
    largest = float(np.abs(items).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, items.shape[1])
    kind = np.float32 if largest < 2**23 else np.float64
    # Beyond 2^52 bounds are rounded; the slack keeps every item that could qualify.
    slack = 0.0 if largest < 2**52 else largest * 2.0**-48
    items, ordered = items.astype(kind), np.sort(items, axis=0).astype(kind)
    found: list = [None] * len(queries)
    open_queries = np.arange(len(queries))
    for share in UNREAD:
        later = []
        for some in np.array_split(open_queries, len(open_queries) // 256 + 1):
            if not len(some):
                continue
            lower, upper = _bounds(queries[some].astype(kind), items, ordered, int(len(items) * share))
            own = ids == query_ids[some][:, None]
            lower[own], upper[own] = -np.inf, -np.inf
            least = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -np.inf)
            qualify = (upper >= (least - slack)[:, None]) & ~own
            for row, query in enumerate(some):
                places = np.flatnonzero(qualify[row])
                if share and len(places) > _OPEN * k:
                    later.append(query)
                    continue
                scores = exact_items[places] @ exact_queries[query]
                chosen = top(ids[places], scores, k)
                found[query] = places[chosen], scores[chosen]
        open_queries = np.array(later, np.int64)
    return found


def search_products(vectors: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` largest integer inner products for each vector whose id is
    divisible by ``every``, against all others.

    Components count as floor(scale * x), which must fit 31 bits, and scores 63.
    Vectors of different lengths are never compared. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``; with fewer candidates than ``k``, all.
    """
    whole = usable(vectors).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))
    whole = whole.withColumn("length", F.size("embedding"))

    def best(query_ids, queries, ids, items):
        return best_products(query_ids, queries, ids, items, k)

    return search_cells(whole.filter(F.col("vec_id") % every == 0), whole, "length", k, "long", best)
