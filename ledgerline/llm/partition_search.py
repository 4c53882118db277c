"""Approximate nearest neighbours with learned partitions.

The number of parts follows the square root of the table's size, and so does the
size of a part. The index is fitted on a sample of bounded size for each part: its neighbour graph is cut in halves,
again and again, so that parts are equally large and neighbours mostly stay
together; then a small classifier learns in which parts a vector's neighbours
lie. Every vector is stored in its most probable part. A query goes to the
most probable parts only, where exact cosines rank the candidates. How many
parts that takes is measured on sampled vectors that the classifier has not
seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved
from ledgerline.llm.vectors import matrix, search_cells, top, usable

#: Vectors that the partitions are fitted on, at most, unless there are so many
#: parts that ``PART_SAMPLE`` for each of them are more.
SAMPLE_ROWS = 8192
PART_SAMPLE = 32
#: Share of held-out neighbours that the probed parts must hold.
COVERAGE = 0.94
_NEIGHBOURS = 10


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows with length 1, safe for very large and very small components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def neighbour_graph(rows: np.ndarray, k: int = _NEIGHBOURS) -> np.ndarray:
    """For each row, the places of its nearest other rows."""
    k = min(k, len(rows) - 1)
    found = np.empty((len(rows), k), np.int64)
    for at in range(0, len(rows), 1024):
        near = rows[at : at + 1024] @ rows.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found[at : at + 1024] = np.argpartition(near, -k, axis=1)[:, -k:]
    return found


def balanced_parts(graph: np.ndarray, parts: int, random: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) of equal size.

    Averaging a random value over neighbours leaves the slowest-varying
    pattern of the graph; its median cuts few edges.
    """
    label = np.zeros(len(graph), np.int64)
    while (count := int(label.max()) + 1) < parts:
        inside = label[graph] == label[:, None]
        degree = np.maximum(inside.sum(1), 1)
        value = random.standard_normal(len(graph))
        for _ in range(60):
            value = value / 2 + (value[graph] * inside).sum(1) / degree / 2
            value -= (np.bincount(label, value) / np.maximum(np.bincount(label), 1))[label]
            value /= np.sqrt(np.bincount(label, value * value) / np.maximum(np.bincount(label), 1) + 1e-300)[label]
        order = np.lexsort((value, label))
        sizes = np.bincount(label, minlength=count)
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        upper = np.empty(len(order), np.int64)
        upper[order] = place >= np.repeat(sizes, sizes) / 2
        label = 2 * label + upper
    return label


@dataclass
class Router:
    """A classifier with one hidden layer, and how many parts to probe."""

    hidden: np.ndarray
    out: np.ndarray
    probes: int = 1

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self._wide(rows) @ self.hidden, 0) @ self.out

    @staticmethod
    def _wide(rows: np.ndarray) -> np.ndarray:
        return np.hstack([rows, np.ones((len(rows), 1))])

    def learn(self, rows: np.ndarray, wanted: np.ndarray, random: np.random.Generator, passes: int = 40) -> None:
        """Fit the probabilities ``wanted`` by Adam steps on small batches."""
        weights, step = [self.hidden, self.out], 0
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for _ in range(passes):
            for some in np.array_split(random.permutation(len(rows)), len(rows) // 256 + 1):
                wide = self._wide(rows[some])
                inner = np.maximum(wide @ self.hidden, 0)
                logits = inner @ self.out
                chance = np.exp(logits - logits.max(1, keepdims=True))
                error = (chance / chance.sum(1, keepdims=True) - wanted[some]) / len(some)
                slopes = [wide.T @ ((error @ self.out.T) * (inner > 0)), inner.T @ error]
                step += 1
                for w, g, m, s in zip(weights, slopes, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def fit(sample: np.ndarray, parts: int, seed: int = 5) -> Router:
    """Learn ``parts`` partitions from sampled unit vectors."""
    random = np.random.default_rng(seed)
    sample = sample[random.permutation(len(sample))]
    router = Router(random.standard_normal((sample.shape[1] + 1, 128)) * 0.2, np.zeros((128, parts)))
    if parts == 1:
        return router
    graph = neighbour_graph(sample)
    near = balanced_parts(graph, parts, random)[graph]
    wanted = np.stack([(near == p).mean(1) for p in range(parts)], 1)
    known = len(sample) * 4 // 5
    router.learn(sample[:known], wanted[:known], random)
    scores = router.scores(sample)
    home, order = scores.argmax(1), np.argsort(-scores[known:], axis=1)
    rank = np.argsort(order, axis=1)
    needed = np.take_along_axis(rank, home[graph[known:]], axis=1)
    router.probes = int(np.quantile(needed, COVERAGE)) + 1
    return router


def parts_for(total: int) -> int:
    """The largest power of two that, squared, is at most a hundredth of ``total``."""
    parts = 1
    while 100 * (2 * parts) ** 2 <= total:
        parts *= 2
    return parts


def _best_cosines(query_ids, queries, ids, items, k):
    """For each query, its nearest items but itself, by cosine in doubles."""
    unit_items, unit_queries, found = unit(items), unit(queries), []
    for at in range(0, len(queries), 256):
        rough = unit_queries[at : at + 256] @ unit_items.T
        rough[ids == query_ids[at : at + 256][:, None]] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -2.0)
        for row in range(len(rough)):
            # Matrix products round equal vectors differently; sum close ones in one fixed order.
            places = np.flatnonzero(rough[row] >= max(least[row] - 1e-9, -2))
            exact = (unit_items[places] * unit_queries[at + row]).sum(axis=1)
            chosen = top(ids[places], exact, k)
            found.append((places[chosen], exact[chosen]))
    return found


def search_cosine(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each vector whose id is divisible by
    ``every``, by cosine, among all others.

    Zero vectors take no part. Only vectors of one length can be compared, so
    each length has partitions of its own. Queries whose probed parts hold too
    few vectors probe more. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``; with fewer candidates than ``k``, all of them.
    """
    rows = usable(vectors).filter(F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("length")).count().orderBy("length").collect()
    # For each length, the number of its first part, and its router.
    routers: dict[int, tuple[int, Router]] = {}
    all_parts = 0
    for length, total in sizes:
        parts = parts_for(total)
        router = Router(np.zeros((length + 1, 1)), np.zeros((1, 1)))
        if parts > 1:
            alike = rows.filter(F.size("embedding") == length)
            sample = alike.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE_ROWS, PART_SAMPLE * parts)).select("embedding").toArrow()
            router = fit(unit(matrix(sample["embedding"])), parts)
        routers[length] = all_parts, router
        all_parts += parts
    shared = rows.sparkSession.sparkContext.broadcast(routers)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's most probable part; for queries, all parts of their length by probability."""
        for batch in batches:
            lengths = pc.list_value_length(batch.column("embedding"))
            for length in pc.unique(lengths).to_pylist():
                alike = batch.filter(pc.equal(lengths, length))
                first, router = shared.value[length]
                scores = router.scores(unit(matrix(pa.chunked_array([alike.column("embedding")]))))
                asks = alike.column("vec_id").to_numpy() % every == 0
                order: list = [None] * len(alike)
                for row in np.flatnonzero(asks):
                    order[row] = (first + np.argsort(-scores[row], kind="stable")).astype(np.int32)
                home = (first + scores.argmax(axis=1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*alike.columns, pa.array(home), pa.array(order, pa.list_(pa.int32()))], ["vec_id", "embedding", "part", "parts"])

    routed = saved(rows.select("vec_id", "embedding").mapInArrow(route, "vec_id long, embedding array<double>, part int, parts array<int>"), "routed")
    held = np.zeros(all_parts, np.int64)
    for r in routed.groupBy("part").count().collect():
        held[r["part"]] = r["count"]
    probes = {first: router.probes for first, router in routers.values()}

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The most probable parts, and further ones until they hold ``k`` others."""
        for batch in batches:
            probed = []
            for order in batch.column("parts"):
                order = order.values.to_numpy()
                before = np.cumsum(held[order]) - held[order]
                probed.append(order[(np.arange(len(order)) < probes[int(order.min())]) | (before <= k)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(probed, pa.list_(pa.int32()))], ["vec_id", "embedding", "parts"])

    asked = routed.filter("parts IS NOT NULL").select("vec_id", "embedding", "parts")
    asked = asked.mapInArrow(probe, "vec_id long, embedding array<double>, parts array<int>")
    queries = asked.select("vec_id", "embedding", F.explode("parts").alias("part"))
    items = routed.select("vec_id", "embedding", "part")

    def best(query_ids, queries, ids, items):
        return _best_cosines(query_ids, queries, ids, items, k)

    return search_cells(queries, items, "part", k, "double", best)
