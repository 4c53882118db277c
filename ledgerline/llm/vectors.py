"""Vectors in blocks: what both nearest-neighbour searches share.

Queries and candidates meet in cells: within a part of the data, so many
blocks of queries times so many blocks of candidates. Each cell is one task's
group of bounded size, however large a part or a group of equal vectors is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows that can be compared.

    Rows without id or vector, or with a null or non-finite component, take no
    part. Rows that share an id count once, with the smallest of their vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>")).filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
    return rows.filter(finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def few_copies(ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` smallest ids of each distinct row, by id. No more
    copies of a vector can be among the best ``most`` of any query."""
    _, kind = np.unique(rows, axis=0, return_inverse=True)
    order = np.lexsort((ids, kind.ravel()))
    kind = kind.ravel()[order]
    first = np.searchsorted(kind, kind)
    kept = order[np.arange(len(kind)) - first < most]
    return kept[np.argsort(ids[kept])]


def search_cells(
    queries: DataFrame, items: DataFrame, part: str, k: int, score_type: str,
    best: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    """The ``k`` best items of each query: ``query_id``, ``rank``, ``vec_id``,
    ``score``; equal scores go to the smaller id.

    Both inputs have ``vec_id``, ``embedding`` and ``part``; they meet where
    ``part`` is equal. ``best`` gets ids and rows of a cell's queries and items
    and returns item places and scores for each query.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(part).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    grid = F.broadcast(blocks(queries, "_q").join(blocks(items, "_i"), part))
    own = F.abs(F.xxhash64("vec_id") % F.col("_n")).cast("int")

    def dealt(df: DataFrame, mine: str, other: str, block: str, every: str) -> DataFrame:
        each = df.join(grid, part).withColumn("_n", F.col(mine))
        return each.select(part, own.alias(block), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(every), "vec_id", "embedding").toDF(part, block, every, "vec_id", "embedding")

    kind = pa.float64() if score_type == "double" else pa.int64()

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            query_ids, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            rows = matrix(right["embedding"])
            kept = few_copies(ids, rows, k + 1)
            ids, rows = ids[kept], rows[kept]
            for query, (places, scores) in zip(query_ids, best(query_ids, matrix(left["embedding"]), ids, rows)):
                found.append((np.full(len(places), query), ids[places], scores))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0)] * 3
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], kind)], ["query_id", "vec_id", "score"])

    keys = [part, "_qb", "_ib"]
    left = dealt(queries, "_q", "_i", "_qb", "_ib").groupBy(*keys)
    right = dealt(items, "_i", "_q", "_ib", "_qb").groupBy(*keys)
    found = left.cogroup(right).applyInArrow(cell, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]
