"""Ranked search for terms over all documents.

Documents are scored term at a time (Moffat and Zobel): the rarest term of a
query first, each adding to the accumulators of the documents that hold it.
Once the terms left cannot lift a new document to the k-th best score so far,
no more accumulators are made; the documents that have one are still scored to
the end, so results are exact.

Each task does this for all queries over blocks of its own documents and keeps
the best of every query. A frequent term therefore spreads over all tasks. Term
statistics cover the whole collection and come from a first pass, which also
reduces each document to the terms that some query holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Documents whose accumulators are held at once.
BLOCK_ROWS = 1 << 15
#: Query terms that are looked up in one pass; more queries take more passes.
PASS_TERMS = 2_000_000
_PIECE = 1 << 22


def terms(text: bytes) -> Counter:
    """How often each term occurs, with only A to Z lower-cased."""
    found: Counter = Counter()
    at = 0
    while at < len(text):
        end = min(at + _PIECE, len(text))
        # Go on to the end of a term that the cut would split.
        rest = _TERM.match(text[end : end + _PIECE].translate(_LOWER)) if end < len(text) else None
        while rest and rest.end() == _PIECE:
            end += _PIECE
            rest = _TERM.match(text[end : end + _PIECE].translate(_LOWER))
        end += rest.end() if rest else 0
        found.update(_TERM.findall(text[at:end].translate(_LOWER)))
        at = end
    return found


def _query_terms(queries: DataFrame, key: str) -> DataFrame:
    """``query``, ``term``: the distinct terms of each query. Rows that share a
    key are one query with the terms of all of them."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(q, t) for q, text in zip(batch["query"].to_pylist(), batch["text"].to_pylist()) for t in terms(text)]
            yield pa.RecordBatch.from_arrays([pa.array([q for q, _ in pairs], pa.int64()), pa.array([t for _, t in pairs], pa.binary())], ["query", "term"])

    rows = queries.select(F.col(key).cast("long").alias("query"), F.col("text").cast("binary").alias("text")).filter("query IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(split, "query long, term binary").distinct()


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` and the numbers and counts of the terms in ``numbers``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, times = [], [], []
            for text in batch["text"]:
                found = terms(text.as_py() or b"")
                lengths.append(found.total())
                both = [(numbers[t], n) for t, n in found.items() if t in numbers]
                held.append(np.array([t for t, _ in both], np.int32))
                times.append(np.array([n for _, n in both], np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "length", "terms", "times"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, length long, terms array<int>, times array<long>")


def limited_scores(lists: list[tuple[np.ndarray, np.ndarray]], docs: int, k: int, floor: int = 0) -> np.ndarray:
    """Scores of ``docs`` documents for one query; 0 for some that cannot be
    among the best ``k`` or reach ``floor``.

    ``lists`` has, for each term from the rarest on, its documents and what it
    adds to their scores.
    """
    scores = np.zeros(docs, np.int64)
    left = np.cumsum([int(gain.max(initial=0)) for _, gain in lists][::-1])[::-1]
    open_ = True
    for (places, gain), bound in zip(lists, left):
        if open_:
            best = scores[scores > 0]
            kth = int(np.partition(best, -k)[-k]) if len(best) >= k else 0
            open_ = bound >= max(kth, floor)
        if open_:
            scores[places] += gain
        else:
            scores[places] += np.where(scores[places] > 0, gain, 0)
    return scores


def search(docs: DataFrame, queries: DataFrame, key: str = "item_id", k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each row
    of ``queries`` (``key``, ``text``): ``key``, ``rank`` from 1, ``doc_id``, ``score``.

    Equal scores go to the smaller id; documents without a common term are not
    listed. Null texts and texts without terms find nothing and are not found.
    Rows without an id take no part. Repeated documents are counted and listed
    as often as they are stored, queries with the same key once with the terms
    of all their rows.
    """
    wanted = saved(_query_terms(queries, key), "query-terms")
    passes = max(1, -(-wanted.count() // PASS_TERMS))
    found = None
    for n in range(passes):
        part = wanted.filter(F.pmod(F.xxhash64("query"), F.lit(passes)) == n)
        best = _search_pass(docs, part, k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(key), "rank", "doc_id", "score")


def _search_pass(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The best of each task for some of the queries, about ``PASS_TERMS`` terms."""
    held: dict[int, list[bytes]] = {}
    for row in wanted.toLocalIterator():
        held.setdefault(row["query"], []).append(bytes(row["term"]))
    numbers = {t: i for i, t in enumerate(sorted({t for each in held.values() for t in each}))}
    postings = saved(_postings(docs.filter("doc_id IS NOT NULL"), numbers), "postings")
    stats = postings.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    with_terms, all_terms = stats
    holding = np.zeros(len(numbers), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * with_terms + 2) / (2 * holding + 1))).astype(np.int64)
    rarest_first = {q: sorted((numbers[t] for t in each), key=lambda t: (holding[t], t)) for q, each in held.items()}
    shared = docs.sparkSession.sparkContext.broadcast((rarest_first, weights))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_query, weight = shared.value
        best: dict[int, list[tuple[int, int]]] = {q: [] for q in by_query}
        for block in _blocks(batches):
            ids = block["doc_id"].to_numpy()
            sizes = 10 + (90 * block["length"].to_numpy() * with_terms) // max(all_terms, 1)
            lists = block["terms"].combine_chunks()
            term, times = lists.flatten().to_numpy(), block["times"].combine_chunks().flatten().to_numpy()
            place = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            gain = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * sizes[place]))
            order = np.argsort(term, kind="stable")
            place, gain = place[order], gain[order]
            ends = np.searchsorted(term[order], np.arange(len(weight) + 1))
            for query, each in by_query.items():
                top = best[query]
                floor = -top[-1][0] if len(top) == k else 0
                scores = limited_scores([(place[ends[t] : ends[t + 1]], gain[ends[t] : ends[t + 1]]) for t in each], len(ids), k, floor)
                hits = np.flatnonzero(scores >= max(floor, 1))
                if len(hits) > k:
                    hits = hits[scores[hits] >= np.partition(scores[hits], -k)[-k]]
                if len(hits):
                    hits = hits[np.lexsort((ids[hits], -scores[hits]))[:k]]
                    best[query] = sorted(top + [(-int(scores[h]), int(ids[h])) for h in hits])[:k]
        rows = [(q, i, -s) for q, top in best.items() for s, i in top]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3, ["query", "doc_id", "score"])

    return postings.mapInArrow(answer, "query long, doc_id long, score long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined into tables of about ``BLOCK_ROWS`` rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)
