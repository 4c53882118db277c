"""Ranked search against scoring every document. All texts are made up."""

import math
import re
from collections import Counter

import numpy as np

from ledgerline.llm import lexical_search
from ledgerline.llm.lexical_search import limited_scores, search, terms
from tests.llm.samples import documents, text_rows, words

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
QUERIES = "item_id long, text string, doc_id long"


def _plain(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall(TERM, lowered))


def _expected(rows, queries, k=10):
    held = [(r[0], _plain(r[1])) for r in rows if r[0] is not None]
    lengths = [c.total() for _, c in held]
    n, everything = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(t for _, c in held for t in c)
    out = {}
    for q in {q[0] for q in queries} - {None}:
        wanted = set().union(*(_plain(t) for i, t, _ in queries if i == q))
        scores = []
        for (doc, c), length in zip(held, lengths):
            m = 10 + 90 * length * n // max(everything, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t]
            )
            if score:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:k], 1):
            out[q, rank] = (doc, -score)
    return out


def _found(df):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in df.collect()}


def _sample():
    texts = text_rows() + [(100 + k, " ".join(words(k, 40, 60)), None, None, None) for k in range(400)]
    texts += [(600 + k, "Common words, common WORDSé 42", None, None, None) for k in range(30)]
    queries = [(k, " ".join(words(1000 + k, 25, 60)), 1) for k in range(12)]
    queries += [(50, "common wordsé", 1), (51, None, 1), (52, "...", 1), (53, "unknownterm", 1), (None, "w1", 1)]
    return texts, queries + [(54, "w1 w2", 1), (54, "w3 W3", 1), (54, "w3 W3", 1)]


def test_best_documents_equal_scoring_all(spark):
    texts, queries = _sample()
    found = search(documents(spark, texts + [(None, "w1", None, None, None)]).repartition(3), spark.createDataFrame(queries, QUERIES))
    assert _found(found) == _expected(texts, queries)


def test_small_blocks_and_several_passes_change_nothing(spark, monkeypatch):
    texts, queries = _sample()
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 100)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = _found(search(documents(spark, texts), spark.createDataFrame(queries, QUERIES)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == _expected(texts, queries)


def test_accumulators_stop_when_the_rest_cannot_win():
    lists = [(np.array([3, 4]), np.array([90, 80])), (np.array([0, 1, 4]), np.array([5, 6, 7])), (np.array([2, 3]), np.array([4, 4]))]
    # After the first term the other two add at most 11, so 0, 1 and 2 never get an accumulator.
    assert list(limited_scores(lists, 5, 2)) == [0, 0, 0, 94, 87]
    assert list(limited_scores(lists, 5, 3)) == [5, 6, 0, 94, 87]
    assert list(limited_scores(lists, 5, 4)) == [5, 6, 0, 94, 87]
    assert list(limited_scores(lists, 5, 5)) == [5, 6, 4, 94, 87]
    assert list(limited_scores(lists, 5, 3, floor=12)) == [0, 0, 0, 94, 87]


def test_nothing_to_search(spark):
    none, queries = documents(spark, []), spark.createDataFrame([(1, "w1", 1)], QUERIES)
    assert search(none, queries).count() == 0
    assert search(documents(spark), queries.limit(0)).count() == 0


def test_terms_of_long_texts(monkeypatch):
    text = ("Ab,cé 中文x " * 50).encode()
    whole = terms(text)
    monkeypatch.setattr(lexical_search, "_PIECE", 7)
    assert terms(text) == whole == {b"ab": 50, "cé".encode(): 50, "中文x".encode(): 50}
