"""The tree of conversation beginnings against a plain one. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerline.llm import prefix_trie as module
from ledgerline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def _rows():
    r = random.Random(5)
    rows = []
    for k in range(300):
        turns = [(("user", "assistant")[d % 2], f"{'abc'[r.randrange(3)]}" * (d + 1)) for d in range(r.randrange(6))]
        rows.append((r.randrange(10**6) * 2, turns, 0))
    # Copies, an extension of one, a long conversation, nulls, no turns, and a text that only its role tells apart.
    rows += [(2 * k + 1, [("user", "same"), ("assistant", "again")], 0) for k in range(200)]
    rows += [(999, [("user", "same"), ("assistant", "again"), ("user", "more")], 0), (997, [("user", str(d // 40)) for d in range(150)], 0)]
    rows += [(995, [(None, None), ("", "x")], 0), (993, [("", ""), (None, "x")], 0), (991, None, 0), (989, [], 0), (987, [("system", "same")], 0)]
    return rows


def _expected(rows):
    paths = [(i, tuple((role or "", text or "") for role, text in turns or ())) for i, turns, _ in rows if i is not None]
    members, ends = defaultdict(list), defaultdict(list)
    for i, path in paths:
        ends[path].append(i)
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    )


def _found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("tasks", [1, 40])
def test_nodes_equal_those_of_a_plain_tree(spark, tasks):
    """Also when every task has few conversations and most nodes are shared."""
    rows = _rows()
    settings = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = _found(prefix_trie(spark.createDataFrame(rows + [(None, [("user", "same")], 0)], SCHEMA)))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == _expected(rows)


def test_groups_that_span_batches_have_one_digest(spark):
    rows = [(k, [("user", "same")], 0) for k in range(1000, 0, -1)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        assert _found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == _expected(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations_have_no_tree(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert _found(prefix_trie(spark.createDataFrame([(7, [], 0)], SCHEMA))) == _expected([(7, [], 0)])


def test_narrow_matrices_give_the_same_tree(monkeypatch):
    import numpy as np

    r = np.random.default_rng(2)
    lengths = r.integers(0, 9, 60)
    offsets = np.r_[0, np.cumsum(lengths)]
    ids = r.integers(1, 3, offsets[-1])
    order, levels = module._levels(ids, offsets)
    monkeypatch.setattr(module, "WIDTH", 2)
    again, narrow = module._levels(ids, offsets)
    rows = [tuple(ids[offsets[k] : offsets[k + 1]]) for k in range(60)]
    assert [rows[k] for k in order] == [rows[k] for k in again] == sorted(rows)
    assert [(list(a), list(b)) for a, b in levels] == [(list(a), list(b)) for a, b in narrow]
