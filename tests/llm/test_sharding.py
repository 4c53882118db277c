"""Shards of documents: whole groups, close sizes, gapless slots."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.sharding import difference, shard_documents, shard_rows
from tests.llm.samples import documents, text_rows


def _sums(sizes, placed, shards):
    return np.bincount(placed, weights=sizes, minlength=shards)


def test_differencing_of_known_numbers():
    # 8, 7, 6, 5 and 4 in two shards differ by 2 under differencing.
    sizes = np.array([8, 7, 6, 5, 4])
    assert np.ptp(_sums(sizes, difference(sizes, 2), 2)) == 2
    assert list(difference(np.array([5]), 3)) == [0]


def test_differencing_is_closer_than_filling_the_smallest_shard():
    r = np.random.default_rng(1)
    sizes = np.sort(r.integers(1, 1_000_000, 500))[::-1]
    placed = difference(sizes, 8)
    greedy = np.zeros(8)
    for size in sizes:
        greedy[greedy.argmin()] += size
    assert _sums(sizes, placed, 8).sum() == sizes.sum()
    assert np.ptp(_sums(sizes, placed, 8)) < np.ptp(greedy)


def test_a_group_above_an_even_share_is_alone():
    sizes = np.array([1000, *[3] * 70])
    sums = sorted(_sums(sizes, difference(sizes, 8), 8))
    assert sums == [30] * 7 + [1000]


def test_documents_keep_groups_and_slots_whole(spark):
    """With null, empty, repeated and very long texts, over several partitions."""
    rows = text_rows() + [(900 + k, "the same text", None, None, 13) for k in range(300)]
    found = shard_documents(documents(spark, rows).repartition(5)).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert sorted(r.doc_id for r in found) == sorted(texts)
    homes, slots = defaultdict(set), defaultdict(list)
    for r in found:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, crc32(data))
        homes[data].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))
    assert sorted(found) == sorted(shard_documents(documents(spark, rows)).collect())


def test_many_small_groups_are_close_in_size(spark):
    """More groups than are placed one by one."""
    r = random.Random(3)
    rows = spark.createDataFrame([(k, r.randrange(1, 2000)) for k in range(30_000)], "k long, size long")
    placed = shard_rows(rows, F.col("k").cast("string").cast("binary"), F.col("size"))
    sums = [x[0] for x in placed.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(sums) == 8 and max(sums) - min(sums) <= 2


def test_clashing_columns_repeated_rows_and_no_rows(spark):
    rows = [(1, "a", 9, 9, 9), (1, "a", 9, 9, 9), (2, None, 9, 9, 9)]
    table = spark.createDataFrame(rows, "id int, group string, SHARD int, item int, row int")
    group = F.col("group").cast("binary")
    placed = shard_rows(table, group, F.lit(1)).collect()
    assert len({(r.shard, r.slot) for r in placed}) == 3 and placed[0].__fields__ == ["id", "group", "item", "row", "shard", "slot"]
    assert shard_rows(table.limit(0), group, F.lit(1)).count() == 0
    assert shard_documents(documents(spark, [])).count() == 0
