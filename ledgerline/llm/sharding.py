"""Shards of nearly equal size for groups of rows that stay together.

Largest differencing (Karmarkar and Karp) starts with one partial partition
for each group, all of it in one shard and none in the others. It combines the
two partial partitions with the largest spread again and again, the fullest
shard of one with the emptiest of the other, until one is left.

That is sequential work, so it gets a bounded number of groups: those that hold
more than 1/4096 of all bytes by themselves, and all smaller ones in 4096
bundles by the hash of their key. The last bundles are small enough to even out
the rest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

#: Groups with more than this part of all bytes are placed by themselves.
BUNDLES = 4096
#: Rows that are numbered together, on average.
STRETCH_ROWS = 100_000


def difference(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard (from 0) of each of ``sizes``, by largest differencing. Equal
    spreads are combined in the order of the sizes given."""
    sums = np.zeros((len(sizes), shards), np.int64)
    sums[:, 0] = sizes
    # Which partial partition and which of its shards took each one: parents
    # point from a combined pair to the result, with the order of its shards.
    heap = [(-int(size), k) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    rows = list(sums)
    steps: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = rows[a] + rows[b][::-1]
        order = np.argsort(-both, kind="stable")
        steps.append((a, b, order))
        heapq.heappush(heap, (int(both[order[-1]] - both[order[0]]), len(rows)))
        rows.append(both[order])
    # Go back from the whole to its parts: ``place[k][i]`` is the final shard of
    # the i-th fullest shard of partial partition k.
    place = {len(rows) - 1: np.arange(shards)}
    for k in range(len(steps) - 1, -1, -1):
        a, b, order = steps[k]
        whole = place.pop(len(sizes) + k)
        mine = np.empty(shards, np.int64)
        mine[order] = whole
        place[a], place[b] = mine, mine[::-1]
    return np.array([place[k][0] for k in range(len(sizes))], np.int64)


def shard_rows(rows: DataFrame, group: Column, size: Column, shards: int = 8) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place there.

    Rows with equal ``group`` (binary, null counts as empty) share a shard. The
    sums of ``size`` (at least 1 each) are close to each other, unless one
    group is larger than an even share: it then has a shard to itself. Slots
    number a shard's rows without gaps, in an order that mixes the rows.
    Repeated rows have slots of their own. Columns of ``rows`` named ``shard``
    or ``slot``, in any case, are replaced.
    """
    rows = rows.select(F.struct("*").alias("row"), F.coalesce(group, F.lit(b"")).alias("group"), size.alias("size"))
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")), "groups")
    total, count = groups.agg(F.sum("size"), F.sum("n")).first()
    # Each of these has more than 1/4096 of all bytes, so there are fewer than 4096.
    large = groups.filter(F.col("size") * BUNDLES > F.lit(total or 0)).select("group", F.lit(True).alias("alone"))

    def item(df: DataFrame) -> DataFrame:
        """Add ``item``: the large group itself, or the bundle that it is in."""
        bundle = F.encode(F.pmod(F.xxhash64("group"), F.lit(BUNDLES)).cast("string"), "utf-8")
        own = F.when(F.col("alone"), F.concat(F.lit(b"="), F.col("group"))).otherwise(bundle)
        return df.join(F.broadcast(large), "group", "left").withColumn("item", own)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if frames:
            table = pd.concat(frames).sort_values(["size", "item"], ascending=[False, True])
            yield pd.DataFrame({"item": table["item"], "shard": difference(table["size"].to_numpy(), shards)})

    # At most 8192 items at any input size: large groups and bundles.
    items = item(groups).groupBy("item").agg(F.sum("size").alias("size"))
    where = saved(items.repartition(1).mapInPandas(placed, "item binary, shard int"), "shards")
    dealt = item(rows).join(F.broadcast(where), "item").select("row", "shard")
    kept = [F.col("row")[c].alias(c) for c in rows.schema["row"].dataType.names if c.lower() not in ("shard", "slot")]
    return _numbered(dealt, max(1, (count or 0) // STRETCH_ROWS)).select(*kept, "shard", "slot")


def _numbered(rows: DataFrame, stretches: int) -> DataFrame:
    """Add ``slot``, which numbers the rows of each shard from 0. Stretches of a
    shard are numbered side by side, each from the count of those before it."""
    mixed = rows.withColumn("mixed", F.xxhash64("row"))
    mixed = mixed.withColumn("stretch", F.pmod("mixed", F.lit(stretches)))
    counts = mixed.groupBy("shard", "stretch").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "stretch").orderBy("mixed")
    return mixed.join(offsets, ["shard", "stretch"]).withColumn("slot", F.col("before") + F.row_number().over(within) - 1)


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes: ``doc_id``, ``size`` (UTF-8 bytes of the text and
    one for its end), ``text_crc32``, ``shard``, ``slot``.

    Documents with equal texts share a shard; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return shard_rows(saved(sized, "sizes"), F.col("digest"), F.col("size"), shards).drop("digest")
