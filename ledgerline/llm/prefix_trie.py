"""The tree of shared beginnings of conversations.

A node is a distinct sequence of first turns; its members are the
conversations that start with it. The tree shows which beginnings repeat, and
how much text is saved when each is stored or computed once.

Equal conversations are one sequence with a count. Sequences are dealt to tasks
by ranges of their order. A task puts turn ids in a padded matrix, sorts its
rows with numpy's lexsort, and marks where a column changes from one row to the
next; OR-accumulated from left to right, the marks are the starts of nodes at
each depth, and ``reduceat`` sums every node from start to start. Only the
beginnings of a task's first and last row can go on in a neighbour. Their parts
are put together at the end: twice the depth of the tree for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

#: Columns of the matrix that are sorted at once. Only longer rows go on to the next.
WIDTH = 32
NOTHING = hashlib.sha256().hexdigest()

_PART = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, points long, ends_sha256 string"
)
_RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, smallest id and digest of all ids of each sequence, from rows in
    order of sequence and id. A group of any size streams through."""
    key, first, count, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        high, low, ids = (batch[c].to_numpy() for c in ("a", "b", "conv_id"))
        if not len(ids):
            continue
        done = []
        starts = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            text = ",".join(map(str, ids[start:end].tolist())).encode()
            if key == (high[start], low[start]):
                digest.update(b"," + text)
                count += int(end - start)
                continue
            if key:
                done.append((*key, first, count, digest.hexdigest()))
            key, first, count, digest = (high[start], low[start]), ids[start], int(end - start), hashlib.sha256(text)
        yield _ends_batch(done)
    if key:
        yield _ends_batch([(*key, first, count, digest.hexdigest())])


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["a", "b", "first", "n", "ends"])


def _levels(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Sort rows of turn ids (``ids`` from 1, row r at ``offsets[r]`` to
    ``offsets[r + 1]``). Returns the rows in order and, for each depth from 0,
    the places in that order that reach it and where among these nodes start."""
    lengths = np.diff(offsets)
    order = np.argsort(lengths > 0, kind="stable")
    group = np.zeros(len(lengths), np.int64)
    levels = [(np.arange(len(lengths)), np.zeros(1, np.int64))]
    for done in range(0, int(lengths.max(initial=0)), WIDTH):
        places = np.flatnonzero(lengths[order] > done)
        rows = order[places]
        columns = np.arange(min(WIDTH, int(lengths[rows].max()) - done))
        filled = columns < (lengths[rows] - done)[:, None]
        matrix = np.zeros(filled.shape, np.int64)
        matrix[filled] = ids[(offsets[rows][:, None] + done + columns)[filled]]
        # A row that ends with this block comes before those that go on from it.
        by = np.lexsort((lengths[rows] > done + WIDTH, *matrix.T[::-1], group[places]))
        order[places], matrix = rows[by], matrix[by]
        changed = np.ones(matrix.shape, bool)
        changed[1:] = (matrix[1:] != matrix[:-1]) | (np.diff(group[places]) != 0)[:, None]
        changed = np.logical_or.accumulate(changed, axis=1)
        for c in columns:
            there = np.flatnonzero(matrix[:, c])
            levels.append((places[there], np.flatnonzero(changed[there, c])))
        group[places] = np.cumsum(changed[:, -1])
    return order, levels


def _chain(high: np.ndarray, low: np.ndarray) -> list[bytes]:
    """Names of all beginnings of one sequence, the empty one first."""
    names = [b""]
    for a, b in zip(high.tolist(), low.tolist()):
        names.append(hashlib.blake2b(names[-1] + a.to_bytes(8, "big", signed=True) + b.to_bytes(8, "big", signed=True), digest_size=16).digest())
    return names


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a range of sequences. Those that a neighbour can share have
    a name (``node``) and lack what other shared nodes add to them; their
    children have that name as ``parent``."""
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    turns = table["turns"].combine_chunks()
    offsets = turns.offsets.to_numpy().astype(np.int64)
    high, low, points = (turns.flatten().field(k).to_numpy() for k in range(3))
    offsets = offsets - offsets[0]
    by = np.lexsort((low, high))
    new = np.r_[True, (np.diff(high[by]) != 0) | (np.diff(low[by]) != 0)][: len(by)]
    ids = np.empty(len(by), np.int64)
    ids[by] = np.cumsum(new)
    order, levels = _levels(ids, offsets)

    last = len(order) - 1
    names = [_chain(high[offsets[r] : offsets[r + 1]], low[offsets[r] : offsets[r + 1]]) for r in (order[0], order[last])]
    members, first = table["n"].to_numpy()[order], table["first"].to_numpy()[order]
    ends, lengths = table["ends"].to_numpy()[order], np.diff(offsets)[order]
    saved_at, leaves_at = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    below = None
    for depth in range(len(levels) - 1, -1, -1):
        places, starts = levels.pop()
        tops = places[starts]
        shared = np.full(len(tops), None, object)
        if places[0] == 0:
            shared[0] = names[0][depth]
        if places[-1] == last:
            shared[-1] = names[1][depth]
        inner = np.equal(shared, None)
        n_convs = np.add.reduceat(members[places], starts)
        conv_id = np.minimum.reduceat(first[places], starts)
        text = points[offsets[order[tops]] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64)
        children = np.zeros(len(tops), np.int64)
        childless = np.ones(len(tops), bool)
        if below:
            parent = np.searchsorted(tops, below["tops"], "right") - 1
            childless[parent] = False
            children = np.bincount(parent[below["inner"]], minlength=len(tops))
            yield _part(below, shared[parent], np.where(inner[parent], conv_id[parent], -1), inner[parent])
        saved_at[tops] += np.where(inner, (n_convs - 1) * text, 0)
        leaves_at[tops] += childless & inner
        below = {
            "tops": tops, "inner": inner, "node": shared, "depth": np.full(len(tops), depth), "conv_id": conv_id, "n_convs": n_convs,
            "n_children": children, "n_leaves": np.add.reduceat(leaves_at[places], starts),
            "saved_tokens": np.add.reduceat(saved_at[places], starts), "points": text,
            "ends_sha256": np.where(lengths[tops] == depth, ends[tops], NOTHING),
        }
    yield _part(below, np.full(1, None, object), np.zeros(1, np.int64), np.zeros(1, bool))


def _part(nodes: dict[str, np.ndarray], parent: np.ndarray, parent_conv: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    columns = nodes | {"parent": parent}
    fields = [f.split() for f in _PART.split(", ")]
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays(
        [pa.array(parent_conv, pa.int64(), mask=~known) if f == "parent_conv_id" else pa.array(columns[f], kinds[k]) for f, k in fields],
        [f for f, _ in fields],
    )


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put the parts of shared nodes together and add up what they lack."""
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    # Of all parts, only the one that holds a sequence's end has its digest.
    nodes = pd.concat(parts).assign(ends=lambda d: d["ends_sha256"].where(d["ends_sha256"] != NOTHING)).groupby("node").agg({
        "parent": "first", "depth": "first", "conv_id": "min", "n_convs": "sum", "n_children": "sum", "n_leaves": "sum",
        "saved_tokens": "sum", "points": "first", "ends": "first",
    })
    nodes["n_children"] += nodes.groupby("parent").size().reindex(nodes.index, fill_value=0)
    # What a shared node itself adds counts at all nodes above it, which are shared too.
    own = zip(nodes.index, (nodes["n_children"] == 0).astype(int), (nodes["n_convs"] - 1) * nodes["points"])
    added = {name: [leaf, text] for name, leaf, text in own}
    for name, parent in nodes.sort_values("depth", ascending=False)["parent"].items():
        if parent is not None:
            added[parent][0] += added[name][0]
            added[parent][1] += added[name][1]
    nodes["n_leaves"] += [added[name][0] for name in nodes.index]
    nodes["saved_tokens"] += [added[name][1] for name in nodes.index]
    nodes["parent_conv_id"] = nodes["parent"].map(nodes["conv_id"]).astype("Int64")
    yield nodes.reset_index().assign(ends_sha256=nodes["ends"].fillna(NOTHING).to_numpy())[["node", *_RESULT]]


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each node of the tree over ``conversations``.

    Input: ``conv_id`` and ``turns``, an array of structs with ``role`` and
    ``text``; null ones count as empty, a null array as one without turns. Each
    row is a conversation; rows without an id take no part. Without any, there
    is no tree.

    A node has ``conv_id``, its smallest member, and ``depth``; together with
    the first ``depth`` turns of that conversation this names it. Further,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children below it or itself), ``saved_tokens``
    (characters that need no repeat when every node at or below it is kept
    once) and ``ends_sha256``, a digest of the ids that end there.
    """
    def turn(t):
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        return F.struct(F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.char_length(text).alias("points"))

    turns = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), turn)
    rows = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turns.alias("turns"))
    keyed = saved(rows.select("*", F.xxhash64(F.lit(1), "turns").alias("a"), F.xxhash64(F.lit(2), "turns").alias("b")), "turns")
    ids = keyed.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    ends = ids.mapInArrow(_ends, "a long, b long, first long, n long, ends string")
    sequences = saved(keyed.select("a", "b", "turns").dropDuplicates(["a", "b"]).join(ends, ["a", "b"]).drop("a", "b"), "sequences")
    parts = saved(sequences.repartitionByRange("turns").mapInArrow(_nodes, _PART), "nodes")
    shared = saved(
        parts.filter("node IS NOT NULL").repartition(1).mapInPandas(_joined, "node binary, " + ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in _RESULT)),
        "shared-nodes",
    )
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = parts.filter("node IS NULL").join(above, "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return inner.select(*_RESULT).unionByName(shared.select(*_RESULT))
