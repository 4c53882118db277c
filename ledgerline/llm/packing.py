"""Token sequences of one length from documents of any length.

Each task packs its own documents, some hundred sequences at a time, so
nothing is shuffled. Documents are taken in descending length and go to the
sequence whose estimated attention cost is lowest among those with room, which
evens out the work of a training step. Where no sequence has room for a whole
document, it is cut. Short remains wait for the next documents; what is left
at a task's end fills sequences whose lengths are powers of two, so nothing is
ever padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.tokens import LOWER, encoder

#: Tokens gathered before they are packed.
GATHERED_TOKENS = 1 << 20


def attention_cost(length: np.ndarray | int, linear: float = 1.0, quadratic: float = 1 / 4096) -> np.ndarray | float:
    """Estimated cost of attention within a piece of ``length`` tokens."""
    return linear * length + quadratic * length * length


def assign(lengths: list[int], capacities: list[int]) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]]]:
    """Fill sequences of the given capacities with pieces of documents.

    Returns the placed parts (document, start in it, length, sequence) and what
    found no room (document, start).
    """
    room, cost = np.array(capacities, np.int64), np.zeros(len(capacities))
    placed, left = [], []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start = 0
        while start < lengths[doc]:
            rest = lengths[doc] - start
            fits = np.flatnonzero(room >= rest)
            if len(fits):
                sequence, length = int(fits[cost[fits].argmin()]), rest
            elif len(room) and room.max() > 0:
                sequence = int(room.argmax())
                length = int(room[sequence])
            else:
                left.append((doc, start))
                break
            placed.append((doc, start, length, sequence))
            room[sequence] -= length
            cost[sequence] += attention_cost(length)
            start += length
    return placed, left


def _powers(n: int) -> list[int]:
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Pack all texts (null: empty), each ending with ``end_id``.

    Returns a row for each piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence, and its ``ids`` unless switched off. Every
    token lies in exactly one piece. ``length`` should be a power of two.
    """
    end = np.array([end_id], "<u4").tobytes()
    fields = [(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_sequence = encoder(tokenizer, LOWER).encode, TaskContext.get().partitionId() << 32
        # Document, ids, and where its part that still waits begins.
        waiting: list[tuple[int | None, bytes, int]] = []
        size = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal waiting, size, next_sequence
            capacities = [length] * (size // length) + (_powers(size % length) if last else [])
            placed, left = assign([len(ids) // 4 - at for _, ids, at in waiting], capacities)
            columns: list[list] = [[] for _ in schema]
            offsets = [0] * len(capacities)
            for doc, start, n, sequence in placed:
                doc_id, ids, at = waiting[doc]
                piece = ids[4 * (at + start) : 4 * (at + start + n)]
                row = [doc_id, at + start, n, zlib.crc32(piece), len(ids) // 4, next_sequence + sequence, offsets[sequence]]
                offsets[sequence] += n
                for column, value in zip(columns, row + [np.frombuffer(piece, "<i4")] * with_ids):
                    column.append(value)
            next_sequence += len(capacities)
            waiting = [(waiting[doc][0], waiting[doc][1], waiting[doc][2] + start) for doc, start in left]
            size = sum(len(ids) // 4 - at for _, ids, at in waiting)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                waiting.append((doc_id.as_py(), encode(text.as_py()) + end, 0))
                size += len(waiting[-1][1]) // 4
                if size >= GATHERED_TOKENS:
                    yield flush(False)
        if waiting:
            yield flush(True)

    kinds = ", ".join(f"{n} long" for n, _ in fields) + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, kinds)
