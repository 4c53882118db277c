"""Token ids in binary files with directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every
id, level 1 the next chunk of those ids that need one, and so on. A bitmap on
each level marks the ids that continue, and a directory holds the number of
marks before every 512th. The place of an id on the next level is its rank
among the marks, so any token is read with two short reads a level; nothing
else is decoded. Small ids take nine bits, others eighteen.

File: 8 bytes ``DACTOK1\\n``; then as little-endian 64-bit numbers the
documents, the levels, and each level's length; the documents' ids; the first
token of each document and the end; then each level's chunks, bitmap and
directory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.files import create, open_random
from ledgerline.llm.tables import saved
from ledgerline.llm.tokens import SPACED, encoder

MAGIC = b"DACTOK1\n"
_BLOCK = 512
#: A file is closed once it has this many tokens; one document is never split.
FILE_TOKENS = 1 << 24
_READ_TOKENS = 1 << 20
_NULL_ID = -(2**63)


def _levels(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    while True:
        more = ids > 255
        marks = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(ids), _BLOCK), dtype=np.int64))]) if len(ids) else np.zeros(1)
        yield (ids & 255).astype(np.uint8), marks, before.astype("<i8")
        ids = ids[more] >> 8
        if not len(ids):
            return


def write_file(folder: str, doc_ids: list[int], ids: list[bytes]) -> str:
    """Write one file of documents with their ids (little-endian 32 bits)."""
    levels = list(_levels(np.frombuffer(b"".join(ids), "<u4")))
    starts = np.cumsum([0, *(len(x) // 4 for x in ids)])
    uri, out = create(folder, ".dac")
    with out:
        out.write(MAGIC)
        out.write(np.array([len(doc_ids), len(levels), *(len(x[0]) for x in levels), *doc_ids, *starts], "<i8").tobytes())
        for level in levels:
            for part in level:
                out.write(part.tobytes())
    return uri


class TokenFile:
    """Reads a file at any place. ``doc_ids`` and ``starts`` describe it."""

    def __init__(self, uri: str):
        self._file = open_random(uri)
        if self._file.read_at(8, 0) != MAGIC:
            raise ValueError(f"not a token file: {uri}")
        docs, levels = self._numbers(8, 2)
        lengths = self._numbers(24, levels)
        at = 24 + 8 * int(levels)
        self.doc_ids, self.starts = self._numbers(at, docs), self._numbers(at + 8 * docs, docs + 1)
        at += 8 * (2 * docs + 1)
        self._places = []
        for n in lengths:
            self._places.append((at, at + n, at + n + (n + 7) // 8))
            at = self._places[-1][2] + 8 * ((n + _BLOCK - 1) // _BLOCK + 1)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def _numbers(self, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(int(8 * n), int(at)), "<i8")

    def _bits(self, level: int, start: int, end: int) -> np.ndarray:
        at = self._places[level][1]
        raw = np.frombuffer(self._file.read_at(int((end + 7) // 8 - start // 8), int(at + start // 8)), np.uint8)
        return np.unpackbits(raw, bitorder="little")[start % 8 : start % 8 + end - start].astype(bool)

    def _rank(self, level: int, place: int) -> int:
        block = place // _BLOCK
        before = self._numbers(self._places[level][2] + 8 * block, 1)[0]
        return int(before + self._bits(level, block * _BLOCK, place).sum())

    def tokens(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Ids of the tokens from ``start`` to before ``end``."""
        if start >= end:
            return np.zeros(0, np.uint32)
        low = np.frombuffer(self._file.read_at(int(end - start), int(self._places[level][0] + start)), np.uint8).astype(np.uint32)
        more = self._bits(level, start, end)
        if more.any():
            first = self._rank(level, start)
            low[more] |= self.tokens(first, first + int(more.sum()), level + 1) << np.uint32(8)
        return low


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts (null: empty) and write them to files in ``folder``
    in ascending ``doc_id`` order, ``end_id`` after each document.

    Documents are sorted by range, so each task writes one stretch of the
    order. Null ids come first; equal ids are ordered by the text's hash.
    Returns the files written: ``uri``, ``n_tokens`` and ``start`` (tokens in
    all files before).
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, ids, size, number = TaskContext.get().partitionId(), [], [], 0, 0
        encode = encoder(tokenizer, SPACED).encode

        def close() -> pa.RecordBatch:
            uri = write_file(folder, held, ids)
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "uri": uri, "n_tokens": size}], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                held.append(_NULL_ID if doc_id.as_py() is None else doc_id.as_py())
                ids.append(encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= FILE_TOKENS:
                    yield close()
                    held, ids, size, number = [], [], 0, number + 1
        if held:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("uri", pa.string()), ("n_tokens", pa.int64())])
    order = [F.col("doc_id"), F.xxhash64("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = saved(ranged.mapInArrow(write, "part int, number int, uri string, n_tokens long"), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("uri", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_documents(files: DataFrame) -> DataFrame:
    """One row for each document in ``files``: ``doc_id``, ``start`` (its place
    in the whole order), ``n_tokens`` and ``ids_crc32`` of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows = []
                with TokenFile(file["uri"]) as stored:
                    for doc_id, first, end in zip(stored.doc_ids, stored.starts[:-1], stored.starts[1:]):
                        crc = 0
                        for at in range(first, end, _READ_TOKENS):
                            crc = zlib.crc32(stored.tokens(at, min(at + _READ_TOKENS, end)).astype("<u4").tobytes(), crc)
                        rows.append((None if doc_id == _NULL_ID else int(doc_id), file["start"] + int(first), int(end - first), crc))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, min(files.count(), 10_000)))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
