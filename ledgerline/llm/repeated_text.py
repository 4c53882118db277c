"""Passages that repeat earlier text, found by doubling window lengths.

Looking up every window of a corpus would move more data than the corpus
itself. So short windows are looked up first, and only a sample of them: the
smallest hash among all short windows inside a full-length one. Equal
full-length windows choose the same short window, so a full-length window can
only repeat if its choice does. Where it does, the window is extended to twice
the length and looked up again, until the full length is reached or nothing
repeats any more. Documents that are copies of an earlier one as a whole need
no windows.

Removal needs the full length alone: longer repeats are covered by their
windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import window_hashes, word_hashes

_LAST = 2**63 - 1


def chosen(words: np.ndarray, width: int, length: int) -> np.ndarray:
    """For each run of ``length`` words, the smallest hash among its windows of
    ``width`` words."""
    least, span, reach = window_hashes(words, width), length - width + 1, 1
    if len(words) < length:
        return least[:0]
    while 2 * reach <= span:
        least = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    rest = span - reach
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _doubled(first: int, length: int) -> list[int]:
    """``length``, half of it and so on, down to ``first`` at least."""
    widths = [length]
    while widths[0] % 2 == 0 and widths[0] // 2 >= first:
        widths.insert(0, widths[0] // 2)
    return widths


def _emitted(of: Callable[[np.ndarray, np.ndarray | None], np.ndarray]) -> Callable:
    """Rows of document and hash: for each document, the distinct hashes that
    ``of`` makes from its words and the hashes found so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = [], []
            for row in range(len(batch)):
                text = batch.column("text")[row].as_py()
                found = batch.column("found")[row].values if "found" in batch.schema.names else None
                if text is None or batch.column("copied")[row].as_py() or "found" in batch.schema.names and found is None:
                    continue
                known = None if found is None else found.to_numpy().view(np.uint64)
                some = np.unique(of(word_hashes(text.encode("utf-8")), known))
                hashes.append(some)
                ids.append(np.full(len(some), batch.column("id")[row].as_py()))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(hashes).view(np.int64))], ["id", "hash"])

    return run


def remove_repeats(docs: DataFrame, length: int = 20, first: int = 5) -> DataFrame:
    """Remove from ``docs`` (``doc_id``, ``text``) each word that lies in a
    window of ``length`` words whose words also start earlier: in a document
    with a smaller id, or before it in the same document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and
    ``kept_text`` (the words left, joined by spaces). Windows are judged on the
    input. A null text has no words. Documents without an id come after all
    others. Rows with one id are one place in the order: they don't remove each
    other's words.
    """
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("id"))
    rows = rows.withColumn("digest", F.md5(F.col("text").cast("binary")))
    originals = rows.groupBy("digest").agg(F.min("id").alias("_original"))
    copies = rows.select("id", "digest").join(originals, "digest").filter("id > _original").groupBy("id").agg(F.collect_set("digest").alias("_copied"))
    # All levels read the same columns, so the texts are shuffled once.
    copied = F.coalesce(F.array_contains("_copied", F.col("digest")), F.lit(False))
    texts = rows.repartition("id").join(copies, "id", "left").select("id", "doc_id", "text", copied.alias("copied"))
    widths, source = _doubled(first, length), texts

    for shorter, width in zip([None, *widths], widths):

        def sampled(words: np.ndarray, known: np.ndarray | None, shorter=shorter, width=width) -> np.ndarray:
            picks = chosen(words, width, length)
            return picks if known is None else picks[np.isin(chosen(words, shorter, length), known)]

        seen = source.mapInArrow(_emitted(sampled), "id long, hash long")
        shared = seen.groupBy("hash").agg(F.min("id").alias("first_id"), F.max("id").alias("_last")).filter("first_id < _last")
        again = seen.join(shared.drop("_last"), "hash")
        if width == length:
            again = again.filter("id > first_id")
        found = again.groupBy("id").agg(F.collect_list("hash").alias("found"))
        source = texts.join(found, "id", "left").select("id", "doc_id", "text", "copied", "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(len(batch)):
                data = (batch.column("text")[row].as_py() or "").encode("utf-8")
                words, known = data.split(), batch.column("found")[row].values
                if batch.column("copied")[row].as_py():
                    removed = np.full(len(words), len(words) >= length)
                else:
                    removed = covered(word_hashes(data), known.to_numpy().view(np.uint64) if known is not None else None, length)
                kept = b" ".join([w for w, gone in zip(words, removed) if not gone]) if removed.any() else b" ".join(words)
                out.append((batch.column("doc_id")[row].as_py(), len(words), int(removed.sum()), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8")))
            columns = zip(*out) if out else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return source.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def covered(words: np.ndarray, earlier: np.ndarray | None, length: int) -> np.ndarray:
    """Which words lie in a window that is in ``earlier`` or repeats one that
    starts before it."""
    if len(words) < length:
        return np.zeros(len(words), bool)
    windows = window_hashes(words, length)
    repeats = np.ones(len(windows), bool)
    repeats[np.unique(windows, return_index=True)[1]] = False
    if earlier is not None:
        repeats |= np.isin(windows, earlier)
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeats)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge[:-1]) > 0
