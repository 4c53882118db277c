"""Language identification by prediction by partial matching.

Each language has a tree of contexts: how often each byte followed each run of
up to four bytes in its lower-cased texts. A byte is coded in the longest
context that the tree holds. If it never followed there, an escape leads to the
next shorter context, where the bytes that the longer one has seen no longer
count. A byte that no context has seen costs a uniform share of such bytes. So
the probabilities of all bytes add up to 1 in every context, and the sum of
their logarithms is the exact length of a text's code. The language with the
shortest code for the whole text wins.

The counts come from all labelled texts, summed by Spark, and are frozen after
training. A tree keeps a language's most frequent ``TREE_NODES`` nodes, so the
model has a bounded size; what was rarer is coded in shorter contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

UNDETERMINED = "und"
#: Bytes in the longest context.
ORDER = 4
#: Nodes in the tree of a language, at most.
TREE_NODES = 1 << 18
_LETTER = regex.compile(r"\p{L}")
_CHUNK = 1 << 20
#: Distinct runs of bytes that a task holds before it passes them on.
_HELD = 1 << 20


def _pieces(text: str) -> Iterator[bytes]:
    """The text's bytes in pieces, each after the ``ORDER`` bytes before it.
    The text begins after spaces."""
    data = b" " * ORDER + text.lower().encode("utf-8", "replace")
    for at in range(0, len(data) - ORDER, _CHUNK):
        yield data[at : at + _CHUNK + ORDER]


def _grams(pieces: list[bytes]) -> np.ndarray:
    """Each byte of the pieces with the ``ORDER`` bytes before it, as one number."""
    data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
    grams = np.zeros(max(len(data) - ORDER, 0), np.int64)
    for k in range(ORDER + 1):
        grams = grams << 8 | data[k : len(data) - ORDER + k]
    inside = np.ones(len(grams), bool)
    for end in np.cumsum([len(p) for p in pieces])[:-1]:
        inside[end - ORDER : end] = False
    return grams[inside]


def _filled(texts: Iterator[tuple[int, str]]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Pieces of numbered texts, gathered until they fill a chunk."""
    rows, pieces, size = [], [], 0
    for row, text in texts:
        for piece in _pieces(text):
            rows.append(row)
            pieces.append(piece)
            size += len(piece)
            if size >= _CHUNK:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if pieces:
        yield rows, pieces


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, (grams, n) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])
        held.clear()

    for batch in batches:
        texts, langs = batch.column(0), np.array(batch.column(1).to_pylist(), object)
        for lang in set(langs):
            for _, pieces in _filled((row, texts[row].as_py()) for row in np.flatnonzero(langs == lang)):
                found = np.unique(_grams(pieces), return_counts=True)
                held[lang] = _summed([held[lang], found]) if lang in held else found
                if sum(len(grams) for grams, _ in held.values()) > _HELD:
                    yield from passed_on()
    yield from passed_on()


@dataclass
class Level:
    """The contexts of one length. ``grams`` are contexts followed by a byte."""

    grams: np.ndarray
    n: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    #: How often the bytes seen in a context followed the next shorter one.
    below: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def context_tree(order: np.ndarray, grams: np.ndarray, n: np.ndarray) -> list[Level]:
    """Levels by context length, from the nodes of one language. The tree ends
    at the longest contexts that have nodes."""
    levels: list[Level] = []
    for k in range(int(order.max()) + 1):
        mine = np.flatnonzero(order == k)
        mine = mine[np.argsort(grams[mine])]
        keys, times = grams[mine], n[mine]
        contexts, first, kinds = np.unique(keys >> 8, return_index=True, return_counts=True)
        shorter = levels[-1].n[_find(levels[-1].grams, keys & ((1 << 8 * k) - 1))[0]] if k else np.zeros_like(times)
        levels.append(Level(keys, times, contexts, np.add.reduceat(times, first), kinds, np.add.reduceat(shorter, first)))
    return levels


def code_lengths(tree: list[Level], grams: np.ndarray) -> np.ndarray:
    """Bits for the last byte of each gram after the ``ORDER`` bytes before it."""
    bits, open_ = np.zeros(len(grams)), np.arange(len(grams))
    # What the next longer context has seen no longer counts.
    gone, gone_kinds = np.zeros(len(grams), np.int64), np.zeros(len(grams), np.int64)
    for k in range(len(tree) - 1, -1, -1):
        level, keys = tree[k], grams[open_] & ((1 << 8 * (k + 1)) - 1)
        context, known = _find(level.contexts, keys >> 8)
        place, seen = _find(level.grams, keys)
        kinds = np.where(known, level.kinds[context] - gone_kinds, 0)
        whole = np.where(known, level.total[context] - gone, 0) + kinds
        # Where nothing is left to follow, the escape is certain and costs nothing.
        share = np.where(seen, level.n[place], kinds)
        bits[open_] += np.log2(np.maximum(whole, 1) / np.maximum(share, 1))
        left = ~seen
        gone = np.where(known, level.below[context], 0)[left]
        gone_kinds = np.where(known, level.kinds[context], 0)[left]
        open_ = open_[left]
    bits[open_] += np.log2(256 - tree[0].kinds[0])
    return bits


def train(labelled: DataFrame, most: int = TREE_NODES) -> dict[str, list[Level]]:
    """Context trees by language, from ``text`` and ``lang`` of all rows.

    Rows without text or language are left out, and so are languages that have
    only empty texts. What reaches the driver is bounded by ``most`` nodes for
    each language, whatever the size of the input.
    """
    rows = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    longest = rows.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    orders = F.explode(F.array(*[F.struct(F.lit(k).alias("order"), F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram")) for k in range(ORDER + 1)]))
    nodes = longest.select("lang", "n", orders.alias("node")).groupBy("lang", "node.order", "node.gram").agg(F.sum("n").alias("n"))
    nodes = saved(nodes, "contexts")
    # A context is at least as frequent as its extensions, so a limit on the count leaves a whole tree.
    more_frequent = F.sum("nodes").over(Window.partitionBy("lang").orderBy(F.desc("n")))
    limits = nodes.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("nodes")).withColumn("nodes", more_frequent)
    limits = limits.filter(F.col("nodes") <= most).groupBy("lang").agg(F.min("n").alias("least"))
    # One row for each language, like the model itself.
    kept = nodes.join(F.broadcast(limits), "lang").filter("n >= least").select("lang", "order", "gram", "n").toArrow().to_pandas()
    return {lang: context_tree(*(part[c].to_numpy() for c in ("order", "gram", "n"))) for lang, part in kept.groupby("lang")}


def text_bits(trees: list[list[Level]], texts: list[str | None]) -> np.ndarray:
    """Code length of each text (null: none) under each tree."""
    bits = np.zeros((len(texts), len(trees)))
    for rows, pieces in _filled((row, text) for row, text in enumerate(texts) if text):
        grams, place = np.unique(_grams(pieces), return_inverse=True)
        first = np.cumsum([0, *(len(p) - ORDER for p in pieces[:-1])])
        for column, tree in enumerate(trees):
            np.add.at(bits[:, column], rows, np.add.reduceat(code_lengths(tree, grams)[place], first))
    return bits


def identify(docs: DataFrame, model: dict[str, list[Level]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from its ``text`` alone.

    ``score`` is the winner's share of 2^-(code length), summed over the
    languages: 1 when no other comes near. Texts that are null or have no
    letter, and all texts under a model that learned nothing, get ``und`` and
    score 0. Ties go to the first language in code-point order. Columns of
    ``docs`` named like the new ones, in any case, are replaced.
    """
    names = sorted(model)
    shared = docs.sparkSession.sparkContext.broadcast([model[n] for n in names])
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    at_text = [c.lower() for c in kept].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if names and t and _LETTER.search(t) else None for t in batch.column(at_text).to_pylist()]
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if names:
                bits = text_bits(shared.value, texts)
                best = bits.argmin(axis=1)
                ahead = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                for row, text in enumerate(texts):
                    if text:
                        langs[row], scores[row] = names[best[row]], 1 / ahead[row]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(len(kept))), pa.array(langs, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"]
            )

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept).mapInArrow(run, schema)
