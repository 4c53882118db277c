"""Near-duplicate documents by b-bit MinHash.

A document is the set of its runs of five words. For 1024 random orders of all
such runs, the signature keeps two low bits of the smallest one. Documents
whose full minima agree in a band of four orders are candidates; the share of
equal bits, less what chance makes equal, estimates their similarity, and
close candidates are confirmed on the full sets.

Groups of copies can be large, so no bucket emits its pairs. Equal sets are one
node. Each bucket first links its members to one leader; in most buckets that
joins them all. Members that stay apart then try other leaders, one a bucket
and round. Only those that are still apart are compared with all members of
other components, by signature, so no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.tables import saved
from ledgerline.llm.words import window_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
ORDERS, BITS, BAND_ORDERS, BANDS = 1024, 2, 4, 32
#: Estimates may fall this far below the limit: 4.5 standard deviations.
MARGIN = 0.073
#: Rounds in which members that stay apart try another leader of their bucket.
LEADER_ROUNDS = 2
_FACTORS = np.random.default_rng(75).integers(0, 2**31, ORDERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_MARKS = np.random.default_rng(76).integers(0, 2**63, BANDS, dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of five lower-case words;
    of all its words, if there are fewer; none without words."""
    words = word_hashes((text or "").encode("utf-8").lower())
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, max(1, len(words)))))


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of a set in each of the random orders."""
    low = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(ORDERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(least, np.multiply.outer(_FACTORS, low[at : at + 512]).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One hash for each band of whole minima."""
    return window_hashes(least[: BANDS * BAND_ORDERS].astype(np.uint64), BAND_ORDERS)[::BAND_ORDERS] ^ _BAND_MARKS


def packed_bits(least: np.ndarray) -> np.ndarray:
    """Low bits of all minima, one plane of 64-bit words for each bit."""
    # The factors are odd, so low bits follow those of the hash alone; take them from the middle.
    planes = [np.packbits((least >> np.uint32(8 + b) & 1).astype(bool), bitorder="little") for b in range(BITS)]
    return np.concatenate(planes).view(np.int64)


def estimated(a: str, b: str) -> Column:
    """Estimated similarity of two signatures: the share of equal minima, with
    the chance of equal bits taken off."""
    words, equal = ORDERS // 64, F.lit(ORDERS)
    for w in range(words):
        differs = F.lit(0).cast("long")
        for plane in range(BITS):
            k = plane * words + w
            differs = differs.bitwiseOR(F.col(a)[k].bitwiseXOR(F.col(b)[k]))
        equal = equal - F.bit_count(differs)
    chance = 0.5**BITS
    return (equal / ORDERS - chance) / (1 - chance)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[], [], [], []]
        for text in batch.column("text"):
            items = shingles(text.as_py())
            least = minima(items)
            row = (len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest(), band_keys(least).view(np.int64), packed_bits(least))
            for column, value in zip(columns, row):
                column.append(value)
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)], ["doc_id", "n_shingles", "digest", "bands", "bits"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        last, other, kept = None, None, []
        for text_a, text_b in zip(batch.column("text_a"), batch.column("text_b")):
            text_b = text_b.as_py()
            if text_b != last:
                last, other = text_b, shingles(text_b)
            items = shingles(text_a.as_py())
            both = len(np.intersect1d(items, other, assume_unique=True))
            kept.append(100 * both >= SIMILAR_PERCENT * (len(items) + len(other) - both))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(_alike, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets' intersection is at least 75 % of
    their union; ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the document with that id. Null and empty texts have no
    shingles and no links. Rows without an id are linked with nothing, have a
    null component and are kept. Rows with one id are one document.
    """
    signed = saved(docs.select("doc_id", "text").mapInArrow(_signed, "doc_id long, n_shingles long, digest binary, bands array<long>, bits array<long>"), "signatures")
    full = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = full.groupBy("digest").agg(F.min("doc_id").alias("node"))
    matched = full.join(sets, "digest")
    copies = matched.filter("doc_id > node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    nodes = saved(
        matched.filter("doc_id = node").dropDuplicates(["node", "digest"]).select("node", "n_shingles", "bands", "bits"), "nodes"
    )

    members = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("_last")).filter("leader < _last").drop("_last")
    buckets = saved(members.join(shared, "key"), "buckets")
    involved = buckets.select("node").distinct()
    texts = saved(docs.select(F.col("doc_id").alias("node"), "text").join(involved, "node"), "texts")

    signatures = nodes.join(involved, "node", "left_semi").select("node", "n_shingles", "bits", "bands")
    a = signatures.toDF("a", "n_a", "bits_a", "bands_a")
    b = signatures.toDF("b", "n_b", "bits_b", "bands_b")
    sizes_fit = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILAR_PERCENT
    close = sizes_fit & (F.col("estimate") >= SIMILAR_PERCENT / 100 - MARGIN)

    led = buckets.filter("node > leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    likely = led.join(a, "a").join(b, "b").withColumn("estimate", estimated("bits_a", "bits_b")).filter(close)
    links = saved(_confirmed(likely, texts), "confirmed")

    for attempt in range(LEADER_ROUNDS + 1):
        placed = buckets.join(components(links), "node", "left").select("key", "band", "node", F.coalesce("component", "node").alias("component"))
        parts = placed.groupBy("key", "component").agg(
            F.count(F.lit(1)).alias("n"), F.max_by("node", F.xxhash64(F.lit(attempt), "key", "node")).alias("guide")
        )
        main = parts.groupBy("key").agg(F.max_by(F.struct("component", "guide"), "n").alias("main"), F.count(F.lit(1)).alias("n"))
        divided = saved(placed.join(main.filter("n > 1").select("key", "main.component", "main.guide").toDF("key", "main", "guide"), "key"), "divided")
        apart = divided.filter("component <> main")
        if attempt < LEADER_ROUNDS:
            tried = apart.select(F.col("node").alias("a"), F.col("guide").alias("b")).distinct()
            pairs = tried.join(a, "a").join(b, "b").withColumn("estimate", estimated("bits_a", "bits_b")).filter(close)
        else:
            left = apart.select(F.col("node").alias("a"), "key", "band", F.col("component").alias("component_a")).join(a, "a")
            others = divided.select(F.col("node").alias("b"), "key", F.col("component").alias("component_b")).join(b, "b")
            different = F.col("component_a") != F.col("component_b")
            # Members that share several buckets meet in the first one only.
            first = F.forall(F.slice(F.arrays_zip("bands_a", "bands_b"), 1, F.col("band")), lambda x: x["bands_a"] != x["bands_b"])
            met = left.join(others, "key").filter(different).withColumn("estimate", estimated("bits_a", "bits_b"))
            pairs = met.filter(close & first).select("a", "b").distinct()
        links = saved(links.union(_confirmed(pairs, texts)), "confirmed")

    found = components(links.union(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
