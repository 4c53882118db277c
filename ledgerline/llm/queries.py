"""Reports over a folder of Parquet tables, one for each operator.

Every function takes the session and the folder, reads ``documents``,
``embeddings``, ``pages`` or ``benchmark`` whole, and returns one DataFrame. Tokenizer files
are looked up in the folder that the environment variable ``TOKENIZER_DIR``
names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    exact_search, language, lexical_search, near_duplicates, packing, partition_search, repeated_text, secret_scan, sharding, source_mix,
    token_files, warc,
)
from ledgerline.llm.tables import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which group of near-duplicates each document belongs to, and which one stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents")).drop("kept_text")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(secret_scan.spans_text(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    return partition_search.search_cosine(_table(spark, folder, "embeddings"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the token files, read back from them."""
    files = token_files.write_tokens(_table(spark, folder, "documents"), shared_folder(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(files)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    taken = source_mix.words_taken(source_mix.mix(_table(spark, folder, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.train(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest integer inner products of every twentieth vector."""
    return exact_search.search_products(_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which piece of which document lies where in the training sequences."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that hold all pages, read back from them."""
    archives = warc.write_archives(_table(spark, folder, "pages"), shared_folder(spark, "warc"))
    return warc.read_archives(archives).drop("url")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of eight shards of nearly equal bytes holds each document, and where."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
