"""From raw documents to training sequences.

Each stage takes (spark, docs, folder) and works on everything that the one
before it kept. All but the last return the columns of ``documents``. A stage's
result is written and read again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language, near_duplicates, packing, secret_scan, source_mix
from ledgerline.llm.queries import tokenizer_file
from ledgerline.llm.tables import saved


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told, and name the language
    of those without a label. If no document has a label, there is nothing to
    learn languages from: only texts without a letter are dropped then."""
    model = language.train(docs) if "lang" in docs.columns else {}
    if not model:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = language.identify(docs, model).filter(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Documents without an
    id belong to no group.

    Sources can use the same id for different texts. Each of these texts is a
    document of its own: one keeps the id for the comparison, the others are
    compared under a hash. Only rows with equal id and text are one document.
    """
    text = F.xxhash64("text")
    clashes = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(text).alias("_first"), F.max(text).alias("_last"))
    clashes = saved(clashes.filter("_first < _last").drop("_last"), "clashes")
    node = F.when(text != F.col("_first"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    named = docs.filter("doc_id IS NOT NULL").join(clashes, "doc_id", "left").withColumn("_node", node)
    found = near_duplicates.near_duplicates(named.select(F.col("_node").alias("doc_id"), "text"))
    kept = found.filter("kept").select(F.col("doc_id").alias("_node")).distinct()
    one_each = named.join(kept, "_node").dropDuplicates(["_node"])
    return one_each.select(*docs.columns).union(docs.filter("doc_id IS NULL"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    clean = secret_scan.find_secrets(docs, redact=True)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target shares."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 4096."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
