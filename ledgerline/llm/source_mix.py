"""A training mix whose sources take part by weight.

Sources share a budget of words by their weights; none may be used more than
a set number of times, and what that leaves over goes to the others. A
schedule of slots then deals blocks of equal length: slot numbers with their
bits reversed (a van der Corput sequence) fall into the sources' cumulative
shares, so that every stretch of the schedule is close to the target mix. Each
source's slots, ranked in schedule order, take the next blocks of its shuffled
documents, and start over after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Ordered stretches in which running totals of one source are taken side by side.
_STRETCHES = 1024
_SLOT_RUN = 1 << 14


def _row_hash(seed: int) -> Column:
    """Shuffles documents; also finds a document's rows again."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _running(df: DataFrame, stretch: Column, order: list, value: Column) -> DataFrame:
    """Add ``before``, the sum of ``value`` over earlier rows of the same
    ``source_no``, and ``stretch`` and ``row_no``, which identify the row.

    ``stretch`` must not decrease in ``order``. A source with most of the rows
    is spread over its stretches; only their totals meet.
    """
    rows = df.withColumn("stretch", stretch).withColumn("_value", value)
    totals = rows.groupBy("source_no", "stretch").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source_no", "stretch", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("source_no", "stretch").orderBy(*order)
    return (
        rows.join(offsets, ["source_no", "stretch"])
        .withColumn("row_no", F.row_number().over(within))
        .withColumn("before", F.col("_offset") + F.sum("_value").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_value"))
        .drop("_value", "_offset")
    )


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size``, ``target``.

    ``weights`` repeat over the sources in code-point order, null last. The
    targets add up to ``share`` times all words; one that would pass ``most``
    times its source's words stops there, and the rest is shared again by
    weight. That is one common level of words per unit of weight: the sources
    are taken by the level at which they stop, and the first one that the level
    left for it and all later ones doesn't reach gives the answer.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sums.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    capped = numbered.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    by_stop = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    earlier, later = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    pool = F.least(F.sum("source_size").over(everything) * share, F.sum("cap").over(everything))
    level = (pool - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levelled = capped.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
    common = F.min_by("level", F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "source_no"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(common * F.col("weight"), F.col("cap")))
    return levelled.select("source", "source_no", "source_size", target.alias("target"))


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """``slot``, ``source_no``, ``rank``: which source's next block comes when."""
    slots = F.ceil(F.round("target") / block).cast("long")
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    shares = targets.withColumn("slots", slots).withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
    bits = max(10, int(shares.agg(F.sum("slots")).first()[0] or 0).bit_length())
    runs = shares.filter("slots > 0").select(
        "source_no", (F.col("first") + F.col("slots")).alias("end"),
        F.explode(F.sequence("first", F.col("first") + F.col("slots") - 1, F.lit(_SLOT_RUN))).alias("at"),
    )
    points = runs.repartition("source_no", "at").select(
        "source_no", F.explode(F.sequence("at", F.least(F.col("at") + _SLOT_RUN, F.col("end")) - 1)).alias("point")
    )
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    placed = points.select("source_no", slot.alias("slot"))
    return _running(placed, F.shiftright("slot", bits - 10), ["slot"], F.lit(1)).select(
        "slot", "source_no", F.col("before").alias("rank")
    )


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, block: int = 1024, seed: int = 7
) -> DataFrame:
    """Deal all documents into the mix.

    Returns the pieces: ``slot`` (their place in the mix), ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target``, ``use`` (0 for a document's
    first), ``first_word`` and ``words``, and ``doc_key``, which tells repeated
    rows apart. A document
    that isn't taken has one row with null ``slot`` and no words, so every row
    of ``docs`` appears. A null text has no words; null is a source of its own.
    The same rows give the same mix, however they are partitioned.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = saved(docs.select("doc_id", "source", size.alias("size"), _row_hash(seed).alias("_mixed")), "sizes")
    targets = saved(source_targets(sized, weights, share, most), "targets")
    numbered = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    stretch = F.shiftright("_mixed", 54) + _STRETCHES // 2
    placed = _running(numbered, stretch, ["_mixed", "doc_id", "size"], F.col("size"))
    taken_words = F.round("target").cast("long")
    rounds = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round")
    copies = placed.select("*", rounds).withColumn("from", F.col("before") + F.col("round") * F.col("source_size"))
    copies = copies.withColumn("to", F.least(F.col("from") + F.col("size"), taken_words))
    blocks = F.when(F.col("to") > F.col("from"), F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block)))
    pieces = copies.filter("round = 0 OR to > from").select("*", F.explode_outer(blocks).alias("rank"))
    start = F.greatest("from", F.col("rank") * block)
    words = F.least("to", (F.col("rank") + 1) * block) - start
    return pieces.join(schedule(targets, block), ["source_no", "rank"], "left").select(
        "slot", "doc_id", "source", "size", "source_size", "target", F.col("round").alias("use"), (start - F.col("from")).alias("first_word"),
        F.when(F.col("slot").isNotNull(), words).otherwise(0).alias("words"), F.struct("source_no", "stretch", "row_no", "_mixed").alias("doc_key"),
    )


def words_taken(pieces: DataFrame) -> DataFrame:
    """For each document of a mix, ``taken``: its words there, repeats counted."""
    return pieces.groupBy("doc_key", "doc_id", "source", "size", "source_size", "target").agg(F.sum("words").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The documents of the mix in its order, with the columns of ``docs``.

    A document appears once for each time that it is used, at the first slot of
    that use, so that every stretch of the result is close to the target mix
    and copies lie apart. The last use in a source can end inside a document,
    whose text is then its first words. Rows that repeat an id and text are
    used alike. ``n_chars``, if there, is the length of the new text.
    """
    pieces = mix(docs, seed=seed, **options).filter("words > 0")
    each = pieces.groupBy("doc_key", "size", "use").agg(F.sum("words").alias("_words"), F.min("slot").alias("_slot"))
    uses = each.groupBy(F.col("doc_key._mixed").alias("_mixed"), "use").agg(
        F.max("_words").alias("_words"), F.max("size").alias("_size"), F.min("_slot").alias("_slot")
    )
    dealt = docs.withColumn("_mixed", _row_hash(seed)).join(uses.drop("use"), "_mixed").orderBy("_slot", "_mixed")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)), F.lit(1), F.col("_words").cast("int")), " ")
    dealt = dealt.withColumn("text", F.when(F.col("_words") >= F.col("_size"), F.col("text")).otherwise(first_words))
    if "n_chars" in docs.columns:
        dealt = dealt.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return dealt.select(*docs.columns)
