"""Row-level joins of a large fact table to a growing dimension with hot keys.

When one key holds a large share of the fact rows (one customer with a third
of all sales lines), a shuffle join sends all of that key's rows to one task.
:func:`salted_join` repeats the dimension rows of such keys and deals their fact
rows over the copies, so each copy meets about as many rows as the largest
ordinary key. The facts are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000


def hot_keys(facts: DataFrame, key: str, max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys holding more than ``1 / max_hot`` of the rows (at most ``max_hot``),
    and ``copies``, the number of parts that bring each below that.

    Counting per key is a partial aggregation, so even the hottest key costs
    one row per map task in the shuffle.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col(key).isNotNull())
    total = facts.agg(F.count(F.lit(1))).scalar()
    share = F.col("_n") * max_hot
    return counts.filter(share > total).select(key, F.ceil(share / total).cast("int").alias("copies"))


def salted_join(facts: DataFrame, dim: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Inner join of ``facts`` to ``dim`` (unique ``key``), hot keys spread.

    ``hot`` comes from :func:`hot_keys`, over ``facts`` or a cheaper frame with
    the same key distribution. It has at most ``max_hot`` rows, so both sides
    get it by broadcast. Returns the columns of ``facts`` followed by the
    other columns of ``dim``.
    """
    known = F.broadcast(hot.select(key, F.col("copies").alias("_copies")))
    copies = F.coalesce("_copies", F.lit(1))
    dealt = facts.join(known, key, "left").withColumn("_copy", F.pmod(F.xxhash64(*facts.columns), copies).cast("int"))
    repeated = dim.join(known, key, "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    columns = [key, *[c for c in facts.columns if c != key], *[c for c in dim.columns if c != key]]
    return dealt.drop("_copies").join(repeated.drop("_copies"), [key, "_copy"]).select(*columns)
