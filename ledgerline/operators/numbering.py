"""Ordered numbering and running totals without a single-task window.

A window with an ORDER BY but no PARTITION BY runs in one task. Here the rows
are first placed into ordered buckets chosen by the caller (a bucket must
never hold rows that sort after rows of a later bucket). Each bucket's size or
total is computed by an ordinary aggregation, the per-bucket offsets come from
a window over the bucket summary (one row per bucket), and the window over the
rows themselves is partitioned by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def number_rows(df: DataFrame, bucket: Column, order: list, name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... over the whole frame in ``order``.

    ``bucket`` must be non-decreasing in ``order``; the offsets table has one
    row per bucket and is broadcast, so buckets should be coarse (for example
    one per year).
    """
    b = df.withColumn(_B, bucket)
    sizes = b.groupBy(_B).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(_B).orderBy(*order)
    return (
        b.join(F.broadcast(offsets), _B)
        .withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("long"))
        .drop(_B, "_off")
    )


def running_totals(df: DataFrame, bucket: Column, order: list, columns: list[str], suffix: str = "_cum") -> DataFrame:
    """Add ``<col><suffix>``: the sum of ``col`` over all rows up to and
    including this one in ``order`` (ties in ``order`` are separate rows).

    ``bucket`` must be non-decreasing in ``order``.
    """
    b = df.withColumn(_B, bucket)
    totals = b.groupBy(_B).agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _B, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in columns]
    )
    within = Window.partitionBy(_B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(F.broadcast(offsets), _B)
    for c in columns:
        out = out.withColumn(c + suffix, F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop(_B, *[f"_o_{c}" for c in columns])


def rank_desc(df: DataFrame, value: str, name: str, buckets: int = 1024) -> DataFrame:
    """Add ``name``: 1 plus the number of rows with a strictly greater
    ``value`` (ties share a rank and leave a gap). NULL values get NULL.

    Rows are reduced to distinct values with counts; the running count over
    those runs bucket by bucket, the buckets being equal slices of the value
    range from its scalar minimum and maximum.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    lo = counts.agg(F.min(F.col(value).cast("double"))).scalar()
    hi = counts.agg(F.max(F.col(value).cast("double"))).scalar()
    span = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
    bucket = F.least(F.floor((hi - F.col(value).cast("double")) / span * (buckets - 1)), F.lit(buckets - 1))
    ranked = running_totals(counts, bucket, [F.desc(value)], ["_c"]).select(
        value, (F.col("_c_cum") - F.col("_c") + 1).cast("int").alias(name)
    )
    return df.join(ranked, value, "left")
