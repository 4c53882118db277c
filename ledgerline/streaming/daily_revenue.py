"""Daily sales revenue maintained continuously from a stream of sales lines.

A streaming aggregation keeps one running total per calendar day in the state
store (one entry per day, so the state is bounded by the calendar). No
watermark is set: a line however late updates its day. In complete mode every
trigger emits the whole daily table, which replaces the published copy; a
trigger replayed after a restart writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import cents, money_sum
from ledgerline.sources.loading import RAW_SCHEMAS


def daily_revenue(lines: DataFrame, cal: DataFrame) -> DataFrame:
    """Revenue per calendar day with sales (works on a stream or a table)."""
    return (
        lines.select("date_key", cents("net_revenue").alias("net_revenue"))
        .join(cal.select("date_key", "date"), "date_key")
        .groupBy("date_key", "date")
        .agg(money_sum("net_revenue").alias("revenue"))
    )


def start_daily_revenue(
    spark: SparkSession, source: str, cal: DataFrame, target: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, file_pattern: str = "*.parquet",
) -> StreamingQuery:
    """Start the stream over the Parquet files of folder ``source`` matching
    ``file_pattern``; the table is published at ``<target>/table``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["fact_transactions"]).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    daily = daily_revenue(reader.parquet(source), cal)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/table")

    writer = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{target}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def published_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/table")
