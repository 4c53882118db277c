"""Day, product and customer totals kept current as sales extracts arrive.

Each micro-batch finds the stored versions of the sales that it brings, and
writes the change that the new versions make: the old ones subtracted, the new
ones added. The totals are the sum of all changes, so a correction that moves a
sale to another day, product or customer leaves the old total, and no total is
ever rebuilt from all sales.

Stored sales lie in blocks of transaction ids. A batch reads only the blocks
that its own ids fall in: none for new sales, few for corrections. It writes
folders of its own, and reads those of earlier batches only, so a batch that is
replayed after a restart replaces itself. :func:`fold` sums up the changes so
far, which keeps reading fast.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import TOTAL
from ledgerline.operators import kpi_views
from ledgerline.sources.loading import RAW_SCHEMAS
from ledgerline.sources.storage import ensure_checkpoint_dir, write_parquet
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.ingest import COLUMNS, STREAM_TRANSACTION_INGEST_SQL, latest_versions

#: Transaction ids that share a folder of stored sales.
BLOCK_IDS = 10_000_000
SALES_SCHEMA = (
    "transaction_id bigint, date_key int, customer_id bigint, product_id bigint, quantity int, net_revenue decimal(18,2), "
    "direct_cost decimal(18,2), channel string, extracted_at timestamp, batch_id bigint, id_block bigint"
)
KEYS = ["summary", "period", "entity_id", "real_day"]
VALUES = ["revenue", "cogs", "with_revenue", "with_cogs", "num_transactions"]
CHANGES_SCHEMA = (
    f"summary string, period int, entity_id bigint, real_day boolean, revenue {TOTAL}, cogs {TOTAL}, with_revenue bigint, "
    "with_cogs bigint, num_transactions bigint, batch_id bigint"
)


def _block(transaction_id: str = "transaction_id") -> Column:
    return F.floor(F.col(transaction_id) / BLOCK_IDS).cast("long")


def stored_versions(spark: SparkSession, target: str, batch_id: int, blocks: list[int]) -> DataFrame:
    """Sales that batches before ``batch_id`` stored in the given blocks of ids;
    the other blocks are not read."""
    if batch_id == 0:
        return spark.createDataFrame([], SALES_SCHEMA)
    sales = spark.read.schema(SALES_SCHEMA).parquet(f"{target}/sales")
    return sales.filter((F.col("batch_id") < batch_id) & F.col("id_block").isin(blocks))


def changes(sales: DataFrame) -> DataFrame:
    """Totals of ``sales`` by day, product and month, and customer and month;
    ``sign`` is 1 for sales that count and -1 for those that no longer do."""
    month = F.floor(F.col("date_key") / 100).cast("int")
    none = F.lit(None).cast("long")
    # Days that no calendar has (20240230) share a month with real ones, but no calendar view counts them.
    real = F.try_to_date(F.col("date_key").cast("string"), "yyyyMMdd").isNotNull()
    keys = [("day", F.col("date_key"), none), ("product", month, F.col("product_id")), ("customer", month, F.col("customer_id"))]
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("summary"), p.alias("period"), e.alias("entity_id")) for s, p, e in keys]))
    money = {"revenue": F.col("net_revenue"), "cogs": F.col("direct_cost")}
    per_key = sales.select(rows.alias("key"), real.alias("real_day"), *money.values(), "sign").select("key.*", "real_day", *money.values(), "sign")
    totals = per_key.groupBy(*KEYS).agg(
        *[F.coalesce(F.sum(c * F.col("sign")), F.lit(0)).cast(TOTAL).alias(name) for name, c in money.items()],
        *[F.sum(F.when(c.isNotNull(), F.col("sign")).otherwise(0)).alias(f"with_{name}") for name, c in money.items()],
        F.sum("sign").alias("num_transactions"),
    )
    return totals.filter(" OR ".join(f"{v} <> 0" for v in VALUES))


def apply_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Store the sales of one micro-batch and the change they make to the totals."""
    spark = batch.sparkSession
    arrived = latest_versions(batch).withColumn("id_block", _block()).checkpoint()
    # One number for each touched folder.
    blocks = [r[0] for r in arrived.select("id_block").distinct().collect()]
    ids = arrived.select("transaction_id")
    before = latest_versions(stored_versions(spark, target, batch_id, blocks).join(ids, "transaction_id", "left_semi").select(*COLUMNS))
    after = latest_versions(before.unionByName(arrived.select(*COLUMNS)))
    both = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    changes(both).write.mode("overwrite").parquet(f"{target}/changes/batch_id={batch_id}")
    arrived.write.mode("overwrite").partitionBy("id_block").parquet(f"{target}/sales/batch_id={batch_id}")


def start_summaries(
    spark: SparkSession, source: str, target: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, file_pattern: str = "*.parquet",
) -> StreamingQuery:
    """Start the stream over the Parquet files of folder ``source`` that match
    ``file_pattern``; totals, sales and checkpoint lie under ``target``."""
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(RAW_SCHEMAS["fact_transactions"]).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source).writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, target))
        .option("checkpointLocation", f"{target}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _folded(spark: SparkSession, target: str) -> int:
    """The last batch that :func:`fold` covers; -1 for none."""
    try:
        return spark.read.schema("upto bigint").parquet(f"{target}/folds").agg(F.max("upto")).first()[0]
    except AnalysisException:
        return -1


def _totals(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    last = _folded(spark, target)
    rows = spark.read.schema(CHANGES_SCHEMA).parquet(f"{target}/changes").filter(F.col("batch_id") > last)
    if upto is not None:
        rows = rows.filter(F.col("batch_id") <= upto)
    rows = rows.drop("batch_id")
    if last >= 0:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{target}/folded/upto={last}"))
    return rows.groupBy(*KEYS).agg(*[F.sum(v).cast(rows.schema[v].dataType).alias(v) for v in VALUES])


def fold(spark: SparkSession, target: str) -> None:
    """Sum up the changes so far; readers then take the sum and newer changes."""
    upto = spark.read.schema(CHANGES_SCHEMA).parquet(f"{target}/changes").agg(F.max("batch_id")).first()[0]
    if upto is not None and upto > _folded(spark, target):
        write_parquet(_totals(spark, target, upto), f"{target}/folded/upto={upto}")
        spark.createDataFrame([(upto,)], "upto bigint").coalesce(1).write.mode("append").parquet(f"{target}/folds")


def _money(name: str) -> Column:
    """NULL where no sale of a key has the value."""
    return F.when(F.col(f"with_{name}") > 0, F.col(name)).alias(name)


def summaries(spark: SparkSession, target: str) -> DataFrame:
    """The current totals: one row per summary and key with at least one sale."""
    totals = _totals(spark, target).groupBy("summary", "period", "entity_id").agg(
        *[F.sum(v).cast(TOTAL if v in ("revenue", "cogs") else "bigint").alias(v) for v in VALUES]
    )
    return totals.filter("num_transactions > 0").select("summary", "period", "entity_id", _money("revenue"), _money("cogs"), "num_transactions")


def kpi_views_from_summaries(wh: Warehouse, target: str) -> dict[str, DataFrame]:
    """The sixteen KPI views, with sales read from the stored totals.

    A month's totals stand for sales on its first day, so the calendar must hold
    whole months.
    """
    totals = _totals(wh.spark, target).filter("num_transactions > 0")

    def sales(summary: str, entity: str | None) -> DataFrame:
        first_day = F.col("period") * 100 + F.when(F.col("real_day"), 1).otherwise(0)
        day = F.col("period") if entity is None else first_day
        columns = [day.alias("date_key"), _money("revenue").alias("net_revenue"), _money("cogs").alias("direct_cost"), "num_transactions"]
        return totals.filter(F.col("summary") == summary).select(*columns, *([F.col("entity_id").alias(entity)] if entity else []))

    return kpi_views.all_views(wh, sales("day", None), sales("product", "product_id"), sales("customer", "customer_id"))


_LATEST = f"(SELECT *, date_key // 100 AS month FROM ({STREAM_TRANSACTION_INGEST_SQL}))"
STREAMING_KPI_SUMMARIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{summary}' AS summary, CAST({period} AS INTEGER) AS period, CAST({entity} AS BIGINT) AS entity_id,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(direct_cost) AS DECIMAL(38,2)) AS cogs,
       count(*) AS num_transactions
FROM {_LATEST} GROUP BY {period}, {entity}"""
    for summary, period, entity in (("day", "date_key", "NULL"), ("product", "month", "product_id"), ("customer", "month", "customer_id"))
)
