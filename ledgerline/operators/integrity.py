"""References from fact tables that point to no row of their dimension.

Reports join facts to dimensions, so a sale of an unknown product or a posting
on an unknown account silently drops out of them. This report counts such rows
and the money on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY, TOTAL, cents

# Per fact table: the type that holds all its reference values, the money column,
# and which dimension each reference column points to.
REFERENCES = {
    "fact_transactions": ("bigint", "net_revenue", {
        "date_key": "dim_time", "customer_id": "dim_customer", "product_id": "dim_product"}),
    "fact_financials": ("double", "amount", {
        "date_key": "dim_time", "account_id": "dim_account", "cost_center_id": "dim_cost_center"}),
    "churn_scores": ("bigint", None, {"customer_id": "dim_customer"}),
}


def _entry(column: str, value: Column, kind: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), value.cast(kind).alias("reference"))


def _orphans(wh, table: str) -> DataFrame:
    """Counts per reference column of one fact table, in one pass over it.

    Rows are summed per referenced value before they meet the dimension keys,
    so a hot customer arrives as one row per task.
    """
    kind, money, columns = REFERENCES[table]
    facts = wh.raw(table)
    amount = cents(money) if money else F.lit(None).cast(MONEY)
    entries = F.array(*[_entry(c, F.col(c), kind) for c in columns])
    per_value = facts.select(amount.alias("amount"), F.inline(entries)).groupBy("column_name", "reference").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    keys = []
    for column, dimension in columns.items():
        dim = wh.raw(dimension)
        keys.append(dim.select(F.inline(F.array(_entry(column, F.col(dim.columns[0]), kind)))))
    known = reduce(DataFrame.union, keys).distinct().withColumn("known", F.lit(True))
    orphan = F.col("reference").isNotNull() & F.col("known").isNull()
    return per_value.join(known, ["column_name", "reference"], "left").groupBy("column_name").agg(
        F.lit(table).alias("table_name"),
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("reference").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.sum(F.when(orphan, F.col("amount"))).cast(TOTAL).alias("orphan_amount"),
    )


def reference_integrity(wh) -> DataFrame:
    """One row per reference: all rows, those without a value, those whose value
    no dimension row has, their distinct values and their money. References
    without orphans, and those of empty tables, keep their row."""
    listed = [(t, c, d) for t, (_, _, columns) in REFERENCES.items() for c, d in columns.items()]
    references = wh.spark.createDataFrame(listed, "table_name string, column_name string, referenced_table string")
    found = reduce(DataFrame.unionByName, [_orphans(wh, t) for t in REFERENCES])
    counts = ["row_count", "null_rows", "orphan_rows", "orphan_keys"]
    return references.join(found, ["table_name", "column_name"], "left").select(
        *references.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "orphan_amount"
    )


_DIMENSION_KEYS = {
    "dim_time": "date_key", "dim_customer": "customer_id", "dim_product": "product_id",
    "dim_account": "account_id", "dim_cost_center": "cost_center_id",
}

REFERENCE_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{dimension}' AS referenced_table,
       count(*) AS row_count, count(*) FILTER (WHERE v IS NULL) AS null_rows,
       count(*) FILTER (WHERE orphan) AS orphan_rows, count(DISTINCT v) FILTER (WHERE orphan) AS orphan_keys,
       sum(amount) FILTER (WHERE orphan) AS orphan_amount
FROM (SELECT {column} AS v, CAST({money or 'NULL'} AS DECIMAL(18,2)) AS amount,
             {column} IS NOT NULL AND {column} NOT IN
               (SELECT {_DIMENSION_KEYS[dimension]} FROM {dimension} WHERE {_DIMENSION_KEYS[dimension]} IS NOT NULL) AS orphan
      FROM {table})"""
    for table, (_, money, columns) in REFERENCES.items()
    for column, dimension in columns.items()
)
