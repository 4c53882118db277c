"""Churn model inputs: activity features, tenure, label, encoding and split.

Features come from the customer-month activity view, so sales are aggregated
per customer and month before anything meets the customer table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import _sql
from ledgerline.operators.numbering import number_rows

ACTIVITY_FEATURES = [
    "active_months", "total_revenue", "avg_monthly_revenue", "max_monthly_revenue",
    "total_transactions", "avg_tx_per_month",
]
NUMERIC_FEATURES = ["risk_score", *ACTIVITY_FEATURES, "tenure_days"]
CATEGORICAL_FEATURES = ["segment", "region"]

TEST_FRACTION = 0.25
SEED = 42


def churn_activity_features(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Six activity features for every customer; 0 without sales."""
    return _with_activity(customers.select("customer_id"), activity)


def _with_activity(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """The given customer columns followed by the six activity features."""
    # Activity rows are one per customer and month, so counting rows counts
    # distinct months without a distinct aggregation.
    per = activity.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        # Exact decimal sum over the months with revenue, divided once.
        (F.sum("revenue").cast("double") / F.count("revenue")).alias("avg_monthly_revenue"),
        F.max("revenue").cast("double").alias("max_monthly_revenue"),
        F.sum("num_transactions").alias("total_transactions"),
        F.avg("num_transactions").alias("avg_tx_per_month"),
    )
    zero = {
        "active_months": F.lit(0).cast("long"), "total_revenue": F.lit(0.0),
        "avg_monthly_revenue": F.lit(0.0), "max_monthly_revenue": F.lit(0.0),
        "total_transactions": F.lit(0).cast("long"), "avg_tx_per_month": F.lit(0.0),
    }
    return customers.join(per, "customer_id", "left").select(
        *customers.columns, *[F.coalesce(F.col(c), zero[c]).alias(c) for c in ACTIVITY_FEATURES]
    )


def dataset_end(customers: DataFrame) -> Column:
    """The latest acquisition or churn date of all customers (scalar)."""
    return customers.agg(F.greatest(F.max("acquisition_date"), F.max("churn_date"))).scalar()


def customer_tenure(customers: DataFrame) -> DataFrame:
    """Days from acquisition to churn, or to the end of the customer data.

    The end is the latest acquisition or churn date, not the calendar end, so
    churned customers' tenure stops at churn: the label leaks into this
    feature by construction.
    """
    return customers.select("customer_id", _tenure_days(customers).alias("tenure_days"))


def _tenure_days(customers: DataFrame) -> Column:
    end = F.coalesce(F.col("churn_date"), dataset_end(customers))
    return F.datediff(end, "acquisition_date").cast("int")


def churn_label(customers: DataFrame) -> DataFrame:
    """1 when the stored ``is_active`` is 0, else 0."""
    return customers.select("customer_id", _churned().alias("churn_label"))


def _churned() -> Column:
    return F.when(F.col("is_active") == 0, F.lit(1)).otherwise(F.lit(0))


def model_inputs(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per customer: label, numeric features and categories."""
    rows = customers.select(
        "customer_id", F.col("risk_score").cast("double").alias("risk_score"), *CATEGORICAL_FEATURES,
        _tenure_days(customers).alias("tenure_days"), _churned().alias("churn_label"),
    )
    return _with_activity(rows, activity)


def _one_hot(customers: DataFrame, column: str) -> Column:
    """Indicators of a row's ``column`` over its sorted non-NULL values.

    The value list, as small as the category, is a scalar subquery, so no row
    is shuffled by its category.
    """
    values = customers.agg(F.array_sort(F.collect_set(column))).scalar()
    size, position, zero = F.size(values), F.array_position(values, F.col(column)).cast("int"), F.lit(0.0)
    return F.when(F.col(column).isNull(), F.array_repeat(zero, size)).otherwise(
        F.concat(F.array_repeat(zero, position - 1), F.array(F.lit(1.0)), F.array_repeat(zero, size - position))
    )


def feature_encoding(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """``(customer_id, features array<double>)``: the eight numeric features
    unscaled (a NULL risk score stays NULL), then one indicator per sorted
    non-NULL segment value and per sorted non-NULL region value."""
    inputs = model_inputs(customers, activity)
    numeric = F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])
    indicators = [_one_hot(customers, c) for c in CATEGORICAL_FEATURES]
    return inputs.select("customer_id", F.concat(numeric, *indicators).alias("features"))


def split_counts(n0: Column, n1: Column, fraction: float) -> tuple[Column, Column]:
    """Test-set sizes per label: together ceil(fraction x all), and each within
    one of fraction x its label's count."""
    total = F.ceil((n0 + n1) * fraction)
    f1, c1 = F.floor(n1 * fraction), F.ceil(n1 * fraction)
    f0, c0 = F.floor(n0 * fraction), F.ceil(n0 * fraction)
    t1 = F.when((total - f1 >= f0) & (total - f1 <= c0), f1).otherwise(c1)
    return total - t1, t1


def stratified_split(labels: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Seeded split of ``(customer_id, churn_label)`` rows into train and test.

    Customers are ordered by a seeded hash within their label; the first
    quota of each label goes to test. The order is numbered bucket by bucket
    (label and leading hash bits), so the split never puts one label's
    customers in a single task.
    """
    if not 0 < fraction < 1 or math.isnan(fraction):
        raise ValueError("fraction must lie strictly between 0 and 1")
    h = F.xxhash64(F.col("customer_id"), F.lit(seed))
    keyed = labels.select("customer_id", "churn_label", h.alias("_h"))
    n0 = labels.agg(F.count_if(F.col("churn_label") == 0)).scalar()
    n1 = labels.agg(F.count_if(F.col("churn_label") == 1)).scalar()
    t0, t1 = split_counts(n0, n1, fraction)
    bucket = F.col("churn_label") * 10000 + F.floor(F.col("_h") / F.lit(float(2**52)))
    numbered = number_rows(keyed, bucket, ["churn_label", "_h", "customer_id"], "_r")
    test = ((F.col("churn_label") == 0) & (F.col("_r") <= t0)) | (
        (F.col("churn_label") == 1) & (F.col("_r") - n0 <= t1)
    )
    return numbered.select(
        "customer_id", "churn_label", F.when(test, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


_ACTIVITY = f"""{_sql.SALES}, {_sql.CAL},
act AS (SELECT s.customer_id, cal.year_month_key, sum(s.net_revenue) AS revenue, count(*) AS n
        FROM s JOIN cal ON s.date_key = cal.date_key
        WHERE s.customer_id IN (SELECT customer_id FROM dim_customer) GROUP BY 1, 2),
per AS (SELECT customer_id, count(DISTINCT year_month_key) AS active_months,
               CAST(sum(revenue) AS DOUBLE) AS total_revenue, CAST(avg(revenue) AS DOUBLE) AS avg_monthly_revenue,
               CAST(max(revenue) AS DOUBLE) AS max_monthly_revenue, sum(n) AS total_transactions,
               avg(n) AS avg_tx_per_month FROM act GROUP BY 1),
feat AS (SELECT c.customer_id, coalesce(active_months, 0) AS active_months,
                coalesce(total_revenue, 0.0) AS total_revenue, coalesce(avg_monthly_revenue, 0.0) AS avg_monthly_revenue,
                coalesce(max_monthly_revenue, 0.0) AS max_monthly_revenue,
                CAST(coalesce(total_transactions, 0) AS BIGINT) AS total_transactions,
                coalesce(avg_tx_per_month, 0.0) AS avg_tx_per_month
         FROM dim_customer c LEFT JOIN per ON per.customer_id = c.customer_id)"""

CHURN_ACTIVITY_FEATURES_SQL = f"""WITH {_ACTIVITY}
SELECT * FROM feat"""

_TENURE = """ten AS (SELECT customer_id,
       CAST(date_diff('day', acquisition_date,
            coalesce(churn_date, (SELECT greatest(max(acquisition_date), max(churn_date)) FROM dim_customer)))
            AS INTEGER) AS tenure_days
FROM dim_customer)"""

CUSTOMER_TENURE_SQL = f"""WITH {_TENURE}
SELECT * FROM ten"""

CHURN_LABEL_SQL = """SELECT customer_id, CASE WHEN is_active = 0 THEN 1 ELSE 0 END AS churn_label FROM dim_customer"""

FEATURE_ENCODING_SQL = f"""WITH {_ACTIVITY}, {_TENURE},
segs AS (SELECT coalesce(list(segment ORDER BY segment), []) AS v
         FROM (SELECT DISTINCT segment FROM dim_customer WHERE segment IS NOT NULL)),
regs AS (SELECT coalesce(list(region ORDER BY region), []) AS v
         FROM (SELECT DISTINCT region FROM dim_customer WHERE region IS NOT NULL))
SELECT c.customer_id,
       list_concat(
         [CAST(c.risk_score AS DOUBLE), CAST(f.active_months AS DOUBLE), f.total_revenue, f.avg_monthly_revenue,
          f.max_monthly_revenue, CAST(f.total_transactions AS DOUBLE), f.avg_tx_per_month,
          CAST(t.tenure_days AS DOUBLE)],
         list_transform(segs.v, lambda x: CASE WHEN x = c.segment THEN 1.0 ELSE 0.0 END),
         list_transform(regs.v, lambda x: CASE WHEN x = c.region THEN 1.0 ELSE 0.0 END)) AS features
FROM dim_customer c JOIN feat f ON f.customer_id = c.customer_id JOIN ten t ON t.customer_id = c.customer_id,
     segs, regs"""
