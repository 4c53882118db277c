"""Profiling of loaded tables and of model inputs and scores.

Histograms and densities are aggregates: values are binned or reduced to
distinct values with counts before any per-point work, and the per-feature
ranges are scalar subqueries or one-row-per-feature frames.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import _sql, features

HISTOGRAM_FEATURES = ["risk_score", "total_revenue", "avg_monthly_revenue", "tenure_days"]


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, row count and NULL count (NaN is not NULL).

    One aggregation per table computes every column's count at once; the
    one-row results are unpivoted and unioned.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                       F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)]
        )
        parts.append(
            agg.select(F.col("_rows").alias("row_count"), F.inline(entries)).select(
                F.lit(name).alias("table_name"), "column_name", "data_type", "row_count", "null_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _with_width(ranges: DataFrame, bins: int) -> DataFrame:
    """Bin width ``w`` of the observed range ``lo0`` to ``hi0``, a constant one
    widened by 0.5 on each side."""
    same = F.col("lo0") == F.col("hi0")
    return ranges.filter(F.col("lo0").isNotNull()).withColumns({
        "lo": F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")),
        "hi": F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")),
    }).withColumn("w", (F.col("hi") - F.col("lo")) / bins)


def _binned(values: DataFrame, columns: list[str], bins: int) -> DataFrame:
    """Equal-width bins per column (named in ``feature``): left-closed, the last
    bin closed. Empty bins are kept and NULLs ignored.

    The observed ranges reach the rows as scalar subqueries, so rows meet no
    join; only the counts per bin do.
    """
    observed = values.agg(
        *[f(F.col(c).cast("double")).alias(f"{c}_{end}") for c in columns for end, f in (("lo", F.min), ("hi", F.max))]
    )

    def stacked(frame: DataFrame, fields) -> DataFrame:
        return frame.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), *fields(c)) for c in columns])))

    ranges = _with_width(
        stacked(observed, lambda c: [F.col(f"{c}_lo").alias("lo0"), F.col(f"{c}_hi").alias("hi0")]), bins
    )
    ends = {f"{c}_{end}": observed.select(f"{c}_{end}").scalar() for c in columns for end in ("lo", "hi")}
    rows = _with_width(
        stacked(
            values.select(*columns).withColumns(ends),
            lambda c: [F.col(c).cast("double").alias("v"), F.col(f"{c}_lo").alias("lo0"), F.col(f"{c}_hi").alias("hi0")],
        ).filter(F.col("v").isNotNull()),
        bins,
    )
    # The bin from the width, then moved by one where floating point puts a
    # value on the wrong side of the edges that are reported for its bin.
    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = F.col("lo") + (guess - 1) * F.col("w")
    upper = F.col("lo") + guess * F.col("w")
    b = (
        F.when((F.col("v") < lower) & (guess > 1), guess - 1)
        .when((F.col("v") >= upper) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    counts = rows.groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("feature", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def feature_histograms(customers: DataFrame, activity: DataFrame, bins: int = 10,
                       columns: list[str] = HISTOGRAM_FEATURES) -> DataFrame:
    """Equal-width bins per model feature over all customers, NULLs ignored."""
    return _binned(features.model_inputs(customers, activity), columns, bins)


def probability_histogram(scored: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width bins over the observed range of scored customers' ``p``."""
    return _binned(scored, ["p"], bins).drop("feature")


#: Terms of the density's series; with bins as wide as the kernel, the rest is below 1e-12.
SERIES_TERMS = 18


def probability_density(scored: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``p`` on ``points`` evenly spaced values
    from min to max, bandwidth = sample standard deviation x n^(-1/5).

    A fast Gauss transform: scores are reduced to weighted power sums around
    the centre of their bin, one bandwidth wide. From these a short series
    gives what a whole bin adds to each point, so no score meets the points.
    """
    stats = scored.agg(
        F.count("p").alias("n"), F.stddev_samp("p").alias("sd"), F.min("p").alias("lo"), F.max("p").alias("hi")
    )
    n, sd, lo, hi = (stats.select(c).scalar() for c in ("n", "sd", "lo", "hi"))
    # NULL, and no rows, for fewer than two scores or a single value.
    h = F.nullif(sd * F.pow(n.cast("double"), F.lit(-0.2)), F.lit(0.0))
    step = (hi - lo) / (points - 1)

    # With u = (v - c) / h and d = (x - c) / h, the kernel exp(-(d - u)^2 / 2) is
    # exp(-d^2 / 2) times the sum over k of d^k x u^k exp(-u^2 / 2) / k!.
    near = scored.select(F.floor((F.col("p") - lo) / h).alias("bin"), ((F.col("p") - lo) / h).alias("at")).filter("bin IS NOT NULL")
    u = F.col("at") - F.col("bin") - 0.5
    sums = near.withColumn("u", u).withColumn("m0", F.exp(-0.5 * F.col("u") * F.col("u")))
    for k in range(1, SERIES_TERMS):
        sums = sums.withColumn(f"m{k}", F.col(f"m{k - 1}") * F.col("u") / k)
    bins = sums.groupBy("bin").agg(*[F.sum(f"m{k}").alias(f"m{k}") for k in range(SERIES_TERMS)])

    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    x = F.when(F.col("i") == points - 1, hi).otherwise(lo + F.col("i") * step)
    placed = bins.select("*", grid).withColumn("x", x).withColumn("d", (F.col("x") - lo) / h - F.col("bin") - 0.5)
    series = F.col(f"m{SERIES_TERMS - 1}")
    for k in range(SERIES_TERMS - 2, -1, -1):
        series = series * F.col("d") + F.col(f"m{k}")
    added = F.exp(-0.5 * F.col("d") * F.col("d")) * series
    return placed.groupBy("i", "x").agg((F.sum(added) / (n * h * math.sqrt(2 * math.pi))).alias("density")).select("x", "density")


PROFILE_COLUMNS = {
    "dim_time": [("date_key", "int"), ("date", "date"), ("day", "int"), ("month", "int"), ("quarter", "int"),
                 ("year", "int"), ("weekday", "int"), ("is_month_end", "int")],
    "dim_account": [("account_id", "int"), ("account_name", "string"), ("account_type", "string"),
                    ("account_group", "string"), ("reporting_line", "string")],
    "dim_cost_center": [("cost_center_id", "int"), ("department", "string"), ("country", "string"),
                        ("manager", "string")],
    "opex_weights": [("cost_center_id", "int"), ("weight", "double")],
    "pricing_factors": [("factor_kind", "string"), ("factor_key", "string"), ("revenue_factor", "double"),
                        ("cost_factor", "double")],
    "dim_product": [("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
                    ("base_price", "double"), ("direct_cost_ratio", "double")],
    "dim_customer": [("customer_id", "bigint"), ("segment", "string"), ("region", "string"),
                     ("risk_score", "double"), ("acquisition_date", "date"), ("churn_date", "date"),
                     ("is_active", "int"), ("spend_tier", "double")],
    "fact_transactions": [("transaction_id", "bigint"), ("date_key", "int"), ("customer_id", "bigint"),
                          ("product_id", "bigint"), ("quantity", "int"), ("net_revenue", "double"),
                          ("direct_cost", "double"), ("channel", "string"), ("extracted_at", "timestamp")],
    "fact_financials": [("posting_id", "bigint"), ("date_key", "double"), ("account_id", "int"),
                        ("cost_center_id", "double"), ("amount", "double"), ("currency", "string")],
    "churn_scores": [("customer_id", "bigint"), ("run_date", "string"), ("churn_probability", "double")],
}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count FROM {t}"
    for t, cols in PROFILE_COLUMNS.items() for c, ty in cols
)

_BINS = """ranges AS (SELECT feature, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
                  FROM long GROUP BY feature),
r AS (SELECT *, (hi - lo) / {bins} AS w FROM ranges),
g0 AS (SELECT long.feature, v, lo, w,
              least(greatest(CAST(floor((v - lo) / w) AS INTEGER) + 1, 1), {bins}) AS guess
       FROM long JOIN r ON r.feature = long.feature),
cnt AS (SELECT feature, CASE WHEN v < lo + (guess - 1) * w AND guess > 1 THEN guess - 1
                             WHEN v >= lo + guess * w AND guess < {bins} THEN guess + 1
                             ELSE guess END AS bin, count(*) AS n
        FROM g0 GROUP BY 1, 2),
grid AS (SELECT feature, lo, hi, w, CAST(unnest(range(1, {bins} + 1)) AS INTEGER) AS bin FROM r)
SELECT {select} grid.bin, grid.lo + (grid.bin - 1) * grid.w AS lower,
       CASE WHEN grid.bin = {bins} THEN grid.hi ELSE grid.lo + grid.bin * grid.w END AS upper,
       coalesce(cnt.n, 0) AS n
FROM grid LEFT JOIN cnt ON cnt.feature = grid.feature AND cnt.bin = grid.bin"""

FEATURE_HISTOGRAMS_SQL = f"""WITH {features._ACTIVITY}, {features._TENURE},
base AS (SELECT CAST(c.risk_score AS DOUBLE) AS risk_score, f.total_revenue, f.avg_monthly_revenue,
                CAST(t.tenure_days AS DOUBLE) AS tenure_days
         FROM dim_customer c JOIN feat f ON f.customer_id = c.customer_id JOIN ten t ON t.customer_id = c.customer_id),
long AS (SELECT 'risk_score' AS feature, risk_score AS v FROM base WHERE risk_score IS NOT NULL
         UNION ALL SELECT 'total_revenue', total_revenue FROM base WHERE total_revenue IS NOT NULL
         UNION ALL SELECT 'avg_monthly_revenue', avg_monthly_revenue FROM base WHERE avg_monthly_revenue IS NOT NULL
         UNION ALL SELECT 'tenure_days', tenure_days FROM base WHERE tenure_days IS NOT NULL),
{_BINS.format(bins=10, select="grid.feature,")}"""

PROBABILITY_HISTOGRAM_SQL = f"""WITH {_sql.LATEST_P},
long AS (SELECT 1 AS feature, CAST(p AS DOUBLE) AS v FROM latest),
{_BINS.format(bins=40, select="")}"""

PROBABILITY_DENSITY_SQL = f"""WITH {_sql.LATEST_P},
st AS (SELECT count(p) AS n, stddev_samp(p) * pow(count(p), -0.2) AS h, min(p) AS lo, max(p) AS hi FROM latest),
g AS (SELECT CAST(unnest(range(0, 200)) AS INTEGER) AS i),
x AS (SELECT i, CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199) END AS x FROM g, st
      WHERE st.n >= 2 AND st.h > 0)
SELECT x.x, avg(exp(-0.5 * ((x.x - latest.p) / st.h) * ((x.x - latest.p) / st.h)) / (st.h * sqrt(2 * pi())))
         AS density
FROM x, latest, st GROUP BY x.i, x.x"""
