"""Warn of customers who may leave, and measure earlier warnings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import early_warning
from ledgerline.plans.churn_job import holdout_metrics
from ledgerline.sources.storage import ensure_checkpoint_dir, write_parquet
from ledgerline.sources.versions import make_current, new_version, version_folder
from ledgerline.sources.warehouse import Warehouse

LEARN_AT, SCORE_AT = dt.date(2023, 12, 31), dt.date(2024, 6, 30)


@dataclass
class Warnings:
    forecast: DataFrame
    metrics: DataFrame
    classification_report: DataFrame


def warn(wh: Warehouse, target: str, learn_at: dt.date = LEARN_AT, score_at: dt.date = SCORE_AT, **params) -> Warnings:
    """Learn from the customers on book at ``learn_at``, score those on book at
    ``score_at`` and compare with what then happened.

    The new current version of ``target`` holds ``forecast``, ``metrics``
    (ROC AUC and accuracy at 0.5) and ``classification_report``. The six months
    after ``learn_at`` must lie before ``score_at`` ends, or the forest would
    learn from outcomes that were not known yet.
    """
    spark = wh.spark
    ensure_checkpoint_dir(spark)
    if early_warning.outcome_day(learn_at) > score_at:
        raise ValueError(f"the outcomes of {learn_at} are not known on {score_at}")
    rows = early_warning.as_of(wh.customers(), wh.sales(), wh.calendar(), {"learn": learn_at, "score": score_at})
    fitted = early_warning.learn(rows["learn"], **params)
    version = new_version()
    folder = version_folder(target, version)
    write_parquet(early_warning.forecast(fitted, rows["score"]), f"{folder}/forecast")
    forecast = spark.read.parquet(f"{folder}/forecast")
    outcome = forecast.select("customer_id", F.col("churned").alias("churn_label"), F.col("churn_probability").alias("probability"))
    metrics, report = holdout_metrics(outcome)
    write_parquet(metrics, f"{folder}/metrics")
    write_parquet(report, f"{folder}/classification_report")
    make_current(spark, target, version)
    return Warnings(forecast, spark.read.parquet(f"{folder}/metrics"), spark.read.parquet(f"{folder}/classification_report"))
