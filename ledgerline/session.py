"""Spark session settings the jobs are written for.

Adaptive execution re-plans joins and partition counts from runtime sizes and
splits skewed shuffle partitions; the session time zone fixes how timestamps
are written and read. Callers on a cluster keep their own master, resources
and storage settings and add these.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "ledgerline", master: str | None = None) -> SparkSession.Builder:
    """A session builder with :data:`SETTINGS` applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in SETTINGS.items():
        b = b.config(key, value)
    return b
