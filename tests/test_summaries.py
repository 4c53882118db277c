"""Totals that follow the stream of sales equal a full rebuild."""

import datetime as dt
import glob
import os

import pytest

from ledgerline import catalog
from ledgerline.streaming import summaries
from tests.helpers import assert_same_rows, data_dir, duck


def _deliver(spark, lines, folder, name):
    lines.coalesce(1).write.parquet(f"{folder}/{name}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_totals_match_reference_sql(spark, scale):
    assert_same_rows(catalog.streaming_kpi_summaries(spark, data_dir(scale)), duck(data_dir(scale)), summaries.STREAMING_KPI_SUMMARIES_SQL)


def _sale(i, day, product, customer, revenue, hour):
    return (i, day, customer, product, 1, revenue, None, "Online", dt.datetime(2024, 3, 1, hour))
