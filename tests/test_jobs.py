"""Jobs that write: typed load, CSV round trip, mart, view refresh, ledger."""

import os

import pytest

from ledgerline.plans import views_job
from tests.helpers import data_dir


def test_mart_reports_every_dataset(spark, scratch_dir):
    target = os.path.join(scratch_dir, "mart")
    rows = {r.name: r for r in views_job.publish_mart(spark, data_dir("sf0.001"), target).collect()}
    assert len(rows) == 11 and all(r.status == "ok" for r in rows.values())
    assert spark.read.parquet(os.path.join(target, "predicted_churn")).count() == rows["predicted_churn"].row_count


def test_views_are_registered_and_replaced(spark):
    first = {r.view_name: r.row_count for r in views_job.refresh_kpi_views(spark, data_dir("sf0.001")).collect()}
    assert len(first) == 16
    assert spark.table("vw_pnl_monthly").count() == first["vw_pnl_monthly"]
    second = {r.view_name: r.row_count for r in views_job.refresh_kpi_views(spark, data_dir("sf0.01")).collect()}
    assert spark.table("vw_revenue_daily").count() == second["vw_revenue_daily"]


def test_jobs_on_a_cluster_write_to_shared_storage(monkeypatch, tmp_path):
    from types import SimpleNamespace

    from ledgerline.sources.storage import default_target

    monkeypatch.chdir(tmp_path)
    untouched = {"spark.sql.warehouse.dir": f"file:{tmp_path}/spark-warehouse"}

    def target(master, **settings):
        conf = SimpleNamespace(get=lambda key, default=None: (untouched | settings).get(key, default))
        return default_target(SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master)), "mart")

    shared, chosen = {"spark.checkpoint.dir": "hdfs:///shared/"}, {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    assert target("spark://host:7077", **shared) == "hdfs:///shared/ledgerline/mart"
    assert target("spark://host:7077", **shared, **chosen) == "hdfs:///warehouse/ledgerline/mart"
    assert target("local[4]", **shared) == f"file:{tmp_path}/spark-warehouse/ledgerline/mart"
    with pytest.raises(ValueError, match="spark.sql.warehouse.dir"):
        target("spark://host:7077")
