"""The command line lists every query of the catalog."""

from ledgerline.__main__ import query_names


def test_every_catalog_query_is_listed():
    names = set(query_names())
    assert {"vw_pnl_monthly", "kpi_slice", "stream_transaction_ingest", "monthly_cohort_retention"} <= names
    assert "extract_version" not in names
    assert len(names) == 104

