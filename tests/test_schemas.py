"""Output columns and types of the registered queries."""

import pytest

from ledgerline import catalog
from tests.helpers import data_dir

EXPECTED = {
    "vw_pnl_monthly": "year int, month int, year_month_key int, year_month_label string, revenue decimal(38,2), "
                      "cogs decimal(38,2), gross_margin decimal(38,2), opex decimal(38,2), "
                      "operating_profit decimal(38,2)",
    "vw_revenue_daily": "date_key int, date date, revenue decimal(38,2)",
    "vw_customer_profitability": "customer_id bigint, segment string, region string, total_revenue decimal(38,2), "
                                 "total_cogs decimal(38,2), gross_margin decimal(38,2), gross_margin_pct double, "
                                 "revenue_band string, revenue_band_sort int",
    "vw_product_profitability": "product_id bigint, product_name string, year int, month int, year_month_key int, "
                                "year_month_label string, product_revenue decimal(38,2), "
                                "product_cogs decimal(38,2), product_gross_margin decimal(38,2), "
                                "opex_allocated double, operating_profit double",
    "calendar_dimension": "date_key int, date date, day int, month int, quarter int, year int, weekday int, "
                          "is_month_end int, year_month_key int, year_month_label string, month_name string",
    "driver_based_pricing": "transaction_id bigint, date_key int, customer_id bigint, product_id bigint, "
                            "quantity int, net_revenue decimal(18,2), direct_cost decimal(18,2)",
    "derive_general_ledger": "posting_id bigint, date_key int, account_id int, cost_center_id int, "
                             "amount decimal(38,2), currency string",
    "total_revenue": "year_month_key int, value decimal(38,2)",
    "active_customers": "segment string, value bigint",
    "product_rank_by_revenue": "product_name string, value int",
    "high_risk_customers": "value bigint",
    "revenue_at_risk": "value decimal(38,2)",
    "churn_weighted_revenue": "value double",
    "confusion_matrix": "actual int, predicted int, n bigint",
    "classification_report": "class string, precision double, recall double, f1 double, support bigint",
    "roc_curve": "threshold double, fpr double, tpr double",
    "churn_activity_features": "customer_id bigint, active_months bigint, total_revenue double, "
                               "avg_monthly_revenue double, max_monthly_revenue double, total_transactions bigint, "
                               "avg_tx_per_month double",
    "feature_encoding": "customer_id bigint, features array<double>",
    "stratified_split": "customer_id bigint, churn_label int, split string",
    "table_profile": "table_name string, column_name string, data_type string, row_count bigint, null_count bigint",
    "feature_histograms": "feature string, bin int, lower double, upper double, n bigint",
    "probability_density": "x double, density double",
    "approx_buying_customers_monthly": "year_month_key int, buyers bigint",
    "load_star_schema": "table_name string, row_count bigint, null_keys bigint, duplicate_keys bigint, "
                        "type_errors bigint, published boolean",
    "report_executive_summary": "total_revenue decimal(38,2), gross_margin decimal(38,2), total_opex decimal(38,2), "
                                "operating_profit decimal(38,2), active_customers bigint, churn_rate_actual double, "
                                "revenue_at_risk decimal(38,2)",
    "revenue_at_risk_summary": "high_risk_customers bigint, revenue_at_risk decimal(38,2), "
                               "total_revenue decimal(38,2), share double",
    "stream_transaction_ingest": "transaction_id bigint, date_key int, customer_id bigint, product_id bigint, "
                                 "quantity int, net_revenue decimal(18,2), direct_cost decimal(18,2), "
                                 "channel string, extracted_at timestamp",
}


def _ddl(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_columns_and_types(spark, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.001"))
    assert _ddl(df) == EXPECTED[name]
