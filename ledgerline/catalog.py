"""Every named query of the library as a function of ``(spark, folder)``.

``folder`` holds one Parquet file per raw table (``dim_time.parquet``,
``fact_transactions.parquet``, ...). Each function opens the folder, builds
the query from the operators and returns a lazy DataFrame; nothing runs until
the caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import calendar as calops
from ledgerline.operators import evaluation as ev
from ledgerline.operators import features as feat
from ledgerline.operators import integrity
from ledgerline.operators import kpi_views as kv
from ledgerline.operators import ledger as ledgerops
from ledgerline.operators import measure_book
from ledgerline.operators import measures as ms
from ledgerline.operators import model as mdl
from ledgerline.operators import pricing
from ledgerline.operators import profiling as prof
from ledgerline.operators import rankings
from ledgerline.operators import reports as rep
from ledgerline.operators import restatements
from ledgerline.operators import trends
from ledgerline.operators import scores as sc
from ledgerline.plans import churn_job, early_warning_job, extracts_job, ledger_job, platform_job, views_job
from ledgerline.sources import loading
from ledgerline.sources.storage import default_target, ensure_checkpoint_dir, extract_version, source_name
from ledgerline.sources.warehouse import TABLES, Warehouse
from ledgerline.streaming import daily_revenue, ingest, summaries


def _wh(spark: SparkSession, path: str) -> Warehouse:
    return Warehouse.open(spark, path)


# KPI views -------------------------------------------------------------------


def vw_revenue_daily(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per calendar day with sales."""
    wh = _wh(spark, path)
    return kv.revenue_daily(wh.sales(), wh.calendar())


def vw_cogs_daily(spark: SparkSession, path: str) -> DataFrame:
    """Direct cost per calendar day with sales."""
    wh = _wh(spark, path)
    return kv.cogs_daily(wh.sales(), wh.calendar())


def vw_margin_daily(spark: SparkSession, path: str) -> DataFrame:
    """Daily revenue, cost, gross margin and margin percentage."""
    wh = _wh(spark, path)
    return kv.margin_daily(wh.sales(), wh.calendar())


def vw_revenue_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per calendar month with sales."""
    wh = _wh(spark, path)
    return kv.revenue_monthly(wh.sales(), wh.calendar())


def vw_cogs_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Direct cost per calendar month with sales."""
    wh = _wh(spark, path)
    return kv.cogs_monthly(wh.sales(), wh.calendar())


def vw_opex_monthly(spark: SparkSession, path: str) -> DataFrame:
    """OPEX per month from postings on OPEX accounts, as a positive cost."""
    wh = _wh(spark, path)
    return kv.opex_monthly(wh.postings(), wh.calendar(), wh.accounts())


def vw_pnl_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Monthly profit and loss; OPEX and operating profit stay NULL for months without OPEX."""
    wh = _wh(spark, path)
    return kv.pnl_monthly(wh.sales(), wh.postings(), wh.calendar(), wh.accounts())


def vw_customer_profitability(spark: SparkSession, path: str) -> DataFrame:
    """Lifetime revenue, cost, margin and revenue band of every buying customer."""
    wh = _wh(spark, path)
    return kv.customer_profitability(wh.sales(), wh.customers())


def vw_customer_activity_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, cost and line count per known customer and month with sales."""
    wh = _wh(spark, path)
    return kv.customer_activity_monthly(wh.sales(), wh.calendar(), wh.customers())


def vw_segment_summary(spark: SparkSession, path: str) -> DataFrame:
    """Buying customers, totals and unweighted mean margin percentage per segment."""
    wh = _wh(spark, path)
    return kv.segment_summary(kv.customer_profitability(wh.sales(), wh.customers()))


def vw_product_pnl_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, cost and margin per product and month."""
    wh = _wh(spark, path)
    return kv.product_pnl_monthly(wh.sales(), wh.calendar())


def vw_total_revenue_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Product revenue re-summed per month."""
    wh = _wh(spark, path)
    return kv.total_revenue_monthly(kv.product_pnl_monthly(wh.sales(), wh.calendar()))


def vw_product_revenue_share(spark: SparkSession, path: str) -> DataFrame:
    """Each product's share of its month's revenue."""
    wh = _wh(spark, path)
    return kv.product_revenue_share(kv.product_pnl_monthly(wh.sales(), wh.calendar()))


def vw_opex_total_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Monthly OPEX under the column name used for allocation."""
    wh = _wh(spark, path)
    return kv.opex_total_monthly(wh.postings(), wh.calendar(), wh.accounts())


def vw_product_opex_allocated(spark: SparkSession, path: str) -> DataFrame:
    """Monthly OPEX allocated to products by revenue share."""
    return kv.all_views(_wh(spark, path))["vw_product_opex_allocated"]


def vw_product_profitability(spark: SparkSession, path: str) -> DataFrame:
    """Known products' monthly profit after allocated OPEX."""
    return kv.all_views(_wh(spark, path))["vw_product_profitability"]



# Calendar, customers and pricing ------------------------------------------------


def calendar_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Calendar over the span of dim_time with date parts and month labels."""
    return calops.calendar_dimension(_wh(spark, path).raw("dim_time"))


def customer_active_flag(spark: SparkSession, path: str) -> DataFrame:
    """Churn dates cleared after the horizon and the recomputed active flag."""
    wh = _wh(spark, path)
    return calops.customer_active_flag(wh.customers(), wh.calendar())


def customer_month_spine(spark: SparkSession, path: str) -> DataFrame:
    """Every calendar month each customer was on book."""
    wh = _wh(spark, path)
    return calops.customer_month_spine(wh.customers(), wh.calendar())


def driver_based_pricing(spark: SparkSession, path: str) -> DataFrame:
    """Each sale's revenue and cost recomputed from list price and pricing drivers."""
    wh = _wh(spark, path)
    return pricing.driver_based_pricing(
        wh.raw("fact_transactions"), wh.customers(), wh.products(), wh.calendar(), wh.pricing_factors()
    )


# Ledger ------------------------------------------------------------------------


def revenue_account_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Revenue account of each sale line of a known product."""
    wh = _wh(spark, path)
    return ledgerops.revenue_account_mapping(wh.sales(), wh.products()).select(
        "transaction_id", "product_id", "category", "account_id"
    )


def opex_account_mapping(spark: SparkSession, path: str) -> DataFrame:
    """OPEX account of each cost center."""
    return ledgerops.opex_account_mapping(_wh(spark, path).cost_centers())


def revenue_postings(spark: SparkSession, path: str) -> DataFrame:
    """Revenue postings per day and revenue account."""
    wh = _wh(spark, path)
    return ledgerops.revenue_postings(wh.sales(), wh.products())


def cogs_postings(spark: SparkSession, path: str) -> DataFrame:
    """Negative cost-of-goods postings per day."""
    wh = _wh(spark, path)
    return ledgerops.cogs_postings(wh.sales(), wh.products())


def monthly_opex_accrual(spark: SparkSession, path: str) -> DataFrame:
    """Monthly OPEX accrual dated at the month-end day."""
    wh = _wh(spark, path)
    return ledgerops.monthly_opex_accrual(wh.sales(), wh.products(), wh.calendar())


def cost_center_opex_allocation(spark: SparkSession, path: str) -> DataFrame:
    """Monthly OPEX postings per cost center."""
    wh = _wh(spark, path)
    return ledgerops.cost_center_opex_allocation(
        wh.sales(), wh.products(), wh.calendar(), wh.weights(), wh.cost_centers()
    )


def ledger_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Monthly sales revenue beside revenue posted in the ledger."""
    wh = _wh(spark, path)
    return ledgerops.ledger_reconciliation(wh.sales(), wh.postings(), wh.calendar(), wh.accounts())


def derive_general_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Writes the ledger under the session's warehouse folder and returns it."""
    return ledger_job.derive_general_ledger(spark, path, default_target(spark, f"general_ledger/{source_name(path)}"))


# Measures ------------------------------------------------------------------------
# Financial measures are reported per calendar month, customer measures per
# segment, product measures per product and churn measures as one figure.


def _by_month(name):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return ms.measure(_wh(spark, path), name, ["year_month_key"])
    run.__name__ = name
    run.__doc__ = f"{ms.MEASURES[name].caption} per calendar month."
    return run


def _by_segment(name):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return ms.measure(_wh(spark, path), name, ["segment"])
    run.__name__ = name
    run.__doc__ = f"{ms.MEASURES[name].caption} per customer segment."
    return run


def _by_product(name):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return ms.measure(_wh(spark, path), name, ["product_id"])
    run.__name__ = name
    run.__doc__ = f"{ms.MEASURES[name].caption} per product."
    return run


def _overall(name):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return ms.measure(_wh(spark, path), name)
    run.__name__ = name
    run.__doc__ = f"{ms.MEASURES[name].caption} over all data, as one row."
    return run


total_revenue = _by_month("total_revenue")
total_cogs = _by_month("total_cogs")
gross_margin = _by_month("gross_margin")
gross_margin_pct = _by_month("gross_margin_pct")
total_opex = _by_month("total_opex")
operating_profit = _by_month("operating_profit")
operating_margin_pct = _by_month("operating_margin_pct")
active_customers = _by_segment("active_customers")
churned_customers = _by_segment("churned_customers")
churn_rate_actual = _by_segment("churn_rate_actual")
arpu = _by_segment("arpu")
avg_gross_margin_per_customer = _by_segment("avg_gross_margin_per_customer")
customer_gm_pct = _by_segment("customer_gm_pct")
product_revenue = _by_product("product_revenue")
product_gross_margin = _by_product("product_gross_margin")
product_gm_pct = _by_product("product_gm_pct")
avg_churn_probability = _overall("avg_churn_probability")
high_risk_customers = _overall("high_risk_customers")
revenue_at_risk = _overall("revenue_at_risk")
avg_revenue_per_high_risk_customer = _overall("avg_revenue_per_high_risk_customer")
churn_weighted_revenue = _overall("churn_weighted_revenue")
high_risk_customer_pct = _overall("high_risk_customer_pct")


def product_rank_by_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Rank of every product name by lifetime revenue."""
    return ms.product_rank_by_revenue(_wh(spark, path))


# Default slice: the headline financial and customer measures by year and segment.
KPI_SLICE_MEASURES = [
    "total_revenue", "gross_margin", "gross_margin_pct", "total_opex", "operating_profit",
    "active_customers", "churn_rate_actual", "arpu", "revenue_at_risk",
]


def kpi_slice(spark: SparkSession, path: str) -> DataFrame:
    """Headline measures side by side by year and segment."""
    return ms.kpi_slice(_wh(spark, path), KPI_SLICE_MEASURES, ["year", "segment"])


def user_defined_measures(spark: SparkSession, path: str) -> DataFrame:
    """Monthly cost-income ratio, a measure of the user's own, beside the
    standard measures that follow the user's definition of OPEX."""
    return measure_book.cost_income_report(_wh(spark, path))


def product_ranking_by_segment_year(spark: SparkSession, path: str) -> DataFrame:
    """Rank, revenue and margin of every product name per segment and year."""
    wh = _wh(spark, path)
    return rankings.product_ranking(wh.sales(), wh.calendar(), wh.customers(), wh.products())


# Churn scores ----------------------------------------------------------------------


def churn_risk_bands(spark: SparkSession, path: str) -> DataFrame:
    """Every score row with its risk band."""
    return sc.churn_risk_bands(_wh(spark, path).scores())


def churn_risk_by_segment(spark: SparkSession, path: str) -> DataFrame:
    """Mean latest-run score per segment, ascending."""
    wh = _wh(spark, path)
    return sc.churn_risk_by(wh.scores(), wh.customers(), "segment")


def churn_risk_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Mean latest-run score per region, ascending."""
    wh = _wh(spark, path)
    return sc.churn_risk_by(wh.scores(), wh.customers(), "region")


def revenue_at_risk_summary(spark: SparkSession, path: str) -> DataFrame:
    """High-risk customers, their revenue, total revenue and the share at risk."""
    wh = _wh(spark, path)
    activity = kv.customer_activity_monthly(wh.sales(), wh.calendar(), wh.customers())
    return sc.revenue_at_risk_summary(activity, wh.scores(), wh.customers())


def customer_risk_profitability(spark: SparkSession, path: str) -> DataFrame:
    """Buying customers' profitability beside their latest score and band."""
    wh = _wh(spark, path)
    prof = kv.customer_profitability(wh.sales(), wh.customers())
    return sc.customer_risk_profitability(prof, wh.scores(), wh.customers())


def report_churn_bands(spark: SparkSession, path: str) -> DataFrame:
    """Customers, high-risk customers and revenue at risk per risk band."""
    wh = _wh(spark, path)
    return sc.report_churn_bands(wh.sales(), wh.scores(), wh.customers())


# Reports -------------------------------------------------------------------------


def report_opex_by_cost_center(spark: SparkSession, path: str) -> DataFrame:
    """OPEX per cost center over the whole ledger."""
    wh = _wh(spark, path)
    return rep.report_opex_by_cost_center(wh.raw("fact_financials"), wh.accounts(), wh.cost_centers())


def report_opex_by_cost_center_monthly(spark: SparkSession, path: str) -> DataFrame:
    """OPEX per cost center and calendar month."""
    wh = _wh(spark, path)
    return rep.report_opex_by_cost_center_monthly(wh.postings(), wh.calendar(), wh.accounts(), wh.cost_centers())


def report_product_mix(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, share, margin percentage and allocated OPEX per product."""
    return rep.report_product_mix(kv.all_views(_wh(spark, path))["vw_product_profitability"])


def report_revenue_bands(spark: SparkSession, path: str) -> DataFrame:
    """Buying customers and revenue per revenue band, in band order."""
    wh = _wh(spark, path)
    return rep.report_revenue_bands(kv.customer_profitability(wh.sales(), wh.customers()))


def report_segment_region(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, ARPU and customer margin percentage per segment and region."""
    wh = _wh(spark, path)
    return rep.report_segment_region(wh.sales(), wh.customers())


def report_executive_summary(spark: SparkSession, path: str) -> DataFrame:
    """One row of headline figures."""
    return rep.report_executive_summary(_wh(spark, path))


def closed_month_restatements(spark: SparkSession, path: str) -> DataFrame:
    """Monthly revenue at the close of the books and now, with late sales and corrections."""
    wh = _wh(spark, path)
    return restatements.closed_month_restatements(wh.sales(), wh.calendar())


def reference_integrity_report(spark: SparkSession, path: str) -> DataFrame:
    """Fact rows that refer to no dimension row, and the money on them."""
    return integrity.reference_integrity(_wh(spark, path))


# Metrics of published scores -------------------------------------------------------


def _scored(spark: SparkSession, path: str) -> DataFrame:
    wh = _wh(spark, path)
    return ev.scored_customers(wh.scores(), wh.customers())


def roc_auc(spark: SparkSession, path: str) -> DataFrame:
    """Exact ROC AUC of latest-run scores against churn labels."""
    return ev.roc_auc(_scored(spark, path))


def accuracy(spark: SparkSession, path: str) -> DataFrame:
    """Share of scored customers predicted right at threshold 0.5."""
    return ev.accuracy(_scored(spark, path))


def classification_report(spark: SparkSession, path: str) -> DataFrame:
    """Precision, recall, F1 and support per class and averaged."""
    return ev.classification_report(_scored(spark, path))


def confusion_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Scored customers per actual and predicted class."""
    return ev.confusion_matrix(_scored(spark, path))


def roc_curve(spark: SparkSession, path: str) -> DataFrame:
    """False and true positive rates at each distinct score."""
    return ev.roc_curve(_scored(spark, path))


# Model inputs ------------------------------------------------------------------------


def _activity(wh: Warehouse) -> DataFrame:
    return kv.customer_activity_monthly(wh.sales(), wh.calendar(), wh.customers())


def churn_activity_features(spark: SparkSession, path: str) -> DataFrame:
    """Six sales-activity features per customer."""
    wh = _wh(spark, path)
    return feat.churn_activity_features(wh.customers(), _activity(wh))


def customer_tenure(spark: SparkSession, path: str) -> DataFrame:
    """Days on book to churn or to the end of the customer data."""
    return feat.customer_tenure(_wh(spark, path).customers())


def churn_label(spark: SparkSession, path: str) -> DataFrame:
    """Churn label from the stored active flag."""
    return feat.churn_label(_wh(spark, path).customers())


def feature_encoding(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's model input vector."""
    wh = _wh(spark, path)
    return feat.feature_encoding(wh.customers(), _activity(wh))


def stratified_split(spark: SparkSession, path: str) -> DataFrame:
    """Seeded 75/25 split that keeps the label ratio."""
    return feat.stratified_split(feat.churn_label(_wh(spark, path).customers()))


# Profiling ----------------------------------------------------------------------------


def table_profile(spark: SparkSession, path: str) -> DataFrame:
    """Type, row count and NULL count per table column."""
    wh = _wh(spark, path)
    return prof.table_profile({t: wh.raw(t) for t in TABLES})


def feature_histograms(spark: SparkSession, path: str) -> DataFrame:
    """Ten equal-width bins per model feature."""
    wh = _wh(spark, path)
    return prof.feature_histograms(wh.customers(), _activity(wh))


def probability_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Forty equal-width bins of latest-run scores."""
    return prof.probability_histogram(_scored(spark, path))


def probability_density(spark: SparkSession, path: str) -> DataFrame:
    """Gaussian kernel density of latest-run scores on 200 points."""
    return prof.probability_density(_scored(spark, path))


def approx_buying_customers_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    wh = _wh(spark, path)
    return kv.approx_buying_customers_monthly(wh.sales(), wh.calendar())


# Churn model ---------------------------------------------------------------------------


def _model_inputs(spark: SparkSession, path: str) -> DataFrame:
    # Checkpointed: the inputs feed the encoders' fits, the forest and scoring,
    # which the caller may start long after this returns, so no cache could be
    # released here.
    ensure_checkpoint_dir(spark)
    return churn_job.model_inputs(_wh(spark, path)).checkpoint()


def _holdout_model(spark: SparkSession, path: str):
    inputs = _model_inputs(spark, path)
    train, test = churn_job.split_inputs(inputs)
    return mdl.fit(inputs, train), test


def train_churn_forest(spark: SparkSession, path: str) -> DataFrame:
    """Fits on the training split and describes the forest, one row per tree."""
    fitted, _ = _holdout_model(spark, path)
    return mdl.forest_summary(spark, fitted)


def train_churn_forest_summary(spark: SparkSession, path: str) -> DataFrame:
    """Size of the forest fitted on the training part, and of that part."""
    inputs = _model_inputs(spark, path)
    train, _ = churn_job.split_inputs(inputs)
    return mdl.forest_overview(mdl.fit(inputs, train), train)


def holdout_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Holdout probabilities and predictions of the forest fitted on the training part."""
    fitted, test = _holdout_model(spark, path)
    return mdl.holdout_predictions(fitted, test)


def feature_importance(spark: SparkSession, path: str) -> DataFrame:
    """The fifteen most important encoded features of that forest."""
    fitted, _ = _holdout_model(spark, path)
    return mdl.feature_importance(spark, fitted)


def score_all_customers(spark: SparkSession, path: str) -> DataFrame:
    """In-sample scores of the forest refitted on all customers."""
    inputs = _model_inputs(spark, path)
    return mdl.score_customers(mdl.fit(inputs), inputs)


def train_and_publish_churn_scores(spark: SparkSession, path: str) -> DataFrame:
    """Runs the churn job with today's date as run date and returns the
    published predictions."""
    run = churn_job.train_and_publish(
        spark, path, default_target(spark, f"churn/{source_name(path)}"), dt.date.today().isoformat()
    )
    return run.predictions


def churn_early_warning(spark: SparkSession, path: str) -> DataFrame:
    """Forecast churn of customers on book in mid 2024 beside what then happened."""
    return early_warning_job.warn(_wh(spark, path), default_target(spark, f"early-warning/{source_name(path)}")).forecast


def churn_risk_from_new_scores(spark: SparkSession, path: str) -> DataFrame:
    """Trains and publishes new scores, then the churn-risk measures per segment from them."""
    wh = _wh(spark, path)
    return sc.churn_exposure_by_segment(wh.sales(), wh.customers(), train_and_publish_churn_scores(spark, path))


# Load, export and publish -----------------------------------------------------------------


def load_star_schema(spark: SparkSession, path: str) -> DataFrame:
    """Checks the star tables and, when clean, writes their typed form under
    the session's warehouse folder."""
    return loading.load_star_schema(spark, path, default_target(spark, f"typed/{source_name(path)}"))


def load_csv_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Loads the header CSV folders of ``path`` into clean typed tables under the
    session's warehouse folder, setting bad rows aside; rows of each fate per table."""
    return extracts_job.load_csv_extracts(spark, path, default_target(spark, f"extracts/{source_name(path)}"))


def refresh_finance_platform(spark: SparkSession, path: str) -> DataFrame:
    """Loads the header CSV folders of ``path``, rebuilds views and churn scores
    and publishes the mart at once; rows and revenue per dataset."""
    target = default_target(spark, f"platform/{source_name(path)}")
    return platform_job.refresh_platform(spark, path, target, dt.date.today().isoformat())


def export_tables_csv(spark: SparkSession, path: str) -> DataFrame:
    """Writes the star tables as header CSV folders; one row count per table."""
    return loading.export_tables_csv(spark, path, default_target(spark, f"csv/{source_name(path)}"))


def publish_finance_mart(spark: SparkSession, path: str) -> DataFrame:
    """Copies base tables, three views and scores to the mart; a status row per dataset."""
    return views_job.publish_mart(spark, path, default_target(spark, f"mart/{source_name(path)}"))


def refresh_kpi_views(spark: SparkSession, path: str) -> DataFrame:
    """Registers the sixteen views for SQL; a row count per view."""
    return views_job.refresh_kpi_views(spark, path)


# Streams ------------------------------------------------------------------------------------


def _stream_target(spark: SparkSession, name: str, path: str) -> str:
    """A target and checkpoint of its own for each version of an extract: a
    stream skips files that it has seen, also when their content is replaced."""
    version = extract_version(spark, f"{path.rstrip('/')}/fact_transactions.parquet")
    return default_target(spark, f"{name}/{source_name(path)}/{version}")


def _sales_files(path: str) -> str:
    """The sales lines of ``path`` as a stream source, stored as one file or as
    a folder of them. A stream takes a single file only by a pattern."""
    return f"{path.rstrip('/')}/fact_transactions.{{parquet}}"


def stream_transaction_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Streams the sales lines of ``path`` into a clean table (resuming from
    its checkpoint when run again), compacts it and returns it."""
    target = _stream_target(spark, "transactions_clean", path)
    ingest.start_ingest(spark, _sales_files(path), target, file_pattern="*").awaitTermination()
    return ingest.compacted_table(spark, target)


def streaming_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Streams the sales lines of ``path`` into the daily revenue table and
    returns it."""
    target = _stream_target(spark, "daily_revenue", path)
    cal = _wh(spark, path).calendar()
    daily_revenue.start_daily_revenue(
        spark, _sales_files(path), cal, target, file_pattern="*"
    ).awaitTermination()
    return daily_revenue.published_daily_revenue(spark, target)


def streaming_kpi_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Streams the sales lines of ``path`` into day, product and customer totals
    and returns them."""
    target = _stream_target(spark, "kpi_summaries", path)
    summaries.start_summaries(spark, _sales_files(path), target, file_pattern="*").awaitTermination()
    return summaries.summaries(spark, target)


# Trends and calibration -------------------------------------------------------------------


def variance_to_prior_month(spark: SparkSession, path: str) -> DataFrame:
    """P&L lines of each month beside the prior month."""
    wh = _wh(spark, path)
    pnl = kv.pnl_monthly(wh.sales(), wh.postings(), wh.calendar(), wh.accounts())
    return trends.variance_to_prior_month(pnl)


def score_calibration(spark: SparkSession, path: str) -> DataFrame:
    """Mean score and observed churn per score bin."""
    return trends.score_calibration(_scored(spark, path))


def monthly_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Share of each acquisition cohort still on book, by months since acquisition."""
    wh = _wh(spark, path)
    spine = calops.customer_month_spine(wh.customers(), wh.calendar())
    return trends.monthly_cohort_retention(spine, wh.customers())


def customer_band_migration(spark: SparkSession, path: str) -> DataFrame:
    """Customers moving between lifetime revenue bands year over year."""
    wh = _wh(spark, path)
    return trends.customer_band_migration(_activity(wh), wh.calendar())
