"""ledgerline: finance KPI and churn analytics as composable Spark DataFrame jobs.

The package turns a star schema of sales lines, ledger postings, customers,
products, accounts and cost centers into daily and monthly margins, profit and
loss, OPEX allocation, customer and segment profitability, business measures
evaluated by caller-chosen dimensions, and a churn model whose scores feed risk
bands and revenue-at-risk figures.

Layout:
  sources    reading raw tables into typed frames, loading, exporting, publishing
  functions  column expressions shared by the operators (money, ratios, bands)
  operators  DataFrame -> DataFrame building blocks (views, measures, ledger, model)
  plans      multi-step jobs that write tables (load, ledger, views, scores, mart)
  streaming  Structured Streaming jobs over arriving sales lines
  catalog    every named query as a function of (spark, folder)
"""

__version__ = "0.1.0"
