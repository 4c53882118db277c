"""DataFrame -> DataFrame operators of the finance and churn domain."""
