"""Statistical models fitted on Spark: volatility, common factors, clustering and forecasting."""
