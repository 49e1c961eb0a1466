"""Reports on stored market data: audits, feed quality, technical indicators, portfolio metrics and backtests."""
