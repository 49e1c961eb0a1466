"""Market data queries: bars, live prices, indicators and correlations."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.analytics import bars, correlations, indicators
from tapemill.queries.inputs import read_candle_series, run_service
from tapemill.schemas import CANDLES, TICKS, WATCHLIST
from tapemill.sources.tables import read_table, read_valid
from tapemill.streaming.tick_views import LatestPrices, PriceAlerts


def _load_watchlist_returns(spark: SparkSession, folder: str) -> DataFrame:
    watchlist_candles_df = read_valid(spark, folder, CANDLES).join(
        read_table(spark, folder, WATCHLIST), "symbol", "left_semi"
    )
    return indicators.hourly_returns(watchlist_candles_df)


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ticks into daily OHLCV bars with the volume-weighted average price (VWAP) and previous close."""
    return bars.daily_bars(read_valid(spark, folder, TICKS))


def running_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative intraday VWAP per symbol and minute."""
    return bars.running_vwap(read_valid(spark, folder, TICKS))


def volume_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each symbol's ticks into bars of about 5,000 units of volume."""
    return bars.volume_bars(read_valid(spark, folder, TICKS))


def fill_candle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fill gaps in the 1m candle series by forward-filling the last close into minutes without trades."""
    return bars.fill_candle_gaps(read_valid(spark, folder, CANDLES))


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ticks into a table of each symbol's most recent trade."""
    return run_service(spark, folder, LatestPrices).table.read()


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ticks and emit an alert for each 15-minute sliding window with a price range of 1% or more."""
    return run_service(spark, folder, PriceAlerts).table.read()


def moving_average_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around the 20-candle moving average."""
    return indicators.moving_average_bands(read_candle_series(spark, folder))


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its 5m candles."""
    return indicators.realized_volatility(read_valid(spark, folder, CANDLES))


def return_tail_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the value at risk of each series from the tail quantiles of its candle-to-candle returns."""
    return indicators.return_tail_quantiles(read_candle_series(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five gainers and losers for each hour."""
    return indicators.top_movers(read_valid(spark, folder, CANDLES))


def watchlist_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of hourly returns for the watchlist symbols."""
    return correlations.pairwise_correlations(_load_watchlist_returns(spark, folder))


def correlated_symbol_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group watchlist symbols into connected components of the correlation graph to expose concentration risk."""
    return correlations.correlated_symbol_groups(_load_watchlist_returns(spark, folder))
