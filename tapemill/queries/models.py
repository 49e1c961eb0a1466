"""Queries that fit models to historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapemill.analytics.indicators import hourly_returns
from tapemill.analytics.signal_quality import get_directional_signals
from tapemill.models import clusters, factor, forecasts, regimes, volatility
from tapemill.queries.inputs import read_candle_series
from tapemill.schemas import CANDLES, SIGNALS, TICKS
from tapemill.sources.tables import read_valid


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the dominant common factor from the hourly returns of all symbols, with each symbol's loading."""
    return factor.market_factor(hourly_returns(read_valid(spark, folder, CANDLES)))


def volatility_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's 5m returns and forecast the variance of the next candle."""
    return volatility.fit_garch(read_valid(spark, folder, CANDLES))


def activity_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols into three clusters by their trading activity per hour of day."""
    return clusters.activity_profile_clusters(read_valid(spark, folder, TICKS))


def signal_outcome_model(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 3, 24)
) -> DataFrame:
    """Train on signal outcomes before ``cutoff`` and predict the probability that each later signal is profitable."""
    return forecasts.signal_outcome_model(
        get_directional_signals(read_valid(spark, folder, SIGNALS)), cutoff
    )


def candle_range_forecast(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 3, 17)
) -> DataFrame:
    """Train on candles before ``cutoff`` and forecast the price range of each later 5m candle."""
    return forecasts.candle_range_forecast(read_valid(spark, folder, CANDLES), cutoff)


def market_regimes(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 3, 10)
) -> DataFrame:
    """Fit trending, sideways and turbulent regimes before ``cutoff`` to determine which later signals to trust."""
    return regimes.market_regimes(read_candle_series(spark, folder), cutoff)


def regime_hit_rates(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 3, 10)
) -> DataFrame:
    """Compare the hit rates after ``cutoff`` of signals that the regime model does and does not trust."""
    return regimes.regime_hit_rates(read_candle_series(spark, folder), cutoff)
