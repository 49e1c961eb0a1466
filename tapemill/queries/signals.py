"""Queries that generate trading signals from candles and evaluate signal quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapemill.analytics import signal_quality, smoothing
from tapemill.operators import averages
from tapemill.operators.candles import (
    CANDLE_KEY,
    SERIES_KEY,
    build_arrival_ordered_series,
)
from tapemill.plans import replay
from tapemill.queries.inputs import read_candle_series, run_service
from tapemill.schemas import CANDLES, SIGNALS, TICKS
from tapemill.sources.tables import read_valid, table_path
from tapemill.streaming.fills import FillService
from tapemill.streaming.signals import SignalService

_SIGNAL_VALUES = ("signal_type", "execute_price", "sma_short", "sma_long", "ts")


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20- and 50-period SMAs and the trend for each candle in the deduplicated history."""
    sma_df = averages.moving_averages(read_candle_series(spark, folder))
    return sma_df.select(
        *CANDLE_KEY, "candle_no", "close_price", "sma_short", "sma_long", "trend"
    )


def sma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all SMA crossover signals in the deduplicated candle history, flagging those caused only by warm-up."""
    crossovers_df = averages.sma_crossovers(read_candle_series(spark, folder))
    signals_df = averages.to_signal_events(crossovers_df, ["window_start", "warm_up"])
    return signals_df.select(*CANDLE_KEY, *_SIGNAL_VALUES, "warm_up")


def signal_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the signal log in batch from the candle log in arrival order, including re-sent and late candles."""
    arrival_ordered_df = build_arrival_ordered_series(
        read_valid(spark, folder, CANDLES)
    )
    return averages.to_signal_events(
        averages.sma_crossovers(arrival_ordered_df), ["seq"]
    )


def stream_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the candles through the moving-average service and return its signal log."""
    signals_df = run_service(spark, folder, SignalService).signals.read()
    return signals_df.select(
        col("seq").alias("candle_seq"), *SERIES_KEY, *_SIGNAL_VALUES
    )


def warm_start_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Generate signals from the stored ticks, seeding the moving averages with the preceding stored candles."""
    signals_df = replay.warm_start_signals(
        read_valid(spark, folder, CANDLES), read_valid(spark, folder, TICKS)
    )
    return signals_df.select(
        *SERIES_KEY, "ts", "signal_type", "execute_price", "sma_short", "sma_long"
    )


def exponential_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20- and 50-period EMAs and their crossovers over the deduplicated candle history."""
    return smoothing.exponential_averages(read_candle_series(spark, folder))


def signal_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price and forward return 5, 30 and 120 minutes after each signal."""
    signals_df = signal_quality.get_directional_signals(
        read_valid(spark, folder, SIGNALS)
    )
    return signal_quality.signal_forward_returns(
        signals_df, read_valid(spark, folder, CANDLES)
    )


def trend_confirmed_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each 1m and 5m signal matches the direction of its symbol's latest hourly signal at that time."""
    return signal_quality.trend_confirmed_signals(
        signal_quality.get_directional_signals(read_valid(spark, folder, SIGNALS))
    )


def stream_signal_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Join the signal and tick streams, matching each signal with the next market trade within five minutes."""
    return run_service(
        spark, folder, FillService, tick_source=table_path(folder, TICKS)
    ).fills.read()
