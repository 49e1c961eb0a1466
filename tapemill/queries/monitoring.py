"""Monitoring queries: data audits, feed quality and traffic metrics."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.analytics import audits, feed_quality, traffic
from tapemill.operators.distribution import spread
from tapemill.queries.inputs import read_decoded_outbox, run_service
from tapemill.schemas import CANDLES, FRAMES, TICKS, TRADE_EVENTS, TRADES, WATCHLIST
from tapemill.sources.tables import read_table, read_valid
from tapemill.streaming.sessions import SessionService


def outbox_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the outbox with the trade event log to find pending, lost or duplicate deliveries."""
    return audits.outbox_delivery_audit(
        read_decoded_outbox(spark, folder), read_table(spark, folder, TRADE_EVENTS)
    )


def relay_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report outbox relay latency per hour, including how many changes missed the relay's 60-second poll."""
    return audits.relay_delays(
        read_decoded_outbox(spark, folder), read_table(spark, folder, TRADE_EVENTS)
    )


def signal_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find signals that were added or missed in live trading because of duplicate, revised or late candles."""
    return audits.signal_replay_audit(read_valid(spark, folder, CANDLES))


def trade_lifecycle_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find lots whose trade events were delivered incomplete or out of order."""
    return audits.trade_lifecycle_audit(read_table(spark, folder, TRADE_EVENTS))


def realized_pnl_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored lots whose PnL is inconsistent with their prices and status."""
    return audits.realized_pnl_audit(read_table(spark, folder, TRADES))


def candle_rollup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored 5m and 1h candles that do not match a rollup of the stored 1m candles."""
    return audits.candle_rollup_audit(read_valid(spark, folder, CANDLES))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize feed traffic and gap durations per hour."""
    return feed_quality.feed_health(spread(read_table(spark, folder, FRAMES)))


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify symbols as active, subscribed without ticks, or received without a subscription."""
    return feed_quality.watchlist_coverage(
        read_table(spark, folder, WATCHLIST), read_table(spark, folder, TICKS)
    )


def grace_period_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late ticks that each candidate grace period would drop from trade-time candles."""
    return feed_quality.grace_period_losses(read_valid(spark, folder, TICKS))


def candle_clock_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find 1m candles that differ when ticks are windowed by trade time instead of record time."""
    return feed_quality.candle_clock_differences(read_valid(spark, folder, TICKS))


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticks that deviate by more than 10% from the median of their symbol's previous 21 prices."""
    return feed_quality.price_spikes(read_valid(spark, folder, TICKS))


def stream_trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the tick stream per symbol, starting a new session after more than 30 minutes of inactivity."""
    return run_service(spark, folder, SessionService).current()


def feed_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantiles of tick latency from the venue to the log, per shard and day."""
    return traffic.feed_delay_quantiles(read_table(spark, folder, TICKS))


def distinct_activity_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of trades and active symbols per day and over the trailing week."""
    return traffic.distinct_activity_estimates(read_valid(spark, folder, TICKS))


def hot_symbols_per_shard(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot symbols that account for 5% or more of the records in a tick log shard."""
    return traffic.hot_symbols_per_shard(read_table(spark, folder, TICKS))
