"""Reconciliation checks that report inconsistencies in stored data."""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tapemill.functions.times import HOUR, floor_time, seconds_between
from tapemill.operators.averages import (
    DEFAULT_PERIODS,
    SmaPeriods,
    to_signal_events,
    sma_crossovers,
)
from tapemill.operators.candles import (
    CANDLE_KEY,
    PRICE_COLUMNS,
    build_arrival_ordered_series,
    build_latest_revision_series,
    assign_windows,
    latest_revisions,
    merge_candles,
    filter_by_window_size,
)
from tapemill.operators.ordered import OrderedGroups
from tapemill.schemas import CLOSED, OPEN, TOTAL_TYPE

_HALF_CENT_TOLERANCE = Decimal("0.005")


def outbox_delivery_audit(decoded_outbox: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile outbox rows with delivered events and classify each lot change, keyed by trade id and status."""
    change_key = ["trade_id", "status"]
    outbox_df = decoded_outbox.filter(col("image").isNotNull()).select(
        "image.trade_id", "image.status", "published"
    )
    delivered_df = events.dropna(subset=change_key).select(*change_key, "seq")
    counts_df = (
        outbox_df.unionByName(delivered_df, allowMissingColumns=True)
        .groupBy(*change_key)
        .agg(
            count("published").alias("outbox_rows"),
            count_if("published").alias("published_rows"),
            count_distinct("seq").alias("deliveries"),
        )
    )
    published_count = col("published_rows")
    delivery_count = col("deliveries")
    verdict = (
        when(col("outbox_rows") == 0, "orphan")
        .when((published_count == 0) & (delivery_count == 0), "pending")
        .when(published_count == 0, "unmarked")
        .when(delivery_count < published_count, "lost")
        .when(delivery_count > published_count, "repeated")
        .otherwise("delivered")
    )
    return counts_df.withColumn("verdict", verdict)


def relay_delays(
    decoded_outbox: DataFrame, events: DataFrame, poll_seconds: int = 60
) -> DataFrame:
    """Aggregate the first-delivery latency of delivered changes by the hour in which they were created.

    A healthy relay sends every change within one poll interval, so longer delays count as ``overdue``.
    """
    change_key = ["trade_id", "status"]
    outbox_df = decoded_outbox.groupBy("image.trade_id", "image.status").agg(
        F.min("created_at").alias("changed_at")
    )
    delivered_df = events.groupBy(*change_key).agg(F.min("sent_at").alias("sent_at"))
    delay = seconds_between("changed_at", "sent_at")
    return (
        outbox_df.join(delivered_df, change_key)
        .groupBy(floor_time("changed_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("changes"),
            count_if(delay > poll_seconds).alias("overdue"),
            avg(delay).alias("mean_seconds"),
            F.max(delay).alias("longest_seconds"),
        )
    )


def signal_replay_audit(
    candle_log: DataFrame, periods: SmaPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Return signals that differ between live trading and a backtest due to duplicate, revised or late candles.

    Live trading processes candles in arrival order; a backtest uses the latest revisions. A signal is ``spurious`` if
    emitted only live, ``missed`` if emitted only in the backtest, and ``repeated`` if emitted live more than once.
    """

    def generate_signals(series: OrderedGroups, is_live: bool) -> DataFrame:
        signals = to_signal_events(
            sma_crossovers(series, periods), keep=["window_start"]
        )
        return signals.select(*CANDLE_KEY, "signal_type", lit(is_live).alias("is_live"))

    live_count = col("live_signals")
    replay_count = col("replayed_signals")
    return (
        generate_signals(build_arrival_ordered_series(candle_log), True)
        .union(generate_signals(build_latest_revision_series(candle_log), False))
        .groupBy(*CANDLE_KEY, "signal_type")
        .agg(
            count_if("is_live").alias("live_signals"),
            count_if(~col("is_live")).alias("replayed_signals"),
        )
        .filter(live_count != replay_count)
        .withColumn(
            "problem",
            when(replay_count == 0, "spurious")
            .when(live_count == 0, "missed")
            .otherwise("repeated"),
        )
    )


def trade_lifecycle_audit(events: DataFrame) -> DataFrame:
    """Return closed lots whose open event is missing, arrives after the close event, or is redelivered after it."""
    status = col("status")
    open_seq = when(status == OPEN, col("seq"))
    close_seq = when(status == CLOSED, col("seq"))
    lifecycles_df = (
        events.filter(col("trade_id").isNotNull() & status.isin(OPEN, CLOSED))
        .groupBy("trade_id")
        .agg(
            F.min(open_seq).alias("first_open_seq"),
            F.max(open_seq).alias("last_open_seq"),
            F.min(close_seq).alias("first_close_seq"),
            F.max(close_seq).alias("last_close_seq"),
            count_distinct("seq").alias("event_count"),
        )
    )
    problem = (
        when(col("first_open_seq").isNull(), "no_opening")
        .when(col("first_close_seq") < col("first_open_seq"), "closed_first")
        .when(col("first_close_seq") < col("last_open_seq"), "reopened")
    )
    last_status = when(col("last_open_seq") > col("last_close_seq"), OPEN).otherwise(
        CLOSED
    )
    return lifecycles_df.filter(problem.isNotNull()).select(
        "trade_id",
        problem.alias("problem"),
        "first_open_seq",
        "first_close_seq",
        last_status.alias("last_status"),
        "event_count",
    )


def realized_pnl_audit(trades: DataFrame) -> DataFrame:
    """Return lots whose status, close price and PnL are inconsistent.

    Stored PnL is computed from the unrounded close price, so the tolerance is half a cent per unit, plus another half
    cent for rounding the PnL itself.
    """
    status = col("status")
    close_price = col("close_price")
    pnl = col("pnl")
    expected_pnl = ((close_price - col("open_price")) * col("quantity")).cast(
        TOTAL_TYPE
    )
    tolerance = lit(_HALF_CENT_TOLERANCE) * (F.abs(col("quantity").cast("long")) + 1)
    problem = (
        when(~status.isin(OPEN, CLOSED), "unknown_status")
        .when(
            status == OPEN,
            when(close_price.isNotNull() | pnl.isNotNull(), "open_with_result"),
        )
        .when(close_price.isNull() | pnl.isNull(), "closed_without_result")
        .when(F.abs(pnl - expected_pnl) > tolerance, "wrong_pnl")
    )
    return trades.filter(problem.isNotNull()).select(
        "trade_id",
        "symbol",
        "status",
        "pnl",
        expected_pnl.alias("expected_pnl"),
        problem.alias("problem"),
    )


def candle_rollup_audit(
    candle_log: DataFrame,
    sizes: Sequence[str] = ("5m", "1h"),
    volume_tolerance: float = 0.0001,
) -> DataFrame:
    """Return windows of the given ``sizes`` whose stored candle does not match the rollup of the stored 1m candles."""
    minute_candles = latest_revisions(
        filter_by_window_size(candle_log, "1m")
    ).withColumns(
        {
            "tick_count": lit(1),
            "opened_by": col("window_start"),
            "closed_by": col("window_start"),
        }
    )
    rollup_df = merge_candles(
        assign_windows(minute_candles, "window_start", sizes), CANDLE_KEY
    ).alias("rolled")
    stored_df = latest_revisions(
        candle_log.filter(col("window_size").isin(*sizes))
    ).alias("stored")
    problem = (
        when(col("stored.seq").isNull(), "missing")
        .when(col("rolled.tick_count").isNull(), "no_minutes")
        .when(
            reduce(
                operator.or_,
                (
                    col(f"stored.{price}") != col(f"rolled.{price}")
                    for price in PRICE_COLUMNS
                ),
            ),
            "price",
        )
        .when(
            F.abs(col("stored.volume") - col("rolled.volume")) > volume_tolerance,
            "volume",
        )
    )
    comparison_df = rollup_df.join(stored_df, list(CANDLE_KEY), "full").select(
        *CANDLE_KEY,
        problem.alias("problem"),
        coalesce("rolled.tick_count", lit(0)).alias("minute_count"),
        col("stored.close_price").alias("stored_close"),
        col("rolled.close_price").alias("rolled_close"),
    )
    return comparison_df.filter(col("problem").isNotNull())
