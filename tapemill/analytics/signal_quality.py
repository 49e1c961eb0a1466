"""Price movement analytics for the period after a signal is generated or a lot is opened."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tapemill.functions.times import MINUTE, add_seconds
from tapemill.operators.asof import asof_join
from tapemill.operators.candles import latest_revisions, filter_by_window_size, priced
from tapemill.operators.conform import deduplicate_by_position
from tapemill.operators.ledger import build_lots
from tapemill.operators.ranges import add_first_breakout, add_price_extremes
from tapemill.schemas import BUY, SELL, SIGNALS
from tapemill.session import materialize

HORIZON_MINUTES = (5, 30, 120)
MAX_FILL_DELAY_SECONDS = 5 * MINUTE


def is_directional() -> Column:
    """Check whether a signal is a BUY or SELL with a positive price."""
    return col("signal_type").isin(BUY, SELL) & (col("execute_price") > 0)


def get_directional_signals(signals: DataFrame) -> DataFrame:
    """Return deduplicated directional signals, materialized because ordering them takes multiple passes."""
    return materialize(
        deduplicate_by_position(signals.filter(is_directional()), SIGNALS)
    )


def _signed_return(price_col: str) -> Column:
    """Compute the return from the signal's price, positive if the price moved in the signal's direction."""
    raw_return = col(price_col) / col("execute_price") - 1
    return when(col("signal_type") == BUY, raw_return).otherwise(-raw_return)


def signal_forward_returns(
    signals: DataFrame, candle_log: DataFrame, horizons: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Compute returns per signal and horizon, using the last 1m close after the signal and within the horizon."""
    closes = priced(filter_by_window_size(candle_log, "1m")).select(
        "symbol", "window_end", "seq", "close_price"
    )
    signal_horizons = signals.select(
        "symbol",
        "seq",
        "ts",
        "signal_type",
        "execute_price",
        explode(lit(list(horizons))).alias("horizon_minutes"),
    )
    joined = asof_join(
        signal_horizons,
        add_seconds("ts", col("horizon_minutes") * MINUTE),
        closes,
        "window_end",
        "candle",
    )
    return joined.filter(col("candle.window_end") > col("ts")).select(
        "seq",
        "horizon_minutes",
        "symbol",
        "signal_type",
        col("candle.window_end").alias("priced_at"),
        col("candle.close_price").alias("later_price"),
        _signed_return("candle.close_price").alias("signed_return"),
    )


def trend_confirmed_signals(
    signals: DataFrame, sizes: Sequence[str] = ("1m", "5m"), trend_size: str = "1h"
) -> DataFrame:
    """As-of join each signal of ``sizes`` to its symbol's latest ``trend_size`` signal and flag whether they agree."""
    columns = ["seq", "symbol", "window_size", "signal_type", "ts"]
    trends = filter_by_window_size(signals, trend_size).select(
        "symbol", "ts", "seq", "signal_type"
    )
    short_term_signals = signals.filter(col("window_size").isin(*sizes)).select(
        *columns
    )
    return asof_join(short_term_signals, "ts", trends, "ts", "trend").select(
        *columns,
        col("trend.seq").alias("trend_seq"),
        col("trend.signal_type").alias("trend_type"),
        (col("trend.signal_type") == col("signal_type")).alias("confirmed"),
    )


def signal_fills(
    signals: DataFrame, ticks: DataFrame, within_seconds: int = MAX_FILL_DELAY_SECONDS
) -> DataFrame:
    """Match each signal to the first market trade at or after it and compute slippage against the signal's price."""
    orders = signals.select("symbol", "seq", "ts", "signal_type", "execute_price")
    matched = asof_join(
        orders,
        "ts",
        ticks.select("symbol", "ts", "seq", "price"),
        "ts",
        "tick",
        forward=True,
    )
    return matched.filter(col("tick.ts") <= add_seconds("ts", within_seconds)).select(
        col("seq").alias("signal_seq"),
        "symbol",
        "signal_type",
        "execute_price",
        col("tick.seq").alias("tick_seq"),
        col("tick.ts").alias("fill_ts"),
        col("tick.price").alias("fill_price"),
        (_signed_return("tick.price") * 10_000).alias("slippage_bps"),
    )


def lot_excursions(executions: DataFrame, candle_log: DataFrame) -> DataFrame:
    """Return each lot's highest and lowest price over the 1m candles that started during its holding period."""
    holdings = build_lots(executions).select(
        col("trade_id").alias("open_seq"),
        "symbol",
        "created_at",
        "closed_at",
        col("execute_price").alias("entry_price"),
    )
    return add_price_extremes(
        holdings,
        "open_seq",
        "created_at",
        "closed_at",
        latest_revisions(filter_by_window_size(candle_log, "1m")),
    )


def stop_and_target_hits(
    trades: DataFrame,
    candle_log: DataFrame,
    stop: Decimal = Decimal("0.02"),
    target: Decimal = Decimal("0.04"),
) -> DataFrame:
    """Find the first 1m candle at or after each lot's opening that hits its stop-loss or take-profit threshold."""
    # Rounded prices and thresholds have few enough digits that comparing them as doubles is exact.
    candles = latest_revisions(filter_by_window_size(candle_log, "1m")).withColumns(
        {price_col: F.round(price_col, 6) for price_col in ("low_price", "high_price")}
    )
    thresholds = trades.select(
        "trade_id",
        "symbol",
        "created_at",
        (col("open_price") * (1 - stop)).cast("double").alias("stop"),
        (col("open_price") * (1 + target)).cast("double").alias("target"),
    )
    stop_hit = col("breakout.low_price") <= col("stop")
    target_hit = col("breakout.high_price") >= col("target")
    outcome = (
        when(stop_hit & target_hit, "both")
        .when(stop_hit, "stop")
        .when(target_hit, "target")
        .otherwise("none")
    )
    return add_first_breakout(
        thresholds, "trade_id", "created_at", ("stop", "target"), candles
    ).select(
        "trade_id",
        "symbol",
        outcome.alias("outcome"),
        col("breakout.window_start").alias("hit_at"),
    )
