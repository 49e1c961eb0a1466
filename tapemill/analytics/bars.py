"""Aggregations beyond fixed-window candles: daily bars, volume bars, gap-filled candles and VWAP."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lead, lit, sequence, when

from tapemill.functions.fixed_point import FixedPoint
from tapemill.functions.times import (
    MINUTE,
    floor_time,
    add_seconds,
    seconds_between,
    utc_date,
)
from tapemill.operators.candles import (
    PRICE_COLUMNS,
    ticks_to_candles,
    ticks_to_candles_by_trade_time,
    latest_revisions,
    merge_candles,
    filter_by_window_size,
)
from tapemill.operators.ordered import OrderedGroups, running_sum


def _filter_valid_trades(ticks: DataFrame) -> DataFrame:
    return ticks.filter((col("price") > 0) & (col("volume") > 0))


def _intraday_minute_window() -> WindowSpec:
    """Return a window over minute-aligned rows by symbol and date, so each partition has at most 1,440 rows."""
    return Window.partitionBy("symbol", utc_date("window_start")).orderBy(
        "window_start"
    )


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks in trade-time order into one bar per symbol and date, with VWAP and the previous close."""
    turnover = F.sum(col("price") * col("volume")).alias("turnover")
    daily_df = merge_candles(
        ticks_to_candles_by_trade_time(_filter_valid_trades(ticks)),
        ["symbol", utc_date("ts").alias("trade_date")],
        turnover,
    )
    return daily_df.select(
        "symbol",
        "trade_date",
        *PRICE_COLUMNS,
        "volume",
        "tick_count",
        (col("turnover") / col("volume")).alias("vwap"),
        lag("close_price")
        .over(Window.partitionBy("symbol").orderBy("trade_date"))
        .alias("previous_close"),
    )


def running_vwap(ticks: DataFrame) -> DataFrame:
    """Compute the per-minute VWAP and the cumulative intraday VWAP for each symbol and minute."""
    minute_df = (
        _filter_valid_trades(ticks)
        .groupBy("symbol", floor_time("ts", MINUTE).alias("window_start"))
        .agg(
            F.sum(col("price") * col("volume")).alias("turnover"),
            F.sum("volume").alias("volume"),
        )
    )
    running_window = _intraday_minute_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        "day_turnover": F.sum("turnover").over(running_window),
        "day_volume": F.sum("volume").over(running_window),
    }
    return minute_df.withColumns(running_totals).select(
        "symbol",
        "window_start",
        (col("turnover") / col("volume")).alias("minute_vwap"),
        (col("day_turnover") / col("day_volume")).alias("day_vwap"),
        "day_volume",
    )


def volume_bars(ticks: DataFrame, bar_volume: int = 5_000) -> DataFrame:
    """Build bars of about ``bar_volume`` each, in arrival order. Ticks are never split, so large ones skip bar numbers.

    Bar numbers are capped at the maximum long value, so all ticks after roughly 10^22 units of volume share one bar.
    """
    tick_volume = FixedPoint.named("own")
    cumulative_volume = FixedPoint.named("so_far")
    trades = _filter_valid_trades(ticks).withColumns(
        FixedPoint.rounded("volume").columns("own")
    )
    running_totals = {
        name: running_sum(part) for name, part in tick_volume.columns("so_far").items()
    }
    bars = merge_candles(
        ticks_to_candles(
            OrderedGroups.of(trades, ["symbol"], ["seq"]).running(**running_totals).rows
        ),
        ["symbol", ((cumulative_volume - tick_volume) // bar_volume).alias("bar_no")],
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        tick_volume.each(F.sum).to_double().alias("exact_volume"),
    )
    volume = col("exact_volume").alias("volume")
    return bars.select(
        "symbol", "bar_no", *PRICE_COLUMNS, volume, "tick_count", "first_ts", "last_ts"
    )


def fill_candle_gaps(candle_log: DataFrame) -> DataFrame:
    """Forward-fill missing 1m candles with the previous close, between each symbol's first and last candle of a date."""
    aligned_df = filter_by_window_size(candle_log, "1m").filter(
        col("window_start") == floor_time("window_start", MINUTE)
    )
    minutes_to_next = (
        seconds_between(
            "window_start", lead("window_start").over(_intraday_minute_window())
        )
        / MINUTE
    )
    stale_minutes = col("stale_minutes")
    is_filled = col("stale_minutes") > 0
    return (
        latest_revisions(aligned_df)
        .withColumn("quiet_minutes", coalesce(minutes_to_next.cast("int") - 1, lit(0)))
        .withColumn("stale_minutes", explode(sequence(lit(0), "quiet_minutes")))
        .select(
            "symbol",
            add_seconds("window_start", stale_minutes * MINUTE).alias("window_start"),
            *(
                when(is_filled, col("close_price")).otherwise(col(price)).alias(price)
                for price in PRICE_COLUMNS
            ),
            when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
            is_filled.alias("filled"),
            "stale_minutes",
        )
    )
