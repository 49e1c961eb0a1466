"""Data quality checks for feed completeness, timeliness and price outliers."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    when,
)

from tapemill.functions.numbers import compare_as_decimals
from tapemill.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    add_seconds,
    seconds_between,
    utc_date,
)
from tapemill.operators.candles import WINDOW_SIZES
from tapemill.operators.frames import OTHER, PING, TRADE, UNREADABLE, classify_frames
from tapemill.operators.lateness import WatermarkPolicy, late_ticks
from tapemill.operators.ordered import OrderedGroups

# Ticks have no event id, so ticks that match on these columns are treated as the same trade.
TRADE_DEDUP_KEY = ("symbol", "price", "volume", "ts")

GRACE_PERIODS_SECONDS = (0, 1, 5, 30, 300, 3600)


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the first arrival of each trade and its occurrence count as ``copies``."""
    trades = ticks.groupBy(*TRADE_DEDUP_KEY).agg(
        F.min("seq").alias("seq"),
        min_by("sent_at", "seq").alias("sent_at"),
        count("*").alias("copies"),
    )
    return trades.select("seq", *TRADE_DEDUP_KEY, "sent_at", "copies")


def _with_gaps(stretches: DataFrame, window: WindowSpec) -> DataFrame:
    return stretches.withColumn(
        "gap", seconds_between(lag("last").over(window), "first")
    )


def _longest_gaps(frames: DataFrame) -> DataFrame:
    """Return the longest gap between frames per hour.

    Gaps within an hour are computed per hour; the gap leading into each hour is computed from the hourly aggregates.
    """
    arrivals_df = frames.select(
        "hour_start",
        col("received_at").alias("first"),
        col("received_at").alias("last"),
    )
    hourly_df = (
        OrderedGroups.of(arrivals_df, ["hour_start"], ["first"])
        .transform(lambda df: df.distinct())
        .with_neighbours(_with_gaps, before=1)
        .rows.groupBy("hour_start")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("gap").alias("inner_gap"),
        )
    )
    gaps_df = (
        OrderedGroups.single(hourly_df, ["hour_start"])
        .with_neighbours(_with_gaps, before=1)
        .rows
    )
    return gaps_df.select(
        "hour_start",
        greatest("inner_gap", "gap", lit(0.0)).alias("longest_gap_seconds"),
    )


def feed_health(frames: DataFrame) -> DataFrame:
    """Report frame counts by type, the total element count and the longest gap for each capture hour."""
    frames_with_hour = frames.withColumn("hour_start", floor_time("received_at", HOUR))
    frame_types = (TRADE, PING, OTHER, UNREADABLE)
    type_counts = [
        count_if(col("frame_type") == name).alias(f"{name}_frames")
        for name in frame_types
    ]
    counts_df = (
        classify_frames(frames_with_hour)
        .select("hour_start", "frame_no", "frame_type", "element_count")
        .distinct()
        .groupBy("hour_start")
        .agg(*type_counts, F.sum("element_count").alias("element_count"))
    )
    return counts_df.join(_longest_gaps(frames_with_hour), "hour_start")


def watchlist_coverage(watchlist: DataFrame, ticks: DataFrame) -> DataFrame:
    """Classify each symbol as ``active``, ``silent`` (subscribed, no ticks) or ``unlisted`` (not on the watchlist)."""
    activity_df = (
        ticks.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("tick_count"),
            count_distinct(utc_date("sent_at")).alias("active_days"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    listed_df = watchlist.select("symbol").distinct().withColumn("listed", lit(True))
    coverage = (
        when(col("listed").isNull(), "unlisted")
        .when(col("tick_count") == 0, "silent")
        .otherwise("active")
    )
    return (
        activity_df.join(listed_df, "symbol", "full")
        .fillna(0, ["tick_count", "active_days"])
        .select(
            "symbol",
            coverage.alias("coverage"),
            "tick_count",
            "active_days",
            "last_sent_at",
        )
    )


def grace_period_losses(
    ticks: DataFrame,
    sizes: Sequence[str] = WINDOW_SIZES,
    grace_periods: Sequence[int] = GRACE_PERIODS_SECONDS,
) -> DataFrame:
    """Count the late ticks that trade-time candles would drop, and the candles affected, per size and grace period."""
    grace_seconds = explode(lit(list(grace_periods)))
    dropped_counts_df = (
        late_ticks(ticks, sizes, WatermarkPolicy("ts", "symbol", min(grace_periods)))
        .withColumn("grace_seconds", grace_seconds)
        .filter(add_seconds("window_end", col("grace_seconds")) <= col("clock"))
        .groupBy("window_size", "grace_seconds")
        .agg(
            count("*").alias("dropped_ticks"),
            count_distinct("symbol", "window_start").alias("affected_candles"),
        )
    )
    combinations_df = (
        ticks.agg(count("*").alias("total_ticks"))
        .withColumn("window_size", explode(lit(list(sizes))))
        .withColumn("grace_seconds", grace_seconds)
    )
    return combinations_df.join(
        dropped_counts_df, ["window_size", "grace_seconds"], "left"
    ).fillna(0)


def candle_clock_differences(ticks: DataFrame) -> DataFrame:
    """Return the 1m windows whose ticks differ between trade time (``ts``) and record time (``sent_at``)."""
    minute_cols = floor_time("ts", MINUTE).alias("traded"), floor_time(
        "sent_at", MINUTE
    ).alias("recorded")
    preaggregated_df = ticks.groupBy("symbol", *minute_cols).agg(
        count("*").alias("ticks"),
        F.max("seq").alias("seq"),
        max_by("price", "seq").alias("price"),
    )
    in_trade_window = col("traded") == col("window_start")
    in_record_window = col("recorded") == col("window_start")

    def count_ticks(condition: Column) -> Column:
        return F.sum(when(condition, col("ticks")).otherwise(0))

    def close_price(condition: Column) -> Column:
        return max_by("price", when(condition, col("seq")))

    return (
        preaggregated_df.withColumn(
            "window_start", explode(array_distinct(array("traded", "recorded")))
        )
        .groupBy("symbol", "window_start")
        .agg(
            count_ticks(in_trade_window).alias("trade_time_ticks"),
            count_ticks(in_record_window).alias("record_time_ticks"),
            count_ticks(in_trade_window & in_record_window).alias("shared_ticks"),
            close_price(in_trade_window).alias("trade_time_close"),
            close_price(in_record_window).alias("record_time_close"),
        )
        .filter(col("shared_ticks") < greatest("trade_time_ticks", "record_time_ticks"))
    )


def price_spikes(
    ticks: DataFrame, lookback: int = 21, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return ticks whose relative deviation from the median of the previous ``lookback`` prices exceeds ``tolerance``."""
    if lookback < 1 or lookback % 2 == 0:
        raise ValueError(
            "The lookback must be a positive odd number, so that the median is one of the prices."
        )

    lag_cols = [f"_price_{offset}_before" for offset in range(1, lookback + 1)]

    def with_lagged_prices(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                name: lag("price", offset).over(window)
                for offset, name in enumerate(lag_cols, 1)
            }
        )

    # Prefilter: the median lies between the min and max of any majority of the prices. This rules out nearly all ticks
    # using doubles, with a margin for rounding error, so only the remaining candidates need a sort and exact arithmetic.
    majority_cols = [lag_cols[0], *lag_cols[: lookback // 2 + 1]]
    max_deviation = greatest(
        greatest(*majority_cols) - col("price"), col("price") - least(*majority_cols)
    )
    is_candidate = max_deviation + 1e-5 > F.abs("price") * float(
        tolerance / (1 + tolerance)
    )
    median = sort_array(array(*lag_cols))[lookback // 2]
    is_spike = compare_as_decimals(
        lambda price, baseline: F.abs(price - baseline) > F.abs(baseline) * tolerance,
        col("price"),
        median,
    )
    return (
        OrderedGroups.of(
            ticks.select("seq", "symbol", "ts", "price"), ["symbol"], ["ts", "seq"]
        )
        .with_neighbours(with_lagged_prices, before=lookback)
        .rows.filter(col(lag_cols[-1]).isNotNull() & when(is_candidate, is_spike))
        .select(
            "seq", "symbol", "ts", "price", F.round(median, 6).alias("median_price")
        )
    )
