"""OHLCV candle aggregation.

All candles are built by converting each tick to a single-tick candle and merging the results. ``opened_by`` and
``closed_by`` store the sort keys of a candle's first and last tick, which makes merging associative. This allows
partial aggregation before a shuffle, rolling small windows up into larger ones, and incremental updates in a stream.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    unix_seconds,
    xxhash64,
)

from tapemill.functions.times import (
    floor_time,
    add_seconds,
    size_seconds,
    time_sort_key,
)
from tapemill.operators.distribution import (
    repartition_for_aggregation,
    repartition_by_row_count,
)
from tapemill.operators.ordered import OrderedGroups
from tapemill.schemas import OHLCV_FIELDS, TEXT, TIME, record

WINDOW_SIZES = ("1m", "5m", "1h")

SERIES_KEY = ("symbol", "window_size")
CANDLE_KEY = (*SERIES_KEY, "window_start")
WINDOW_COLUMNS = ("window_size", "window_start", "window_end")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
CANDLE_SCHEMA = record(
    symbol=TEXT, window_size=TEXT, window_start=TIME, window_end=TIME, **OHLCV_FIELDS
)
CANDLE_COLUMNS = tuple(CANDLE_SCHEMA.names)
MERGED_COLUMNS = (*PRICE_COLUMNS, "volume", "tick_count", "opened_by", "closed_by")


def ticks_to_candles(ticks_df: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Convert each tick to a single-tick candle. ``order`` determines the open and close ticks when candles merge."""
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    return ticks_df.withColumns(
        {
            **dict.fromkeys(PRICE_COLUMNS, col("price")),
            "tick_count": lit(1),
            "opened_by": sort_key,
            "closed_by": sort_key,
        }
    )


def ticks_to_candles_by_trade_time(ticks_df: DataFrame) -> DataFrame:
    """Convert ticks to single-tick candles ordered by trade time, then arrival, so late ticks merge correctly."""
    return ticks_to_candles(
        ticks_df.withColumn("_order", time_sort_key("ts", "seq")), ["_order"]
    )


def merge_candles(
    partial_candles_df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial candles into one candle per ``keys`` group, also computing any ``extra_aggs``."""
    return partial_candles_df.groupBy(*keys).agg(
        min_by("open_price", "opened_by").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "closed_by").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
        F.min("opened_by").alias("opened_by"),
        F.max("closed_by").alias("closed_by"),
        *extra_aggs,
    )


def validate_window_sizes(sizes: Sequence[str]) -> None:
    """Raise if ``sizes`` is empty, has an unknown label, or has duplicates, which would double-count ticks."""
    if not sizes or len({size_seconds(size) for size in sizes}) < len(sizes):
        raise ValueError(f"Give one or more different window sizes, not {list(sizes)}.")


def get_base_window_seconds(sizes: Sequence[str]) -> int:
    """Return the longest window duration, in seconds, that evenly divides all ``sizes``."""
    validate_window_sizes(sizes)
    return math.gcd(*map(size_seconds, sizes))


def assign_windows(df: DataFrame, time_col: str, sizes: Sequence[str]) -> DataFrame:
    """Explode each row into one row per size, with the ``WINDOW_COLUMNS`` of the window containing its timestamp."""

    def build_window_struct(size: str) -> Column:
        start = floor_time(time_col, size_seconds(size))
        end = add_seconds(start, size_seconds(size))
        return struct(
            lit(size).alias("window_size"),
            start.alias("window_start"),
            end.alias("window_end"),
        )

    return df.select(
        *df.drop(*WINDOW_COLUMNS).columns,
        inline(array(*map(build_window_struct, sizes))),
    )


def build_ohlcv_candles(
    ticks_df: DataFrame,
    size: str,
    time_col: str = "ts",
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Aggregate ticks into one candle per symbol and non-empty epoch-aligned window. Supports batch and streaming."""
    seconds = size_seconds(size)
    candles_df = merge_candles(
        ticks_to_candles(ticks_df, order),
        ["symbol", floor_time(time_col, seconds).alias("window_start")],
    )
    windowed_df = candles_df.withColumns(
        {"window_size": lit(size), "window_end": add_seconds("window_start", seconds)}
    )
    return windowed_df.select(*CANDLE_COLUMNS, "tick_count")


def multi_resolution_candles(
    ticks_df: DataFrame, sizes: Sequence[str] = WINDOW_SIZES, time_col: str = "ts"
) -> DataFrame:
    """Build candles of all ``sizes`` from a single aggregation of the ticks; open and close follow arrival order.

    The ticks should be cheap to scan: a first pass estimates the candle count to choose the number of partitions.
    """
    keys = ["symbol", "_start"]
    bucketed_df = ticks_to_candles(ticks_df).withColumn(
        "_start", floor_time(time_col, get_base_window_seconds(sizes))
    )
    approx_count = bucketed_df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    base_df = merge_candles(
        repartition_for_aggregation(bucketed_df, keys, approx_count), keys
    )
    # No window crosses a span boundary, so each base candle is shuffled once, before it is exploded for every size.
    span_id = floor(unix_seconds("_start") / float(math.lcm(*map(size_seconds, sizes))))
    partitioned_df = repartition_by_row_count(
        base_df.withColumn("_span", F.hash("symbol", span_id)),
        ["_span"],
        approx_count * len(sizes),
    )
    candles_df = merge_candles(
        assign_windows(partitioned_df, "_start", sizes),
        ["symbol", "_span", *WINDOW_COLUMNS],
    )
    return candles_df.select(*CANDLE_COLUMNS, "tick_count")


def latest_revisions(candles: DataFrame) -> DataFrame:
    """Deduplicate a candle log, keeping the revision with the highest ``seq`` for each candle key."""
    value_cols = [name for name in candles.columns if name not in CANDLE_KEY]
    return candles.groupBy(*CANDLE_KEY).agg(
        *(max_by(name, "seq").alias(name) for name in value_cols)
    )


def filter_by_window_size(candles: DataFrame, size: str) -> DataFrame:
    return candles.filter(col("window_size") == size)


def priced(candles: DataFrame) -> DataFrame:
    """Filter to candles with a positive close price, which is required to compute returns."""
    return candles.filter(col("close_price") > 0)


def build_time_ordered_series(candles: DataFrame) -> OrderedGroups:
    """Build one time-ordered series per symbol and window size. Expects one candle per window."""
    return OrderedGroups.of(candles, SERIES_KEY, ["window_start"])


def build_latest_revision_series(candle_log_df: DataFrame) -> OrderedGroups:
    """Build one time-ordered series per symbol and window size from the latest revision of each candle."""
    return build_time_ordered_series(candle_log_df).transform(latest_revisions)


def build_arrival_ordered_series(candle_log_df: DataFrame) -> OrderedGroups:
    """Build one series per symbol and window size with every revision in arrival order, as a live consumer reads it."""
    return OrderedGroups.of(candle_log_df, SERIES_KEY, ["seq"])
