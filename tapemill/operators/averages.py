"""Simple moving averages (SMAs) of candle closes and their crossover signals.

Window frames are row-based, not time-based. Closes are rounded to six decimals and summed exactly, and the averages are
compared by cross-multiplying their sums: with doubles, rounding error would cause false crossovers on a flat series.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, signum, when

from tapemill.functions.fixed_point import FixedPoint
from tapemill.operators.ordered import OrderedGroups, running_count
from tapemill.schemas import BUY, SELL


@dataclass(frozen=True)
class SmaPeriods:
    """The short and long SMA periods, and the warm-up behavior.

    With ``zero_warm_up`` an average is 0 until its frame is full, so candle number ``long`` can signal against the
    previous long average of 0. Without it the average is null, and the first signal can come one candle later.
    """

    short: int = 20
    long: int = 50
    zero_warm_up: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.short < self.long:
            raise ValueError(
                "The short period must be positive and below the long period."
            )


DEFAULT_PERIODS = SmaPeriods()


def with_trailing_sums(
    candles_df: DataFrame, window: WindowSpec, lengths: Iterable[int]
) -> DataFrame:
    """Add the row number ``_place`` and an exact rolling sum of closes per length, which is 0 until its frame is full.

    Each sum is the difference of two running totals, so its cost is nearly independent of its length. Only closes that
    would overflow those totals are summed over a sliding frame, which keeps them from affecting later frames.
    """
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_total = FixedPoint.rounded("close_price").each(
        lambda part: F.sum(part).over(cumulative_frame), lambda overflow: overflow
    )

    def build_trailing_sum(length: int) -> dict[str, Column]:
        is_full = col("_place") >= length
        frame = window.rowsBetween(1 - length, Window.currentRow)
        return (
            FixedPoint.named("_total")
            .each(
                lambda total: when(
                    is_full, total - lag(total, length, 0).over(window)
                ).otherwise(0),
                lambda overflow: when(is_full, F.sum(overflow).over(frame)),
            )
            .columns(f"_last_{length}")
        )

    sum_cols = {
        name: column
        for length in lengths
        for name, column in build_trailing_sum(length).items()
    }
    running_cols = {
        "_place": F.row_number().over(window),
        **running_total.columns("_total"),
    }
    return candles_df.withColumns(running_cols).withColumns(sum_cols)


def _last(length: int) -> FixedPoint:
    return FixedPoint.named(f"_last_{length}")


def _mask_warm_up(value: Column, length: int, periods: SmaPeriods) -> Column:
    return value if periods.zero_warm_up else when(col("_place") >= length, value)


def trend(periods: SmaPeriods) -> Column:
    """Return 1, 0 or -1 if the short SMA is above, equal to or below the long SMA. Requires ``with_trailing_sums``."""
    scaled_diff = (
        _last(periods.short) * periods.long - _last(periods.long) * periods.short
    )
    return _mask_warm_up(
        signum(scaled_diff.to_double()).cast("int"), periods.long, periods
    )


def crossover_signal(previous_trend: Column, current_trend: Column) -> Column:
    """Return BUY or SELL if the trend changes sign, otherwise null. A change to or from 0 is not a crossover."""
    is_bullish = (previous_trend < 0) & (current_trend > 0)
    is_bearish = (previous_trend > 0) & (current_trend < 0)
    return when(is_bullish, BUY).when(is_bearish, SELL)


def _with_moving_averages(
    candles_df: DataFrame, window: WindowSpec, periods: SmaPeriods
) -> DataFrame:
    return with_trailing_sums(candles_df, window, [periods.short, periods.long]).select(
        *candles_df.columns,
        "_place",
        _mask_warm_up(
            _last(periods.short) / periods.short, periods.short, periods
        ).alias("sma_short"),
        _mask_warm_up(_last(periods.long) / periods.long, periods.long, periods).alias(
            "sma_long"
        ),
        trend(periods).alias("trend"),
    )


def moving_averages(
    series: OrderedGroups, periods: SmaPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Add ``candle_no``, ``sma_short``, ``sma_long`` and ``trend``, which is null until the long SMA has warmed up."""
    sma_series = series.running(candle_no=running_count()).with_neighbours(
        lambda df, window: _with_moving_averages(df, window, periods).drop("_place"),
        before=periods.long - 1,
    )
    return sma_series.rows.withColumn(
        "trend", when(col("candle_no") >= periods.long, col("trend"))
    )


def with_crossovers(
    series: OrderedGroups, periods: SmaPeriods = DEFAULT_PERIODS
) -> OrderedGroups:
    """Add both SMAs and ``signal_type``, which is null on candles without a crossover.

    ``warm_up`` flags the first candle with a full long SMA frame, where a signal is not a true crossover.
    """

    def with_signals(candles_df: DataFrame, window: WindowSpec) -> DataFrame:
        row_number = col("_place")
        signal = crossover_signal(lag("trend").over(window), col("trend"))
        signal_cols = {
            "signal_type": when(row_number >= periods.long, signal),
            "warm_up": row_number == periods.long,
        }
        return (
            _with_moving_averages(candles_df, window, periods)
            .withColumns(signal_cols)
            .drop("_place", "trend")
        )

    return series.with_neighbours(with_signals, before=periods.long)


def sma_crossovers(
    series: OrderedGroups, periods: SmaPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Return all candles with their SMAs and crossover signals."""
    return with_crossovers(series, periods).rows


def to_signal_events(crossovers_df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Return one signal event per crossover, to be executed at the candle's close, retaining the ``keep`` columns."""
    return crossovers_df.filter(col("signal_type").isNotNull()).select(
        *keep,
        "symbol",
        "window_size",
        "signal_type",
        col("close_price").alias("execute_price"),
        "sma_short",
        "sma_long",
        col("window_end").alias("ts"),
    )
