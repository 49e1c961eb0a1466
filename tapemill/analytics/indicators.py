"""Technical indicators on candle series: Bollinger bands, volatility, tail risk and top movers."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lit,
    log,
    percentile_approx,
    pmod,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    unix_micros,
    when,
)

from tapemill.analytics.traffic import QUANTILE_ACCURACY
from tapemill.functions.times import HOUR, MICROS_PER_SECOND, add_seconds, utc_date
from tapemill.operators.candles import (
    CANDLE_KEY,
    SERIES_KEY,
    build_latest_revision_series,
    latest_revisions,
    filter_by_window_size,
    priced,
)
from tapemill.operators.ordered import OrderedGroups


def with_previous_candle(
    series: OrderedGroups, within: tuple[str, ...] = ()
) -> OrderedGroups:
    """Add ``previous_start`` and ``growth`` (close divided by previous close). Close prices must be positive."""

    def with_lag_columns(candles: DataFrame, window: WindowSpec) -> DataFrame:
        growth = col("close_price") / lag("close_price").over(window)
        return candles.withColumns(
            {"previous_start": lag("window_start").over(window), "growth": growth}
        )

    return series.with_neighbours(with_lag_columns, before=1, within=within)


def hourly_growth(candle_log: DataFrame) -> DataFrame:
    """Return the 1h candles that have a candle starting exactly one hour earlier, with ``growth`` relative to it."""
    offset_in_hour = pmod(unix_micros("window_start"), lit(HOUR * MICROS_PER_SECOND))
    series = build_latest_revision_series(
        priced(filter_by_window_size(candle_log, "1h"))
    )
    lagged_series = with_previous_candle(
        series.transform(lambda df: df.withColumn("_phase", offset_in_hour)),
        ("_phase",),
    )
    return lagged_series.rows.filter(
        add_seconds("previous_start", HOUR) == col("window_start")
    )


def hourly_returns(candle_log: DataFrame) -> DataFrame:
    """Compute ``log_return`` as the natural logarithm of each ``hourly_growth`` ratio."""
    return hourly_growth(candle_log).select(
        "symbol", "window_start", log("growth").alias("log_return")
    )


def moving_average_bands(
    series: OrderedGroups, period: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger bands: the mean of the last ``period`` closes +/- ``num_stddevs`` population standard deviations."""

    def with_rolling_stats(candles: DataFrame, window: WindowSpec) -> DataFrame:
        rolling_window = window.rowsBetween(1 - period, Window.currentRow)
        return candles.withColumns(
            {
                "is_full": row_number().over(window) >= period,
                "middle_band": avg("close_price").over(rolling_window),
                "spread": stddev_pop("close_price").over(rolling_window) * num_stddevs,
            }
        )

    middle = col("middle_band")
    spread = col("spread")
    bands = (
        middle,
        (middle + spread).alias("upper_band"),
        (middle - spread).alias("lower_band"),
    )
    full_windows_df = series.with_neighbours(
        with_rolling_stats, before=period - 1
    ).rows.filter("is_full")
    return full_windows_df.select(*CANDLE_KEY, "close_price", *bands)


def realized_volatility(candle_log: DataFrame, size: str = "5m") -> DataFrame:
    """Compute the root sum of squared intraday log returns and the largest absolute one, per symbol and date."""
    log_return = log("growth")
    return (
        with_previous_candle(
            build_latest_revision_series(
                priced(filter_by_window_size(candle_log, size))
            )
        )
        .rows.filter(utc_date("previous_start") == utc_date("window_start"))
        .groupBy("symbol", utc_date("window_start").alias("trade_date"))
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def return_tail_quantiles(series: OrderedGroups, min_returns: int = 50) -> DataFrame:
    """Compute value at risk per series: the worst candle-to-candle return and approximate 1% and 5% quantiles."""
    simple_return = col("growth") - 1
    quantiles = percentile_approx(simple_return, [0.01, 0.05], QUANTILE_ACCURACY)
    return (
        with_previous_candle(series.transform(priced))
        .rows.groupBy(*SERIES_KEY)
        .agg(
            count(simple_return).alias("return_count"),
            F.min(simple_return).alias("worst_return"),
            quantiles[0].alias("p01_return"),
            quantiles[1].alias("p05_return"),
        )
        .filter(col("return_count") >= min_returns)
    )


def top_movers(candle_log: DataFrame, size: str = "1h", top_n: int = 5) -> DataFrame:
    """Return the top gainers and losers per window. Each task keeps only its local top N before the shuffle."""
    ratio = col("price_ratio")
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    rank_window = Window.partitionBy("window_start", "direction").orderBy(
        sort_key, "symbol"
    )
    return (
        latest_revisions(priced(filter_by_window_size(candle_log, size)))
        .filter(col("open_price") > 0)
        .withColumn("price_ratio", try_divide("close_price", "open_price"))
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "up").otherwise("down"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "window_start",
            "direction",
            "place",
            "symbol",
            "price_ratio",
            "close_price",
            "volume",
        )
    )
