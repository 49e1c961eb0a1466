"""Backtests of the strategy under different SMA periods, lot matching rules and slippage."""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    isnull,
    lag,
    least,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tapemill.functions.numbers import compare_as_decimals, fits_money_type, sum_where
from tapemill.functions.times import utc_date, utc_week_start
from tapemill.operators.averages import (
    DEFAULT_PERIODS,
    SmaPeriods,
    crossover_signal,
    trend,
    with_crossovers,
    with_trailing_sums,
)
from tapemill.operators.candles import (
    SERIES_KEY,
    build_latest_revision_series,
    filter_by_window_size,
)
from tapemill.operators.ledger import (
    DISCARDED,
    LOT_QUANTITY,
    execute_signals,
    realized_pnl,
)
from tapemill.operators.ordered import (
    OrderedGroups,
    running_count,
    running_min,
    running_sum,
)
from tapemill.schemas import (
    BUY,
    EXACT_TYPE,
    PRICE_TYPE,
    SELL,
    TOTAL_TYPE,
    TRADE_CLOSED,
    TRADE_OPENED,
    VALUE_TYPE,
)
from tapemill.session import run_concurrently, materialize

PERIOD_GRID = tuple(
    SmaPeriods(short, long, zero_warm_up=False)
    for short in (5, 10, 20)
    for long in (30, 50, 100)
)
SLIPPAGES_BPS = (0, 5, 25)

MATCHING_RULES = {
    "lifo": {"rule": "lifo"},
    "fifo": {"rule": "fifo"},
    "lifo_per_size": {"rule": "lifo", "book_by": SERIES_KEY},
}

_PERIOD_COLUMNS = ("short_period", "long_period")
_BASIS_POINT = Decimal("0.0001")


def _period_columns(periods: SmaPeriods) -> list[Column]:
    return [
        lit(periods.short).alias("short_period"),
        lit(periods.long).alias("long_period"),
    ]


def _backtest_grid(series: OrderedGroups, grid: Sequence[SmaPeriods]) -> DataFrame:
    """Return the lots for each series and period pair. All pairs share one sort; only signal rows are exploded.

    A closed lot has a null ``pnl`` only if a price has more than 22 digits.
    """
    sma_lengths = sorted(
        {length for periods in grid for length in (periods.short, periods.long)}
    )

    def with_trends(candles: DataFrame, window: WindowSpec) -> DataFrame:
        trends_df = with_trailing_sums(candles, window, sma_lengths).withColumn(
            "trends", array(*map(trend, grid))
        )
        return trends_df.withColumn("previous", lag("trends").over(window))

    candidate_signals = [
        struct(
            *_period_columns(periods),
            crossover_signal(col("previous")[i], col("trends")[i]).alias("signal_type"),
        )
        for i, periods in enumerate(grid)
    ]
    signals = (
        series.with_neighbours(with_trends, before=max(sma_lengths))
        .rows.filter(col("trends") != col("previous"))
        .withColumnsRenamed({"window_start": "ts", "close_price": "execute_price"})
        .select(
            *SERIES_KEY, "seq", "ts", "execute_price", inline(array(*candidate_signals))
        )
        .filter(col("signal_type").isNotNull())
    )
    executions = execute_signals(
        materialize(signals), book_by=[*SERIES_KEY, *_PERIOD_COLUMNS]
    ).rows
    entry_price = col("opening.execute_price")
    exit_price = col("closing.execute_price")
    return executions.filter(col("action") == TRADE_OPENED).select(
        *SERIES_KEY,
        *_PERIOD_COLUMNS,
        col("closing.ts").alias("closed_at"),
        compare_as_decimals(operator.gt, exit_price, entry_price).alias("won"),
        (
            (exit_price.try_cast(EXACT_TYPE) - entry_price.try_cast(EXACT_TYPE))
            * col("quantity")
        ).alias("pnl"),
    )


def _total_pnl() -> Column:
    """Sum the PnL of a group's closed lots, returning null on decimal overflow."""
    return when(
        count("pnl") == count("closed_at"),
        zeroifnull(F.sum("pnl")).try_cast(EXACT_TYPE),
    ).alias("pnl")


def sma_parameter_sweep(
    series: OrderedGroups, grid: Sequence[SmaPeriods] = PERIOD_GRID
) -> DataFrame:
    """Backtest each series and period pair independently, and aggregate the lots at unrounded prices."""
    return (
        _backtest_grid(series, grid)
        .groupBy(*SERIES_KEY, *_PERIOD_COLUMNS)
        .agg(
            count("*").alias("lots_opened"),
            count("closed_at").alias("lots_closed"),
            count_if("won").alias("wins"),
            _total_pnl(),
        )
    )


def walk_forward_selection(
    candle_log: DataFrame, size: str = "1m", grid: Sequence[SmaPeriods] = PERIOD_GRID
) -> DataFrame:
    """For each symbol and week, select the prior week's most profitable period pair and report its out-of-sample PnL."""
    candles = filter_by_window_size(candle_log, size)
    weekly_pnl_df = (
        _backtest_grid(build_latest_revision_series(candles), grid)
        .groupBy(
            "symbol", *_PERIOD_COLUMNS, utc_week_start("closed_at").alias("week_start")
        )
        .agg(_total_pnl(), lit(True).alias("traded"))
    )
    weeks_df = candles.select(
        "symbol", utc_week_start("window_start").alias("week_start")
    ).distinct()
    week_window = Window.partitionBy("symbol", *_PERIOD_COLUMNS).orderBy("week_start")
    best_periods = F.min(
        struct(
            isnull("prior_pnl"),
            -col("prior_pnl"),
            *_PERIOD_COLUMNS,
            "prior_pnl",
            "week_pnl",
        )
    )
    return (
        weeks_df.select(
            "*", inline(array(*(struct(*_period_columns(periods)) for periods in grid)))
        )
        .join(weekly_pnl_df, ["symbol", *_PERIOD_COLUMNS, "week_start"], "left")
        .withColumn("week_pnl", when(col("traded"), col("pnl")).otherwise(0))
        .withColumns(
            {
                "prior_pnl": lag("week_pnl").over(week_window),
                "prior_week": lag("week_start").over(week_window),
            }
        )
        .filter(date_add("prior_week", 7) == col("week_start"))
        .groupBy("symbol", "week_start")
        .agg(best_periods.alias("best"))
        .select(
            "symbol",
            "week_start",
            "best.short_period",
            "best.long_period",
            "best.prior_pnl",
            "best.week_pnl",
        )
    )


def lot_matching_comparison(signals: DataFrame) -> DataFrame:
    """Compare lot counts and PnL per symbol across the ``MATCHING_RULES``."""
    is_close = col("action") == TRADE_CLOSED
    is_still_open = col("closing").isNull()

    def evaluate_rule(rule_name: str) -> DataFrame:
        executions = realized_pnl(
            execute_signals(signals, **MATCHING_RULES[rule_name]).rows
        )
        return executions.groupBy("symbol", lit(rule_name).alias("matching_rule")).agg(
            count_if(is_close).alias("lots_closed"),
            count_if(is_still_open).alias("lots_open"),
            count_if(col("action") == DISCARDED).alias("discarded_sells"),
            sum_where(is_close, col("pnl"), TOTAL_TYPE).alias("realized_pnl"),
            sum_where(
                is_still_open, col("quantity") * col("open_price"), TOTAL_TYPE
            ).alias("open_cost"),
        )

    results = run_concurrently(
        signals.sparkSession, *(partial(evaluate_rule, name) for name in MATCHING_RULES)
    )
    return reduce(DataFrame.union, results)


def slippage_costs(
    executions: DataFrame, slippages_bps: Sequence[int] = SLIPPAGES_BPS
) -> DataFrame:
    """Compute realized PnL per symbol and slippage level, applying the slippage to both entry and exit prices."""
    slippage_rate = col("slippage_bps").cast("decimal(5,0)") * _BASIS_POINT
    unit_cost = F.round(col("entry_price") * (1 + slippage_rate), 2).cast(
        "decimal(12,2)"
    )
    unit_pnl = (col("exit_price") * (1 - slippage_rate) - unit_cost).cast(
        "decimal(22,10)"
    )
    pnl = F.round(unit_pnl * col("quantity"), 2)
    return (
        realized_pnl(executions.filter(col("action") == TRADE_CLOSED))
        .withColumn("slippage_bps", explode(lit(list(slippages_bps))))
        .groupBy("symbol", "slippage_bps")
        .agg(
            count("*").alias("closed_lots"),
            count_if(pnl > 0).alias("wins"),
            F.sum(pnl).cast(TOTAL_TYPE).alias("realized_pnl"),
        )
    )


def _daily_pnl(series: OrderedGroups, periods: SmaPeriods, quantity: int) -> DataFrame:
    """Compute daily PnL per series for the strategy and for holding one lot, excluding the long SMA's warm-up."""
    signal = col("signal_type")
    close = col("close_price").cast(PRICE_TYPE)
    # A SELL with no open lots pushes the net count to a new minimum, which becomes the baseline for counting lots.
    open_lots = col("net") - least("lowest_net", lit(0))

    def with_lag_columns(candles: DataFrame, window: WindowSpec) -> DataFrame:
        lot_pnl = (close - lag(close).over(window)) * quantity
        return candles.withColumns(
            {"gain": lot_pnl, "lots_before": lag(open_lots).over(window)}
        )

    return (
        with_crossovers(series, periods)
        .running(
            place=running_count(),
            net=running_sum(
                when(signal == BUY, 1).when(signal == SELL, -1).otherwise(0)
            ),
        )
        .running(lowest_net=running_min("net"))
        .with_neighbours(with_lag_columns, before=1)
        .rows.filter(col("place") > periods.long)
        .groupBy(*SERIES_KEY, utc_date("window_start"))
        .agg(
            F.sum(col("gain") * col("lots_before")).alias("strategy"),
            F.sum("gain").alias("hold"),
            count_if(open_lots > 0).alias("invested"),
            count("*").alias("candles"),
        )
    )


def strategy_vs_buy_and_hold(
    candle_log: DataFrame,
    periods: SmaPeriods = DEFAULT_PERIODS,
    quantity: int = LOT_QUANTITY,
) -> DataFrame:
    """Compare total PnL and daily Sharpe ratio per series between the crossover strategy and holding one lot.

    The Sharpe ratios are not annualized, and are null unless at least two days have different PnL.
    """

    def sharpe_ratio(pnl_col: str) -> Column:
        ratio = try_divide(
            F.sum(pnl_col).cast("double") / count("*"), stddev_samp(pnl_col)
        )
        return when(F.min(pnl_col) != F.max(pnl_col), ratio).alias(f"{pnl_col}_sharpe")

    pnl_cols = ("strategy", "hold")
    daily_df = _daily_pnl(
        build_latest_revision_series(candle_log.filter(fits_money_type("close_price"))),
        periods,
        quantity,
    )
    return daily_df.groupBy(*SERIES_KEY).agg(
        *(
            F.sum(pnl_col).cast(VALUE_TYPE).alias(f"{pnl_col}_pnl")
            for pnl_col in pnl_cols
        ),
        (F.sum("invested") / F.sum("candles")).alias("invested_share"),
        count("*").alias("day_count"),
        *map(sharpe_ratio, pnl_cols),
    )
