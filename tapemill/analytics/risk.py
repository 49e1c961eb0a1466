"""Portfolio risk of open positions, estimated by historical simulation on hourly returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct, try_divide, zeroifnull

from tapemill.analytics.indicators import hourly_growth
from tapemill.operators.candles import filter_by_window_size, priced
from tapemill.operators.distribution import broadcast_if_small
from tapemill.operators.ordered import OrderedGroups, running_count
from tapemill.schemas import OPEN
from tapemill.session import materialize


def _exposures(trades: DataFrame, hourly_candles: DataFrame) -> DataFrame:
    last_close = F.max(struct("window_start", "seq", "close_price"))[
        "close_price"
    ].alias("last_close")
    positions = (
        trades.filter(col("status") == OPEN)
        .groupBy("symbol")
        .agg(F.sum("quantity").alias("quantity"))
    )
    priced_positions = positions.join(
        hourly_candles.groupBy("symbol").agg(last_close), "symbol", "left"
    )
    return priced_positions.select(
        "symbol", (col("quantity") * col("last_close")).alias("exposure")
    )


def value_at_risk(
    trades: DataFrame, candle_log: DataFrame, tail_percent: int = 5
) -> DataFrame:
    """Compute ``exposure`` at the last 1h close and ``contribution`` to expected shortfall per symbol with open lots.

    Each historical hour is a scenario, and the tail is the worst ``tail_percent`` of scenarios by portfolio PnL,
    rounded up. ``value_at_risk`` is the smallest loss in the tail and ``expected_shortfall`` is the mean loss, which
    equals the sum of the contributions. All three are null if there are no scenarios.
    """
    hourly_candles = priced(filter_by_window_size(candle_log, "1h"))
    exposures = materialize(_exposures(trades, hourly_candles))
    growth_df = hourly_growth(
        hourly_candles.join(broadcast_if_small(exposures), "symbol")
    )
    pnl = (col("exposure") * (col("growth") - 1)).alias("gain")
    symbol_pnl_df = materialize(growth_df.select("symbol", "window_start", pnl))
    scenarios = materialize(
        symbol_pnl_df.groupBy("window_start").agg(F.sum("gain").alias("gain"))
    )
    scenario_count = scenarios.count()
    tail_size = -(-scenario_count * tail_percent // 100)

    ranked_scenarios = (
        OrderedGroups.single(scenarios, ["gain", "window_start"])
        .running(place=running_count())
        .rows
    )
    tail_scenarios = materialize(ranked_scenarios.filter(col("place") <= tail_size))
    min_tail_loss, mean_tail_loss = tail_scenarios.agg(
        0 - F.max("gain"), 0 - avg("gain")
    ).first()
    tail_pnl_df = symbol_pnl_df.join(
        broadcast_if_small(tail_scenarios.select("window_start")),
        "window_start",
        "left_semi",
    )
    return exposures.join(
        tail_pnl_df.groupBy("symbol").agg(F.sum("gain").alias("gain")), "symbol", "left"
    ).select(
        "symbol",
        "exposure",
        try_divide(0 - zeroifnull("gain"), lit(tail_size)).alias("contribution"),
        lit(scenario_count).cast("long").alias("scenario_count"),
        lit(min_tail_loss).cast("double").alias("value_at_risk"),
        lit(mean_tail_loss).cast("double").alias("expected_shortfall"),
    )
