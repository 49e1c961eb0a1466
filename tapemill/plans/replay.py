"""Replaying the strategy over stored ticks, either from scratch or warm-started from stored candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from tapemill.functions.numbers import fits_money_type
from tapemill.operators.averages import (
    DEFAULT_PERIODS,
    SmaPeriods,
    to_signal_events,
    sma_crossovers,
)
from tapemill.operators.candles import (
    CANDLE_KEY,
    SERIES_KEY,
    WINDOW_SIZES,
    build_latest_revision_series,
    build_time_ordered_series,
    multi_resolution_candles,
)
from tapemill.operators.conform import get_dead_letters_with_overflows, is_valid
from tapemill.operators.distribution import prepare_lookup_table
from tapemill.operators.ledger import LOT_QUANTITY, trade_ledger
from tapemill.schemas import TICKS
from tapemill.session import run_concurrently, materialize
from tapemill.sources.stores import save_table


def replay_ticks(
    tick_log: DataFrame,
    output: str,
    sizes: Sequence[str] = WINDOW_SIZES,
    periods: SmaPeriods = DEFAULT_PERIODS,
    quantity: int = LOT_QUANTITY,
) -> DataFrame:
    """Overwrite the tables ``candles``, ``signals``, ``ledger`` and ``invalid_ticks`` in ``output``; return the ledger.

    Windows use trade time, and no tick is dropped as late. Signals with the same timestamp are executed in ascending
    order of window size.
    """
    valid_ticks = tick_log.filter(is_valid(TICKS) & fits_money_type("price"))
    candles, _ = run_concurrently(
        tick_log.sparkSession,
        lambda: save_table(
            multi_resolution_candles(valid_ticks, sizes), f"{output}/candles"
        ),
        lambda: save_table(
            get_dead_letters_with_overflows(tick_log, TICKS, "price"),
            f"{output}/invalid_ticks",
        ),
    )
    crossovers = sma_crossovers(build_time_ordered_series(candles), periods)
    signals = save_table(
        to_signal_events(crossovers, keep=["window_start"]), f"{output}/signals"
    )
    sequenced_signals = signals.withColumn(
        "seq", unix_seconds("ts") - unix_seconds("window_start")
    )
    return save_table(
        trade_ledger(sequenced_signals, quantity=quantity), f"{output}/ledger"
    )


def warm_start_signals(
    candle_log: DataFrame,
    ticks: DataFrame,
    sizes: Sequence[str] = WINDOW_SIZES,
    periods: SmaPeriods = DEFAULT_PERIODS,
) -> DataFrame:
    """Compute signals for new ticks, seeding each series' moving averages from the stored candles that precede them."""
    columns = [*CANDLE_KEY, "window_end", "close_price"]
    new_candles = materialize(multi_resolution_candles(ticks, sizes).select(*columns))
    cutoffs = prepare_lookup_table(
        new_candles.groupBy(*SERIES_KEY).agg(F.min("window_start").alias("handover"))
    )
    history = candle_log.join(cutoffs, list(SERIES_KEY)).filter(
        col("window_start") < col("handover")
    )
    candles = history.select(*columns, "seq", lit(False).alias("is_new")).unionByName(
        new_candles.withColumns({"seq": lit(0), "is_new": lit(True)})
    )
    return to_signal_events(
        sma_crossovers(build_latest_revision_series(candles), periods).filter("is_new")
    )
