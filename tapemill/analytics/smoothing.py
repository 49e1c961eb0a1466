"""Exponential moving averages (EMAs) and their crossovers.

Each EMA value depends on the previous one, which window functions cannot express, so the recurrence runs in pandas.
Because it is linear, a hot (skewed) series can still be processed in slices: changing the initial value of a slice of
n candles shifts its final EMA by the difference times decay^n. One summary row per slice is therefore enough to derive
every slice's exact initial value.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, timestamp_micros, unix_micros, when
from pyspark.sql.types import ArrayType

from tapemill.operators.averages import DEFAULT_PERIODS, SmaPeriods, crossover_signal
from tapemill.operators.candles import CANDLE_KEY, SERIES_KEY
from tapemill.operators.ordered import SLICE_COL, OrderedGroups
from tapemill.schemas import DOUBLE, INT, LONG, TEXT, record

_EQUALITY_TOLERANCE = 1e-9

_COLUMNS = [*CANDLE_KEY, "close_price"]
_SLICE_KEY = [*SERIES_KEY, SLICE_COL]
_SLICE_SCHEMA = record(symbol=TEXT, window_size=TEXT, **{SLICE_COL: INT})
_SUMMARY_SCHEMA = record(
    _SLICE_SCHEMA, candles=LONG, first_close=DOUBLE, ends=ArrayType(DOUBLE)
)
_INITIAL_STATE_SCHEMA = record(
    _SLICE_SCHEMA, candles_before=LONG, starts=ArrayType(DOUBLE)
)
_SMOOTHED_SCHEMA = record(
    record(symbol=TEXT, window_size=TEXT, window_start=LONG, close_price=DOUBLE),
    candle_no=LONG,
    ema_short=DOUBLE,
    ema_long=DOUBLE,
    previous_gap=DOUBLE,
)


def _columns_with_converted_time(
    convert_time: Callable[[str], Column],
) -> list[Column | str]:
    """List the columns with ``window_start`` converted. Python receives epoch values to avoid time zone shifts."""
    return [
        convert_time(name).alias(name) if name == "window_start" else name
        for name in _COLUMNS
    ]


def _compute_ema(initial_value: float, closes: np.ndarray, period: int) -> np.ndarray:
    """Return ``initial_value`` followed by the EMA after each close."""
    return (
        pd.Series(np.append(initial_value, closes))
        .ewm(span=period, adjust=False)
        .mean()
        .to_numpy()
    )


def _compute_initial_states(slices: DataFrame, spans: tuple[int, int]) -> DataFrame:
    """Compute the number of preceding candles and both initial EMA values for each slice."""

    def summarize_slice(key: tuple, candles: pa.Table) -> pa.Table:
        closes = candles.sort_by("window_start")["close_price"].to_numpy()
        final_emas = [_compute_ema(closes[0], closes, period)[-1] for period in spans]
        summary = {
            "candles": [len(closes)],
            "first_close": [closes[0]],
            "ends": [final_emas],
        }
        return pa.table(
            {
                **{name: pa.array([value]) for name, value in zip(_SLICE_KEY, key)},
                **summary,
            }
        )

    def propagate_state(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values(SLICE_COL)
        decay = 1 - 2 / (np.array(spans) + 1)
        initial_emas = [np.full(len(spans), summaries["first_close"].iloc[0])]
        for summary in summaries.itertuples():
            initial_emas.append(
                summary.ends
                + (initial_emas[-1] - summary.first_close) * decay**summary.candles
            )
        candles_before = summaries["candles"].cumsum() - summaries["candles"]
        return summaries[_SLICE_KEY].assign(
            candles_before=candles_before, starts=initial_emas[:-1]
        )

    summaries = slices.groupBy(*_SLICE_KEY).applyInArrow(
        summarize_slice, _SUMMARY_SCHEMA
    )
    return summaries.groupBy(*SERIES_KEY).applyInPandas(
        propagate_state, _INITIAL_STATE_SCHEMA
    )


def exponential_averages(
    series: OrderedGroups, periods: SmaPeriods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute both EMAs per candle, seeded with the first close, and their crossovers once the long period is full."""
    spans = (periods.short, periods.long)

    def add_emas(candles: pa.Table) -> pa.Table:
        candles = candles.sort_by("window_start")
        closes = candles["close_price"].to_numpy()
        initial_emas, candles_before = [closes[0], closes[0]], 0
        if "starts" in candles.column_names:
            initial_emas, candles_before = (
                candles["starts"][0].as_py(),
                candles["candles_before"][0].as_py(),
            )
        short_ema, long_ema = (
            _compute_ema(initial, closes, period)
            for initial, period in zip(initial_emas, spans)
        )
        new_columns = [
            candles_before + np.arange(1, len(closes) + 1),
            short_ema[1:],
            long_ema[1:],
            (short_ema - long_ema)[:-1],
        ]
        return pa.table(
            [*candles.select(_COLUMNS).columns, *new_columns],
            names=_SMOOTHED_SCHEMA.names,
        )

    def null_if_near_zero(gap: Column) -> Column:
        return when(F.abs(gap) > _EQUALITY_TOLERANCE, gap)

    smoothed = (
        series.whole.select(*_columns_with_converted_time(unix_micros))
        .groupBy(*SERIES_KEY)
        .applyInArrow(add_emas, _SMOOTHED_SCHEMA)
    )
    if series.hot is not None:
        slices = series.hot_slices().select(
            *_columns_with_converted_time(unix_micros), SLICE_COL
        )
        seeded = slices.join(
            broadcast(_compute_initial_states(slices, spans)), _SLICE_KEY
        )
        smoothed = smoothed.union(
            seeded.groupBy(*_SLICE_KEY).applyInArrow(add_emas, _SMOOTHED_SCHEMA)
        )
    crossover = crossover_signal(
        null_if_near_zero(col("previous_gap")),
        null_if_near_zero(col("ema_short") - col("ema_long")),
    )
    signal_type = when(col("candle_no") >= periods.long, crossover).alias("signal_type")
    return smoothed.select(
        *_columns_with_converted_time(timestamp_micros),
        "ema_short",
        "ema_long",
        signal_type
    )
