from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapemill.operators.averages import (
    DEFAULT_PERIODS,
    SmaPeriods,
    moving_averages,
    to_signal_events,
    sma_crossovers,
)
from tapemill.operators.candles import build_latest_revision_series
from tapemill.schemas import CANDLES
from tests.comparing import as_tuples
from tests.rows import timestamp_at, candles, table

FALLING_CLOSES = [100] * 30 + [50] * 20


def compute_signals(spark, rows, periods=DEFAULT_PERIODS):
    return to_signal_events(
        sma_crossovers(
            build_latest_revision_series(table(spark, CANDLES, rows)), periods
        ),
        ["seq"],
    ).orderBy("seq")


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([100] * 49, []),
        (FALLING_CLOSES, [(50, "SELL", 50, 50, 80)]),
        (
            [*FALLING_CLOSES, 2000],
            [(50, "SELL", 50, 50, 80), (51, "BUY", 2000, 147.5, 118)],
        ),
        ([50] * 30 + [100] * 20, []),
        ([100] * 60 + [200], []),
        ([0.1] * 200, []),
    ],
    ids=[
        "warming up",
        "falling",
        "falling then rising",
        "rising from the start",
        "leaving equality",
        "flat",
    ],
)
def test_crossovers(spark, closes, expected):
    signals_df = compute_signals(spark, candles(closes)).select(
        "seq", "signal_type", "execute_price", "sma_short", "sma_long"
    )
    assert as_tuples(signals_df) == expected


def test_disabling_zero_warm_up_emits_only_true_crossovers(spark):
    signals_df = compute_signals(
        spark, candles([*FALLING_CLOSES, 2000]), SmaPeriods(zero_warm_up=False)
    )
    assert as_tuples(signals_df.select("seq", "signal_type")) == [(51, "BUY")]


def test_signal_preserves_colon_in_symbol_and_uses_window_end_timestamp(spark):
    signals_df = compute_signals(spark, candles(FALLING_CLOSES, symbol="X:BTC"))
    assert as_tuples(signals_df.select("symbol", "window_size", "ts")) == [
        ("X:BTC", "1m", timestamp_at(50 * 60))
    ]


def test_constant_closes_produce_exactly_equal_averages(spark):
    last_candle_df = moving_averages(
        build_latest_revision_series(table(spark, CANDLES, candles([37.33] * 50)))
    ).filter("candle_no = 50")
    assert as_tuples(last_candle_df.select("sma_short", "sma_long", "trend")) == [
        (37.33, 37.33, 0)
    ]


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.integers(-2, 4), min_size=40, max_size=200),
    st.integers(1, 3),
    st.integers(4, 9),
)
def test_crossovers_match_sequential_reference(
    spark, whole_and_sliced, close_tenths, short_period, long_period
):
    def sma_spread(count):
        short_mean, long_mean = (
            Fraction(sum(close_tenths[:count][-n:]), n) if count >= n else 0
            for n in (short_period, long_period)
        )
        return short_mean - long_mean

    expected = [
        (n, "BUY" if sma_spread(n) > 0 else "SELL")
        for n in range(long_period, len(close_tenths) + 1)
        if sma_spread(n) * sma_spread(n - 1) < 0
    ]
    signals_df = compute_signals(
        spark,
        candles(value / 10 for value in close_tenths),
        SmaPeriods(short_period, long_period),
    )
    assert as_tuples(signals_df.select("seq", "signal_type")) == expected


def test_rejects_short_period_greater_than_long_period():
    with pytest.raises(ValueError, match="short period"):
        SmaPeriods(50, 20)
