from datetime import UTC, datetime

import pytest

from tapemill.operators.candles import (
    PRICE_COLUMNS,
    multi_resolution_candles,
    build_ohlcv_candles,
)
from tapemill.operators.lateness import (
    WatermarkPolicy,
    closed_candles,
    drop_late_ticks,
    late_ticks,
)
from tapemill.schemas import TICKS
from tests.comparing import as_tuples
from tests.rows import T0, timestamp_at, table, ticks


def values(candles_df):
    return as_tuples(
        candles_df.orderBy("window_end", "window_size").select(
            "window_size", *PRICE_COLUMNS, "volume"
        )
    )


@pytest.mark.parametrize(
    ("trades", "expected"),
    [
        (
            [(0, 100, 10), (30, 105, 20), (59, 98, 15), (60.001, 99, 5)],
            [("1m", 100, 105, 98, 98, 45)],
        ),
        ([(0, 150, 5), (60.001, 150, 5)], [("1m", 150, 150, 150, 150, 5)]),
        ([(0, 100, 10), (30, 102, 5)], []),
        ([(0, 100, 1), (60, 101, 1)], [("1m", 100, 100, 100, 100, 1)]),
    ],
    ids=[
        "several ticks",
        "one tick",
        "still open",
        "a tick at the end closes the window and starts the next",
    ],
)
def test_emits_candle_when_later_tick_closes_window(spark, trades, expected):
    assert values(closed_candles(table(spark, TICKS, ticks(*trades)))) == expected


def test_open_and_close_use_arrival_order_by_default(spark):
    out_of_order_df = table(spark, TICKS, ticks((30, 105, 1), (10, 100, 1)))
    assert values(build_ohlcv_candles(out_of_order_df, "1m")) == [
        ("1m", 105, 105, 100, 100, 2)
    ]
    assert values(build_ohlcv_candles(out_of_order_df, "1m", order=["ts", "seq"])) == [
        ("1m", 100, 105, 100, 105, 2)
    ]


def test_lateness_is_evaluated_per_window_size(spark):
    ticks_df = table(
        spark, TICKS, ticks((0, 100, 1), (61, 101, 1), (30, 999, 1), (300, 102, 1))
    )
    on_time_df, late_df = drop_late_ticks(ticks_df, "1m")
    assert (
        sorted(row.seq for row in on_time_df.collect()),
        [row.seq for row in late_df.collect()],
    ) == ([1, 2, 4], [3])
    assert as_tuples(late_ticks(ticks_df).select("seq", "window_size", "clock")) == [
        (3, "1m", timestamp_at(61))
    ]
    assert values(closed_candles(ticks_df))[::2] == [
        ("1m", 100, 100, 100, 100, 1),
        ("5m", 100, 999, 100, 999, 3),
    ]


def test_windows_close_across_symbols_only_with_shared_watermark(spark):
    ticks_df = table(
        spark,
        TICKS,
        ticks((0, 100, 1)) + ticks((60, 7, 1), symbol="OTHER", first_seq=2),
    )
    assert closed_candles(ticks_df).count() == 1
    assert closed_candles(ticks_df, clock=WatermarkPolicy(by="symbol")).count() == 0


def test_window_closes_exactly_when_grace_period_expires(spark):
    ticks_df = table(
        spark, TICKS, ticks((0, 1, 1), (89.999, 2, 1), (5, 3, 1), (90, 4, 1), (6, 5, 1))
    )
    closed_df = closed_candles(ticks_df, ["1m"], WatermarkPolicy("ts", "symbol", 30))
    assert as_tuples(closed_df.select("close_price", "volume", "dropped_ticks")) == [
        (3, 2, 1)
    ]


def test_supports_window_sizes_that_are_not_multiples_of_each_other(spark):
    ticks_df = table(
        spark, TICKS, ticks(*((second, second, 1) for second in range(0, 400, 7)))
    )
    combined_df = multi_resolution_candles(ticks_df, ["2m", "90s"])
    assert values(combined_df) == values(
        build_ohlcv_candles(ticks_df, "2m").union(build_ohlcv_candles(ticks_df, "90s"))
    )


def test_aligns_windows_before_unix_epoch(spark):
    pre_epoch_df = table(spark, TICKS, ticks((-T0.timestamp() - 1, 1, 1)))
    assert as_tuples(
        build_ohlcv_candles(pre_epoch_df, "1h").select("window_start")
    ) == [(datetime(1969, 12, 31, 23, tzinfo=UTC),)]


@pytest.mark.parametrize("size", ["1M", "0m", "m", "5 minutes"])
def test_rejects_invalid_window_sizes(spark, size):
    with pytest.raises(ValueError, match="not a window size"):
        build_ohlcv_candles(table(spark, TICKS, []), size)
