"""Tests that any finite number, however extreme, is valid input and affects only the results derived from it."""

import random
from fractions import Fraction

import pytest

from tapemill.analytics.bars import volume_bars
from tapemill.operators.averages import SmaPeriods, to_signal_events, sma_crossovers
from tapemill.operators.candles import build_arrival_ordered_series
from tapemill.queries import catalog
from tapemill.schemas import CANDLES, FRAMES, TICKS
from tapemill.streaming.signals import SignalService
from tapemill.streaming.system import StreamingPipeline
from tests.comparing import as_tuples, assert_same_rows
from tests.rows import candles, make_frames, table, ticks, write_table

ABSURD = (2e8, 2e15, 1e18, -1e21, 1e300, 1.7e308)


def closes_with_outliers(outlier: float, count: int) -> list[float]:
    rng = random.Random(0)
    closes = [rng.randrange(1, 10**7) / 10**6 for _ in range(count)]
    return [
        outlier if index in (count // 2, count // 2 + 1) else close
        for index, close in enumerate(closes)
    ]


def reference_signals(
    closes: list[float], short_period: int, long_period: int
) -> list[tuple]:
    def sma(end: int, period: int) -> Fraction:
        return (
            sum(Fraction(repr(close)) for close in closes[end - period : end]) / period
            if end >= period
            else 0
        )

    spread = [
        sma(end, short_period) - sma(end, long_period) for end in range(len(closes) + 1)
    ]
    crossovers = (
        end
        for end in range(long_period, len(closes) + 1)
        if spread[end] * spread[end - 1] < 0
    )
    return [
        (
            end,
            "BUY" if spread[end] > 0 else "SELL",
            *(float(sma(end, n)) for n in (short_period, long_period)),
        )
        for end in crossovers
    ]


def test_batch_and_streaming_signals_match_exact_reference(
    spark, tmp_path, whole_and_sliced
):
    series = {
        str(outlier): closes_with_outliers(outlier, 40) for outlier in (5, *ABSURD)
    }
    candle_rows = [
        row for symbol, closes in series.items() for row in candles(closes, symbol)
    ]
    for name, in_batch in [
        ("first", lambda seq: seq <= 22),
        ("second", lambda seq: seq > 22),
    ]:
        write_table(
            tmp_path / "input",
            CANDLES,
            [row for row in candle_rows if in_batch(row["seq"])],
            name,
        )
        folders = (str(tmp_path / folder) for folder in ("input", "output", "progress"))
        service = SignalService(spark, *folders, SmaPeriods(2, 5)).catch_up()
    batch_df = to_signal_events(
        sma_crossovers(
            build_arrival_ordered_series(table(spark, CANDLES, candle_rows)),
            SmaPeriods(2, 5),
        ),
        ["seq"],
    )
    expected = [
        (symbol, *signal)
        for symbol, closes in series.items()
        for signal in reference_signals(closes, 2, 5)
    ]
    for actual_df in (batch_df, service.signals.read()):
        assert_same_rows(
            as_tuples(
                actual_df.select(
                    "symbol", "seq", "signal_type", "sma_short", "sma_long"
                )
            ),
            expected,
        )


@pytest.mark.parametrize(
    "name",
    [
        "moving_averages",
        "warm_start_signals",
        "signal_replay_audit",
        "market_regimes",
    ],
)
def test_extreme_closes_do_not_affect_other_series(spark, tmp_path, name):
    def run_query(folder, outliers):
        candle_rows = [
            row
            for close in outliers
            for row in candles(closes_with_outliers(close, 300), str(close), minutes=90)
        ]
        write_table(
            folder, CANDLES, [{**row, "window_size": "1m"} for row in candle_rows]
        )
        write_table(
            folder,
            TICKS,
            [ticks((10**7, close, 1), symbol=str(close))[0] for close in outliers],
        )
        return [
            row
            for row in as_tuples(catalog()[name](spark, str(folder)))
            if row[0] == "90"
        ]

    assert run_query(tmp_path / "mixed", [90, *ABSURD]) == run_query(
        tmp_path / "alone", [90]
    )


def test_extreme_volume_skips_exact_number_of_bars(spark):
    volumes = [4_999.999_999, 1e19, 0.000_001, 1, 1e300, 2, 3]
    bars_df = volume_bars(
        table(spark, TICKS, ticks(*((0, 1, volume) for volume in volumes)))
    )
    expected = [(0, 2), (2 * 10**15, 1), (2 * 10**15 + 1, 2), (2**63 - 1, 2)]
    assert sorted(as_tuples(bars_df.select("bar_no", "tick_count"))) == expected


def test_streaming_pipeline_trades_at_any_price_scale(spark, tmp_path):
    scales = {"PLAIN": 1.0, "HIGH": 1e8, "ABSURD": 1e300}
    element_template = '{"s":"%s","p":%r,"v":1,"t":0}'
    frame_rows = []
    for minute, price in enumerate([9, 5, 8, 6, 7]):
        data = ",".join(
            element_template % (symbol, price * scale)
            for symbol, scale in scales.items()
        )
        frame_rows += make_frames(
            '{"type":"trade","data":[%s]}' % data, first_no=60 * minute
        )
    write_table(tmp_path / "input", FRAMES, frame_rows)
    folders = (str(tmp_path / folder) for folder in ("input", "output", "progress"))
    pipeline = StreamingPipeline(
        spark, *folders, list(scales), SmaPeriods(1, 2)
    ).catch_up()
    changes = [("OPEN", 8), ("CLOSED", 6)]
    expected = [
        (symbol, status, price * scale)
        for symbol, scale in scales.items()
        for status, price in changes
    ]
    assert_same_rows(
        as_tuples(
            pipeline.announced_changes().select("symbol", "status", "execute_price")
        ),
        expected,
    )
    pnl_df = (
        pipeline.relay.trade_events.read()
        .filter("status = 'CLOSED'")
        .select("symbol", "pnl")
    )
    assert_same_rows(
        as_tuples(pnl_df), [(symbol, -20 * scale) for symbol, scale in scales.items()]
    )
