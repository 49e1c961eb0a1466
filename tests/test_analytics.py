"""Boundary tests for the analytics reports, with hand-computed expected results."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest

from tapemill.analytics import audits, backtests, feed_quality, smoothing
from tapemill.operators.averages import SmaPeriods
from tapemill.operators.candles import build_latest_revision_series
from tapemill.queries import catalog
from tapemill.schemas import CANDLES, TICKS
from tests.comparing import as_tuples, assert_same_rows
from tests.odd_tables import ALL_KINDS
from tests.rows import (
    timestamp_at,
    candles,
    changes,
    make_frames,
    signals,
    table,
    ticks,
    trade_events,
    trades,
    write_table,
)

HOUR, DAY = 3_600, 86_400
MIDNIGHT = 14 * HOUR
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)

# These periods emit a signal on every price reversal: BUY on the first rise and SELL on the first fall.
DIRECTION_CHANGE_PERIODS = SmaPeriods(1, 2, zero_warm_up=False)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a catalog query on the given tables."""

    def run_query(name: str, **tables: list[dict]):
        for record_type in ALL_KINDS:
            if record_type.table in tables:
                write_table(tmp_path, record_type, tables[record_type.table])
        return catalog()[name](spark, str(tmp_path))

    return run_query


def assert_columns_match(result_df, columns: str, *expected: tuple) -> None:
    def normalize_row(row: tuple) -> tuple:
        return tuple(
            float(value) if isinstance(value, int | Decimal) else value for value in row
        )

    assert_same_rows(
        map(normalize_row, as_tuples(result_df.select(*columns.split()))),
        map(normalize_row, expected),
    )


def opening(trade_id: int) -> str:
    trade = {
        "id": trade_id,
        "symbol": "ACME",
        "quantity": 10,
        "openPrice": 1,
        "status": "OPEN",
    }
    return json.dumps({**trade, "createdAt": "2024-01-01T10:00:00Z"})


def test_outbox_delivery_audit(run):
    outbox = changes(*map(opening, (1, 2, 2, 3)), "{", published=True) + changes(
        opening(4), opening(5), first_id=9
    )
    events = trade_events(
        *((trade_id, "OPEN", None) for trade_id in (1, 2, 3, 3, 5, 6))
    )
    expected = enumerate(
        ["delivered", "lost", "repeated", "pending", "unmarked", "orphan"], 1
    )
    assert_columns_match(
        run("outbox_delivery_audit", outbox=outbox, trade_events=events + events[:1]),
        "trade_id verdict",
        *expected,
    )


def test_relay_delays_use_first_delivery_and_allow_one_poll_interval(run):
    base_events = trade_events((1, "OPEN", None), (2, "OPEN", None), (1, "OPEN", None))
    events = [
        {**event, "sent_at": timestamp_at(second)}
        for event, second in zip(base_events, (61, 63, 900))
    ]
    delays_df = run(
        "relay_delays",
        outbox=changes(opening(1), opening(2), opening(3)),
        trade_events=events,
    )
    assert_columns_match(
        delays_df, "changes overdue mean_seconds longest_seconds", (2, 1, 60.5, 61)
    )


def test_signal_replay_audit(spark):
    rows = candles([3, 2, 4])
    audit_df = audits.signal_replay_audit(
        table(spark, CANDLES, [*rows, {**rows[2], "seq": 4, "close_price": 1}]),
        DIRECTION_CHANGE_PERIODS,
    )
    assert_columns_match(
        audit_df,
        "window_start signal_type problem",
        (timestamp_at(120), "BUY", "spurious"),
        (timestamp_at(120), "SELL", "spurious"),
    )


def test_trade_lifecycle_audit(run):
    histories = {
        1: "OPEN CLOSED CLOSED",
        2: "CLOSED",
        3: "CLOSED OPEN",
        4: "OPEN CLOSED OPEN CLOSED",
        5: "OPEN OPEN",
    }
    events = trade_events(
        *(
            (trade_id, status, None)
            for trade_id, history in histories.items()
            for status in history.split()
        )
    )
    expected = (
        (2, "no_opening", "CLOSED", 1),
        (3, "closed_first", "OPEN", 2),
        (4, "reopened", "CLOSED", 4),
    )
    assert_columns_match(
        run("trade_lifecycle_audit", trade_events=events * 2),
        "trade_id problem last_status event_count",
        *expected,
    )


def test_realized_pnl_audit_tolerates_five_and_a_half_cents(run):
    lots = [
        ("CLOSED", 2, 10.05),
        ("CLOSED", 2, 10.06),
        ("CLOSED", 2, None),
        ("OPEN", None, 0),
        ("open", None, None),
    ]
    expected = enumerate(
        ["wrong_pnl", "closed_without_result", "open_with_result", "unknown_status"], 2
    )
    assert_columns_match(
        run("realized_pnl_audit", trades=trades(*lots)), "trade_id problem", *expected
    )


def test_candle_rollup_audit(run):
    volumes = (5.00005, 5.0002, 5, 5)
    rollup_rows = [
        {**row, "volume": volume}
        for row, volume in zip(candles([2, 2, 3, 2], minutes=5, first_seq=50), volumes)
    ]
    expected_5m = [
        ("5m", timestamp_at(300), "volume", 5),
        ("5m", timestamp_at(600), "price", 5),
        ("5m", timestamp_at(900), "no_minutes", 0),
    ]
    audit_df = run("candle_rollup_audit", candles=candles([2] * 15) + rollup_rows)
    assert_columns_match(
        audit_df,
        "window_size window_start problem minute_count",
        *expected_5m,
        ("1h", timestamp_at(0), "missing", 15),
    )


def test_sma_parameter_sweep_excludes_breakeven_lots_from_wins(spark):
    series_df = build_latest_revision_series(
        table(spark, CANDLES, candles([3, 1, 2, 5, 4.0000006, 5, 6, 5, 7]))
    )
    assert_columns_match(
        backtests.sma_parameter_sweep(series_df, [DIRECTION_CHANGE_PERIODS]),
        "lots_opened lots_closed wins pnl",
        (3, 2, 1, 20.00001),
    )


def test_walk_forward_selection_attributes_pnl_to_closing_week(spark):
    daily_rows = [
        {**row, "window_size": "1m"}
        for row in candles([3, 1, 2, 5, 4, 6, 9, 3], minutes=1_440)
    ]
    selection_df = backtests.walk_forward_selection(
        table(spark, CANDLES, daily_rows),
        grid=[SmaPeriods(1, 9), DIRECTION_CHANGE_PERIODS],
    )
    assert_columns_match(
        selection_df,
        "week_start long_period prior_pnl week_pnl",
        (date(2024, 1, 8), 2, 20, -30),
    )


def test_strategy_vs_buy_and_hold(spark):
    daily_df = table(
        spark,
        CANDLES,
        candles([3, 1, 2, 5, 4], minutes=1_440) + candles([1, 2, 3, 4], "EVEN", 1_440),
    )
    # Daily PnL over the last three days is 0, 30 and -10 for the strategy, and 10, 30 and -10 for buy-and-hold.
    assert_columns_match(
        backtests.strategy_vs_buy_and_hold(daily_df, DIRECTION_CHANGE_PERIODS),
        "symbol strategy_pnl hold_pnl invested_share day_count strategy_sharpe hold_sharpe",
        ("ACME", 20, 30, 2 / 3, 3, 20 / 3 / math.sqrt(1_300 / 3), 0.5),
        ("EVEN", 0, 20, 0, 2, None, None),
    )


def test_daily_bars_order_late_ticks_by_event_time(run):
    rows = ticks(
        (9, 2, 1),
        (9, 4, 1),
        (3 * DAY, 7, 1),
        (0, 3, 2),
        (5, 99, 0),
        first_seq=2**63 - 9,
    )
    expected = (MONDAY, 3, 4, 4, 3, None), (date(2024, 1, 4), 7, 7, 7, 7, 4)
    assert_columns_match(
        run("daily_bars", ticks=rows),
        "trade_date open_price high_price close_price vwap previous_close",
        *expected,
    )


def test_running_vwap_resets_at_midnight(run):
    rows = ticks((MIDNIGHT, 9, 1), (MIDNIGHT - 0.001, 5, 3), (MIDNIGHT - 61, 1, 1))
    assert_columns_match(
        run("running_vwap", ticks=rows),
        "minute_vwap day_vwap day_volume",
        (1, 1, 1),
        (5, 4, 4),
        (9, 9, 1),
    )


def test_volume_bars_roll_over_at_exact_volume_threshold(run):
    rows = ticks((0, 1, 4_999.7), (1, 2, 0.1), (2, 3, 0.2), (3, 4, 10_000), (4, 5, 1))
    expected = (0, 1, 3, 5_000), (1, 4, 4, 10_000), (3, 5, 5, 1)
    assert_columns_match(
        run("volume_bars", ticks=rows),
        "bar_no open_price close_price volume",
        *expected,
    )


def test_fill_candle_gaps_does_not_forward_fill_across_dates(run):
    rows = [candles(range(1, 900))[minute] for minute in (835, 838, 842)]
    expected = (836, 1, 0), (836, 0, 1), (836, 0, 2), (839, 1, 0), (843, 1, 0)
    assert_columns_match(
        run("fill_candle_gaps", candles=rows),
        "close_price volume stale_minutes",
        *expected,
    )


def test_feed_health_attributes_gap_to_hour_in_which_it_ends(run):
    first_hour_frames = make_frames(
        '{"type":"Trade","data":[1,{}]}', '{"type":"ping"}', "{"
    )
    health_df = run(
        "feed_health",
        feed_frames=first_hour_frames * 2
        + make_frames('{"type":"quote"}', first_no=HOUR),
    )
    columns = "trade_frames ping_frames other_frames unreadable_frames element_count longest_gap_seconds"
    assert_columns_match(health_df, columns, (1, 1, 0, 1, 2, 1), (0, 0, 1, 0, 0, 3_597))


def test_watchlist_coverage(run):
    rows = ticks((MIDNIGHT - 1, 1, 1), (MIDNIGHT, None, 1)) + ticks(
        (0, 1, 1), symbol="acme", first_seq=3
    )
    coverage_df = run(
        "watchlist_coverage",
        watchlist=[{"symbol": symbol} for symbol in ("ACME", "ACME", "IDLE")],
        ticks=rows,
    )
    expected = (
        ("ACME", "active", 2, 2),
        ("acme", "unlisted", 1, 1),
        ("IDLE", "silent", 0, 0),
    )
    assert_columns_match(
        coverage_df, "symbol coverage tick_count active_days", *expected
    )


def test_grace_period_expires_at_exact_boundary(spark, whole_and_sliced):
    ticks_df = table(spark, TICKS, ticks((0, 1, 1), (65, 1, 1), (59, 1, 1), (58, 1, 1)))
    losses_df = feed_quality.grace_period_losses(ticks_df, ["1m", "5m"], [5, 6])
    expected = ("1m", 5, 2, 1), ("1m", 6, 0, 0), ("5m", 5, 0, 0), ("5m", 6, 0, 0)
    assert_columns_match(
        losses_df, "window_size grace_seconds dropped_ticks affected_candles", *expected
    )


def test_candle_clock_differences(run):
    first, second, third = ticks((0, 1, 1), (59, 2, 1), (200, 3, 1))
    differences_df = run(
        "candle_clock_differences",
        ticks=[first, {**second, "sent_at": timestamp_at(60)}, third],
    )
    assert_columns_match(
        differences_df,
        "window_start trade_time_close record_time_close",
        (timestamp_at(0), 2, 1),
        (timestamp_at(60), None, 2),
    )


def test_price_spikes_require_deviation_above_ten_percent(spark):
    ticks_df = table(
        spark,
        TICKS,
        ticks(
            *(
                (second, price, 1)
                for second, price in enumerate([9, 1, 1, 1.1, 1.100001])
            )
        ),
    )
    assert_columns_match(
        feed_quality.price_spikes(ticks_df, lookback=3), "seq median_price", (5, 1)
    )


def test_exponential_averages(spark):
    series_df = build_latest_revision_series(table(spark, CANDLES, candles([8, 4, 10])))
    ema_df = smoothing.exponential_averages(series_df, SmaPeriods(1, 3))
    assert_columns_match(
        ema_df,
        "ema_short ema_long signal_type",
        (8, 8, None),
        (4, 6, None),
        (10, 8, "BUY"),
    )


def test_moving_average_bands(run):
    rows = (
        candles([1, 3] * 10) + candles([0.1] * 20, "FLAT") + candles([1] * 19, "SHORT")
    )
    bands_df = run("moving_average_bands", candles=rows)
    assert_columns_match(
        bands_df,
        "symbol middle_band upper_band lower_band",
        ("ACME", 2, 4, 0),
        ("FLAT", 0.1, 0.1, 0.1),
    )


def test_realized_volatility_spans_gaps_but_not_dates(run):
    closes = {0: 1, 1: math.exp(0.3), 167: math.exp(-0.1), 168: 50}
    rows = [
        {**candles([1] * 169, minutes=5)[index], "close_price": close}
        for index, close in closes.items()
    ]
    volatility_df = run("realized_volatility", candles=rows)
    assert_columns_match(
        volatility_df,
        "trade_date return_count volatility largest_move",
        (MONDAY, 2, 0.5, 0.4),
    )


def test_return_tail_quantiles_require_fifty_returns(run):
    rows = candles([8] * 25 + [6] * 26) + candles([8] * 25 + [1] * 25, "SHORT")
    quantiles_df = run("return_tail_quantiles", candles=rows)
    assert_columns_match(
        quantiles_df,
        "symbol worst_return p01_return p05_return",
        ("ACME", -0.25, -0.25, 0),
    )


def test_top_movers_break_ties_by_symbol(run):
    closes = {"a": 2, "F": 2, "E": 2, "D": 2, "C": 2, "Z": 3, "FLAT": 1, "DOWN": 0.5}
    rows = [
        {**candles([close], symbol, 60)[0], "open_price": 1.0}
        for symbol, close in closes.items()
    ]
    gainers = (("up", rank, symbol) for rank, symbol in enumerate("ZCDEF", 1))
    assert_columns_match(
        run("top_movers", candles=rows),
        "direction place symbol",
        *gainers,
        ("down", 1, "DOWN"),
    )
