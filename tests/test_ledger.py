import json
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tapemill.operators.ledger import (
    discarded_sells,
    execute_signals,
    latest_open_trade,
    build_lots,
    trade_ledger,
)
from tapemill.operators.outbox import (
    decode_payloads,
    pending_outbox,
    trade_events,
    trade_outbox,
    build_trade_snapshot,
)
from tapemill.schemas import OUTBOX, SIGNALS
from tapemill.sources.tables import read_valid
from tests.comparing import as_tuples, assert_same_rows
from tests.rows import changes, signals, table


def money(*amounts):
    return tuple(None if amount is None else Decimal(amount) for amount in amounts)


def compute_ledger_rows(spark, signal_rows):
    ledger_df = trade_ledger(table(spark, SIGNALS, signal_rows))
    return as_tuples(
        ledger_df.orderBy("lot_no").select("open_price", "close_price", "pnl")
    )


@pytest.mark.parametrize(
    ("orders", "expected"),
    [
        ([("BUY", 210.5)], [money("210.50", None, None)]),
        ([("BUY", 200), ("SELL", 225)], [money(200, 225, 250)]),
        ([("BUY", 200), ("SELL", 190)], [money(200, 190, -100)]),
        ([("SELL", 225)], []),
        ([("sell", 1), ("HOLD", 2)], [money(1, None, None), money(2, None, None)]),
        ([("BUY", 100.005), ("SELL", 100.014)], [money("100.01", "100.01", "0.04")]),
        ([("BUY", -1.005), ("SELL", -1.0105)], [money("-1.01", "-1.01", "-0.01")]),
        (
            [("BUY", 99_999_999.995), ("BUY", 99_999_999.994)],
            [money("99999999.99", None, None)],
        ),
    ],
    ids=[
        "open",
        "gain",
        "loss",
        "nothing to sell",
        "other types open",
        "sub-cent",
        "negative halves",
        "overflow",
    ],
)
def test_single_lot_prices_and_pnl(spark, orders, expected):
    assert compute_ledger_rows(spark, signals(*orders)) == expected


def test_lots_close_in_lifo_order_and_unmatched_sell_is_discarded(spark):
    rows = signals(
        ("BUY", 100),
        ("BUY", 150),
        ("SELL", 160),
        ("SELL", 90),
        ("SELL", 80),
        ("BUY", 70),
    )
    assert compute_ledger_rows(spark, rows) == [
        money(100, 90, -100),
        money(150, 160, 100),
        money(70, None, None),
    ]
    assert [
        row.seq
        for row in discarded_sells(
            execute_signals(table(spark, SIGNALS, rows)).rows
        ).collect()
    ] == [5]


def test_lots_are_matched_across_window_sizes(spark):
    rows = signals(("BUY", 100), size="1h") + signals(
        ("SELL", 110), size="1m", first_seq=2
    )
    assert compute_ledger_rows(spark, rows) == [money(100, 110, 100)]


def test_latest_open_trade_returns_most_recently_opened_lot(spark):
    lots_df = build_lots(
        execute_signals(table(spark, SIGNALS, signals(("BUY", 100), ("BUY", 150)))).rows
    )
    assert as_tuples(
        latest_open_trade(lots_df, "ACME").select("open_price", "open_lots")
    ) == [(150, 2)]
    assert latest_open_trade(lots_df, "OTHER").isEmpty()


@pytest.mark.parametrize("rule", ["lifo", "fifo"])
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(sells=st.lists(st.booleans(), min_size=60, max_size=400))
@example(
    sells=[True] * 5 + [False] * 200 + [True] * 230 + [False, True] * 50 + [False] * 3
)
def test_lot_matching_equals_sequential_reference(spark, whole_and_sliced, rule, sells):
    open_lots, expected = [], []
    for seq, is_sell in enumerate(sells, 1):
        if not is_sell:
            open_lots.append(seq)
        elif open_lots:
            open_seq = open_lots.pop(-1 if rule == "lifo" else 0)
            expected += [
                ("TRADE_OPENED", open_seq, seq),
                ("TRADE_CLOSED", open_seq, seq),
            ]
        else:
            expected.append(("DISCARDED", None, seq))
    expected += [("TRADE_OPENED", open_seq, None) for open_seq in open_lots]
    duplicated_rows = (
        signals(*(("SELL" if is_sell else "BUY", 1.0) for is_sell in sells)) * 2
    )
    executions_df = execute_signals(
        table(spark, SIGNALS, duplicated_rows), rule=rule
    ).rows
    assert_same_rows(
        as_tuples(executions_df.select("action", "opening.seq", "closing.seq")),
        expected,
    )


def test_outbox_payloads_contain_unrounded_execution_price(spark):
    executions = execute_signals(
        table(spark, SIGNALS, signals(("SELL", 5), ("BUY", 100.005), ("SELL", 100.014)))
    )
    opened, closed = trade_outbox(executions).orderBy("change_no").collect()
    lot = {
        "id": 2,
        "symbol": "ACME",
        "quantity": 10,
        "createdAt": "2024-01-01T10:02:00.000000Z",
    }
    assert [
        (row.change_no, row.event_type, row.published) for row in (opened, closed)
    ] == [
        (1, "TRADE_OPENED", False),
        (2, "TRADE_CLOSED", False),
    ]
    assert json.loads(opened.payload) == dict(
        lot, openPrice=100.005, closePrice=None, pnl=None, status="OPEN"
    )
    assert json.loads(closed.payload) == dict(
        lot, openPrice=100.01, closePrice=100.014, pnl=0.04, status="CLOSED"
    )


def test_changelog_snapshot_matches_ledger(spark, sample_folder):
    signals_df = read_valid(spark, sample_folder, SIGNALS).filter("execute_price < 1e6")
    outbox_df = trade_outbox(execute_signals(signals_df))
    changelog_df = outbox_df.selectExpr(
        "change_no as outbox_id", "payload", "changed_at as created_at"
    )
    ledger_df = trade_ledger(signals_df).drop("lot_no")
    assert_same_rows(
        as_tuples(
            build_trade_snapshot(decode_payloads(changelog_df)).select(
                *ledger_df.columns
            )
        ),
        as_tuples(ledger_df),
    )


def test_payload_amounts_are_rounded_from_json_literals(spark):
    template = '{"id":%d,"symbol":"A","quantity":1,"openPrice":%s,"status":"OPEN","createdAt":"2025-01-01T00:00:00Z"}'
    price_literals = ["1.005", "1.00499999999999999999", "1005e-3", '"1.005"']
    decoded_df = decode_payloads(
        table(
            spark,
            OUTBOX,
            changes(*(template % pair for pair in enumerate(price_literals))),
        )
    )
    snapshot_df = build_trade_snapshot(decoded_df).orderBy("trade_id")
    assert tuple(row.open_price for row in snapshot_df.collect()) == money(
        "1.01", 1, "1.01"
    )
    assert [row.open_price for row in trade_events(decoded_df).collect()] == [1.005] * 3


def test_outbox_record_is_pending_until_marked_published_or_acknowledged(spark):
    outbox_df = table(
        spark, OUTBOX, changes("{}", "{}") + changes("{}", published=True, first_id=3)
    )
    assert sorted(row.outbox_id for row in pending_outbox(outbox_df).collect()) == [
        1,
        2,
    ]
    assert [
        row.outbox_id
        for row in pending_outbox(outbox_df, spark.range(2).toDF("outbox_id")).collect()
    ] == [2]
