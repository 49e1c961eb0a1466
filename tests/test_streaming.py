"""Check that streaming services match a single uninterrupted run, regardless of batch boundaries or failures."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapemill.operators.averages import SmaPeriods
from tapemill.queries import (
    candles_sql,
    delivery_sql,
    ingestion_sql,
    markets_sql,
    monitoring_sql,
    portfolio_sql,
    signals_sql,
    trading_sql,
)
from tapemill.schemas import CANDLES, FRAMES, OUTBOX, SIGNALS, TICKS, WATCHLIST
from tapemill.sources.folders import Folder
from tapemill.streaming.candles import CandleService
from tapemill.streaming.consumers import (
    NotificationService,
    PortfolioService,
    UniqueEventService,
)
from tapemill.streaming.fills import FillService
from tapemill.streaming.ingestion import IngestionService
from tapemill.streaming.relay import OutboxRelay
from tapemill.streaming.sessions import SessionService
from tapemill.streaming.signals import SignalService
from tapemill.streaming.system import StreamingPipeline
from tapemill.streaming.tick_views import LatestPrices, PriceAlerts, RevisedCandles
from tapemill.streaming.trading import TradingService
from tests.comparing import as_tuples, assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_rows
from tests.rows import candles, make_frames, signals, ticks, write_table

ROWS_BY_TABLE = generate_edge_case_rows(seed=1)
SYMBOLS = [row["symbol"] for row in ROWS_BY_TABLE[WATCHLIST.table]]


def service_dirs(base_dir):
    return [str(base_dir / name) for name in ("input", "output", "progress")]


def split_into_batches(kind):
    """Split the log into three batches, overlapping them to simulate redelivery if the table allows duplicates."""
    rows = ROWS_BY_TABLE[kind.table]
    overlap = 20 if kind.repeats else 0
    first_end = len(rows) // 3
    second_end = len(rows) // 3 + 37
    return [
        rows[:first_end],
        rows[first_end - overlap : second_end],
        rows[second_end - overlap :],
    ]


def fail_after_writing(monkeypatch, service, store_name: str):
    """Run the service and inject a failure right after it commits its write to ``store_name``."""
    original_rename = Folder.rename

    def rename_then_fail(folder, target):
        original_rename(folder, target)
        if Path(target.path).parent.name == store_name:
            raise OSError("the machine was lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine was lost"
    ):
        patch.setattr(Folder, "rename", rename_then_fail)
        service.catch_up()


@pytest.fixture
def run_interrupted(spark, tmp_path, monkeypatch):
    """Return a runner that restarts a service for each input batch and injects a failure during the second."""

    def run(service_type, failing_store, parts=None, kind=None, **service_kwargs):
        kind = kind or service_type.reads
        dirs = service_dirs(tmp_path)
        for batch_id, batch in enumerate(parts or split_into_batches(kind)):
            write_table(tmp_path / "input", kind, batch, f"part-{batch_id}")
            if batch_id == 1:
                fail_after_writing(
                    monkeypatch,
                    service_type(spark, *dirs, **service_kwargs),
                    failing_store,
                )
            service = service_type(spark, *dirs, **service_kwargs).catch_up()
        return service

    return run


@pytest.fixture
def check(odd_folder):
    def assert_matches_reference(actual_df, sql):
        expected = run_sql(sql, odd_folder)
        assert len(expected) > 0
        assert_same_rows(
            as_tuples(actual_df.select(*expected.column_names)), as_tuples(expected)
        )

    return assert_matches_reference


def dead_letters_sql(event_kind):
    return f"select * exclude (kind) from ({ingestion_sql.CONFORM_EVENTS}) where kind = '{event_kind}'"


def test_ingestion(run_interrupted, check):
    service = run_interrupted(IngestionService, "seen_frames", symbols=SYMBOLS)
    check(service.ticks.read(), ingestion_sql.INGEST_FEED)
    check(service.rejected_frames.read(), ingestion_sql.REJECTED_FRAMES)
    offsets = [
        row.seq
        for row in service.ticks.read()
        .orderBy("frame_no", "element_no")
        .select("seq")
        .collect()
    ]
    assert offsets == sorted(set(offsets))


def test_candles(run_interrupted, check):
    service = run_interrupted(CandleService, "open_windows")
    check(service.candles.read(), candles_sql.STREAM_CANDLES)
    check(service.invalid_ticks.read(), dead_letters_sql("tick"))


def test_signals(run_interrupted, check, whole_and_sliced):
    service = run_interrupted(SignalService, "recent_closes")
    expected_sql = f"select *, symbol || ':' || window_size as record_key from ({signals_sql.SIGNAL_EVENTS})"
    check(service.signals.read(), expected_sql)
    check(service.invalid_candles.read(), dead_letters_sql("candle"))


def test_trading_keeps_table_and_outbox_consistent(
    run_interrupted, check, whole_and_sliced
):
    service = run_interrupted(TradingService, "trades")
    check(service.trades.read(), trading_sql.STREAM_TRADES)
    outbox_columns = (
        "symbol, lot_no, event_type, payload, published, changed_at as created_at"
    )
    check(
        service.outbox.read(),
        f"select {outbox_columns} from ({delivery_sql.TRADE_OUTBOX})",
    )
    check(service.discarded_sells.read(), trading_sql.DISCARDED_SELLS)
    output_count = sum(
        log.read().count()
        for log in (service.outbox, service.discarded_sells, service.invalid_signals)
    )
    assert output_count == len({row["seq"] for row in ROWS_BY_TABLE[SIGNALS.table]})


def test_lot_is_visible_only_after_outbox_commit(spark, tmp_path, monkeypatch):
    write_table(tmp_path / "input", SIGNALS, signals(("BUY", 210.5)))
    service = TradingService(spark, *service_dirs(tmp_path))
    fail_after_writing(monkeypatch, service, "trades")
    assert (service.current().count(), service.outbox.read().count()) == (0, 0)
    service.catch_up()
    assert (service.current().count(), service.outbox.read().count()) == (1, 1)


def test_relay_deduplicates_repeated_outbox_exports(run_interrupted, check):
    outbox = ROWS_BY_TABLE[OUTBOX.table]
    service = run_interrupted(
        OutboxRelay, "trade_events", parts=[outbox[:100], outbox[:300], outbox, outbox]
    )
    check(
        service.trade_events.read().withColumnRenamed("seq", "outbox_id"),
        delivery_sql.RELAY_OUTBOX,
    )
    processed_ids_df = service.receipts.read().union(
        service.unreadable_changes.read().select("outbox_id")
    )
    assert_same_rows(
        as_tuples(processed_ids_df),
        [(row["outbox_id"],) for row in outbox if not row["published"]],
    )


def test_notifications(run_interrupted, check):
    service = run_interrupted(
        NotificationService,
        "messages",
        parts=split_into_batches(NotificationService.reads)[::-1],
    )
    check(service.messages.read(), delivery_sql.TRADE_NOTIFICATIONS)
    check(service.invalid_events.read(), dead_letters_sql("trade_event"))


def test_unique_events(run_interrupted, check):
    service = run_interrupted(UniqueEventService, "unique_events")
    check(service.unique_events.read(), delivery_sql.STREAM_UNIQUE_TRADE_EVENTS)


def split_round_robin(kind):
    return [ROWS_BY_TABLE[kind.table][offset::3] for offset in range(3)]


def test_positions(run_interrupted, check):
    service = run_interrupted(
        PortfolioService, "positions", parts=split_round_robin(PortfolioService.reads)
    )
    check(service.current(), portfolio_sql.STREAM_PORTFOLIO)


@pytest.mark.parametrize(
    ("view", "sql"),
    [
        (LatestPrices, markets_sql.STREAM_LATEST_PRICES),
        (RevisedCandles, candles_sql.STREAM_REVISED_CANDLES),
        (PriceAlerts, markets_sql.STREAM_PRICE_ALERTS),
    ],
    ids=["latest prices", "revised candles", "price alerts"],
)
def test_tick_views(run_interrupted, check, view, sql):
    check(
        run_interrupted(view, view.name, parts=split_round_robin(TICKS)).table.read(),
        sql,
    )


def test_late_ticks_extend_and_merge_sessions(run_interrupted, check):
    service = run_interrupted(
        SessionService, "sessions", parts=split_round_robin(TICKS)
    )
    check(service.current(), monitoring_sql.STREAM_TRADING_SESSIONS)
    assert service.sessions.read().count() > service.current().count()


def test_late_rows_from_either_stream_update_fills(run_interrupted, check, tmp_path):
    def write_ticks_and_yield_signals():
        for batch_id, (signal_batch, tick_batch) in enumerate(
            zip(split_round_robin(SIGNALS), split_round_robin(TICKS))
        ):
            write_table(tmp_path / "ticks", TICKS, tick_batch, f"part-{batch_id}")
            yield signal_batch

    service = run_interrupted(
        FillService,
        "timeline",
        write_ticks_and_yield_signals(),
        tick_source=str(tmp_path / "ticks"),
    )
    check(service.fills.read(), signals_sql.STREAM_SIGNAL_FILLS)


def test_pipeline_resumes_every_stage_after_failure(run_interrupted, check):
    pipeline = run_interrupted(
        StreamingPipeline, "signals", kind=FRAMES, symbols=SYMBOLS
    )
    check(pipeline.announced_changes(), delivery_sql.FEED_TO_NOTIFICATIONS)


def test_running_pipeline_emits_notifications_for_new_frames(spark, tmp_path):
    (tmp_path / "input").mkdir()
    pipeline = StreamingPipeline(
        spark, *service_dirs(tmp_path), ["ACME"], SmaPeriods(1, 2)
    )
    queries = pipeline.start(poll_seconds=0.2)
    try:
        template = '{"type":"trade","data":[{"s":"ACME","p":%d,"v":1,"t":0}]}'
        frames = [
            make_frames(template % price, first_no=60 * minute)[0]
            for minute, price in enumerate([9, 5, 8, 6, 7])
        ]
        write_table(tmp_path / "input", FRAMES, frames)
        deadline = time.monotonic() + 180
        while (
            pipeline.notifications.messages.read().count() < 2
            and time.monotonic() < deadline
        ):
            assert [query.exception() for query in queries] == [None] * len(queries)
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    changes_df = (
        pipeline.announced_changes().orderBy("ts").select("status", "execute_price")
    )
    assert as_tuples(changes_df) == [("OPEN", 8), ("CLOSED", 6)]


def test_extreme_close_price_is_treated_as_valid(spark, tmp_path):
    write_table(tmp_path / "input", CANDLES, candles([9, 5, 1e300, 8]))
    service = SignalService(spark, *service_dirs(tmp_path), SmaPeriods(1, 2)).catch_up()
    assert service.invalid_candles.read().isEmpty()
    emitted_signals = sorted(
        as_tuples(service.signals.read().select("seq", "signal_type"))
    )
    assert emitted_signals == [(2, "SELL"), (3, "BUY"), (4, "SELL")]


@pytest.mark.parametrize("service_type", [CandleService, SignalService, TradingService])
def test_out_of_order_files_fail_service_before_any_write(
    spark, tmp_path, service_type
):
    earlier_batch, _, later_batch = split_into_batches(service_type.reads)
    write_table(tmp_path / "input", service_type.reads, later_batch, "first")
    service = service_type(spark, *service_dirs(tmp_path)).catch_up()
    write_table(tmp_path / "input", service_type.reads, earlier_batch, "second")
    with pytest.raises(StreamingQueryException, match="out of log order"):
        service.catch_up()
    assert all(store.writes() == [0] for store in service.stores())


def test_lots_close_in_lifo_order_across_batches_with_discarded_sells(run_interrupted):
    signal_types = "SELL BUY BUY SELL BUY BUY SELL SELL SELL SELL".split()
    signal_rows = signals(
        *((signal_type, price) for price, signal_type in enumerate(signal_types))
    )
    service = run_interrupted(
        TradingService,
        "stacks",
        parts=[signal_rows[:3], signal_rows[3:6], signal_rows[6:]],
    )
    assert sorted(
        as_tuples(service.trades.read().select("lot_no", "open_price", "close_price"))
    ) == [
        (1, 1, 8),
        (2, 2, 3),
        (3, 4, 7),
        (4, 5, 6),
    ]


def test_extreme_price_triggers_alerts_without_failing(spark, tmp_path):
    write_table(tmp_path / "input", TICKS, ticks((0, 1, 1), (1, 1e300, 1)))
    assert (
        PriceAlerts(spark, *service_dirs(tmp_path)).catch_up().table.read().count() == 3
    )


def test_view_drops_ticks_beyond_max_lateness(spark, tmp_path):
    for batch_id, second in enumerate([0, 7_200, 1]):
        write_table(
            tmp_path / "input",
            TICKS,
            ticks((second, 1, 1), first_seq=batch_id),
            f"part-{batch_id}",
        )
        view = RevisedCandles(
            spark, *service_dirs(tmp_path), max_lateness="1 hour"
        ).catch_up()
    assert as_tuples(view.table.read().select("tick_count")) == [(1,), (1,)]


def test_service_rejects_output_written_with_different_checkpoint(spark, tmp_path):
    write_table(tmp_path / "input", TICKS, ticks((0, 1, 1)))
    input_dir = str(tmp_path / "input")
    output_dir = str(tmp_path / "output")
    LatestPrices(spark, input_dir, output_dir, str(tmp_path / "first")).catch_up()
    with pytest.raises(ValueError, match="another progress folder"):
        LatestPrices(spark, input_dir, output_dir, str(tmp_path / "second")).catch_up()


def test_service_rejects_resume_with_incompatible_settings(spark, tmp_path):
    write_table(tmp_path / "input", CANDLES, candles([1, 2, 3]))
    SignalService(spark, *service_dirs(tmp_path), SmaPeriods(1, 2)).catch_up()
    with pytest.raises(ValueError, match="cannot continue"):
        SignalService(spark, *service_dirs(tmp_path), SmaPeriods(1, 3)).catch_up()
