from datetime import date

from tapemill.plans.archive import TickArchive
from tapemill.plans.replay import replay_ticks
from tapemill.plans.upserts import CandleHistoryTable, TradeTable
from tapemill.queries.candles_sql import BACKFILL_CANDLES
from tapemill.queries.delivery_sql import MERGE_TRADE_CHANGES
from tapemill.schemas import CANDLES, OUTBOX, TICKS, TRADES
from tapemill.sources.stores import Table
from tapemill.sources.tables import read_table, read_valid
from tests.comparing import as_tuples, assert_matches_sql, assert_same_rows
from tests.rows import table, ticks

SECONDS_PER_DAY = 86_400


def test_replay_is_idempotent(spark, odd_folder, tmp_path):
    ticks_df = read_table(spark, odd_folder, TICKS)
    for _ in range(2):
        replay_ticks(ticks_df, str(tmp_path))
    tables = {
        table_dir.name: Table.open(spark, str(table_dir))
        for table_dir in tmp_path.iterdir()
    }
    for name in ("candles", "signals", "ledger"):
        assert_same_rows(
            as_tuples(tables[name].read()), as_tuples(tables[name].read(before=1))
        )
    tick_count = (
        tables["candles"]
        .read()
        .filter("window_size = '1h'")
        .groupBy()
        .sum("tick_count")
        .first()[0]
    )
    assert tick_count + tables["invalid_ticks"].read().count() == ticks_df.count()


def test_reload_overwrites_only_the_target_date_partition(spark, tmp_path):
    archive = TickArchive(spark, str(tmp_path))
    archive.load(
        table(
            spark,
            TICKS,
            ticks(
                (0, 1, 1),
                (SECONDS_PER_DAY, 2, 1),
                (SECONDS_PER_DAY, 3, 1),
                (SECONDS_PER_DAY, float("nan"), 1),
            ),
        )
    )
    first_day_files = {
        file for file in archive.read().inputFiles() if "2024-01-01" in file
    }
    archive.reload(
        table(spark, TICKS, ticks((0, 8, 1), (SECONDS_PER_DAY, 9, 1))), date(2024, 1, 2)
    )
    archived_rows = as_tuples(archive.read().select("trade_date", "price"))
    assert sorted(archived_rows) == [(date(2024, 1, 1), 1), (date(2024, 1, 2), 9)]
    assert first_day_files and first_day_files < set(archive.read().inputFiles())
    assert as_tuples(archive.invalid_ticks.read().select("seq", "reason")) == [
        (4, "not_finite")
    ]


def test_backfill_is_idempotent(spark, odd_folder, tmp_path):
    history = CandleHistoryTable(spark, str(tmp_path))
    history.load(read_valid(spark, odd_folder, CANDLES))
    for _ in range(2):
        history.backfill(read_valid(spark, odd_folder, TICKS))
    assert_matches_sql(history.candles.read(), BACKFILL_CANDLES, odd_folder)


def test_merge_is_idempotent_and_quarantines_each_bad_record_once(
    spark, odd_folder, tmp_path
):
    trade_table = TradeTable(spark, str(tmp_path))
    trade_table.load(read_table(spark, odd_folder, TRADES))
    for _ in range(2):
        trade_table.merge(read_table(spark, odd_folder, OUTBOX))
    assert_matches_sql(trade_table.trades.read(), MERGE_TRADE_CHANGES, odd_folder)
    skipped = as_tuples(
        trade_table.skipped_changes.read().select("outbox_id", "reason")
    )
    assert len(dict(skipped)) == len(skipped) and set(dict(skipped).values()) == {
        "unreadable",
        "money_overflow",
    }
