"""Delivery queries: the trade outbox, trade events, notifications and the end-to-end streaming pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.operators import outbox
from tapemill.operators.distribution import spread
from tapemill.operators.ledger import ARRIVAL_ORDER
from tapemill.plans.upserts import TradeTable
from tapemill.queries.inputs import (
    read_decoded_outbox,
    load_signal_executions,
    run_service,
)
from tapemill.schemas import FRAMES, OUTBOX, TRADES, WATCHLIST
from tapemill.session import create_scratch_dir
from tapemill.sources.stores import save_table
from tapemill.sources.tables import read_table, table_path
from tapemill.streaming.consumers import NotificationService, UniqueEventService
from tapemill.streaming.relay import OutboxRelay
from tapemill.streaming.system import StreamingPipeline


def trade_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change log of lots opened and closed by executing the stored signals in arrival order."""
    return outbox.trade_outbox(load_signal_executions(spark, folder, ARRIVAL_ORDER))


def pending_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outbox records that the relay has not published yet."""
    return outbox.pending_outbox(read_table(spark, folder, OUTBOX))


def trade_events(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every parseable outbox record, published or not, to a trade event for replay to a new consumer."""
    return outbox.trade_events(read_decoded_outbox(spark, folder))


def relay_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Run the outbox relay twice and return its trade event log. The second poll is a no-op."""
    relay = run_service(spark, folder, OutboxRelay).catch_up()
    return (
        relay.trade_events.read()
        .withColumnRenamed("seq", "outbox_id")
        .drop("sent_at", "record_key")
    )


def trade_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write a snapshot table with the latest state of every lot, rebuilt from the change log alone."""
    snapshot_df = outbox.build_trade_snapshot(read_decoded_outbox(spark, folder))
    return save_table(snapshot_df, f"{create_scratch_dir(spark)}/trades")


def merge_trade_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trades dump as the initial table, upsert the outbox changes into it and return the result."""
    trade_table = TradeTable(spark, create_scratch_dir(spark))
    trade_table.load(read_table(spark, folder, TRADES))
    trade_table.merge(spread(read_table(spark, folder, OUTBOX)))
    return trade_table.trades.read()


def stream_unique_trade_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the trade event stream, keeping at most one open and one close event per lot."""
    return (
        run_service(spark, folder, UniqueEventService)
        .unique_events.read()
        .drop("sent_at")
    )


def trade_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade events through the notification service and return its messages."""
    return run_service(spark, folder, NotificationService).messages.read()


def feed_to_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed frames through the full pipeline and return each notification with its lot and signal."""
    scratch_dir = create_scratch_dir(spark)
    watchlist_df = read_table(spark, folder, WATCHLIST)
    pipeline = StreamingPipeline(
        spark,
        table_path(folder, FRAMES),
        f"{scratch_dir}/output",
        f"{scratch_dir}/progress",
        watchlist_df,
    )
    return pipeline.catch_up().announced_changes()
