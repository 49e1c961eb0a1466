"""Outbox relay: publishes pending change records as trade events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from tapemill.operators.distribution import spread
from tapemill.operators.outbox import decode_payloads, pending_outbox, trade_events
from tapemill.schemas import LONG, OUTBOX, TRADE_EVENTS, record
from tapemill.session import run_concurrently, materialize
from tapemill.sources.events import keyed_schema, record_key
from tapemill.sources.stores import AppendOnlyLog
from tapemill.streaming.service import Service


@dataclass
class OutboxRelay(Service):
    """Appends to ``trade_events`` (``seq`` is the outbox ID), ``receipts`` and ``unreadable_changes``.

    The outbox is never modified. A record counts as published once it has a receipt, so it is not republished even if
    the outbox is re-exported. A record that cannot be decoded gets no receipt and does not block the others.
    """

    reads = OUTBOX
    default_poll_seconds = 60

    def __post_init__(self) -> None:
        self.trade_events = AppendOnlyLog(
            self.spark, f"{self.output}/trade_events", keyed_schema(TRADE_EVENTS)
        )
        self.receipts = AppendOnlyLog(
            self.spark, f"{self.output}/receipts", record(outbox_id=LONG), "outbox_id"
        )
        self.unreadable_changes = AppendOnlyLog(
            self.spark, f"{self.output}/unreadable_changes", OUTBOX.schema, "outbox_id"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        unpublished_df = self.receipts.unseen(
            spread(pending_outbox(batch_df)), batch_id
        )
        decoded_df = materialize(decode_payloads(unpublished_df).hint("rebalance"))
        events_df = trade_events(decoded_df).withColumns(
            {
                "seq": col("outbox_id"),
                "sent_at": current_timestamp(),
                "record_key": record_key(TRADE_EVENTS),
            }
        )

        def publish_and_acknowledge() -> None:
            self.trade_events.append(events_df, batch_id)
            self.receipts.append(events_df, batch_id)

        run_concurrently(
            self.spark,
            publish_and_acknowledge,
            lambda: self.unreadable_changes.append_unseen(
                decoded_df.filter(col("image").isNull()), batch_id
            ),
        )
