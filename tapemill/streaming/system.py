"""End-to-end streaming pipeline, from raw feed frames to notification messages."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from tapemill.operators.averages import DEFAULT_PERIODS, SmaPeriods
from tapemill.operators.lateness import WatermarkPolicy
from tapemill.operators.notifications import (
    DEFAULT_NOTIFICATION_CONFIG,
    NotificationConfig,
)
from tapemill.schemas import CLOSED, EXACT_TYPE, OPEN, TRADE_OPENED, WIDE_MONEY_TYPES
from tapemill.sources.events import EventSource
from tapemill.streaming.candles import CandleService
from tapemill.streaming.consumers import NotificationService
from tapemill.streaming.ingestion import IngestionService
from tapemill.streaming.relay import OutboxRelay
from tapemill.streaming.signals import SignalService
from tapemill.streaming.trading import TradingService

# A per-symbol watermark keeps each symbol's candles, and thus its signals, in window order regardless of batching.
SYMBOL_WATERMARK = WatermarkPolicy("sent_at", by="symbol")


class StreamingPipeline:
    """Six services sharing one ``output`` directory. Each consumes its upstream log and restarts independently."""

    reads = IngestionService.reads

    def __init__(
        self,
        spark: SparkSession,
        source: str | EventSource,
        output: str,
        progress: str,
        symbols: DataFrame | Sequence[str],
        periods: SmaPeriods = DEFAULT_PERIODS,
        letterhead: NotificationConfig = DEFAULT_NOTIFICATION_CONFIG,
    ):
        self.ingestion = IngestionService(
            spark, source, output, f"{progress}/ingestion", symbols
        )
        self.candles = CandleService(
            spark,
            self.ingestion.ticks.path,
            output,
            f"{progress}/candles",
            clock=SYMBOL_WATERMARK,
        )
        self.signals = SignalService(
            spark, self.candles.candles.path, output, f"{progress}/signals", periods
        )
        self.trading = TradingService(
            spark,
            self.signals.signals.path,
            output,
            f"{progress}/trading",
            money=WIDE_MONEY_TYPES,
        )
        self.relay = OutboxRelay(
            spark, self.trading.outbox.path, output, f"{progress}/relay"
        )
        self.notifications = NotificationService(
            spark,
            self.relay.trade_events.path,
            output,
            f"{progress}/notifications",
            letterhead,
        )
        self.stages = [
            self.ingestion,
            self.candles,
            self.signals,
            self.trading,
            self.relay,
            self.notifications,
        ]

    def start(self, poll_seconds: float | None = None) -> list[StreamingQuery]:
        """Start all stages as concurrent streaming queries that run until stopped."""
        return [stage.start(poll_seconds) for stage in self.stages]

    def catch_up(self) -> Self:
        """Process all available frames through each stage in order, then stop."""
        for stage in self.stages:
            stage.catch_up()
        return self

    def announced_changes(self) -> DataFrame:
        """Return each notification joined with its lot and the signal that triggered it."""
        changes_df = self.trading.outbox.read().select(
            col("outbox_id").alias("seq"), "lot_no", "event_type"
        )
        price = col("execute_price")
        return (
            self.notifications.messages.read()
            .join(changes_df, "seq")
            .join(self.signals.signals.read(), "seq")
            .select(
                "symbol",
                "lot_no",
                when(col("event_type") == TRADE_OPENED, OPEN)
                .otherwise(CLOSED)
                .alias("status"),
                "window_size",
                coalesce(price.try_cast(EXACT_TYPE).cast("double"), price).alias(
                    "execute_price"
                ),
                "ts",
                "subject",
                "body",
            )
        )
