"""Materialized views over the tick stream that do not depend on arrival order.

Each is a streaming aggregation in update mode whose changed rows are upserted into a table. Ticks are partially
aggregated before the shuffle, so a hot symbol reaches the state store as one row per task.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, window
from pyspark.sql.types import StructType

from tapemill.functions.numbers import compare_as_decimals
from tapemill.functions.times import time_sort_key
from tapemill.operators.candles import ticks_to_candles_by_trade_time, merge_candles
from tapemill.operators.conform import is_valid
from tapemill.schemas import DOUBLE, LONG, OHLCV_FIELDS, TEXT, TICKS, TIME, record
from tapemill.sources.stores import Table
from tapemill.streaming.service import Service, advance_state_store


@dataclass
class TickView(Service):
    """Maintains ``table`` as an incremental aggregation of the valid ticks.

    By default there is no watermark, so every window stays in the state store. A ``max_lateness`` such as ``"2 days"``
    lets Spark evict older windows, at the cost of dropping ticks that arrive behind the watermark.
    """

    reads = TICKS
    output_mode = "update"

    name: ClassVar[str]
    schema: ClassVar[StructType]
    key: ClassVar[Sequence[str]]

    max_lateness: str | None = None

    def __post_init__(self) -> None:
        self.table = Table(
            self.spark, f"{self.output}/{self.name}", self.schema, self.key
        )

    @abstractmethod
    def aggregate(self, ticks_df: DataFrame) -> DataFrame:
        """Aggregate ticks into the rows of the table."""

    def stream(self) -> DataFrame:
        ticks_df = super().stream().filter(is_valid(TICKS))
        return self.aggregate(
            ticks_df
            if self.max_lateness is None
            else ticks_df.withWatermark("ts", self.max_lateness)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_written(batch_id):
            advance_state_store(batch_df)
        else:
            self.table.upsert(batch_df, batch_id)


class LatestPrices(TickView):
    """The latest trade for each symbol by trade time, so a late tick cannot overwrite a newer one."""

    name = "latest_prices"
    schema = record(
        symbol=TEXT, seq=LONG, ts=TIME, price=DOUBLE, volume=DOUBLE, tick_count=LONG
    )
    key = ("symbol",)

    def aggregate(self, ticks_df: DataFrame) -> DataFrame:
        latest_cols = [
            max_by(name, time_sort_key("ts", "seq")).alias(name)
            for name in ("seq", "ts", "price", "volume")
        ]
        return (
            ticks_df.filter(col("price") > 0)
            .groupBy("symbol")
            .agg(*latest_cols, count("*").alias("tick_count"))
        )


@dataclass
class RevisedCandles(TickView):
    """Trade-time candles that can be queried while their window is open and are updated by every late tick."""

    name = "revised_candles"
    schema = record(
        symbol=TEXT, window_start=TIME, **OHLCV_FIELDS, tick_count=LONG, last_seq=LONG
    )
    key = ("symbol", "window_start")
    fixed_settings = ("duration",)

    duration: str = "5 minutes"

    def aggregate(self, ticks_df: DataFrame) -> DataFrame:
        group_keys = ["symbol", window("ts", self.duration)]
        candles_df = merge_candles(
            ticks_to_candles_by_trade_time(ticks_df),
            group_keys,
            F.max("seq").alias("last_seq"),
        )
        return candles_df.withColumn("window_start", col("window.start"))


@dataclass
class PriceAlerts(TickView):
    """Sliding windows in which a symbol's relative price range is at least ``min_span``.

    The range can only widen, so alerts never need to be retracted.
    """

    name = "price_alerts"
    schema = record(
        symbol=TEXT,
        window_start=TIME,
        window_end=TIME,
        low_price=DOUBLE,
        high_price=DOUBLE,
        tick_count=LONG,
    )
    key = ("symbol", "window_start")
    fixed_settings = ("duration", "slide", "min_span")

    duration: str = "15 minutes"
    slide: str = "5 minutes"
    min_span: Decimal = Decimal("0.01")

    def aggregate(self, ticks_df: DataFrame) -> DataFrame:
        low_price = col("low_price")
        high_price = col("high_price")
        return (
            ticks_df.filter(col("price") > 0)
            .groupBy("symbol", window("ts", self.duration, self.slide))
            .agg(
                F.min("price").alias("low_price"),
                F.max("price").alias("high_price"),
                count("*").alias("tick_count"),
            )
            .filter(
                compare_as_decimals(
                    lambda low, high: high >= low * (1 + self.min_span),
                    low_price,
                    high_price,
                )
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
