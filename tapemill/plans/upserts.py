"""Upserts into stored history: backfilling candles from ticks, and applying the change log to a lot table snapshot.

Each row's ``merge_action`` records its status relative to the initial load: ``kept``, ``updated`` or ``inserted``.
Merges are idempotent, including for ``merge_action``, and a failed merge leaves the table unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tapemill.operators.candles import (
    CANDLE_KEY,
    CANDLE_SCHEMA,
    WINDOW_SIZES,
    latest_revisions,
    multi_resolution_candles,
)
from tapemill.operators.outbox import (
    decode_payloads,
    storage_rejection_reason,
    build_trade_snapshot,
)
from tapemill.schemas import CLOSED, OPEN, OUTBOX, TEXT, TRADES, record
from tapemill.session import run_concurrently, materialize
from tapemill.sources.stores import Table

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def _initial_load(table: Table, df: DataFrame) -> None:
    table.replace(df.withColumn("merge_action", lit(KEPT)))


def _upsert(table: Table, source_df: DataFrame, unless: Column | None = None) -> None:
    """Upsert rows, skipping those where ``unless`` is true. It can refer to the target row as the struct ``stored``."""
    target_df = table.read().select(*table.key, struct("*").alias("stored"))
    joined_df = source_df.join(target_df, table.key, "left")
    updates_df = (
        joined_df if unless is None else joined_df.filter(~unless.eqNullSafe(True))
    )
    in_initial_load = col("stored.merge_action").isin(KEPT, UPDATED)
    table.upsert(
        updates_df.withColumn(
            "merge_action", when(in_initial_load, UPDATED).otherwise(INSERTED)
        )
    )


class CandleHistoryTable:
    """A stored table with one candle per symbol, window size and window start."""

    def __init__(self, spark: SparkSession, path: str):
        self.candles = Table(
            spark,
            f"{path}/candles",
            record(CANDLE_SCHEMA, merge_action=TEXT),
            CANDLE_KEY,
        )

    def load(self, candle_log: DataFrame) -> None:
        """Initialize the table with the latest revision of each valid candle."""
        _initial_load(self.candles, latest_revisions(candle_log))

    def backfill(self, ticks: DataFrame, sizes: Sequence[str] = WINDOW_SIZES) -> None:
        """Rebuild trade-time candles from valid ticks and upsert them, fully replacing any matching stored candle."""
        _upsert(self.candles, multi_resolution_candles(ticks, sizes))


class TradeTable:
    """A stored replica of the lot table, and the change records that could not be applied to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.trades = Table(
            spark,
            f"{path}/trades",
            record(TRADES.schema, merge_action=TEXT),
            ["trade_id"],
        )
        skipped_schema = record(OUTBOX.schema, reason=TEXT)
        self.skipped_changes = Table(
            spark, f"{path}/skipped_changes", skipped_schema, ["outbox_id"]
        )

    def load(self, snapshot: DataFrame) -> None:
        _initial_load(self.trades, snapshot)

    def merge(self, outbox: DataFrame) -> None:
        """Upsert each lot's latest row image. The log may overlap the snapshot, so closed lots are never reopened."""
        decoded = materialize(decode_payloads(outbox))
        reopens_closed_lot = (col("status") == OPEN) & (col("stored.status") == CLOSED)
        skipped = decoded.withColumn("reason", storage_rejection_reason()).filter(
            col("reason").isNotNull()
        )
        run_concurrently(
            self.spark,
            lambda: _upsert(
                self.trades, build_trade_snapshot(decoded), unless=reopens_closed_lot
            ),
            lambda: self.skipped_changes.upsert(skipped),
        )
