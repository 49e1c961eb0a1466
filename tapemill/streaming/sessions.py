"""Sessionize ticks into per-symbol trading sessions, separated by trading halts and feed outages.

Spark's session windows emit a session only after the watermark has passed it, and then drop late ticks. Here sessions
can be queried while still open, and an arbitrarily late tick can still extend a session or merge two.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, unix_micros, when

from tapemill.functions.times import MINUTE, floor_time, add_seconds
from tapemill.operators.conform import is_valid
from tapemill.schemas import DOUBLE, LONG, TEXT, TICKS, TIME, record
from tapemill.sources.stores import Table
from tapemill.streaming.service import Service

SESSION_SCHEMA = record(
    symbol=TEXT, session_start=TIME, last_sent_at=TIME, tick_count=LONG, volume=DOUBLE
)
_SESSION_KEY = ["symbol", "session_start"]


def _merge_sessions(
    intervals_df: DataFrame, group_key: Column | str, *extra_aggs: Column
) -> DataFrame:
    return intervals_df.groupBy("symbol", group_key).agg(
        F.min("session_start").alias("session_start"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("tick_count").alias("tick_count"),
        F.sum("volume").alias("volume"),
        *extra_aggs,
    )


@dataclass
class SessionService(Service):
    """Maintains the ``sessions`` table. A gap of more than ``gap_seconds`` in ``sent_at`` ends a session."""

    reads = TICKS
    fixed_settings = ("gap_seconds",)

    gap_seconds: int = 30 * MINUTE

    def __post_init__(self) -> None:
        self.sessions = Table(
            self.spark, f"{self.output}/sessions", SESSION_SCHEMA, _SESSION_KEY
        )

    def current(self) -> DataFrame:
        """Return the sessions, excluding the tombstones of those that were merged into another."""
        return self.sessions.read().filter(col("tick_count").isNotNull())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self._within_reach(batch_df, batch_id).withColumn(
            "is_new", lit(False)
        )
        intervals_df = self._with_sessions(
            self._bursts(batch_df)
            .withColumn("is_new", lit(True))
            .unionByName(stored_df)
        )
        changed_df = _merge_sessions(
            intervals_df, "joined_start", bool_or("is_new").alias("is_new")
        ).filter("is_new")
        tombstones_df = intervals_df.filter(
            ~col("is_new") & (col("session_start") != col("joined_start"))
        ).select(*_SESSION_KEY)
        self.sessions.upsert(
            changed_df.unionByName(tombstones_df, allowMissingColumns=True), batch_id
        )

    def _within_reach(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions the batch may affect: those ending at most one gap before its earliest tick."""
        min_sent_micros = (
            batch_df.agg(F.min(unix_micros("sent_at"))).first()[0]
            if batch_id > 0
            else None
        )
        expiry_micros = unix_micros(add_seconds("last_sent_at", self.gap_seconds))
        return self.sessions.read(before=batch_id).filter(
            expiry_micros >= lit(min_sent_micros)
        )

    def _bursts(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate ticks before sorting. Ticks in a tumbling window of ``gap_seconds`` always share a session."""
        ticks_df = batch_df.filter(is_valid(TICKS)).withColumns(
            {
                "session_start": col("sent_at"),
                "last_sent_at": col("sent_at"),
                "tick_count": lit(1),
            }
        )
        return _merge_sessions(
            ticks_df, floor_time("sent_at", self.gap_seconds)
        ).select(*SESSION_SCHEMA.names)

    def _with_sessions(self, intervals_df: DataFrame) -> DataFrame:
        """Add ``joined_start``, each interval's session start. A symbol has at most two intervals per gap length."""
        symbol_window = Window.partitionBy("symbol").orderBy("session_start", "is_new")
        previous_end = F.max("last_sent_at").over(
            symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = col("session_start") <= add_seconds(
            previous_end, self.gap_seconds
        )
        boundaries_df = intervals_df.withColumn(
            "fresh_start", when(is_within_gap, None).otherwise(col("session_start"))
        )
        return boundaries_df.withColumn(
            "joined_start", F.max("fresh_start").over(symbol_window)
        )
