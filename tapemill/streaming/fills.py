"""Fill service: matches each live signal to the next market trade.

A stream-stream join would pair each signal with every tick in the following minutes, and could not retract a fill when
an earlier tick arrives late. Instead, both streams are stored in time buckets, and each micro-batch recomputes the
as-of join for the affected buckets only.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, unix_seconds

from tapemill.analytics.signal_quality import (
    MAX_FILL_DELAY_SECONDS,
    is_directional,
    signal_fills,
)
from tapemill.operators.conform import is_valid, deduplicate_by_position
from tapemill.operators.distribution import broadcast_if_small, build_pushdown_filter
from tapemill.schemas import DOUBLE, LONG, SIGNALS, TEXT, TICKS, TIME, record
from tapemill.session import materialize, create_empty_df
from tapemill.sources.events import EventSource, to_event_source
from tapemill.sources.stores import AppendOnlyLog, Table
from tapemill.streaming.service import Service

FILL_SCHEMA = record(
    signal_seq=LONG,
    symbol=TEXT,
    signal_type=TEXT,
    execute_price=DOUBLE,
    tick_seq=LONG,
    fill_ts=TIME,
    fill_price=DOUBLE,
    slippage_bps=DOUBLE,
)

# Timeline rows with a non-null signal_type are signals; all others are ticks.
_TIMELINE_SCHEMA = record(
    symbol=TEXT, bucket=LONG, ts=TIME, seq=LONG, price=DOUBLE, signal_type=TEXT
)
_BUCKET = ["symbol", "bucket"]


def _get_time_buckets(df: DataFrame, and_offset: int) -> DataFrame:
    """Return the distinct (symbol, bucket) pairs in ``df``, plus the same pairs shifted by ``and_offset`` buckets."""
    bucket = col("bucket")
    return df.select(
        "symbol", explode(array(bucket, bucket + and_offset)).alias("bucket")
    ).distinct()


@dataclass
class FillService(Service):
    """Maintains ``fills``: one row per ``source`` signal that matches a ``tick_source`` tick in ``within_seconds``."""

    reads = SIGNALS
    fixed_settings = ("within_seconds",)

    tick_source: str | EventSource
    within_seconds: int = MAX_FILL_DELAY_SECONDS

    def __post_init__(self) -> None:
        self.fills = Table(
            self.spark, f"{self.output}/fills", FILL_SCHEMA, ["signal_seq"]
        )
        self._timeline = AppendOnlyLog(
            self.spark, f"{self.progress}/timeline", _TIMELINE_SCHEMA, "bucket"
        )

    def stream(self) -> DataFrame:
        signals_df = super().stream().filter(is_valid(SIGNALS) & is_directional())
        ticks_df = (
            to_event_source(self.tick_source)
            .stream(self.spark, TICKS)
            .filter(is_valid(TICKS) & (col("price") > 0))
        )
        timeline_df = ticks_df.select(
            "symbol", "ts", "seq", "price", lit(None).alias("signal_type")
        ).union(
            signals_df.select("symbol", "ts", "seq", "execute_price", "signal_type")
        )
        return timeline_df.withColumn(
            "bucket", floor(unix_seconds("ts") / self.within_seconds)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._timeline.append(
            batch_df.sortWithinPartitions("bucket", "symbol"), batch_id
        )
        is_signal = col("signal_type").isNotNull()
        new_rows_df = self._timeline.read_batch(batch_id)
        # The first batch is the whole timeline, so there are no earlier signals to look up.
        affected_df = (
            new_rows_df
            if batch_id == 0
            else self._rows_in(_get_time_buckets(new_rows_df, and_offset=-1), batch_id)
        )
        signals_df = materialize(
            deduplicate_by_position(affected_df.filter(is_signal), SIGNALS)
        )
        candidates_df = self._rows_in(
            _get_time_buckets(signals_df, and_offset=1), batch_id
        )
        # Materialize because the as-of join reads its input more than once, repeating the lookup's scan and join.
        ticks_df = materialize(
            candidates_df.filter(~is_signal).select("symbol", "ts", "seq", "price")
        )
        fills_df = signal_fills(
            signals_df.withColumnRenamed("price", "execute_price"),
            ticks_df,
            self.within_seconds,
        )
        self.fills.upsert(fills_df, batch_id)

    def _rows_in(self, buckets_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the timeline rows in the given buckets, skipping other buckets between a late tick and the present."""
        buckets_df = materialize(buckets_df)
        min_bucket = buckets_df.agg(F.min("bucket")).first()[0]
        if min_bucket is None:
            return create_empty_df(self.spark, _TIMELINE_SCHEMA)
        timeline_df = self._timeline.read_from(min_bucket, before=batch_id + 1)
        pruned_df = timeline_df.filter(
            build_pushdown_filter(buckets_df, "bucket")
            & build_pushdown_filter(buckets_df, "symbol")
        )
        return pruned_df.join(broadcast_if_small(buckets_df), _BUCKET, "left_semi")
