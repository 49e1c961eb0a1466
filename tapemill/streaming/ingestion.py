"""Ingestion service: parses raw feed frames into ticks for the subscribed symbols."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tapemill.operators.frames import (
    REJECTED_FRAME_SCHEMA,
    extract_delivered_ticks,
    parse_frames,
    rejected_frames,
    rejection_reason,
    filter_watchlist_ticks,
)
from tapemill.operators.ordered import deduplicate_hot_keys
from tapemill.schemas import FRAMES, INT, LONG, TICKS, record
from tapemill.session import run_concurrently, materialize
from tapemill.sources.stores import AppendOnlyLog
from tapemill.streaming.service import Service

DEFAULT_SHARDS = 12


@dataclass
class IngestionService(Service):
    """Appends to ``ticks`` in arrival order and to ``rejected_frames``. Duplicate frames are dropped, however late.

    A tick's ``sent_at`` is the capture time of its frame, and ticks are sharded by a hash of their symbol.
    """

    reads = FRAMES
    fixed_settings = ("shards",)

    symbols: DataFrame | Sequence[str]
    shards: int = DEFAULT_SHARDS

    def __post_init__(self) -> None:
        self.ticks = AppendOnlyLog(
            self.spark,
            f"{self.output}/ticks",
            record(TICKS.schema, frame_no=LONG, element_no=INT),
            "seq",
        )
        self.rejected_frames = AppendOnlyLog(
            self.spark, f"{self.output}/rejected_frames", REJECTED_FRAME_SCHEMA
        )
        self._seen = AppendOnlyLog(
            self.spark,
            f"{self.progress}/seen_frames",
            record(frame_no=LONG),
            "frame_no",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        frames_df = self._seen.unseen(
            deduplicate_hot_keys(batch_df, "frame_no"), batch_id
        )
        # One range shuffle both co-locates duplicates and orders the frames, so ticks are numbered without another.
        frames_df = frames_df.repartitionByRange("frame_no").dropDuplicates(
            ["frame_no"]
        )
        text_if_rejected = when(rejection_reason().isNotNull(), col("frame_text"))
        parsed_df = parse_frames(frames_df.sortWithinPartitions("frame_no")).withColumn(
            "frame_text", text_if_rejected
        )
        parsed_df = materialize(parsed_df)
        run_concurrently(
            self.spark,
            lambda: self.ticks.append(
                self._subscribed_ticks(parsed_df, batch_id), batch_id
            ),
            lambda: self.rejected_frames.append(rejected_frames(parsed_df), batch_id),
            lambda: self._seen.append(parsed_df.select("frame_no"), batch_id),
        )

    def _subscribed_ticks(self, parsed_df: DataFrame, batch_id: int) -> DataFrame:
        ticks_df = filter_watchlist_ticks(
            self.ticks.with_new_positions(extract_delivered_ticks(parsed_df), batch_id),
            self.symbols,
        )
        shard_no = pmod(F.hash("symbol"), lit(self.shards))
        return ticks_df.withColumns(
            {"sent_at": col("received_at"), "shard_no": shard_no}
        )
