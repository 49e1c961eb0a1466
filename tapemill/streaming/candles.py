"""Candle service: aggregates ticks into candles and emits each candle once its window has closed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tapemill.operators.candles import (
    CANDLE_SCHEMA,
    WINDOW_COLUMNS,
    WINDOW_SIZES,
    validate_window_sizes,
    merge_candles,
)
from tapemill.operators.conform import dead_letter_schema, dead_letters, is_valid
from tapemill.operators.lateness import (
    SHARD_WATERMARK,
    WatermarkPolicy,
    build_on_time_candles,
    compute_window_deadlines,
)
from tapemill.schemas import CANDLES, LONG, TICKS, TIME, record
from tapemill.session import run_concurrently, materialize
from tapemill.sources.stores import AppendOnlyLog, Table
from tapemill.streaming.service import Service, validate_log_order

_OPEN_WINDOW_SCHEMA = record(
    CANDLE_SCHEMA, tick_count=LONG, opened_by=LONG, closed_by=LONG, clock=TIME
)


@dataclass
class CandleService(Service):
    """Appends closed windows to ``candles``, ordered by window end then size, and dead letters to ``invalid_ticks``.

    The state consists of the open windows, each storing its watermark in the ``clock`` column. The tick that last
    advanced a watermark is itself in an open window, so every watermark is retained in the state.
    """

    reads = TICKS
    fixed_settings = ("sizes", "clock")

    sizes: Sequence[str] = WINDOW_SIZES
    clock: WatermarkPolicy = SHARD_WATERMARK

    def __post_init__(self) -> None:
        validate_window_sizes(self.sizes)
        watermark_key = (
            {self.clock.by: TICKS.schema[self.clock.by].dataType}
            if self.clock.by != "symbol"
            else {}
        )
        self.candles = AppendOnlyLog(
            self.spark,
            f"{self.output}/candles",
            record(CANDLES.schema, **watermark_key),
            "seq",
        )
        self.invalid_ticks = AppendOnlyLog(
            self.spark, f"{self.output}/invalid_ticks", dead_letter_schema(TICKS)
        )
        self._open = Table(
            self.spark,
            f"{self.progress}/open_windows",
            record(_OPEN_WINDOW_SCHEMA, **watermark_key),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        open_windows_df = self._open.read(before=batch_id)
        ticks_df = batch_df.filter(is_valid(TICKS))
        last_seq_df = open_windows_df.groupBy(self.clock.by).agg(
            F.max("closed_by").alias("last_seq")
        )
        validate_log_order(ticks_df, last_seq_df, [self.clock.by])
        candles_df = materialize(self._continue_windows(open_windows_df, ticks_df))
        is_closed = self.clock.has_closed("window_end")
        emission_order = ["window_end", desc("window_start"), *self.clock.candle_keys]
        run_concurrently(
            self.spark,
            lambda: self.candles.append_in_order(
                candles_df.filter(is_closed), batch_id, emission_order
            ),
            lambda: self._open.replace(candles_df.filter(~is_closed), batch_id),
            lambda: self.invalid_ticks.append(dead_letters(batch_df, TICKS), batch_id),
        )

    def _continue_windows(
        self, open_windows_df: DataFrame, ticks_df: DataFrame
    ) -> DataFrame:
        """Merge the ticks into the open and newly started windows, and return all of them with updated watermarks."""
        deadlines_df = compute_window_deadlines(
            ticks_df, self.sizes, self.clock, earlier_clocks=open_windows_df
        )
        new_candles_df = build_on_time_candles(
            ticks_df, deadlines_df, self.sizes, self.clock
        ).select(*open_windows_df.columns)
        existing_df = open_windows_df.drop("clock").join(
            deadlines_df.select(self.clock.by, "clock").distinct(), self.clock.by
        )
        group_keys = [*self.clock.candle_keys, *WINDOW_COLUMNS]
        return merge_candles(
            new_candles_df.unionByName(existing_df),
            group_keys,
            F.max("clock").alias("clock"),
        )
