"""Close windows and detect late ticks using a per-key watermark that advances with every tick.

Ticks with the same ``by`` value share a watermark (the ``clock`` column): the maximum timestamp seen so far. A window
closes when the watermark reaches its end plus the grace period, and a tick for a closed window is dropped for that
window size only. Spark's built-in watermark is not a substitute: it is global and advances only between micro-batches.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lag,
    lit,
    unix_micros,
    when,
)

from tapemill.functions.times import floor_time, add_seconds, size_seconds, window_end
from tapemill.operators.candles import (
    MERGED_COLUMNS,
    PRICE_COLUMNS,
    WINDOW_COLUMNS,
    WINDOW_SIZES,
    ticks_to_candles,
    get_base_window_seconds,
    assign_windows,
    merge_candles,
)
from tapemill.operators.distribution import (
    broadcast_if_small,
    is_broadcastable,
    prefiltered_join,
)
from tapemill.operators.ordered import OrderedGroups, get_min_hot_rows, running_max
from tapemill.session import materialize

_MIN_SEQ = -(2**63)


@dataclass(frozen=True)
class WatermarkPolicy:
    """The time column used for windowing, the key that partitions the watermark, and the allowed lateness."""

    time_col: str = "sent_at"
    by: str = "shard_no"
    grace_seconds: int = 0

    def __post_init__(self) -> None:
        if self.grace_seconds < 0:
            raise ValueError("The grace period cannot be negative.")

    @property
    def candle_keys(self) -> list[str]:
        return list(dict.fromkeys([self.by, "symbol"]))

    @property
    def part_keys(self) -> list[str]:
        """The grouping keys of a partial candle, which covers one symbol and one base window."""
        return [*self.candle_keys, "_start"]

    def closes_until(self, watermark: str, window_seconds: int) -> Column:
        """Return the start of the oldest window that is still open at ``watermark``."""
        return floor_time(
            add_seconds(watermark, -self.grace_seconds), window_seconds
        ).alias("closes_until")

    def has_closed(
        self, end: Column | str, watermark: Column | str = "clock"
    ) -> Column:
        """Return whether a window ending at ``end`` is closed at ``watermark``."""
        return unix_micros(add_seconds(end, self.grace_seconds)) <= unix_micros(
            watermark
        )


SHARD_WATERMARK = WatermarkPolicy()


def _find_window_closing_seqs(
    event_times: DataFrame, window_seconds: int, clock: WatermarkPolicy
) -> DataFrame:
    """Aggregate to a few rows per key and ``_start``; ``closer`` is the first ``seq`` to close all earlier windows."""
    window_start = floor_time("clock", window_seconds).alias("_start")
    return (
        event_times.groupBy(
            clock.by, window_start, clock.closes_until("clock", window_seconds)
        )
        .agg(F.min("seq").alias("seq"), F.max("clock").alias("clock"))
        .withColumn("_start", explode(array_distinct(array("_start", "closes_until"))))
        .withColumn("closer", when(col("closes_until") == col("_start"), col("seq")))
    )


def compute_window_deadlines(
    ticks: DataFrame,
    sizes: Sequence[str],
    clock: WatermarkPolicy,
    earlier_clocks: DataFrame | None = None,
) -> DataFrame:
    """Return the final watermark (``clock``) and a deadline for each size, per watermark key and base window.

    A window's deadline is the ``seq`` of the first tick that closes it, or null while it is open. Deadlines are derived
    from the first arrival in each later window, so the ticks are never sorted; each key sorts at most three rows per
    base window, regardless of tick volume. ``earlier_clocks`` holds the watermarks from before the first tick.
    """
    event_times = ticks.select(clock.by, col(clock.time_col).alias("clock"), "seq")
    if earlier_clocks is not None:
        event_times = event_times.union(
            earlier_clocks.select(clock.by, "clock", lit(_MIN_SEQ))
        )
    latest_first = Window.partitionBy(clock.by).orderBy(desc("_start"), desc("clock"))
    later_rows, current_and_later_rows = (
        latest_first.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )

    def build_deadline(size: str) -> Column:
        is_last_of_window = col("next_start") >= window_end(
            "_start", size_seconds(size)
        )
        return (
            F.min(when(is_last_of_window, col("later_closer")))
            .over(current_and_later_rows)
            .alias(f"_deadline_{size}")
        )

    lookahead_cols = {
        "next_start": lag("_start").over(latest_first),
        "later_closer": F.min("closer").over(later_rows),
    }
    return materialize(
        _find_window_closing_seqs(event_times, get_base_window_seconds(sizes), clock)
        .withColumns(lookahead_cols)
        .filter(~col("_start").eqNullSafe(col("next_start")))
        .select(
            clock.by,
            "_start",
            *map(build_deadline, sizes),
            F.max("clock").over(current_and_later_rows).alias("clock"),
        )
    )


def _add_window_start(
    ticks: DataFrame, sizes: Sequence[str], clock: WatermarkPolicy
) -> DataFrame:
    return ticks.withColumn(
        "_start", floor_time(clock.time_col, get_base_window_seconds(sizes))
    )


def _is_on_time(size: str, seq_col: str = "seq") -> Column:
    deadline = col(f"_deadline_{size}")
    return deadline.isNull() | (col(seq_col) < deadline)


def _preaggregate_and_join_deadlines(
    windowed_df: DataFrame, deadlines: DataFrame, clock: WatermarkPolicy
) -> DataFrame:
    """Pre-aggregate ticks per symbol and base window to reduce the shuffle, then join their deadlines."""
    return merge_candles(ticks_to_candles(windowed_df), clock.part_keys).join(
        deadlines.hint("merge"), [clock.by, "_start"]
    )


def drop_late_ticks(
    ticks: DataFrame, size: str, clock: WatermarkPolicy = SHARD_WATERMARK
) -> tuple[DataFrame, DataFrame]:
    """Split ticks into on-time and late DataFrames for candles of ``size``.

    If the deadlines are too large to broadcast, only those missed by at least one tick are joined to the ticks.
    """
    windowed_df = _add_window_start(ticks, [size], clock)
    deadlines = compute_window_deadlines(ticks, [size], clock)
    if is_broadcastable(deadlines):
        joined_df = windowed_df.join(broadcast(deadlines), [clock.by, "_start"])
    else:
        missed_deadlines = _preaggregate_and_join_deadlines(
            windowed_df, deadlines, clock
        ).filter(~_is_on_time(size, "closed_by"))
        joined_df = prefiltered_join(
            windowed_df,
            materialize(missed_deadlines.drop(*MERGED_COLUMNS)),
            clock.part_keys,
            "left",
        )
    on_time_df = joined_df.filter(_is_on_time(size))
    late_df = joined_df.filter(~_is_on_time(size))
    return on_time_df.select(*ticks.columns), late_df.select(*ticks.columns)


def _add_watermark(
    ticks: DataFrame, event_times: DataFrame, clock: WatermarkPolicy
) -> DataFrame:
    """Add the watermark column ``clock``: the maximum of the ``event_times`` that arrived before each tick."""
    updates = event_times.select(clock.by, "seq", col(clock.time_col).alias("_reading"))
    timeline = OrderedGroups.of(
        materialize(ticks.unionByName(updates, allowMissingColumns=True)),
        [clock.by],
        ["seq"],
    )
    return (
        timeline.running(clock=running_max("_reading"))
        .rows.filter(col("_reading").isNull())
        .drop("_reading")
    )


def _find_late_ticks(
    ticks: DataFrame, window_seconds: int, clock: WatermarkPolicy
) -> DataFrame:
    """Return the ticks that miss their window, with the watermark (``clock``), without sorting the full input.

    Per-window aggregates give the deadlines and identify the window the watermark was in when each late tick arrived.
    Only that window's ticks can have set the watermark, and those preceding all its late arrivals collapse to one row.
    """
    size = f"{window_seconds}s"
    max_time = F.max(clock.time_col).alias(clock.time_col)
    windowed_df = _add_window_start(ticks, [size], clock)
    window_keys = [clock.by, "_start"]
    grouped = windowed_df.groupBy(
        *clock.part_keys, clock.closes_until(clock.time_col, window_seconds)
    )
    seq_ranges = materialize(
        grouped.agg(F.min("seq").alias("seq"), F.max("seq").alias("last_seq"), max_time)
    )
    joined_df = seq_ranges.join(
        broadcast_if_small(compute_window_deadlines(seq_ranges, [size], clock)),
        window_keys,
    )
    missed_deadlines = (
        joined_df.filter(~_is_on_time(size, "last_seq"))
        .select(*clock.part_keys, f"_deadline_{size}")
        .distinct()
    )
    candidate_df = prefiltered_join(
        windowed_df, materialize(missed_deadlines), clock.part_keys
    )
    late_df = materialize(
        candidate_df.filter(~_is_on_time(size)).select(*ticks.columns)
    )

    approx_watermarks = _add_watermark(
        late_df.select(clock.by, "seq"), seq_ranges, clock
    ).withColumn("_start", floor_time("clock", window_seconds))
    watermark_windows = materialize(
        approx_watermarks.groupBy(*window_keys).agg(
            F.min("seq").alias("_first"), F.max("seq").alias("_last")
        )
    )
    watermark_ticks = prefiltered_join(
        windowed_df, watermark_windows, window_keys
    ).filter(col("seq") < col("_last"))
    event_times = watermark_ticks.groupBy(
        clock.by, greatest("seq", col("_first") - 1).alias("seq")
    ).agg(max_time)
    return _add_watermark(late_df, event_times, clock)


def late_ticks(
    ticks: DataFrame,
    sizes: Sequence[str] = WINDOW_SIZES,
    clock: WatermarkPolicy = SHARD_WATERMARK,
) -> DataFrame:
    """Return one row per tick and size for which it is late, with the missed window and the watermark (``clock``).

    Input small enough for a single task is sorted directly, which is faster than the multi-pass approach.
    """
    window_seconds = get_base_window_seconds(sizes)
    if ticks.count() > get_min_hot_rows(ticks.sparkSession):
        late_df = _find_late_ticks(ticks, window_seconds, clock)
    else:
        watermarked_df = ticks.withColumn(
            "clock",
            F.max(clock.time_col).over(Window.partitionBy(clock.by).orderBy("seq")),
        )
        late_df = watermarked_df.filter(
            clock.has_closed(window_end(clock.time_col, window_seconds))
        )
    return assign_windows(late_df, clock.time_col, sizes).filter(
        clock.has_closed("window_end")
    )


def _build_candles_with_deadlines(
    ticks: DataFrame, deadlines: DataFrame, sizes: Sequence[str], clock: WatermarkPolicy
) -> DataFrame:
    """Build partial candles joined to their deadlines, such that no candle's ticks span a deadline.

    Small deadline tables are broadcast and joined to the ticks. Otherwise the ticks are pre-aggregated, and are
    processed individually only in the few windows that span a deadline.
    """
    windowed_df = _add_window_start(ticks, sizes, clock)
    if is_broadcastable(deadlines):
        return ticks_to_candles(
            windowed_df.join(broadcast(deadlines), [clock.by, "_start"])
        )
    partial_candles = materialize(
        _preaggregate_and_join_deadlines(windowed_df, deadlines, clock)
    )
    span_conditions = (
        _is_on_time(size, "opened_by") != _is_on_time(size, "closed_by")
        for size in sizes
    )
    spans_deadline = reduce(operator.or_, span_conditions)
    tick_candles = ticks_to_candles(
        prefiltered_join(
            windowed_df,
            partial_candles.filter(spans_deadline).drop(*MERGED_COLUMNS),
            clock.part_keys,
        )
    )
    return partial_candles.filter(~spans_deadline).union(
        tick_candles.select(*partial_candles.columns)
    )


def build_on_time_candles(
    ticks: DataFrame, deadlines: DataFrame, sizes: Sequence[str], clock: WatermarkPolicy
) -> DataFrame:
    """Build mergeable candles, open or closed, from on-time ticks, with ``dropped_ticks`` and the final ``clock``.

    Ticks are first aggregated by base window and by the set of sizes for which they are on time, so nearly all of them
    are combined before the shuffle.
    """
    final_watermark = F.max("clock").alias("clock")
    on_time_flags = [
        _is_on_time(size, "closed_by").alias(f"_counts_{size}") for size in sizes
    ]
    partial_candles = merge_candles(
        _build_candles_with_deadlines(ticks, deadlines, sizes, clock),
        [*clock.part_keys, *on_time_flags],
        final_watermark,
    )

    is_on_time = reduce(
        operator.or_,
        ((col("window_size") == size) & col(f"_counts_{size}") for size in sizes),
    )
    on_time_cols = {name: when(is_on_time, col(name)) for name in MERGED_COLUMNS}
    dropped_count = when(is_on_time, 0).otherwise(col("tick_count"))
    windowed_df = assign_windows(partial_candles, "_start", sizes).withColumns(
        {**on_time_cols, "dropped": dropped_count}
    )
    candles = merge_candles(
        windowed_df,
        [*clock.candle_keys, *WINDOW_COLUMNS],
        F.sum("dropped").alias("dropped_ticks"),
        final_watermark,
    )
    return candles.filter(col("tick_count") > 0)


def closed_candles(
    ticks: DataFrame,
    sizes: Sequence[str] = WINDOW_SIZES,
    clock: WatermarkPolicy = SHARD_WATERMARK,
) -> DataFrame:
    """Return the candles a live run over these ticks would have emitted, excluding windows that are still open."""
    candles = build_on_time_candles(
        ticks, compute_window_deadlines(ticks, sizes, clock), sizes, clock
    )
    closed_df = candles.filter(clock.has_closed("window_end"))
    return closed_df.select(
        *clock.candle_keys, *WINDOW_COLUMNS, *PRICE_COLUMNS, "volume", "dropped_ticks"
    )
