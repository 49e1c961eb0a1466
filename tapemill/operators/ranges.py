"""Range queries over a symbol's candles that avoid a range join between candles and time intervals.

Each symbol's candles are numbered and indexed in a segment tree: a level-0 cell is one candle, and a cell of the next
level holds the min and max prices of a block of 64 cells. An interval is covered by parts of at most two blocks per
level, so its cost is logarithmic in the series length, regardless of the interval's size or how many intervals overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    first,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tapemill.operators.distribution import broadcast_if_small
from tapemill.operators.ordered import OrderedGroups, running_count
from tapemill.session import materialize

BLOCK_BITS = 6

_MAX_TIMESTAMP = 2**63 - 1


class _RangeIndex:
    """A segment tree over candles.

    Each level has one row per symbol and ``_block``, with the ``_starts``, ``_lows`` and ``_highs`` of its cells.
    """

    def __init__(self, candles: DataFrame, block_bits: int):
        self.block_bits, self.blocks = block_bits, []
        max_series_length = candles.agg(F.max("_candles")).first()[0] or 1
        cells = candles.select(
            "symbol",
            (col("_candles") - 1).alias("cell"),
            "_at",
            "low_price",
            "high_price",
        )
        block = sort_array(
            collect_list(struct("cell", "_at", "low_price", "high_price"))
        )
        arrays = (
            block["_at"].alias("_starts"),
            block["low_price"].alias("_lows"),
            block["high_price"].alias("_highs"),
        )
        for _ in range(0, max_series_length.bit_length(), block_bits):
            blocks = materialize(
                cells.groupBy("symbol", self.cell(col("cell"), 1).alias("_block")).agg(
                    *arrays
                )
            )
            self.blocks.append(broadcast_if_small(blocks))
            block_stats = array_min("_starts"), array_min("_lows"), array_max("_highs")
            cells = blocks.select("symbol", "_block", *block_stats).toDF(*cells.columns)
        self.levels = range(len(self.blocks))

    def cell(self, candle_index: Column, level: int) -> Column:
        """Return the index of the cell containing a candle at ``level``, which is its block index one level down."""
        return shiftright(candle_index, level * self.block_bits)

    def with_block(self, df: DataFrame, level: int, block_index: Column) -> DataFrame:
        """Join each row to a block's arrays and add ``_first``, the index of the block's first cell."""
        joined = df.withColumn("_block", block_index).join(
            self.blocks[level], ["symbol", "_block"], "left"
        )
        return joined.withColumn("_first", shiftleft("_block", self.block_bits))


def _build_candle_timeline(
    df: DataFrame, key: str, timestamps: Sequence[Column], candles: DataFrame
) -> DataFrame:
    """Union the candles with each input ``_row`` at each of its timestamps, adding the running count ``_candles``."""
    query_points = df.select(
        "symbol",
        posexplode(array(*timestamps)).alias("_instant_no", "_at"),
        lit(False).alias("_is_candle"),
        col(key).alias("_key"),
        struct("*").alias("_row"),
    )
    prices = candles.select(
        "symbol", unix_micros("window_start").alias("_at"), "low_price", "high_price"
    )
    candle_points = prices.withColumns({"_is_candle": lit(True), "_key": lit(0)})
    timeline = materialize(
        query_points.unionByName(candle_points, allowMissingColumns=True)
    )
    groups = OrderedGroups.of(timeline, ["symbol"], ["_at", "_is_candle", "_key"])
    return materialize(groups.running(_candles=running_count(col("_is_candle"))).rows)


def add_price_extremes(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    candles: DataFrame,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``candle_count``, ``highest_price`` and ``lowest_price`` of the candles that start in each interval.

    ``key`` is the interval's unique numeric ID. ``start_col`` is inclusive and ``end_col`` is exclusive; a null end is
    unbounded. An interval is covered by the cells that lie entirely inside it and whose block contains the candle
    just before or just after it.
    """
    bounds = [
        unix_micros(start_col),
        coalesce(unix_micros(end_col), lit(_MAX_TIMESTAMP)),
    ]
    timeline = _build_candle_timeline(intervals, key, bounds, candles)
    tree = _RangeIndex(timeline.filter("_is_candle"), block_bits)
    count_at_start, count_at_end = (
        F.max(when(col("_instant_no") == i, col("_candles"))) for i in (0, 1)
    )
    result = (
        timeline.filter(~col("_is_candle"))
        .groupBy("symbol", "_key")
        .agg(
            first("_row").alias("_row"),
            (count_at_start - 1).alias("_before"),
            count_at_end.alias("_after"),
        )
        .withColumns({"highest_price": lit(None), "lowest_price": lit(None)})
    )
    for level in tree.levels:
        start_offset = greatest(
            tree.cell(col("_before"), level) + 1 - col("_first"), lit(0)
        )
        end_offset = least(
            tree.cell(col("_after"), level) - col("_first"), lit(1 << block_bits)
        )
        slice_args = (start_offset + 1).cast("int"), greatest(
            end_offset - start_offset, lit(0)
        ).cast("int")
        extremes = {
            "highest_price": greatest(
                "highest_price", array_max(F.slice("_highs", *slice_args))
            ),
            "lowest_price": least(
                "lowest_price", array_min(F.slice("_lows", *slice_args))
            ),
        }
        for boundary_col in ("_before", "_after"):
            joined = tree.with_block(
                result, level, tree.cell(col(boundary_col), level + 1)
            )
            result = joined.withColumns(extremes).select(*result.columns)
    candle_count = greatest(col("_after") - col("_before") - 1, lit(0))
    return result.select(
        "_row.*", candle_count.alias("candle_count"), "highest_price", "lowest_price"
    )


def add_first_breakout(
    df: DataFrame,
    key: str,
    start_col: str,
    limit_cols: tuple[str, str],
    candles: DataFrame,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add the struct ``breakout``: the first candle at or after ``start_col`` to reach either price limit, or null.

    ``key`` is the row's unique numeric ID, and ``limit_cols`` names the lower and upper limit. The search ascends the
    tree from the start position until a cell reaches a limit, then descends into that cell.
    """
    timeline = _build_candle_timeline(df, key, [unix_micros(start_col)], candles)
    tree = _RangeIndex(timeline.filter("_is_candle"), block_bits)
    lower_limit, upper_limit = (col("_row")[name] for name in limit_cols)
    breakout = col("breakout")
    offset = col("_offset")

    def search_level(
        state_df: DataFrame,
        level: int,
        is_active: Column,
        block_index: Column | None = None,
    ) -> DataFrame:
        # Above level 0, skip the cell containing the start position: it was already searched from that position on.
        start_offset = tree.cell(col("_candles"), level) + min(level, 1) - col("_first")

        def index_if_breakout(low: Column, i: Column) -> Column:
            return when(
                (i >= start_offset)
                & ((low <= lower_limit) | (col("_highs")[i] >= upper_limit)),
                i,
            )

        matched_cell = struct(
            lit(level).alias("level"),
            (col("_first") + offset).alias("cell"),
            timestamp_micros(col("_starts")[offset]).alias("window_start"),
            col("_lows")[offset].alias("low_price"),
            col("_highs")[offset].alias("high_price"),
        )
        # Inactive rows join on their own start block to avoid skew on a null join key.
        start_block = tree.cell(col("_candles"), level + 1)
        return (
            tree.with_block(
                state_df,
                level,
                (
                    start_block
                    if block_index is None
                    else when(is_active, block_index).otherwise(start_block)
                ),
            )
            .withColumn(
                "_offset",
                when(is_active, array_min(transform("_lows", index_if_breakout))),
            )
            .withColumn(
                "breakout", when(offset.isNotNull(), matched_cell).otherwise(breakout)
            )
            .select("symbol", "_row", "_candles", "breakout")
        )

    result = timeline.filter(~col("_is_candle")).withColumn("breakout", lit(None))
    for level in tree.levels:
        result = search_level(result, level, breakout.isNull())
    for level in reversed(tree.levels[:-1]):
        result = search_level(
            result, level, breakout["level"] > level, block_index=breakout["cell"]
        )
    return result.select("_row.*", "breakout")
