"""Skew-aware window functions that stay parallel when one key holds a large share of the rows.

A plain window sorts all rows of a key in one task, and market data always has a key that is too large for that.
``OrderedGroups`` estimates group sizes first. Regular groups use a plain window. Hot groups are range-partitioned by
their sort key into slices that are processed in parallel. Each slice receives what it needs from the others: a
carry-over value for a running aggregate, or a few overlap rows for ``lag``, ``lead`` and trailing frames. Slice
boundaries only affect load balancing, never the results. The number of partitions scales with the row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tapemill.operators.distribution import (
    repartition_by_row_count,
    get_shuffle_partitions,
    estimate_partition_count,
)
from tapemill.session import materialize

# Smaller groups are never split: one task processes them in seconds, so the extra passes would not pay off.
MIN_HOT_ROWS_SETTING = "spark.tapemill.minHotGroupRows"
DEFAULT_MIN_HOT_ROWS = 1_000_000

SLICE_COL = "_slice"
_OVERLAP_COL = "_borrowed"
_GLOBAL_GROUP_COL = "_only_group"

# A group is hot above this multiple of the average rows per task, and is then split into much smaller slices.
_HOT_KEY_SKEW_FACTOR = 1.5
_SLICES_PER_HOT_THRESHOLD = 8
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the current row and all preceding rows of its group. Null values are ignored."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda partial, carry: coalesce(partial + carry, partial, carry)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class _SliceBoundaries:
    """One row per hot key, with the sorted array ``_cuts`` of the sort key values at which its slices start."""

    table: DataFrame
    longest: int
    row_count: float


def get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(
        1.0, _SLICES_PER_HOT_THRESHOLD * _SAMPLES_PER_SLICE / get_min_hot_rows(spark)
    )


def deduplicate_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per hot key to avoid skew in a later sort. Rows with the same ``key`` must be duplicates.

    Duplicates are combined map-side. A small sample selects at most as many hot keys as there are shuffle partitions,
    so no remaining key exceeds one task's share of the rows.
    """
    spark = df.sparkSession
    fraction = _get_sample_fraction(spark)
    key_counts = df.select(key).dropna().sample(fraction, seed=1).groupBy(key).count()
    hot_counts = key_counts.filter(
        col("count") > get_min_hot_rows(spark) * fraction
    ).orderBy(desc("count"))
    hot_keys = [row[key] for row in hot_counts.take(get_shuffle_partitions(spark))]
    if not hot_keys:
        return df
    is_hot = col(key).isNotNull() & col(key).isin(hot_keys)
    return df.filter(~is_hot).unionByName(df.filter(is_hot).dropDuplicates([key]))


def _place(order_by: Sequence[str]) -> Column:
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def _estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[float, _SliceBoundaries | None]:
    """Estimate the total row count of regular groups and the slice boundaries of hot groups from a small sample.

    A hot group clearly exceeds one task's share of the rows. With T tasks there are fewer than T hot groups and about
    6T slices in total, regardless of data size. This bounds everything that is collected here or broadcast later.
    """
    spark = df.sparkSession
    fraction = _get_sample_fraction(spark)
    # PySpark ignores the seed unless fraction is passed by keyword. With a fixed seed, two orderings of the same rows
    # share one shuffle.
    sample = (
        df.select(*keys, _place(order_by).alias("_place"))
        .sample(fraction=fraction, seed=1)
        .persist()
    )
    try:
        sample_size = sample.count()
        row_count = sample_size / fraction
        num_tasks = max(
            get_shuffle_partitions(spark), estimate_partition_count(spark, row_count)
        )
        hot_threshold = max(
            get_min_hot_rows(spark) * fraction,
            _HOT_KEY_SKEW_FACTOR * sample_size / num_tasks,
        )
        if sample_size <= hot_threshold:
            return row_count, None
        hot_counts = (
            sample.groupBy(*keys).count().filter(col("count") > hot_threshold).toArrow()
        )
        if len(hot_counts) == 0:
            return row_count, None

        hot_keys = hot_counts.select(list(keys))
        hot_row_count = sum(hot_counts["count"].to_pylist()) / fraction
        sampled_rows_per_slice = max(1, int(hot_threshold / _SLICES_PER_HOT_THRESHOLD))
        stride = min(_SAMPLES_PER_SLICE, sampled_rows_per_slice)
        sort_keys = sort_array(collect_list("_place"))
        boundaries = (
            sample.sample(stride / sampled_rows_per_slice, seed=2)
            .join(broadcast(spark.createDataFrame(hot_keys)), list(keys), "left_semi")
            .groupBy(*keys)
            .agg(
                F.filter(
                    sort_keys, lambda _, index: index % stride == stride - 1
                ).alias("_cuts")
            )
            .toArrow()
        )
    finally:
        sample.unpersist()
    return row_count - hot_row_count, _SliceBoundaries(
        spark.createDataFrame(boundaries),
        max(map(len, boundaries["_cuts"]), default=0),
        hot_row_count,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by the non-null, ascending ``order`` columns.

    ``whole`` holds the regular groups, which fit in one task, and ``hot`` holds the skewed ones. They are kept
    separate so that chained operations shuffle the regular groups only once.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    hot: DataFrame | None = None
    cuts: _SliceBoundaries | None = None
    windowed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        store_hot: bool = True,
    ) -> "OrderedGroups":
        """Split ``df`` into regular and hot groups. It should be cheap to scan; use ``transform`` for expensive steps.

        Each step reads the hot rows several times, so they are filtered and materialized once. Disable ``store_hot``
        for a single step over a plain scan that is mostly hot, where rereading the source is cheaper.
        """
        regular_row_count, boundaries = _estimate_group_sizes(df, keys, order_by)
        if boundaries is None:
            return cls(
                tuple(keys),
                tuple(order_by),
                repartition_by_row_count(df, keys, regular_row_count),
            )
        hot_keys = broadcast(boundaries.table.select(*keys))
        regular_df, hot_df = (
            df.join(hot_keys, list(keys), how).select(*df.columns)
            for how in ("left_anti", "left_semi")
        )
        hot_df = materialize(hot_df) if store_hot else hot_df
        return cls(
            tuple(keys),
            tuple(order_by),
            repartition_by_row_count(regular_df, keys, regular_row_count),
            hot_df,
            boundaries,
        )

    @classmethod
    def single(cls, df: DataFrame, order_by: Sequence[str]) -> "OrderedGroups":
        """Treat all rows as one group, which is sliced like any other if it is too large for one task."""
        return cls.of(
            materialize(df.withColumn(_GLOBAL_GROUP_COL, lit(0))),
            [_GLOBAL_GROUP_COL],
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole if self.hot is None else self.whole.unionByName(self.hot)
        ).drop(_GLOBAL_GROUP_COL)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply ``func``, which must be order-independent, stay within groups and keep the key and order columns."""
        return replace(
            self,
            whole=func(self.whole),
            hot=None if self.hot is None else func(self.hot),
        )

    def running(self, **columns: RunningAggregate) -> "OrderedGroups":
        """Add one column for each running aggregate."""

        def add_running_aggregates(
            df: DataFrame, partition_by: Sequence[str]
        ) -> DataFrame:
            window = self._window(partition_by).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return df.withColumns(
                {
                    name: agg.aggregate(agg.value).over(window)
                    for name, agg in columns.items()
                }
            )

        regular_df = add_running_aggregates(self.whole, self.keys)
        if self.hot is None:
            return replace(self, whole=regular_df)

        slices = self.hot_slices()
        slice_key = [*self.keys, SLICE_COL]
        prior_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in columns.items()
        ]
        slice_totals = slices.groupBy(*slice_key).agg(*slice_aggs)
        carry = struct(
            *(
                agg.aggregate(name).over(prior_slices).alias(name)
                for name, agg in columns.items()
            )
        )
        hot_df = (
            add_running_aggregates(self._by_slice(slices), slice_key)
            .join(
                broadcast(slice_totals.select(*slice_key, carry.alias("_carried"))),
                slice_key,
                "left",
            )
            .withColumns(
                {
                    name: agg.combine(col(name), col("_carried")[name])
                    for name, agg in columns.items()
                }
            )
        )
        return replace(
            self,
            whole=regular_df,
            hot=hot_df.select(*regular_df.columns),
            windowed=True,
        )

    def with_neighbours(
        self,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
        within: Sequence[str] = (),
    ) -> "OrderedGroups":
        """Apply ``func(df, window)``, which adds columns from at most ``before`` earlier and ``after`` later rows.

        ``within`` lists additional partition columns for this step.
        """
        group_keys = [*self.keys, *within]
        regular_df = func(self.whole, self._window(group_keys))
        if self.hot is None:
            return replace(self, whole=regular_df)

        slices = self.hot_slices()
        overlaps = [
            self._lend(slices, group_keys, n, sort_fn)
            for n, sort_fn in ((before, desc), (after, asc))
            if n
        ]
        padded = reduce(
            DataFrame.unionByName, overlaps, slices.withColumn(_OVERLAP_COL, lit(False))
        )
        hot_df = func(
            self._by_slice(padded), self._window([*group_keys, SLICE_COL])
        ).filter(~col(_OVERLAP_COL))
        return replace(
            self,
            whole=regular_df,
            hot=hot_df.select(*regular_df.columns),
            windowed=True,
        )

    def hot_slices(self) -> DataFrame:
        """Return the hot rows with their slice number, found by binary search over the slice boundaries.

        Callers read the result twice, so the output of an earlier window is materialized to avoid recomputing it.
        """
        hot_df = materialize(self.hot) if self.windowed else self.hot
        sliced = hot_df.join(broadcast(self.cuts.table), list(self.keys))
        sliced = sliced.withColumns(
            {"_own_place": _place(self.order), SLICE_COL: lit(0)}
        )
        for bit in reversed(range(self.cuts.longest.bit_length())):
            candidate = col(SLICE_COL) + (1 << bit)
            reaches_boundary = try_element_at("_cuts", candidate) <= col("_own_place")
            sliced = sliced.withColumn(
                SLICE_COL, when(reaches_boundary, candidate).otherwise(col(SLICE_COL))
            )
        return sliced.drop("_cuts", "_own_place")

    def _by_slice(self, slices: DataFrame) -> DataFrame:
        return repartition_by_row_count(
            slices, [*self.keys, SLICE_COL], self.cuts.row_count
        )

    def _window(self, partition_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*partition_by).orderBy(*self.order)

    def _lend(
        self,
        slices: DataFrame,
        group_keys: list[str],
        num_rows: int,
        sort_fn: Callable[[str], Column],
    ) -> DataFrame:
        """Copy the ``num_rows`` rows at one edge of each slice into the slices whose window frames include them."""
        sort_cols = [sort_fn(column) for column in self.order]
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys, SLICE_COL).orderBy(*sort_cols)
        )
        edge_rows = (
            slices.withColumn("_depth", row_number)
            .filter(col("_depth") <= num_rows)
            .drop("_depth")
        )
        window = (
            Window.partitionBy(*group_keys)
            .orderBy(*sort_cols)
            .rowsBetween(-num_rows, -1)
        )
        return (
            edge_rows.withColumn(
                "_borrowers",
                array_remove(collect_set(SLICE_COL).over(window), col(SLICE_COL)),
            )
            .withColumns({SLICE_COL: explode("_borrowers"), _OVERLAP_COL: lit(True)})
            .drop("_borrowers")
        )
