"""Shuffle and skew utilities: size-checked broadcasts, salted and Bloom-filtered joins, and sequential row IDs."""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tapemill.functions.numbers import array_literal
from tapemill.session import materialize

MAX_BROADCAST_BYTES_SETTING = "spark.tapemill.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

ROWS_PER_TASK_SETTING = "spark.tapemill.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_BYTES_PER_VALUE = 16
_MAX_SIZED_TASKS = 2**16
_MAX_TASKS_PER_INPUT_SPLIT = 8
_MAX_IN_LIST_VALUES = 500

# To preserve map-side aggregation, a task may hold up to this multiple of the rows-per-task target in groups.
_MAX_GROUP_SHARES = 16

# Salt buckets grow with the table, which bounds the number of keys that need more than one bucket.
_MIN_CELL_ROWS = 2**10
_MAX_SKEWED_KEYS = 2**18

# Bloom filter sizing, in 64-bit words. Above this many keys per word, most rows would be false positives.
_MIN_FILTER_WORDS = 2**16
_MAX_KEYS_PER_WORD = 32

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count or its default parallelism, whichever is greater."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_partition_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the number of partitions needed to sort or aggregate ``row_count`` rows with little memory per task."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return min(
        math.ceil(row_count / rows_per_task),
        max(_MAX_SIZED_TASKS, get_shuffle_partitions(spark)),
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with ``row_count`` to keep partitions small.

    Adaptive query execution (AQE) never adds partitions here, and coalesces them by compressed size, which is far below
    the memory a sort needs. AQE therefore chooses the partition count only when a single task would be enough.
    """
    spark = df.sparkSession
    num_tasks = estimate_partition_count(spark, row_count)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(max(num_tasks, num_cores), *keys)
        if num_tasks > 1
        else df.repartition(*keys)
    )


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[str], group_count: float
) -> DataFrame:
    """Repartition if needed to bound the groups per task when aggregating into about ``group_count`` groups.

    Map-side aggregation applies only to the aggregation's own shuffle, which uses the session's partition count.
    It saves most of the shuffle traffic, so the input is repartitioned first only when that count is far too low.
    """
    spark = df.sparkSession
    has_enough_partitions = estimate_partition_count(
        spark, group_count / _MAX_GROUP_SHARES
    ) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df if has_enough_partitions else repartition_by_row_count(df, keys, group_count)
    )


def _size(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            operator.add,
            (_size(value[field.name], field.dataType) for field in data_type),
        )
    if isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value, lit(0), lambda acc, item: acc + _size(item, data_type.elementType)
        )
    elif isinstance(data_type, MapType):
        key_bytes = _size(map_keys(value), ArrayType(data_type.keyType))
        payload_bytes = key_bytes + _size(
            map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    else:
        return lit(_BYTES_PER_VALUE)
    return coalesce(payload_bytes, lit(0)) + _BYTES_PER_VALUE


def _get_max_broadcast_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit. ``df`` should be cheap to scan."""
    size_bytes = df.agg(F.sum(_size(struct("*"), df.schema))).first()[0] or 0
    return size_bytes <= _get_max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize and hint the smaller side of a join whose other side may have skewed keys.

    A small table is broadcast, so the other side is not shuffled. Otherwise the join reshuffles both sides, which is
    the plan shape AQE needs to split a skewed key across tasks.
    """
    return broadcast_if_small(materialize(df))


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Shuffle-join by salting the skewed keys of ``left_df`` and replicating matching ``right_df`` rows for each salt.

    ``left_df`` should be cheap to scan and mostly distinct: the salt is a hash of the row, so it is deterministic across
    task retries. Only the hashes of skewed keys are broadcast. The join keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    num_buckets = coalesce("_cells", lit(1))
    rows_per_bucket = max(_MIN_CELL_ROWS, left_df.count() // _MAX_SKEWED_KEYS)
    bucket_counts = left_df.groupBy(key_hash).agg(
        ceil(count("*") / rows_per_bucket).alias("_cells")
    )
    skewed_keys = broadcast(materialize(bucket_counts.filter(col("_cells") > 1)))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(skewed_keys, "_key_hash", "left")
            .select(*df.columns, salt.alias("_cell"))
        )

    salted_df = add_salt(left_df, pmod(xxhash64(*left_df.columns), num_buckets))
    replicated_df = add_salt(right_df, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_cell"], how).drop(
        "_cell"
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join distinct rows to a lookup table, using a broadcast join if it is small and a salted join otherwise."""
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, [key], "left")


def prefiltered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_anti"] = "inner",
) -> DataFrame:
    """Join a scan to a materialized table that matches few of its rows, shuffling only the likely matches.

    If ``lookup_df`` is too large to broadcast, a Bloom filter of its keys is broadcast instead. Rows that the filter
    rules out bypass the join. The join keys must have the same types on both sides.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    num_words = max(
        _get_max_broadcast_bytes(df.sparkSession) // (2 * _BYTES_PER_VALUE),
        _MIN_FILTER_WORDS,
    )
    if lookup_df.count() > num_words * _MAX_KEYS_PER_WORD:
        return df.join(lookup_df.hint("merge"), list(keys), how)

    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bloom_df = lookup_df.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    probed_df = df.join(
        broadcast(bloom_df), word_index == bloom_df["_filter_word"], "left"
    )
    may_match = bloom_df["_filter_bits"].bitwiseAND(mask).eqNullSafe(mask)
    bloom_cols = [bloom_df[name] for name in bloom_df.columns]
    candidate_df = probed_df.filter(may_match).drop(*bloom_cols)
    unmatched_df = probed_df.filter(~may_match).drop(*bloom_cols)
    joined_df = candidate_df.join(lookup_df.hint("merge"), list(keys), how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate: an IN list if the column has few distinct values, else a min/max range."""
    values = (
        df.select(column)
        .distinct()
        .limit(_MAX_IN_LIST_VALUES + 1)
        .toArrow()[column]
        .to_pylist()
    )
    if len(values) <= _MAX_IN_LIST_VALUES:
        return col(column).isin(values)
    min_value, max_value = (
        bound[0].as_py() for bound in df.agg(F.min(column), F.max(column)).toArrow()
    )
    return col(column).between(min_value, max_value)


def add_sequential_ids(
    df: DataFrame, id_col: str, first: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive IDs in storage order, starting at ``first``, and return the result with its row count.

    Only one count per partition is collected. ``df`` is read twice, so its row order must be deterministic.
    """
    indexed_df = df.withColumn(id_col, monotonically_increasing_id())
    partition_id = shiftright(id_col, _ROW_INDEX_BITS).cast("int")
    counts = dict(
        indexed_df.select(partition_id.alias("partition"))
        .groupBy("partition")
        .count()
        .collect()
    )
    offsets = list(
        accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0) + 1)),
            initial=first,
        )
    )
    row_id = array_literal(offsets, "long")[partition_id] + col(id_col).bitwiseAND(
        2**_ROW_INDEX_BITS - 1
    )
    return indexed_df.withColumn(id_col, row_id), offsets[-1] - first


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer input splits than cores, to parallelize expensive parsing."""
    num_splits = df.rdd.getNumPartitions()
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        num_splits * _MAX_TASKS_PER_INPUT_SPLIT,
    )
    return df.repartition(num_tasks) if num_tasks > num_splits else df
