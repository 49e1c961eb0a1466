"""Deterministically shuffle rows into shards using a keyed Feistel permutation of the global row numbers.

The network permutes a domain whose size is the smallest perfect square covering the row count (Black and Rogaway,
2002). Out-of-range outputs are fed through the network again until they are in range (cycle walking). Shard and slot
are derived arithmetically from the permuted number, and the inverse permutation gives the row for any slot.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asc_nulls_last,
    col,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
    xxhash64,
)

from tapemill.llm.columns import bind_once, integer_divide, with_struct_fields
from tapemill.llm.rows import with_row_numbers

_NUM_ROUNDS = 8

# A cycle walk visits each out-of-range value at most once. If there are more of them than this limit, they make up less
# than 1/16 of the domain, so a longer walk has probability below 2 ** -256. It would fail the job, not misplace the row.
_MAX_CYCLE_WALK = 64


@dataclass(frozen=True)
class Permutation:
    """A seeded pseudo-random permutation of the integers in ``[0, size)``."""

    size: int
    seed: int = 0

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def _scramble(self, half: Column, round_no: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("long"), round_no, half), lit(self._side)
        )

    def _step(self, value: Column, round_no: Column) -> Column:
        left = integer_divide(value, self._side)
        right = value % self._side
        return (
            right * self._side + (left + self._scramble(right, round_no)) % self._side
        )

    def _step_back(self, value: Column, round_no: Column) -> Column:
        left = integer_divide(value, self._side)
        right = value % self._side
        return (
            pmod(right - self._scramble(left, round_no), lit(self._side)) * self._side
            + left
        )

    def _walk(self, index: Column, feistel: Callable[[Column], Column]) -> Column:
        return aggregate(
            array_repeat(lit(0), min(self._side**2 - self.size, _MAX_CYCLE_WALK)),
            feistel(index.cast("long")),
            lambda acc, _: when(acc < self.size, acc).otherwise(feistel(acc)),
            lambda acc: when(
                acc >= self.size, raise_error("A cycle walk did not end.")
            ).otherwise(acc),
        )

    def apply(self, index: Column) -> Column:
        return self._walk(
            index,
            lambda x: aggregate(sequence(lit(1), lit(_NUM_ROUNDS)), x, self._step),
        )

    def invert(self, index: Column) -> Column:
        return self._walk(
            index,
            lambda x: aggregate(sequence(lit(_NUM_ROUNDS), lit(1)), x, self._step_back),
        )


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_no`` (the rank by ``order_by``, nulls last), ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and slots are contiguous from 0 within each shard. The result depends on the
    data and the seed, not on input order or partitioning. Ties are broken by the remaining columns, and duplicate rows
    each get their own slot. All columns are sorted and materialized once, so drop unneeded ones first.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered_df, row_count = with_row_numbers(
        df, [asc_nulls_last(name) for name in order_by], "row_no"
    )

    def to_shard_slot(index: Column) -> Column:
        return struct(
            (index % num_shards).cast("int").alias("shard"),
            integer_divide(index, num_shards).alias("slot"),
        )

    return with_struct_fields(
        numbered_df,
        bind_once(Permutation(row_count, seed).apply(col("row_no")), to_shard_slot),
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Reading a shard's files by name gives slot order.

    Large shards are written by multiple tasks, so the number of shards does not limit parallelism.
    """
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
