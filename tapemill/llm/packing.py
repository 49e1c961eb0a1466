"""Pack document pieces into training sequences using best-fit decreasing (Ding et al., 2024).

Pieces are processed longest first. Each is assigned to the open sequence with the smallest remaining capacity that
fits it, found in logarithmic time with a segment tree. Pieces of equal length are interchangeable, as are sequences
with equal remaining capacity, so one lookup places a whole run of pieces. The plan therefore needs only a length
histogram, and its size is bounded by the capacity regardless of corpus size. Tasks look up each piece's placement by
rank. The result matches a single sequential pass, with no loss of packing efficiency at partition boundaries.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
)

from tapemill.llm.columns import unique_column_name, with_struct_fields
from tapemill.llm.rows import with_row_numbers
from tapemill.session import materialize


class OpenSequences:
    """Ranges of sequence IDs bucketed by remaining capacity and indexed by a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def add(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._ranges[free_space].append(sequence_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for ``length`` as ``(free_space, sequence_ids)``, or return None if no sequence fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequence_ids = self._ranges[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_ids


class PlacementRun(NamedTuple):
    """Pieces from ``first_rank`` on, assigned ``per_sequence`` at a time to consecutive sequences at ``offset``."""

    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> list[PlacementRun]:
    """Plan the placement of all pieces, longest first.

    A sequence that receives a piece remains the best fit for as long as another piece of that length fits.
    """
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    open_sequences = OpenSequences(capacity)
    runs = []
    rank = 0
    next_sequence_id = 0
    for length, num_unplaced in sorted(length_counts.items(), reverse=True):
        while num_unplaced:
            best_fit = open_sequences.take_tightest(length)
            free_space, sequence_ids = best_fit or (
                capacity,
                range(next_sequence_id, next_sequence_id + num_unplaced),
            )
            per_sequence = min(free_space // length, num_unplaced)
            assigned_ids = sequence_ids[: num_unplaced // per_sequence]
            if best_fit:
                open_sequences.add(free_space, sequence_ids[len(assigned_ids) :])
            else:
                next_sequence_id = assigned_ids.stop
            open_sequences.add(free_space - per_sequence * length, assigned_ids)
            runs.append(
                PlacementRun(
                    rank, assigned_ids.start, per_sequence, capacity - free_space
                )
            )
            rank += per_sequence * len(assigned_ids)
            num_unplaced -= per_sequence * len(assigned_ids)
    return runs


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add zero-based, contiguous ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Ties on length are broken by the other columns, so the result is independent of input order and partitioning.
    Duplicate rows each get their own placement.
    """
    materialized_df = materialize(pieces_df)
    plan = np.array(
        plan_best_fit(
            dict(materialized_df.groupBy("length").count().collect()), capacity
        ),
        np.int64,
    )

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def lookup_placements(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        runs = PlacementRun(
            *plan[np.searchsorted(plan[:, 0], ranks, side="right") - 1].T
        )
        sequence_index, piece_index = np.divmod(
            ranks - runs.first_rank, runs.per_sequence
        )
        placements = [
            runs.first_sequence + sequence_index,
            runs.offset + piece_index * lengths.to_numpy(),
        ]
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    rank_col = unique_column_name(pieces_df, "rank")
    ranked_df, _ = with_row_numbers(materialized_df, [desc("length")], rank_col)
    return with_struct_fields(ranked_df, lookup_placements(rank_col, "length")).drop(
        rank_col
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length`` and the ``pieces`` needed to build attention masks.

    The data aggregated per sequence is bounded by the packing capacity.
    """
    piece = struct("offset", "length", "doc_id", "piece")
    return packed_df.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("length"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
