"""Find all pairs of 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, such that the thresholds sum to
``max_distance - m + 1``. Two fingerprints within the distance are then within the threshold in at least one part (Qin
et al., 2018). Any such allocation finds every pair, so each fingerprint uses the one with the fewest expected
candidates, avoiding parts in which its value is a hot key. Hot keys are also salted across tasks. Only counts of bits
and bit blocks are collected to the driver.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    col,
    explode,
    expr,
    posexplode,
)

from tapemill.llm.columns import create_lookup_table
from tapemill.operators.distribution import salted_join

FINGERPRINT_BITS = 64

_MAX_THRESHOLD = 3
_MIN_PART_BITS = 20
_MAX_BLOCK_BITS = 16

# Relative cost of a probe: it adds a row to the shuffle, whereas a candidate only adds a comparison inside the join.
_CANDIDATES_PER_PROBE = 8

BitPositions = list[int]


def choose_part_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose as many parts as still keep buckets small, but enough that no threshold has to exceed 1."""
    parts_by_size = FINGERPRINT_BITS // max(
        _MIN_PART_BITS, (num_fingerprints // _CANDIDATES_PER_PROBE).bit_length()
    )
    return max(2, parts_by_size, max_distance // 2 + 1)


def bit_correlations(fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Return the absolute correlation of each pair of bits, or 0 where either bit is constant."""
    exploded_bits = fingerprints.selectExpr(
        "fingerprint", f"explode(sequence(0, {FINGERPRINT_BITS - 1})) AS bit"
    )
    bit_sums = expr(
        f"array({', '.join(f'sum(getbit(fingerprint, {bit}))' for bit in range(FINGERPRINT_BITS))})"
    )
    joint_probs = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for bit, counts in (
        exploded_bits.filter("getbit(fingerprint, bit) = 1")
        .groupBy("bit")
        .agg(bit_sums)
        .collect()
    ):
        joint_probs[bit] = np.array(counts) / num_fingerprints
    bit_probs = joint_probs.diagonal()
    std_devs = np.sqrt(np.maximum(bit_probs * (1 - bit_probs), 1e-12))
    return np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        std_devs, std_devs
    )


def partition_bits(correlations: np.ndarray, num_parts: int) -> list[BitPositions]:
    """Split the bits into parts of near-equal width, greedily adding the most correlated unassigned bit to each.

    This confines skew to a few parts, which the threshold allocation can then avoid.
    """
    unassigned = list(range(FINGERPRINT_BITS))
    bit_groups = []
    for remaining_parts in range(num_parts, 0, -1):
        group: BitPositions = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    int(
                        correlations[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        bit_groups.append(group)
    return bit_groups


def _project_bits(bit_groups: list[BitPositions]) -> Column:
    """Return an array with one integer per group, packed from that group's bits of the fingerprint."""

    def pack_bits_sql(bits: BitPositions) -> str:
        return " + ".join(
            f"getbit(fingerprint, {bit}) * {1 << position}L"
            for position, bit in enumerate(bits)
        )

    return expr(f"array({', '.join(map(pack_bits_sql, bit_groups))})")


def _distance_distribution(frequencies: np.ndarray) -> np.ndarray:
    """Given the relative frequency of each block value, return the total frequency at distance 0, 1, ... from each."""
    values = np.arange(len(frequencies))
    distribution = np.zeros((_MAX_THRESHOLD + 1, len(frequencies)), np.float32)
    distribution[0] = frequencies
    for position in range(len(frequencies).bit_length() - 1):
        distribution[1:] += distribution[:-1, values ^ (1 << position)]
    return distribution


@dataclass(frozen=True)
class CostModel:
    """Estimates candidate counts from histograms of each part's bit blocks, assuming the blocks are independent."""

    total: int
    blocks_by_part: list[list[tuple[BitPositions, np.ndarray]]]

    @classmethod
    def of(
        cls,
        fingerprints: DataFrame,
        num_fingerprints: int,
        bit_groups: list[BitPositions],
    ) -> "CostModel":
        blocks = [
            (part, bits.tolist())
            for part, group in enumerate(bit_groups)
            for bits in np.array_split(group, math.ceil(len(group) / _MAX_BLOCK_BITS))
        ]
        block_values = fingerprints.select(
            posexplode(_project_bits([bits for _, bits in blocks])).alias(
                "block", "value"
            )
        )
        block_ids, values, counts = (
            column.to_numpy()
            for column in block_values.groupBy("block", "value").count().toArrow()
        )
        blocks_by_part = [[] for _ in bit_groups]
        for block_id, (part, bits) in enumerate(blocks):
            frequencies = np.bincount(
                values[block_ids == block_id],
                counts[block_ids == block_id] / num_fingerprints,
                1 << len(bits),
            )
            blocks_by_part[part].append((bits, _distance_distribution(frequencies)))
        return cls(num_fingerprints, blocks_by_part)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the estimated probe cost, indexed by part, threshold and fingerprint."""
        distances, costs = range(_MAX_THRESHOLD + 1), []
        for blocks in self.blocks_by_part:
            candidate_counts = [self.total * (distance == 0) for distance in distances]
            for bits, distribution in blocks:
                frequencies = distribution[
                    :,
                    sum(
                        (fingerprints >> bit & 1) << position
                        for position, bit in enumerate(bits)
                    ),
                ]
                candidate_counts = [
                    sum(
                        candidate_counts[k] * frequencies[distance - k]
                        for k in range(distance + 1)
                    )
                    for distance in distances
                ]
            width = sum(len(bits) for bits, _ in blocks)
            costs.append(
                [
                    candidate_counts[distance]
                    + _CANDIDATES_PER_PROBE * math.comb(width, distance)
                    for distance in distances
                ]
            )
        return np.cumsum(costs, axis=1)


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the minimum-cost valid thresholds by fingerprint and part, using dynamic programming over the parts.

    The full budget of ``max_distance + 1`` must be allocated. A threshold of t uses t + 1 of it, and -1 has no cost.
    """
    num_parts, _, num_fingerprints = costs.shape
    budget = max_distance + 1
    row_indices = np.arange(num_fingerprints)
    min_costs = np.full((budget + 1, num_fingerprints), np.inf)
    min_costs[0] = 0
    best_allocations = np.zeros((num_parts, budget + 1, num_fingerprints), np.int8)
    for part in range(num_parts):
        for total in range(budget, 0, -1):
            allocation_costs = [
                min_costs[total - allocated] + cost
                for allocated, cost in enumerate(costs[part, :total], start=1)
            ]
            options = np.array([min_costs[total], *allocation_costs])
            min_costs[total], best_allocations[part, total] = options.min(
                axis=0
            ), options.argmin(axis=0)
    thresholds = np.empty((num_fingerprints, num_parts), np.int32)
    remaining = np.full(num_fingerprints, budget)
    for part in reversed(range(num_parts)):
        allocated = best_allocations[part, remaining, row_indices]
        thresholds[:, part], remaining = allocated - 1, remaining - allocated
    return thresholds


def _build_flip_masks(spark: SparkSession, bit_groups: list[BitPositions]) -> DataFrame:
    """Build all masks with up to ``threshold`` bits set, for each part and threshold (at most about 12,000 values)."""

    def enumerate_masks(width: int, threshold: int) -> list[int]:
        bit_masks = [1 << position for position in range(width)]
        return [
            sum(subset)
            for num_flips in range(threshold + 1)
            for subset in combinations(bit_masks, num_flips)
        ]

    records = [
        {
            "part": part,
            "threshold": threshold,
            "masks": enumerate_masks(len(bits), threshold),
        }
        for part, bits in enumerate(bit_groups)
        for threshold in range(_MAX_THRESHOLD + 1)
    ]
    return broadcast(
        create_lookup_table(
            spark, records, "part: int, threshold: int, masks: array<long>"
        )
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, num_parts: int | None = None
) -> DataFrame:
    """Return pairs of ``fingerprint`` and a smaller ``other`` that differ in at most ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct longs. A pair appears once for each part that matches it.
    ``num_parts`` only affects performance, and by default is derived from the table size.
    """
    num_fingerprints = fingerprints.count()
    num_parts = num_parts or choose_part_count(num_fingerprints, max_distance)
    if not (
        0 <= max_distance < min(FINGERPRINT_BITS, num_parts * (_MAX_THRESHOLD + 1))
        and 2 <= num_parts <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"A distance of {max_distance} cannot be searched with {num_parts} parts."
        )
    bit_groups = partition_bits(
        bit_correlations(fingerprints, num_fingerprints), num_parts
    )
    cost_model = CostModel.of(fingerprints, num_fingerprints, bit_groups)

    @arrow_udf("array<int>")
    def compute_thresholds(values: pa.Array) -> pa.Array:
        thresholds = allocate_thresholds(
            cost_model.costs(values.to_numpy()), max_distance
        )
        return pa.ListArray.from_arrays(
            np.arange(0, thresholds.size + 1, num_parts), thresholds.ravel()
        )

    projected = fingerprints.select(
        "fingerprint", _project_bits(bit_groups).alias("values")
    )
    index = projected.select(
        col("fingerprint").alias("other"), posexplode("values").alias("part", "value")
    )
    with_thresholds = projected.select(
        "*", posexplode(compute_thresholds("fingerprint")).alias("part", "threshold")
    )
    part_values = with_thresholds.select(
        "fingerprint", "part", "threshold", col("values")[col("part")].alias("own")
    )
    with_masks = part_values.join(
        _build_flip_masks(fingerprints.sparkSession, bit_groups), ["part", "threshold"]
    )
    probes = with_masks.select(
        "fingerprint", "part", "own", explode("masks").alias("mask")
    )
    probes = probes.select(
        "fingerprint", "part", col("own").bitwiseXOR(col("mask")).alias("value")
    )
    fingerprint = col("fingerprint")
    other = col("other")
    is_match = (other < fingerprint) & (
        bit_count(fingerprint.bitwiseXOR(other)) <= max_distance
    )
    return (
        salted_join(index, probes, ["part", "value"])
        .filter(is_match)
        .select("fingerprint", "other")
    )
