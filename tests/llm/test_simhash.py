import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tapemill.llm.hamming import (
    CostModel,
    allocate_thresholds,
    bit_correlations,
    partition_bits,
    find_hamming_pairs,
)
from tapemill.llm.queries import near_duplicate_groups
from tapemill.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import documents, generate_text, collect_tuples, split_words


def reference_simhash(text: str | None) -> int:
    words = split_words((text or "").encode().lower().decode())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def expected_components(rows: list[tuple]) -> Counter:
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_doc_ids = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_doc_ids.setdefault(label, doc_id)
    return Counter(
        (row[0], f"{fingerprint:016x}", min_doc_ids.get(label))
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    )


def make_fingerprint_df(spark, fingerprints):
    signed_values = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    return spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )


def test_query_matches_brute_force_comparison(spark, sample_folder, sample_texts):
    actual = collect_tuples(
        near_duplicate_groups(spark, sample_folder),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert Counter(actual) == expected_components(list(sample_texts.items()))


def test_incremental_edits_are_grouped_transitively(spark):
    words, rows = generate_text(0, 1500).split(), []
    for i in range(60):
        words[i * 20] = f"edit{i}"
        rows.append((100 - i, " ".join(words)))
    assert Counter(
        row[:3] for row in collect_tuples(find_near_duplicates(documents(spark, rows)))
    ) == expected_components(rows)


@pytest.mark.parametrize(
    "max_distance, parts", [(3, None), (3, 2), (0, None), (6, None)]
)
def test_finds_all_pairs_among_clustered_fingerprints(spark, max_distance, parts):
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(20)]
    bit_flips = [
        (center, rng.sample(range(64), num_flips))
        for center in centers * 3
        for num_flips in range(8)
    ]
    fingerprints = {
        center ^ sum(1 << bit for bit in bits) for center, bits in bit_flips
    }
    fingerprints |= {rng.getrandbits(14) << 50 for _ in range(400)}
    pairs = collect_tuples(
        find_hamming_pairs(
            make_fingerprint_df(spark, fingerprints), max_distance, parts
        )
    )
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    }
    assert {frozenset(value % 2**64 for value in pair) for pair in pairs} == expected


def test_finds_all_pairs_when_hot_key_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("tapemill.operators.distribution._MIN_CELL_ROWS", 5)
    fingerprints = {1 << i | 1 << j for i, j in product(range(0, 64, 2), repeat=2)}
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 3
    }
    assert (
        set(
            map(
                frozenset,
                collect_tuples(
                    find_hamming_pairs(make_fingerprint_df(spark, fingerprints), 3)
                ),
            )
        )
        == expected
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).exponential(size=(3, 4, 50)).cumsum(axis=1)

    def total_cost(thresholds, query: int) -> float:
        return sum(
            costs[part, threshold, query]
            for part, threshold in enumerate(thresholds)
            if threshold >= 0
        )

    valid_allocations = [
        thresholds
        for thresholds in product(range(-1, 4), repeat=3)
        if sum(thresholds) == 5 - 3 + 1
    ]
    for query, allocation in enumerate(allocate_thresholds(costs, 5)):
        assert tuple(allocation) == min(
            valid_allocations, key=lambda thresholds: total_cost(thresholds, query)
        )


def test_correlated_bits_are_grouped_and_not_probed(spark):
    rng = random.Random(2)
    correlated_bits = set(range(1, 64, 3))
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprint_df = make_fingerprint_df(
        spark,
        {rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(2000)},
    )
    bit_groups = partition_bits(bit_correlations(fingerprint_df, 2000), 3)
    assert set(bit_groups[0]) == correlated_bits and sorted(
        sum(bit_groups, [])
    ) == list(range(64))
    costs = CostModel.of(fingerprint_df, 2000, bit_groups).costs(
        fingerprint_df.toArrow()["fingerprint"].to_numpy()
    )
    assert (allocate_thresholds(costs, 3) == [-1, 1, 1]).all()


def test_deduplicates_edge_case_rows_to_one_per_component(awkward):
    rows, docs = awkward
    actual = collect_tuples(find_near_duplicates(docs))
    deduplicated_df = drop_near_duplicates(docs)
    assert Counter(row[:3] for row in actual) == expected_components(rows)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = Counter([-6, 1, 4, 5, 7, 7, 2**62, None] if rows else [])
    assert (
        Counter(row.doc_id for row in deduplicated_df.collect())
        == Counter(row[0] for row in actual if row[4])
        == expected_ids
    )
