import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tapemill.llm.queries import shard_manifest
from tapemill.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpora import documents, collect_tuples


def assert_contiguous_addresses(
    addresses: list[tuple[int, int]], num_shards: int
) -> None:
    assert sorted(slot * num_shards + shard for shard, slot in addresses) == list(
        range(len(addresses))
    )
    assert all(0 <= shard < num_shards for shard, _ in addresses)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1090, 10_001])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("moved", permutation.apply(col("id")))
    original, permuted, restored = zip(
        *collect_tuples(
            permuted_df.withColumn("undone", permutation.invert(col("moved")))
        )
    )
    assert sorted(permuted) == list(original) and restored == original


def test_permutation_is_exact_beyond_double_precision(spark):
    permutation = Permutation(10**18 + 7)
    ids_df = spark.range(10**18 - 50, 10**18 + 7)
    assert ids_df.filter(
        permutation.invert(permutation.apply(col("id"))) != col("id")
    ).isEmpty()


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    rows = [(i // 2, f"text {i}") for i in range(600)]
    baseline_df, repartitioned_df, reseeded_df = (
        assign_shards(documents(spark, rows, num_partitions), 7, seed)
        for num_partitions, seed in [(1, 0), (5, 0), (1, 1)]
    )
    assert sorted(collect_tuples(baseline_df)) == sorted(
        collect_tuples(repartitioned_df)
    )
    assert len(set(collect_tuples(baseline_df)) & set(collect_tuples(reseeded_df))) < 10
    assert abs(baseline_df.corr("doc_id", "slot")) < 0.15


def test_manifest_lists_each_document_once(spark, sample_folder, sample_texts):
    manifest_df = shard_manifest(spark, sample_folder)
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_texts.items()
    ]
    assert sorted(
        collect_tuples(
            manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
    ) == sorted(expected)
    assert_contiguous_addresses(collect_tuples(manifest_df, "shard", "slot"), 24)


def test_assigns_slot_to_each_edge_case_row(awkward):
    rows, docs = awkward
    sharded_df = assign_shards(docs, 4)
    assert Counter(collect_tuples(sharded_df, "doc_id", "text")) == Counter(rows)
    assert_contiguous_addresses(collect_tuples(sharded_df, "shard", "slot"), 4)


def test_duplicate_rows_do_not_skew_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sharded_df = assign_shards(
            spark.range(4000, numPartitions=8).select(lit(1).alias("doc_id")), 3
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        max(Counter(collect_tuples(sharded_df.select(spark_partition_id()))).values())
        <= 1000
    )
    assert_contiguous_addresses(collect_tuples(sharded_df, "shard", "slot"), 3)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(doc_id, "x") for doc_id in range(100)]), 3),
        str(tmp_path / "shards"),
    )
    for shard, row_count in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(row_count))
