"""Helpers for document keys, row numbering, canonical document selection and filtering by ``kept`` flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    lit,
    min_by,
    some,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tapemill.llm.columns import unique_column_name, text_or_empty
from tapemill.operators.distribution import (
    join_lookup,
    add_sequential_ids,
    prefiltered_join,
)
from tapemill.session import materialize

DOCUMENT_KEY_TYPE = "struct<id: long, text_hash: long>"


def document_key() -> Column:
    """Return the composite key ``doc``: the ID plus a text hash that distinguishes rows with duplicate or null IDs.

    Unlike the ID alone, this struct is a null-safe join key.
    """
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return struct(col("doc_id").cast("long").alias("id"), text_hash).alias("doc")


def _row_hash() -> Column:
    """Hash all column values, regardless of type, for use as a deterministic final tie-breaker."""
    return xxhash64(to_json(struct("*")))


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers sorted by ``order_by``, and return the result with its row count.

    ``df`` is read twice. Ties are broken by the other columns, so the numbering is independent of input partitioning.
    Each task sorts one range partition, and a large group of identical rows can span several. Only one count per
    partition is collected to the driver.
    """
    tiebreak_col = unique_column_name(df, "tie")
    source_partition_col = unique_column_name(df, "origin")
    keyed_df = df.withColumns(
        {tiebreak_col: _row_hash(), source_partition_col: spark_partition_id()}
    )
    sorted_df = (
        keyed_df.repartitionByRange(*order_by, tiebreak_col, source_partition_col)
        .sortWithinPartitions(*order_by, tiebreak_col)
        .drop(tiebreak_col, source_partition_col)
    )
    return add_sequential_ids(materialize(sorted_df), output_col)


def with_canonical_doc(df: DataFrame, group_col: str) -> DataFrame:
    """Add ``keeper`` (the group's lowest document key), ``group_size`` and ``kept`` (true for one row per group).

    ``df`` must be materialized and have ``doc`` and a unique ``row_no``. Groups are partially aggregated before the
    shuffle and joined back with a broadcast or salted join, so no single task receives all rows of a large group.
    """
    sort_key = struct(col("doc.id").isNull().alias("lacks_id"), "doc", "row_no")
    groups_df = df.groupBy(group_col).agg(
        F.min(sort_key).alias("least"), count("*").alias("members")
    )
    joined_df = join_lookup(df, groups_df.filter(col("members") > 1), group_col)
    dedup_columns = {
        "keeper": coalesce("least.doc", "doc"),
        "group_size": coalesce("members", lit(1)),
        "kept": coalesce(col("least.row_no") == col("row_no"), lit(True)),
    }
    return joined_df.withColumns(dedup_columns).drop("least", "members")


def filter_kept_docs(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked as kept in ``flags_df``, which has ``doc`` and ``kept`` for each row.

    Rows with the same ID and text are all retained if all are marked, and deduplicated to one row if only some are.
    """
    join_key = unique_column_name(docs, "doc")
    flags_by_key_df = flags_df.groupBy(col("doc").alias(join_key)).agg(
        every("kept").alias("all"), some("kept").alias("some")
    )
    keys_with_drops_df = materialize(flags_by_key_df.filter(~col("all")))
    keyed_df = docs.withColumn(join_key, document_key())
    fully_kept_df = prefiltered_join(
        keyed_df, keys_with_drops_df.select(join_key), [join_key], "left_anti"
    ).drop(join_key)
    partially_kept_keys_df = keys_with_drops_df.filter("some").select(join_key)
    if partially_kept_keys_df.isEmpty():
        return fully_kept_df
    duplicates_df = prefiltered_join(keyed_df, partially_kept_keys_df, [join_key])
    deduplicated_df = duplicates_df.groupBy(join_key).agg(
        min_by(struct("*"), _row_hash()).alias("row")
    )
    return fully_kept_df.union(deduplicated_df.select("row.*").drop(join_key))
