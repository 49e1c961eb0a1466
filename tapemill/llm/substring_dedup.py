"""Exact substring deduplication: remove every passage that occurs more than once, finding candidates by recompression.

1. Texts are recompressed, and each window of words is anchored to one of its high-level interior symbols. Consecutive
   windows with the same anchor form an *anchor span*. If a symbol occurs only once, its windows are unique.
2. Anchor spans that share a symbol are compared by a 128-bit cryptographic digest of their words. This resolves exact
   duplicates and the interior of every long repeat.
3. Where a symbol's spans differ, such as at the ends of a repeat, one span per digest is compared window by window.
4. Words covered by any window that was not found to be unique are removed.

Hot symbols are salted across tasks, and window digests are partially aggregated before the shuffle, so even a passage
in a third of all documents causes no skew. A set of windows in a text is stored as *bounds*: a sorted array of
alternating span starts and ends. Texts with no candidate windows are excluded from the later joins.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    first,
    flatten,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from tapemill.llm.batches import (
    lengths_to_offsets,
    chunk_by_size,
    set_default_arrow_batch_size,
    iter_word_blocks,
)
from tapemill.llm.columns import (
    bind_once,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from tapemill.llm.recompression import MAX_WINDOW, NO_ANCHOR, select_window_anchors
from tapemill.llm.rows import DOCUMENT_KEY_TYPE, document_key
from tapemill.operators.distribution import prefiltered_join
from tapemill.session import materialize

_PORTION_WORDS = 2**16
_IN_WORD = np.array([not bytes([byte]).isspace() for byte in range(256)])

# Hot symbols are detected from a sample. They only affect how spans are partitioned, never the result.
_SAMPLE_SHARE = 0.01
_MIN_SAMPLED_STRETCHES = 32
_MAX_CROWDED_SYMBOLS = 2**18

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CUT = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN),
    }
)


def _hash_word_ranges(
    words: list[bytes], starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the digest of the words in each ``[start, end)`` range."""
    joined = b" ".join(words)
    offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
    byte_ranges = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    return pa.array(
        [
            blake2b(joined[start:end], digest_size=16).digest()
            for start, end in byte_ranges
        ],
        pa.binary(),
    )


def _build_anchor_span_batch(
    doc_keys: pa.Array, word_offsets: np.ndarray, blocks: list[list[bytes]], window: int
) -> pa.RecordBatch:
    """Build a batch of anchor spans. Anchors depend only on their own window, so unrelated blocks are concatenated."""
    words = list(chain.from_iterable(blocks))
    anchors, symbols = select_window_anchors(
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64), window
    )
    offsets = lengths_to_offsets([len(block) for block in blocks])
    boundaries = np.union1d(np.flatnonzero(np.diff(anchors)) + 1, offsets)
    block_ids = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    starts = boundaries[:-1]
    ends = np.minimum(boundaries[1:], offsets[block_ids + 1] - window + 1)
    non_empty = starts < ends
    block_ids = block_ids[non_empty]
    starts = starts[non_empty]
    ends = ends[non_empty]
    return pa.record_batch(
        {
            "doc": doc_keys.take(block_ids),
            "start": (starts - offsets[block_ids] + word_offsets[block_ids]).astype(
                np.int32
            ),
            "windows": (ends - starts).astype(np.int32),
            "symbol": pa.array(symbols.view(np.int64)).take(
                pa.array(np.ma.masked_equal(anchors[starts], NO_ANCHOR))
            ),
            "digest": _hash_word_ranges(words, starts, ends + window - 1),
        }
    )


def _compute_anchor_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return spans of consecutive windows with the same anchor ``symbol`` (or none), and the ``digest`` of their words."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (
                (row, word_offset, words)
                for row, text in enumerate(batch["text"])
                for word_offset, words in iter_word_blocks(text.as_py(), window - 1)
                if len(words) >= window
            )
            for chunk in chunk_by_size(
                blocks, lambda block: len(block[2]), _PORTION_WORDS
            ):
                rows, word_offsets, words = map(list, zip(*chunk))
                yield _build_anchor_span_batch(
                    batch["doc"].take(rows), np.array(word_offsets), words, window
                )

    return texts.mapInArrow(
        extract_spans,
        f"doc {DOCUMENT_KEY_TYPE}, start int, windows int, symbol long, digest binary",
    )


def _salt_anchor_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return all anchor spans with a salt column ``cell``: the input partition id for hot or null symbols, else null."""
    sample_counts = (
        _compute_anchor_spans(texts.sample(_SAMPLE_SHARE, seed=0), window)
        .groupBy("symbol")
        .count()
    )
    frequent_symbols = sample_counts.filter(
        col("count") >= _MIN_SAMPLED_STRETCHES
    ).orderBy(desc("count"), "symbol")
    hot_symbols = broadcast(materialize(frequent_symbols.limit(_MAX_CROWDED_SYMBOLS)))
    salt = when(isnotnull("count") | isnull("symbol"), spark_partition_id())
    return (
        _compute_anchor_spans(texts, window)
        .join(hot_symbols, "symbol", "left")
        .withColumn("cell", salt)
        .drop("count")
    )


def _compare_anchor_spans(anchor_spans: DataFrame) -> DataFrame:
    """Compare anchor spans with the same symbol and salt, and return the duplicate candidates.

    A span whose digest matches another's is a duplicate. If its symbol may also occur with different words, the first
    of the matching spans is flagged ``witness`` and represents them in the per-window comparison, and a span with no
    match is flagged ``doubtful`` (unresolved).
    """
    window_spec = Window.partitionBy("symbol", "cell").orderBy("digest", "doc", "start")
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def equals_previous(col_name: str) -> Column:
        return lag(col_name).over(window_spec).eqNullSafe(col(col_name))

    flagged = anchor_spans.withColumns(
        {
            "follows": equals_previous("digest"),
            "leads": lead("digest").over(window_spec).eqNullSafe(col("digest")),
            "varies": isnotnull("cell")
            | (first("digest").over(full_frame) != last("digest").over(full_frame)),
            "repeated_row": equals_previous("doc") & equals_previous("start"),
        }
    )
    matches_prev = col("follows")
    matches_next = col("leads")
    may_differ = col("varies")
    return flagged.filter(
        (matches_prev | matches_next | may_differ) & ~col("repeated_row")
    ).select(
        "doc",
        array("start", col("start") + col("windows")).alias("span"),
        (may_differ & ~matches_prev & matches_next).alias("witness"),
        (may_differ & ~matches_prev & ~matches_next).alias("doubtful"),
    )


def _merge_span_bounds(spans: Column) -> Column:
    """Flatten spans into sorted bounds. Shared bounds cancel, so adjacent spans merge and nested ones are subtracted."""

    def drop_shared_bounds(sorted_bounds: Column) -> Column:
        def is_unique(bound: Column, index: Column) -> Column:
            return ~bound.eqNullSafe(get(sorted_bounds, index - 1)) & ~bound.eqNullSafe(
                get(sorted_bounds, index + 1)
            )

        return F.filter(sorted_bounds, is_unique)

    return bind_once(sort_array(flatten(spans)), drop_shared_bounds)


def _collect_candidate_bounds(candidate_spans: DataFrame) -> DataFrame:
    """Collect, per text, the ``bounds`` of all candidate windows and of the ``witness`` and ``doubtful`` subsets."""
    filters = {
        "bounds": lit(True),
        "witness": col("witness"),
        "doubtful": col("doubtful"),
    }
    agg_exprs = (
        _merge_span_bounds(collect_set(when(cond, col("span")))).alias(name)
        for name, cond in filters.items()
    )
    # A text's spans are spread across all tasks, so partial aggregation before the shuffle would be wasted work.
    return materialize(
        candidate_spans.repartition("doc").groupBy("doc").agg(*agg_exprs)
    )


def _is_within_bounds(bounds: list[int], positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, side="right") % 2 == 1


def _iter_unresolved_windows(
    text: bytes, witness: list[int], doubtful: list[int], window: int
) -> Iterator[tuple]:
    """Yield, per block, the starts, doubtful flags and digests of the windows within ``witness`` or ``doubtful``."""
    for word_offset, words in iter_word_blocks(text, window - 1):
        starts = np.arange(len(words) - window + 1) + word_offset
        is_doubtful = _is_within_bounds(doubtful, starts)
        indices = np.flatnonzero(is_doubtful | _is_within_bounds(witness, starts))
        if len(indices):
            yield starts[indices].astype(np.int32), is_doubtful[
                indices
            ], _hash_word_ranges(words, indices, indices + window)


def _compute_window_digests(texts: DataFrame, window: int) -> DataFrame:
    """Compute the ``digest`` of each window within the ``witness`` or ``doubtful`` bounds."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (
                (row, *window_arrays)
                for row, values in enumerate(
                    zip(batch["text"], batch["witness"], batch["doubtful"])
                )
                for window_arrays in _iter_unresolved_windows(
                    *(value.as_py() for value in values), window
                )
            )
            for chunk in chunk_by_size(
                blocks, lambda block: len(block[1]), _PORTION_WORDS
            ):
                rows, starts, doubtful, digests = zip(*chunk)
                doc_keys = batch["doc"].take(
                    np.repeat(rows, [len(block) for block in starts])
                )
                columns = [
                    doc_keys,
                    np.concatenate(starts),
                    np.concatenate(doubtful),
                    pa.concat_arrays(digests),
                ]
                yield pa.record_batch(
                    columns, names=["doc", "start", "doubtful", "digest"]
                )

    return texts.mapInArrow(
        hash_windows,
        f"doc {DOCUMENT_KEY_TYPE}, start int, doubtful boolean, digest binary",
    )


def _find_unique_windows(windows: DataFrame) -> DataFrame:
    """Return ``doc`` and ``bounds`` for each ``doubtful`` window whose digest occurs exactly once."""
    # Flat, fixed-width aggregates keep this a hash aggregation. For a single-row group, min returns that row's value.
    fields = {"id": "doc.id", "text_hash": "doc.text_hash", "start": "start"}
    agg_exprs = (
        F.min(when(col("doubtful"), col(source))).alias(alias)
        for alias, source in fields.items()
    )
    unique = (
        windows.groupBy("digest")
        .agg(count("*").alias("uses"), *agg_exprs)
        .filter("uses = 1 AND start IS NOT NULL")
    )
    return unique.select(
        struct("id", "text_hash").alias("doc"),
        array("start", col("start") + 1).alias("bounds"),
    )


def _subtract_nested_spans(spans: DataFrame) -> DataFrame:
    """Subtract each text's nested spans from their enclosing spans, dropping texts with no spans left."""
    remaining = (
        spans.repartition("doc")
        .groupBy("doc")
        .agg(_merge_span_bounds(collect_list("bounds")).alias("bounds"))
    )
    return materialize(remaining.filter(size("bounds") > 0))


def _mask_to_spans(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _remove_spans(text: bytes, bounds: list[int], window: int) -> tuple:
    word_starts = np.append(
        _mask_to_spans(_IN_WORD[np.frombuffer(text, np.uint8)])[:, 0], len(text)
    )
    remove_mask = np.zeros(len(word_starts) - 1, bool)
    for start, end in zip(bounds[::2], bounds[1::2]):
        remove_mask[start : end + window - 1] = True
    removed_spans = _mask_to_spans(remove_mask)
    keep_offsets = [0, *word_starts[removed_spans.ravel()].tolist(), len(text)]
    deduped = b"".join(
        text[start:end] for start, end in zip(keep_offsets[::2], keep_offsets[1::2])
    )
    return (
        deduped.decode(errors="replace"),
        len(remove_mask),
        int(remove_mask.sum()),
        list(map(tuple, removed_spans.tolist())),
    )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that occurs more than once in the input.

    All occurrences are removed, including repeats within a single text. Words are split on ASCII whitespace and compared
    without normalisation; a word's trailing whitespace is removed with it. Adds ``n_words``, ``n_removed`` and
    ``removed``, the end-exclusive spans of removed words.

    Every input row is returned. A null text becomes empty, and a text shorter than ``window`` is unchanged. Duplicate
    rows count as repeats of each other, like any other identical texts.
    """
    if not 0 < window <= MAX_WINDOW:
        raise ValueError(f"A window holds from 1 to {MAX_WINDOW} words.")

    @arrow_udf(
        "struct<text: string, n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>>"
    )
    def dedup_texts(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        return pa.array(
            (
                _remove_spans(text.as_py(), row_bounds.as_py() or [], window)
                for text, row_bounds in zip(texts, bounds)
            ),
            _CUT,
        )

    set_default_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    candidates = _collect_candidate_bounds(
        _compare_anchor_spans(_salt_anchor_spans(texts, window))
    )
    unresolved = candidates.filter(size("witness") + size("doubtful") > 0).drop(
        "bounds"
    )
    unique_windows = _find_unique_windows(
        _compute_window_digests(prefiltered_join(texts, unresolved, ["doc"]), window)
    )
    key_col = unique_column_name(docs, "doc")
    bounds_col = unique_column_name(docs, "bounds")
    duplicates = _subtract_nested_spans(
        candidates.select("doc", "bounds").union(unique_windows)
    ).toDF(key_col, bounds_col)
    joined = prefiltered_join(
        docs.withColumn(key_col, document_key()), duplicates, [key_col], "left"
    )
    return with_struct_fields(
        joined, dedup_texts(text_or_empty().cast("binary"), bounds_col)
    ).drop(key_col, bounds_col)
