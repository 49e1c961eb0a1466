"""Helpers for processing Arrow batches of UTF-8 text in size-bounded chunks."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

T = TypeVar("T")

_WHITESPACE_RE = re.compile(rb"\s")
_BLOCK_BYTES = 2**19
_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already configures a size.

    The JVM and the Python worker each hold several off-heap copies of a batch, which at Spark's default of 64 MiB can
    push an executor over its memory limit.
    """
    if spark.conf.get(_BATCH_SIZE_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF_KEY, "4m")


def read_tokenizer(filename: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory`` (default ``$TOKENIZER_DIR``). Executors do not need a local copy."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, ending each chunk once its total size reaches or exceeds ``limit``."""
    chunk, total_size = [], 0
    for item in items:
        chunk.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield chunk
            chunk, total_size = [], 0
    if chunk:
        yield chunk


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``target_bytes`` in its ``text`` column, or one longer text."""
    for batch in batches:
        offset = 0
        for sizes in chunk_by_size(
            pc.binary_length(batch["text"]).to_pylist(), int, target_bytes
        ):
            yield batch.slice(offset, len(sizes))
            offset += len(sizes)


def iter_word_blocks(text: bytes, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the words of a text in blocks, each with the index of its first word.

    Each block starts with the last ``overlap`` words of the previous one, so every n-gram of ``overlap + 1`` words
    appears in exactly one block.
    """
    start, first_word_index, overlap_words = 0, 0, []
    while start < len(text):
        boundary = _WHITESPACE_RE.search(text, start + _BLOCK_BYTES)
        end = boundary.end() if boundary else len(text)
        words = overlap_words + text[start:end].split()
        yield first_word_index, words
        num_consumed = max(len(words) - overlap, 0)
        start = end
        first_word_index = first_word_index + num_consumed
        overlap_words = words[num_consumed:]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def binary_array_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
