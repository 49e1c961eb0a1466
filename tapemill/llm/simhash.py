"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the search, so a large group of exact duplicates costs one row. The search for
edges between distinct fingerprints is exact. Each task emits only a spanning forest of its edges, so a dense group of
near-duplicates is never materialized as all pairs, and connected components are computed entirely on the cluster.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    format_string,
    monotonically_increasing_id,
)
from xxhash import xxh64_intdigest

from tapemill.llm.batches import set_default_arrow_batch_size, iter_word_blocks
from tapemill.llm.columns import text_or_empty
from tapemill.llm.forests import reduce_to_spanning_edges
from tapemill.llm.hamming import FINGERPRINT_BITS, find_hamming_pairs
from tapemill.llm.rows import document_key, filter_kept_docs, with_canonical_doc
from tapemill.operators.components import connected_components
from tapemill.operators.distribution import join_lookup
from tapemill.session import materialize

SEED = 42


def _count_set_bits(shingles) -> tuple[np.ndarray, int]:
    """Return the number of shingle hashes with each bit set, and the total number of shingles."""
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
    return bits.sum(axis=0, dtype=np.int64), len(hashes)


def _compute_fingerprint(text: bytes, shingle_size: int) -> bytes:
    bit_counts, num_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for _, words in iter_word_blocks(text, shingle_size - 1):
        block_bit_counts, block_num_shingles = _count_set_bits(
            zip(*(words[offset:] for offset in range(shingle_size)))
        )
        bit_counts = bit_counts + block_bit_counts
        num_shingles = num_shingles + block_num_shingles
    if words and not num_shingles:
        bit_counts, num_shingles = _count_set_bits([words])
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def simhash(text: Column, shingle_size: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a signed long. A bit is set if more than half of the shingle hashes set it.

    Words are split on ASCII whitespace, and A-Z is lowercased. Shingles of ``shingle_size`` words are hashed with XXH64
    and weighted by frequency. A shorter text is treated as a single shingle, and a null or blank text hashes to 0.
    """

    @arrow_udf("long")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_fingerprint((value.as_py() or b"").lower(), shingle_size)
            for value in texts
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return fingerprint_texts(text.cast("binary"))


def _assign_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    set_default_arrow_batch_size(docs.sparkSession)
    fingerprinted = docs.select(
        document_key(), simhash(text_or_empty(), shingle_size).alias("fingerprint")
    )
    numbered = materialize(
        fingerprinted.withColumn("row_no", monotonically_increasing_id())
    )
    vertices = materialize(numbered.select("fingerprint").distinct())
    edges = reduce_to_spanning_edges(find_hamming_pairs(vertices, max_distance))
    components = connected_components(
        vertices, "fingerprint", edges, "fingerprint", "other"
    )
    non_roots = components.filter(col("component") != col("fingerprint"))
    members = join_lookup(numbered, non_roots, "fingerprint").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    return with_canonical_doc(materialize(members), "component")


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (hex), ``component_id``, ``group_size`` and ``kept`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    id in the connected component, and is null only if all of its ids are null. Texts with no words have fingerprint 0,
    which is matched like any other. Exactly one row per component is kept, even if the input has duplicate rows.
    """
    return _assign_components(docs, shingle_size, max_distance).select(
        col("doc.id").alias("doc_id"),
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("keeper.id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all columns unchanged."""
    return filter_kept_docs(docs, _assign_components(docs, shingle_size, max_distance))
