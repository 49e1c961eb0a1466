"""Exact deduplication using composable polynomial fingerprints, verified by byte comparison.

The fingerprint of a byte string is the sum of ``byte * base ** position`` modulo a prime. Each chunk contributes its
own fingerprint times ``base ** offset``, so the chunks of a very large text can be hashed in separate tasks and then
summed. Texts with equal fingerprints are then compared chunk by chunk, so a hash collision adds run time but never
causes a document to be dropped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    transform,
)

from tapemill.llm.batches import set_default_arrow_batch_size
from tapemill.llm.columns import bind_once, collapse_whitespace, text_or_empty
from tapemill.llm.rows import document_key, filter_kept_docs, with_canonical_doc
from tapemill.operators.distribution import (
    broadcast_if_small,
    prepare_lookup_table,
    prefiltered_join,
)
from tapemill.session import materialize

_HASH_LANES = ("first", "second")


@dataclass(frozen=True)
class PolynomialHash:
    """Polynomial hash parameters. A fingerprint consists of the text length and one hash for each of two bases."""

    chunk_bytes: int = 2**16
    modulus: int = 2**31 - 1
    bases: tuple[int, int] = (742_938_285, 950_706_376)

    def __post_init__(self) -> None:
        if not (0 < self.chunk_bytes <= 2**24 and 0 < self.modulus < 2**31):
            raise ValueError(
                "For a chunk's sum to fit 64 bits, chunks hold up to 16 MiB and the modulus 31 bits."
            )

    def _shift(self, length: int) -> np.ndarray:
        return np.array([pow(base, length, self.modulus) for base in self.bases])

    def share(self, chunk: Column, offset: Column) -> Column:
        """Return the partial hash that the chunk starting at ``offset`` contributes to its text's fingerprint."""

        @arrow_udf("struct<length: long, first: long, second: long>")
        def hash_chunks(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
            powers = self._shift(0)[:, None]
            while powers.shape[1] < self.chunk_bytes:
                powers = np.hstack(
                    [
                        powers,
                        powers * self._shift(powers.shape[1])[:, None] % self.modulus,
                    ]
                )
            hashes = np.empty((len(self.bases), len(chunks)), np.int64)
            for row, (value, chunk_offset) in enumerate(
                zip(chunks, offsets.to_pylist())
            ):
                data = np.frombuffer(value.as_py(), np.uint8)
                chunk_hash = powers[:, : len(data)] @ data % self.modulus
                hashes[:, row] = chunk_hash * self._shift(chunk_offset) % self.modulus
            return pa.StructArray.from_arrays(
                [pc.binary_length(chunks).cast(pa.int64()), *hashes],
                ["length", *_HASH_LANES],
            )

        return hash_chunks(chunk, offset)


def _normalized_text() -> Column:
    return collapse_whitespace(text_or_empty()).cast("binary")


def _explode_chunks(chunk_size: int) -> Column:
    """Return a generator expression that explodes the normalized text into ``offset`` and ``chunk`` rows."""

    def split_into_chunks(data: Column) -> Column:
        offsets = sequence(
            lit(0), greatest(F.length(data) - 1, lit(0)), lit(chunk_size)
        )
        return transform(
            offsets,
            lambda offset: struct(
                offset.alias("offset"),
                substring(data, offset + 1, chunk_size).alias("chunk"),
            ),
        )

    return inline(bind_once(_normalized_text(), split_into_chunks))


def compute_fingerprints(
    docs: DataFrame, hasher: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Return ``doc``, ``text_sha256`` and ``fingerprint`` for each row. Fingerprints do not depend on the chunk size.

    Each text's first chunk is hashed in the task that reads it. Only the remaining chunks of long texts are shuffled.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    chunk_size = hasher.chunk_bytes
    texts = docs.select(document_key(), _normalized_text().alias("data"))
    head_hash = hasher.share(substring("data", 1, chunk_size), lit(0))
    head_hashes = texts.select(
        "doc", sha2("data", 256).alias("text_sha256"), head_hash.alias("head")
    )

    chunks = (
        docs.filter(octet_length("text") > chunk_size)
        .select(document_key(), "text")
        .select("doc", _explode_chunks(chunk_size))
    )
    tail_chunks = chunks.filter(col("offset") > 0).distinct()
    partial_hashes = tail_chunks.select(
        "doc", hasher.share(col("chunk"), col("offset")).alias("share")
    )
    tail_hashes = partial_hashes.groupBy("doc").agg(
        *(F.sum(f"share.{field}").alias(field) for field in ("length", *_HASH_LANES))
    )

    def sum_head_and_tail(field: str) -> Column:
        return col(f"head.{field}") + coalesce(field, lit(0))

    lane_hashes = [
        (sum_head_and_tail(lane) % hasher.modulus).alias(lane) for lane in _HASH_LANES
    ]
    fingerprint = struct(sum_head_and_tail("length").alias("length"), *lane_hashes)
    return head_hashes.join(prepare_lookup_table(tail_hashes), "doc", "left").select(
        "doc", "text_sha256", fingerprint.alias("fingerprint")
    )


def _find_first_mismatches(chunks: DataFrame) -> DataFrame:
    """Return the offset of the first mismatching chunk for each group whose texts are not all equal.

    With partial min/max aggregation, each task shuffles only two chunks per group and offset, regardless of group size.
    """
    compared = chunks.groupBy("keeper", "offset").agg(
        (F.min("chunk") != F.max("chunk")).alias("differs")
    )
    return (
        compared.filter("differs")
        .groupBy("keeper")
        .agg(F.min("offset").alias("offset"))
    )


def _verify_duplicate_groups(docs: DataFrame, hasher: PolynomialHash) -> DataFrame:
    """Group rows by fingerprint, then split groups on their first mismatching chunk until no mismatches remain."""
    texts = docs.select(document_key(), "text")
    fingerprints = materialize(
        compute_fingerprints(docs, hasher).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    pending = materialize(
        with_canonical_doc(fingerprints, "fingerprint").drop("fingerprint")
    )
    verified = pending.limit(0)
    while True:
        candidates = materialize(
            pending.filter(col("group_size") > 1).select("doc", "keeper").distinct()
        )
        chunks = prefiltered_join(texts, candidates, ["doc"]).select(
            "doc", "keeper", _explode_chunks(hasher.chunk_bytes)
        )
        mismatches = materialize(_find_first_mismatches(chunks))
        if mismatches.isEmpty():
            return verified.unionByName(pending)
        mismatches = broadcast_if_small(mismatches)
        verified = verified.unionByName(pending.join(mismatches, "keeper", "left_anti"))
        subgroup_keys = chunks.join(mismatches, ["keeper", "offset"]).select(
            "doc", struct("keeper", "chunk").alias("side")
        )
        pending = materialize(
            with_canonical_doc(
                materialize(pending.join(subgroup_keys.distinct(), "doc")), "side"
            ).drop("side")
        )


def find_exact_duplicates(
    docs: DataFrame, hasher: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; null is
    treated as empty. Exactly one row per group is kept, even if input rows are repeated: one with the smallest id, or
    with a null id if the group has no other. ``text_sha256`` is the digest of the normalized text.
    """
    groups = _verify_duplicate_groups(docs, hasher)
    id_cols = col("doc.id").alias("doc_id"), col("keeper.id").alias("keep_id")
    return groups.select(*id_cols, "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, hasher: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return filter_kept_docs(docs, _verify_duplicate_groups(docs, hasher))
