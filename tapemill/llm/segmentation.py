"""Sample multiple distinct SentencePiece segmentations per text, and decode token ids.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples them without replacement
(Kool et al., 2019). A* search finds the top k without enumerating the rest (Maddison et al., 2014). Its priority queue
holds regions of the lattice, keyed by their maximum perturbed score, which is itself Gumbel-distributed around the
region's known log probability. The top region yields a segmentation and is split into the branches off that path.

Rows are encoded without a shuffle, with noise seeded by id, so results are stable across repartitioning and retries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from tapemill.llm.batches import (
    lengths_to_offsets,
    set_default_arrow_batch_size,
    split_batches,
)
from tapemill.llm.columns import text_or_empty
from tapemill.llm.lattice import Lattice, PieceVocabulary

_BATCH_BYTES = 2**21


class _SearchRegion(NamedTuple):
    """The set of paths that start with ``prefix`` and whose next edge is not in ``barred``."""

    best_score: float
    prefix: np.ndarray
    barred: tuple[int, ...]


class _AStarSearch:
    """A* search over the segmentations of a single text in a lattice."""

    def __init__(
        self,
        lattice: Lattice,
        text_index: int,
        rng: np.random.Generator,
        beam_width: int,
    ) -> None:
        self._lattice = lattice
        self._random = rng
        self._width = beam_width
        self._first_unit = lattice.unit_starts.searchsorted(
            lattice.text_starts[text_index]
        )
        self._end = lattice.text_starts[text_index + 1]
        self.agenda = [_SearchRegion(rng.gumbel(), np.empty(0, np.int32), ())]

    def _draw(self, edges: list[int] | range) -> int:
        return max(
            edges,
            key=lambda edge: self._lattice.log_probs[edge] + self._random.gumbel(),
        )

    def _unbarred(self, excluded_edges: tuple[int, ...]) -> list[int]:
        return [
            edge
            for edge in self._lattice.siblings(excluded_edges[0])
            if edge not in excluded_edges
        ]

    def _best_path(
        self, region: _SearchRegion, presampled_path: np.ndarray
    ) -> np.ndarray:
        """Draw the region's top-scoring path, which is an ordinary sample. Later units come from ``presampled_path``."""
        lattice, head = self._lattice, region.prefix
        if region.barred:
            edges = [self._draw(self._unbarred(region.barred))]
            while node := lattice.targets[edges[-1]]:
                edges.append(
                    self._draw(
                        range(lattice.first_edges[node], lattice.first_edges[node + 1])
                    )
                )
            head = np.concatenate([head, edges], dtype=np.int32)
        completed_units = np.count_nonzero(lattice.targets[head] == 0)
        tail = presampled_path[
            lattice.unit_starts[self._first_unit + completed_units] : self._end
        ]
        return np.concatenate([head, tail.compress(tail >= 0)])

    def _split(
        self, region: _SearchRegion, path: np.ndarray, log_probs: np.ndarray
    ) -> None:
        """Split a region into the branches off ``path``, with their best scores bounded by the parent region's."""
        prefix_len = len(region.prefix)
        branch_log_probs = np.log(-np.expm1(log_probs[prefix_len:]))
        if region.barred:
            remaining_edges = self._unbarred((*region.barred, path[prefix_len]))
            branch_log_probs[0] = np.logaddexp.reduce(
                self._lattice.log_probs[remaining_edges]
            )
        prefix_log_probs = (np.cumsum(log_probs) - log_probs)[prefix_len:]
        scores = (
            prefix_log_probs
            + branch_log_probs
            - np.log(self._random.standard_exponential(len(branch_log_probs)))
        )
        # The search pops at most beam-width regions, so only a path's top-scoring branches can ever be reached.
        top_k = min(self._width, len(scores))
        for step in np.argpartition(scores, -top_k)[-top_k:].tolist():
            if scores[step] > -np.inf:
                excluded_edges = (
                    *(() if step else region.barred),
                    path[prefix_len + step],
                )
                truncated_score = -np.logaddexp(-region.best_score, -scores[step])
                self.agenda.append(
                    _SearchRegion(
                        truncated_score, path[: prefix_len + step], excluded_edges
                    )
                )
        self.agenda.sort(key=lambda candidate: candidate.best_score)

    def next_best(self, presampled_path: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the token ids and log probability of the segmentation with the next highest perturbed score."""
        region = self.agenda.pop()
        path = self._best_path(region, presampled_path)
        log_probs = self._lattice.log_probs[path]
        self._split(region, path, log_probs)
        return self._lattice.pieces[path], log_probs.sum()


def _log_inclusion_prob(margins: np.ndarray) -> np.ndarray:
    """Return the log probability that a Gumbel-perturbed score exceeds a threshold, given score minus threshold."""
    return np.where(margins < -30, margins, np.log(-np.expm1(-np.exp(margins))))


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: PieceVocabulary, num_samples: int, alpha: float
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    lattice = Lattice(vocabulary, texts, alpha)
    rngs = [np.random.default_rng(seed % 2**64) for seed in batch["seed"].to_pylist()]
    sizes = np.diff(lattice.text_starts).tolist()
    presampled_paths = [
        lattice.descend(
            np.concatenate(
                [rng.random(size, np.float32) for rng, size in zip(rngs, sizes)]
            )
        )
        for _ in range(num_samples)
    ]
    records = []
    for row, rng in enumerate(rngs):
        search = _AStarSearch(lattice, row, rng, num_samples)
        samples = [search.next_best(path) for path in presampled_paths if search.agenda]
        threshold = search.agenda[-1].best_score if search.agenda else -np.inf
        records += [
            (row, rank, ids, log_prob, log_prob - threshold)
            for rank, (ids, log_prob) in enumerate(samples)
        ]
    rows, ranks, ids, log_probs, margins = zip(*records)
    id_lists = pa.ListArray.from_arrays(
        lengths_to_offsets([len(sample_ids) for sample_ids in ids]), np.concatenate(ids)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "sample": pa.array(ranks, pa.int32()),
            "ids": id_lists,
            "log_prob": np.array(log_probs),
            "log_inclusion": _log_inclusion_prob(np.array(margins)),
            "round_trip": [
                texts[row] == decoded
                for row, decoded in zip(rows, vocabulary.spell(id_lists))
            ],
        }
    )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    num_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``num_samples`` distinct segmentations of each row's text, or all of them if there are fewer.

    Output columns are ``doc_id``, ``sample`` (0-based, in sampling order), ``ids``, ``log_prob``, ``log_inclusion`` and
    ``round_trip`` (whether the ids decode back to the text). A sum over the samples weighted by
    ``exp(log_prob - log_inclusion)`` is an unbiased estimate of the expectation. A lower ``alpha`` gives more diverse
    segmentations.

    Texts are not normalised. A null or empty text has a single segmentation with no ids. Duplicate rows get the same
    samples, and a null id seeds the noise like any other value.
    """
    if num_samples < 1:
        raise ValueError("At least one sample is needed.")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            with np.errstate(divide="ignore", over="ignore"):
                sampled = _sample_batch(batch, vocabulary, num_samples, alpha)
            yield sampled

    set_default_arrow_batch_size(docs.sparkSession)
    doc_id = col("doc_id").cast("long")
    row_seed = xxhash64(lit(seed).cast("long"), doc_id)
    texts = docs.select(
        doc_id.alias("doc_id"),
        row_seed.alias("seed"),
        text_or_empty().cast("binary").alias("text"),
    )
    schema = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
    return texts.mapInArrow(encode_batches, schema)


def decode_pieces(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of token ids to text. A null array gives null, and invalid UTF-8 is replaced with U+FFFD."""

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            vocabulary.spell(id_lists),
            pa.binary(),
            mask=id_lists.is_null().to_numpy(False),
        )

    return make_valid_utf8(decode_ids(ids).cast("string"))
