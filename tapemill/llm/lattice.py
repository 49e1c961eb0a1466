"""A SentencePiece vocabulary and the lattice of all segmentations of a batch of texts."""

from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tapemill.llm.batches import binary_array_from_offsets, lengths_to_offsets

_SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceVocabulary:
    """The bytes and score of each piece, indexed by id, and the fallback piece id for each byte value."""

    spellings: list[bytes]
    scores: np.ndarray
    byte_pieces: np.ndarray
    prefix: bytes

    @classmethod
    def load(cls, model_proto: bytes) -> "PieceVocabulary":
        """Load a model with byte fallback. Unigram scores are used as is; BPE merge ranks are scored by Zipf's law."""
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.get_piece_size()))
        byte_pieces = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(processor.is_byte(byte_pieces)):
            raise ValueError(
                "The model needs byte fallback, so that it can spell any text."
            )
        piece_bytes = [
            piece.replace(_SPACE_MARKER, " ").encode()
            for piece in processor.id_to_piece(ids)
        ]
        for piece_id, *flags in zip(
            ids,
            processor.is_control(ids),
            processor.is_unknown(ids),
            processor.is_unused(ids),
        ):
            if any(flags):
                piece_bytes[piece_id] = b""
        for byte, piece_id in enumerate(byte_pieces):
            piece_bytes[piece_id] = bytes([byte])
        scores = np.array(processor.get_score(ids))
        if np.all(scores == np.round(scores)):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        prefix = (
            b" "
            if processor.encode("a", out_type=str)[0].startswith(_SPACE_MARKER)
            else b""
        )
        return cls(piece_bytes, scores, np.array(byte_pieces, np.int32), prefix)

    @cached_property
    def text_pieces(self) -> dict[bytes, int]:
        fallback_ids = set(self.byte_pieces.tolist())
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.spellings)
            if piece and piece_id not in fallback_ids
        }

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table by state and byte (0 if none), and each state's piece id (-1 if none). Leaves have no row."""
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.text_pieces
                for length in range(len(piece))
            }
        )
        states = {
            prefix: state
            for state, prefix in enumerate(
                dict.fromkeys([*prefixes, *self.text_pieces])
            )
        }
        transitions = np.zeros((len(prefixes), 256), np.min_scalar_type(len(states)))
        parents, last_bytes = zip(
            *((states[prefix[:-1]], prefix[-1]) for prefix in states if prefix)
        )
        transitions[parents, last_bytes] = np.arange(1, len(states))
        return transitions, np.array(
            [self.text_pieces.get(prefix, -1) for prefix in states], np.int32
        )

    @cached_property
    def joins(self) -> np.ndarray:
        """Whether each byte bigram occurs in any piece, indexed by the bigram's 16-bit value."""
        bigrams = {
            piece[i : i + 2]
            for piece in self.text_pieces
            for i in range(len(piece) - 1)
        }
        return (
            np.bincount([int.from_bytes(bigram) for bigram in bigrams], minlength=2**16)
            > 0
        )

    @cached_property
    def is_character(self) -> np.ndarray:
        return np.array(
            [len(piece.decode(errors="ignore")) == 1 for piece in self.spellings]
        )

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array(self.spellings, pa.binary())

    def spell(self, id_lists: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to bytes. Control pieces, nulls and out-of-vocabulary ids are skipped."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings))),
            ids,
            None,
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        piece_lists = pa.LargeListArray.from_arrays(
            offsets, self._spelling_array.take(valid_ids).fill_null(b"")
        )
        return [
            text.removeprefix(self.prefix)
            for text in pc.binary_join(piece_lists, b"").to_pylist()
        ]


def _match_pieces(
    vocabulary: PieceVocabulary, unit_bytes: np.ndarray, remaining_bytes: np.ndarray
) -> list[tuple]:
    """Return ``(length, positions, piece_ids)`` for the matches of each length, longest first, then for fallback bytes."""
    transitions, piece_id_by_state = vocabulary.trie
    positions = np.arange(len(unit_bytes), dtype=np.int32)
    states = np.zeros(len(unit_bytes), transitions.dtype)
    matches = []
    has_char_piece = np.zeros(len(unit_bytes), bool)
    for length in count(1):
        states = transitions[states, unit_bytes[positions + (length - 1)]]
        piece_ids = piece_id_by_state[states]
        matched = np.flatnonzero(piece_ids >= 0)
        matches.insert(0, (length, positions[matched], piece_ids[matched]))
        has_char_piece[
            positions[matched[vocabulary.is_character[piece_ids[matched]]]]
        ] = True
        active = np.flatnonzero(
            (states > 0)
            & (states < len(transitions))
            & (remaining_bytes[positions] > length)
        )
        positions = positions[active]
        states = states[active]
        if not len(active):
            return [
                *matches,
                (
                    1,
                    np.flatnonzero(~has_char_piece),
                    vocabulary.byte_pieces[unit_bytes[~has_char_piece]],
                ),
            ]


class Lattice:
    """Segmentation lattice: nodes are byte positions and edges are pieces, with probabilities conditional on the source node.

    A segmentation's probability is proportional to ``exp(alpha * sum(piece scores))``. Texts are split into *units* at
    boundaries that no piece can span, roughly at words. Units are independent, so identical units share nodes.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, texts: list[bytes], alpha: float
    ) -> None:
        texts = [text and vocabulary.prefix + text for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.text_starts = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joins[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self.text_starts] = True
        self.unit_starts = np.flatnonzero(is_boundary)
        units = binary_array_from_offsets(data, self.unit_starts).dictionary_encode()
        unit_lengths = pc.binary_length(units.dictionary).to_numpy()
        unit_offsets = lengths_to_offsets(unit_lengths)
        unit_bytes = np.frombuffer(units.dictionary.buffers()[2] or b"", np.uint8)[
            : unit_offsets[-1]
        ]
        remaining_bytes = np.repeat(unit_offsets[1:], unit_lengths) - np.arange(
            len(unit_bytes)
        )
        remaining_bytes = remaining_bytes.astype(
            np.min_scalar_type(remaining_bytes.max(initial=0))
        )

        # Node 0 is every unit's terminal node. The rest are numbered by distance from it, so edges point to lower ids.
        node_ids = np.zeros(len(unit_bytes) + 1, np.int32)
        node_ids[np.argsort(remaining_bytes, kind="stable")] = np.arange(
            1, len(unit_bytes) + 1
        )
        self._entries = node_ids[unit_offsets[:-1]][units.indices.to_numpy()]
        self._link(
            _match_pieces(vocabulary, unit_bytes, remaining_bytes),
            node_ids,
            remaining_bytes,
        )
        self._weigh(
            alpha * vocabulary.scores,
            lengths_to_offsets(np.bincount(remaining_bytes)[1:]) + 1,
        )

    def _link(
        self, matches: list[tuple], node_ids: np.ndarray, remaining_bytes: np.ndarray
    ) -> None:
        sources = [node_ids[positions] for _, positions, _ in matches]
        self.first_edges = lengths_to_offsets(
            np.bincount(np.concatenate(sources), minlength=len(node_ids))
        ).astype(np.int32)
        self.pieces, self.targets = np.empty((2, self.first_edges[-1]), np.int32)
        next_free_edge = self.first_edges.copy()
        for (length, positions, piece_ids), nodes in zip(matches, sources):
            edges = next_free_edge[nodes]
            next_free_edge[nodes] = edges + 1
            self.pieces[edges] = piece_ids
            self.targets[edges] = np.where(
                remaining_bytes[positions] > length, node_ids[positions + length], 0
            )

    def _weigh(self, scores: np.ndarray, layer_offsets: np.ndarray) -> None:
        """Run the backward algorithm over each unit and use the path sums to normalize scores into edge probabilities."""
        log_sums = np.zeros(len(self.first_edges) - 1)
        out_degrees = np.diff(self.first_edges)
        self.log_probs = scores[self.pieces]
        for start, end in zip(layer_offsets[:-1].tolist(), layer_offsets[1:].tolist()):
            edges = slice(self.first_edges[start], self.first_edges[end])
            self.log_probs[edges] += log_sums[self.targets[edges]]
            edge_offsets = self.first_edges[start:end] - edges.start
            log_sums[start:end] = np.logaddexp.reduceat(
                self.log_probs[edges], edge_offsets
            )
        self.log_probs -= np.repeat(log_sums, out_degrees)
        self._shares = np.exp(self.log_probs, dtype=np.float32)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._shares[self.first_edges[2:] - 1] = np.inf

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source node as ``edge``."""
        node = self.first_edges.searchsorted(np.int32(edge), side="right") - 1
        return range(self.first_edges[node], self.first_edges[node + 1])

    def descend(self, uniforms: np.ndarray) -> np.ndarray:
        """Sample a path through each unit from one uniform draw per byte. Edge ids are padded with -1 to the unit's length."""
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        slots = self.unit_starts[:-1]
        nodes = self._entries
        while len(slots):
            edges = self.first_edges[nodes]
            residuals = uniforms[slots] - self._shares[edges]
            pending = np.flatnonzero(residuals >= 0)
            while len(pending):
                edges[pending] += 1
                residuals[pending] -= self._shares[edges[pending]]
                pending = pending[residuals[pending] >= 0]
            sampled_edges[slots], nodes = edges, self.targets[edges]
            unfinished = np.flatnonzero(nodes > 0)
            slots = slots[unfinished] + 1
            nodes = nodes[unfinished]
        return sampled_edges
