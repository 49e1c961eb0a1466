"""Recompression (Jeż, 2015): compress runs and pairs of symbols in rounds so that equal passages parse consistently.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the alphabet into left
and right symbols and merges every adjacent left-right pair. Symbol IDs and sides are derived from content hashes, so
all tasks agree on them without a shared dictionary, and all rounds run in a single pass over the texts.

Each symbol tracks its *context*: the span of words that determined it. The same words always produce the same symbol,
so two equal windows have the same *interior* symbols, meaning those whose context lies entirely inside the window.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

NO_ANCHOR = -1

_OUT_OF_BOUNDS = 2**29
_INDEX_BITS = 24
_RANK_BITS = 28
MAX_WINDOW = 2 ** (64 - _INDEX_BITS - _RANK_BITS) - 2


class Symbols(NamedTuple):
    """Parallel arrays of symbol IDs (``names``) and the half-open word range of each symbol's context."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def with_context_of(self, min_width: int, max_width: int) -> "Symbols":
        widths = self.ends - self.starts
        indices = np.flatnonzero((min_width <= widths) & (widths <= max_width))
        return Symbols(*(values[indices] for values in self))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _group_boundaries(
    merges_with_previous: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's first and last symbol index, and the indices of groups with more than one symbol."""
    first_indices = np.flatnonzero(np.concatenate([[True], ~merges_with_previous]))
    last_indices = np.append(first_indices[1:] - 1, len(merges_with_previous))
    return first_indices, last_indices, np.flatnonzero(last_indices > first_indices)


def _merge_contexts(
    symbols: Symbols,
    symbol_ids: np.ndarray,
    leftmost: np.ndarray,
    rightmost: np.ndarray,
) -> Symbols:
    """Build new symbols whose contexts cover those of the input symbols from ``leftmost`` to ``rightmost``.

    A context that extends past either end of the input is marked out of bounds, so its symbol is never interior.
    """
    starts = symbols.starts.take(leftmost, mode="clip")
    ends = symbols.ends.take(rightmost, mode="clip")
    if leftmost[0] < 0:
        starts[0] = -_OUT_OF_BOUNDS
    if rightmost[-1] == len(symbols.names):
        ends[-1] = _OUT_OF_BOUNDS
    return Symbols(symbol_ids, starts, ends)


def _compress_runs(symbols: Symbols) -> Symbols:
    first_indices, last_indices, runs = _group_boundaries(
        symbols.names[1:] == symbols.names[:-1]
    )
    symbol_ids = symbols.names[first_indices]
    symbol_ids[runs] = _splitmix64(
        _splitmix64(symbol_ids[runs])
        + (last_indices[runs] - first_indices[runs]).astype(np.uint64)
    )
    return _merge_contexts(symbols, symbol_ids, first_indices - 1, last_indices + 1)


def _compress_pairs(symbols: Symbols, level: int) -> Symbols:
    is_left = (symbols.names >> level % 64 & 1).astype(bool)
    first_indices, last_indices, pairs = _group_boundaries(is_left[:-1] & ~is_left[1:])
    symbol_ids = symbols.names[first_indices]
    symbol_ids[pairs] = _splitmix64(
        _splitmix64(symbol_ids[pairs]) + symbols.names[last_indices[pairs]]
    )
    return _merge_contexts(
        symbols,
        symbol_ids,
        first_indices - ~is_left[first_indices],
        last_indices + is_left[last_indices],
    )


def recompress(word_hashes: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the symbol sequence after each compression round, until all contexts are wider than ``max_context``."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1)
    for level in count():
        if not np.any(symbols.ends - symbols.starts <= max_context):
            return
        symbols = _compress_pairs(_compress_runs(symbols), level)
        yield symbols


def _min_over_covering_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum value over the ranges that cover each position.

    As in a sparse table, each range is decomposed into two possibly overlapping power-of-two blocks.
    """
    min_values = np.full(size, np.iinfo(values.dtype).max, values.dtype)
    for power in reversed(range(int(lengths.max(initial=1)).bit_length())):
        block_size = 1 << power
        min_values[block_size:] = np.minimum(
            min_values[block_size:], min_values[:-block_size]
        )
        indices = np.flatnonzero(lengths >> power == 1)
        np.minimum.at(min_values, starts[indices], values[indices])
        np.minimum.at(
            min_values, starts[indices] + lengths[indices] - block_size, values[indices]
        )
    return min_values


def select_window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select one high-level interior symbol as the anchor of each sliding window. Equal windows get equal keys.

    Returns each window's anchor index (or ``NO_ANCHOR``) and each symbol's key, a hash of the symbol and its context.
    A symbol is high-level if its context spans at least half a window, which makes chance matches rare. The narrowest
    candidate is selected because it can be shared by the most neighboring windows.
    """
    levels = [
        symbols.with_context_of(window_size // 2, window_size)
        for symbols in recompress(word_hashes, window_size)
    ]
    symbol_ids, starts, ends = map(np.concatenate, zip(*levels))
    prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
    keys = _splitmix64(symbol_ids + (prefix_sums[ends] - prefix_sums[starts]))
    widths = ends - starts
    ranks = widths.astype(np.uint64) << _RANK_BITS | keys >> 64 - _RANK_BITS
    packed_candidates = ranks << _INDEX_BITS | np.arange(len(keys), dtype=np.uint64)
    # Index windows by their end position so that no range starts below 0.
    best_candidates = _min_over_covering_ranges(
        packed_candidates,
        ends,
        window_size - widths + 1,
        len(word_hashes) + window_size + 1,
    )[window_size:-1]
    anchors = (best_candidates & 2**_INDEX_BITS - 1).astype(np.int32)
    return (
        np.where(
            best_candidates == np.iinfo(best_candidates.dtype).max, NO_ANCHOR, anchors
        ),
        keys,
    )
