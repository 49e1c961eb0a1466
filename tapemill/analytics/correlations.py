"""Return correlations between subscribed symbols.

A self-join of returns on the hour would produce a row for every pair and hour. Instead, the correlation matrix is split
into tiles: each task receives the returns of two small symbol buckets and computes its tile in memory.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    unix_micros,
)

from tapemill.operators.components import connected_components
from tapemill.schemas import DOUBLE, LONG, TEXT, record
from tapemill.session import materialize

MIN_SHARED_HOURS = 15
SYMBOLS_PER_TILE = 64

_PAIR_SCHEMA = record(one=TEXT, other=TEXT, shared_hours=LONG, correlation=DOUBLE)


def build_return_vectors(returns: DataFrame) -> DataFrame:
    """Collect one row per symbol with parallel ``hours`` and ``returns`` arrays, with at most one entry per hour."""
    entries = sort_array(
        collect_list(struct(unix_micros("window_start").alias("hour"), "log_return"))
    )
    return returns.groupBy("symbol").agg(
        entries["hour"].alias("hours"), entries["log_return"].alias("returns")
    )


def _correlate_with(
    vector: np.ndarray, other_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared hour count and correlation of ``vector`` with each row of ``other_vectors``.

    The correlation is NaN where either vector is constant.
    """
    shared_mask = ~np.isnan(vector) & ~np.isnan(other_vectors)
    counts = shared_mask.sum(axis=1)
    first_shared_idx = shared_mask.argmax(axis=1)[:, None]

    def mean_center(values: np.ndarray) -> np.ndarray:
        # Subtract the first shared value so that a constant vector centers to exactly zero.
        offsets = np.where(
            shared_mask,
            values - np.take_along_axis(values, first_shared_idx, axis=1),
            0.0,
        )
        return np.where(
            shared_mask, offsets - (offsets.sum(axis=1) / counts)[:, None], 0.0
        )

    with np.errstate(invalid="ignore", divide="ignore"):
        x = mean_center(np.broadcast_to(vector, other_vectors.shape))
        y = mean_center(other_vectors)
        return counts, np.clip(
            (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)),
            -1,
            1,
        )


def _correlate_tile(members: pd.DataFrame) -> pd.DataFrame:
    hours = np.unique(np.concatenate(members["hours"].tolist()))
    matrix = np.full((len(members), len(hours)), np.nan)
    for i, member in enumerate(members.itertuples()):
        matrix[i, np.searchsorted(hours, member.hours)] = member.returns
    symbols, buckets, partner_buckets = (
        members[name].to_numpy() for name in ("symbol", "own_set", "partner_set")
    )
    pairs = []
    for i, symbol in enumerate(symbols):
        partner_indices = np.flatnonzero(buckets[:i] == partner_buckets[i])
        correlations = zip(
            symbols[partner_indices],
            *_correlate_with(matrix[i], matrix[partner_indices])
        )
        pairs.extend((symbol, *pair) for pair in correlations)
    return pd.DataFrame(pairs, columns=_PAIR_SCHEMA.names).dropna(subset="correlation")


def _compute_correlations(
    vectors: DataFrame, min_shared_hours: int, symbols_per_tile: int
) -> DataFrame:
    num_buckets = max(1, math.ceil(vectors.count() / symbols_per_tile))
    tiled_df = (
        vectors.withColumn("own_set", pmod(F.hash("symbol"), lit(num_buckets)))
        .withColumn("partner_set", explode(sequence(lit(0), lit(num_buckets - 1))))
        .withColumn("tile", sort_array(array("own_set", "partner_set")))
    )
    pairs = tiled_df.groupBy("tile").applyInPandas(_correlate_tile, _PAIR_SCHEMA)
    return pairs.where(col("shared_hours") >= min_shared_hours).select(
        least("one", "other").alias("symbol_a"),
        greatest("one", "other").alias("symbol_b"),
        "shared_hours",
        "correlation",
    )


def pairwise_correlations(
    returns: DataFrame,
    min_shared_hours: int = MIN_SHARED_HOURS,
    symbols_per_tile: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of symbols over the hours in which both have a return."""
    return _compute_correlations(
        materialize(build_return_vectors(returns)), min_shared_hours, symbols_per_tile
    )


def correlated_symbol_groups(
    returns: DataFrame,
    min_correlation: float = 0.7,
    min_shared_hours: int = MIN_SHARED_HOURS,
) -> DataFrame:
    """Group symbols into connected components of strongly correlated pairs, each labeled by its first symbol."""
    vectors = materialize(build_return_vectors(returns))
    edges = _compute_correlations(vectors, min_shared_hours, SYMBOLS_PER_TILE).where(
        col("correlation") >= min_correlation
    )
    components = connected_components(
        vectors.select("symbol"), "symbol", edges, "symbol_a", "symbol_b"
    )
    group_sizes = components.groupBy("component").agg(count("*").alias("group_size"))
    return components.join(group_sizes, "component").select(
        "symbol", col("component").alias("group_symbol"), "group_size"
    )
