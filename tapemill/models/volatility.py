"""GARCH(1,1) volatility models with variance targeting, one per symbol.

With x the squared returns divided by their mean m, the variance is ``m * (1 + alpha * s)``, where
``s[t] = (x[t-1] - 1) + beta * s[t-1]``. The loss is additive over returns, so each series is split into chunks that are
scored in parallel over a parameter grid, and Spark sums the losses. The grid is then refined around its best point.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    log,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from tapemill.analytics.indicators import with_previous_candle
from tapemill.operators.candles import (
    build_latest_revision_series,
    filter_by_window_size,
    priced,
)
from tapemill.operators.ordered import running_count
from tapemill.schemas import DOUBLE, LONG, TEXT, record
from tapemill.session import materialize

MAX_PERSISTENCE = 0.99

# Each chunk warms up the recurrence on this many preceding returns. Older returns have a weight below 0.99^4096, about
# 1e-18, which is negligible at double precision.
_WARM_UP_SIZE = 4_096
_CHUNK_SIZE = 4 * _WARM_UP_SIZE

# Points per axis in each search round. The first grid spans the unit square; later ones, one step around the best fit.
_GRID_POINTS = (25, 11, 11)

_PARAM_COLUMNS = ("u", "v", "alpha", "beta")
_SCORE_SCHEMA = record(
    symbol=TEXT,
    chunk=LONG,
    **dict.fromkeys([*_PARAM_COLUMNS, "loss", "next_variance"], DOUBLE),
)


def _build_param_grid(
    u: float, v: float, radius: float, num_points: int
) -> tuple[np.ndarray, ...]:
    """Build a grid around (u, v) with each point's alpha and beta, which are sampled most densely near their bounds."""
    axes = (
        np.linspace(max(center - radius, 0), min(center + radius, 1), num_points)
        for center in (u, v)
    )
    u_grid, v_grid = np.meshgrid(*axes, indexing="ij")
    betas = np.minimum(1 - (1 - MAX_PERSISTENCE) ** u_grid**1.5, MAX_PERSISTENCE)
    alphas = (MAX_PERSISTENCE - betas) * np.sin(v_grid * np.pi / 2) ** 2 * (1 - 1e-9)
    return u_grid, v_grid, alphas, betas


def _compute_losses(
    x: np.ndarray, warm_up: int, alphas: np.ndarray, beta: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total loss after the warm-up and the one-step-ahead variance, for one beta and each alpha."""
    s = np.append(0, x - 1)
    # Prefix scan: doubling the lag on each pass solves the recurrence in O(log n) passes.
    for lag in (1 << bit for bit in range(len(x).bit_length())):
        s[lag:] += s[:-lag] * beta**lag
    variances = 1 + np.outer(alphas, s[warm_up:-1])
    return (np.log(variances) + x[warm_up:] / variances).sum(axis=1), 1 + alphas * s[-1]


def _score_grid(
    batches: Iterator[pd.DataFrame], radius: float, num_points: int
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for chunk in batch.itertuples():
            u_grid, v_grid, alphas, betas = _build_param_grid(
                chunk.u, chunk.v, radius, num_points
            )
            x = chunk.squares / chunk.mean_square
            scores = zip(
                *(
                    _compute_losses(x, chunk.lead_in, row, beta)
                    for row, beta in zip(alphas, betas[:, 0])
                )
            )
            values = [
                chunk.symbol,
                chunk.chunk,
                *map(np.ravel, (u_grid, v_grid, alphas, betas, *scores)),
            ]
            yield pd.DataFrame(dict(zip(_SCORE_SCHEMA.names, values)))


def _grid_search(chunks_df: DataFrame, radius: float, num_points: int) -> DataFrame:
    """Return, for each symbol, the grid point with the lowest total loss across its chunks."""
    return (
        chunks_df.mapInPandas(
            lambda batches: _score_grid(batches, radius, num_points), _SCORE_SCHEMA
        )
        .groupBy("symbol", *_PARAM_COLUMNS)
        .agg(
            F.sum("loss").alias("loss"),
            max_by("next_variance", "chunk").alias("next_variance"),
        )
        .groupBy("symbol")
        .agg(F.min(struct("loss", *_PARAM_COLUMNS, "next_variance")).alias("best"))
        .select("symbol", "best.*")
    )


def _chunk_returns(candles_df: DataFrame) -> DataFrame:
    """Collect the squared returns of each symbol and chunk into ``squares``, preceded by ``lead_in`` warm-up values."""
    numbered_df = with_previous_candle(
        build_latest_revision_series(candles_df).running(candle_no=running_count())
    ).rows
    position = col("place")
    squared_return = col("square")
    primary_chunk = floor(position / _CHUNK_SIZE)
    is_primary = col("chunk") == primary_chunk
    return (
        numbered_df.where(col("candle_no") > 1)
        .select(
            "symbol",
            (col("candle_no") - 2).alias("place"),
            (log("growth") ** 2).alias("square"),
        )
        .withColumn(
            "chunk",
            explode(
                sequence(primary_chunk, floor((position + _WARM_UP_SIZE) / _CHUNK_SIZE))
            ),
        )
        .groupBy("symbol", "chunk")
        .agg(
            sort_array(collect_list(struct(position, squared_return)))["square"].alias(
                "squares"
            ),
            count_if(~is_primary).alias("lead_in"),
            count_if(is_primary).alias("own_count"),
            F.sum(when(is_primary, squared_return)).alias("own_sum"),
        )
        .where(col("own_count") > 0)
    )


def fit_garch(
    candle_log_df: DataFrame, window_size: str = "5m", min_returns: int = 50
) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per symbol by minimizing Gaussian ``loss``, and forecast the next variance."""
    chunks_df = materialize(
        _chunk_returns(priced(filter_by_window_size(candle_log_df, window_size)))
    )
    stats_df = (
        chunks_df.groupBy("symbol")
        .agg(
            F.sum("own_count").alias("return_count"),
            (F.sum("own_sum") / F.sum("own_count")).alias("mean_square"),
        )
        .where((col("return_count") >= min_returns) & (col("mean_square") > 0))
    )
    # Scoring is CPU-heavy relative to its input size, so set the partition count explicitly instead of by data size.
    num_partitions = max(
        chunks_df.rdd.getNumPartitions(),
        candle_log_df.sparkSession.sparkContext.defaultParallelism,
    )
    fits_df = stats_df.withColumns({"u": lit(0.5), "v": lit(0.5)})
    radius = 0.5
    for num_points in _GRID_POINTS:
        joined_df = chunks_df.join(
            fits_df.select("symbol", "mean_square", "u", "v"), "symbol"
        )
        fits_df = stats_df.join(
            _grid_search(
                joined_df.repartition(num_partitions, "symbol", "chunk"),
                radius,
                num_points,
            ),
            "symbol",
        )
        radius = 2 * radius / (num_points - 1)
    return fits_df.select(
        "symbol",
        "return_count",
        "alpha",
        "beta",
        (col("loss") / col("return_count") + log("mean_square")).alias("loss"),
        (col("next_variance") * col("mean_square")).alias("next_variance"),
    )
