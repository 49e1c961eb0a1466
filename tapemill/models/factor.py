"""The market factor: the first principal component of all symbols' hourly returns.

The symbols-by-hours matrix A is stored as a DataFrame in coordinate format, and no pairwise symbol comparison is made.
A restarted block Krylov iteration (Musco and Musco, 2015) multiplies AA' by a small block of vectors per pass. Both the
left and right vectors stay distributed; only their Gram matrix, at most 128 by 128, is collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, expr, lit, sqrt, xxhash64

from tapemill.schemas import DOUBLE, LONG, TEXT, record
from tapemill.session import materialize, create_empty_df

FACTOR_SCHEMA = record(
    symbol=TEXT, return_count=LONG, loading=DOUBLE, explained_share=DOUBLE
)

_BLOCK_SIZE = 16
_RESTART_BASIS_SIZE = 48
_RESIDUAL_TOLERANCE = 5e-5

# Vectors whose norm is below this fraction of the largest norm are dominated by rounding error.
_ZERO_TOLERANCE = 1e-5


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vectors"].flatten().to_numpy().reshape(len(batch), -1)


def _multiply_block(
    matrix_df: DataFrame, vectors_df: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    """Multiply the matrix by the vectors in ``block``, summing over ``join_key`` for each ``group_key``."""
    sum_exprs = ", ".join(f"sum(value * block[{i}])" for i in range(_BLOCK_SIZE))
    return (
        matrix_df.join(vectors_df, join_key)
        .groupBy(group_key)
        .agg(expr(f"array({sum_exprs})").alias("block"))
    )


def _gram_matrix(subspace_df: DataFrame) -> np.ndarray:
    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vectors in map(_batch_to_matrix, batches):
            yield pa.record_batch(
                {
                    "cell": np.arange(vectors.shape[1] ** 2),
                    "value": (vectors.T @ vectors).ravel(),
                }
            )

    partials_df = subspace_df.select("vectors").mapInArrow(
        compute_partial_grams, "cell long, value double"
    )
    gram_table = (
        partials_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return gram_table["value"].to_numpy().reshape(math.isqrt(len(gram_table)), -1)


def _linear_combinations(subspace_df: DataFrame, **weights: np.ndarray) -> DataFrame:
    """Multiply ``vectors`` by each weight matrix, returning one array column per keyword argument."""

    def apply_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: list(_batch_to_matrix(batch) @ matrix)
                for name, matrix in weights.items()
            }
            yield pa.record_batch({"symbol": batch["symbol"], **columns})

    return subspace_df.mapInArrow(
        apply_weights,
        ", ".join(["symbol string", *(f"{name} array<double>" for name in weights)]),
    )


def _rayleigh_ritz(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values, largest first, and their basis coefficients, given the Gram matrix of [V, AA'V]."""
    basis_size = len(gram) // 2
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:basis_size, :basis_size])
    is_independent = eigenvalues > _ZERO_TOLERANCE**2 * eigenvalues[-1]
    orthonormal = eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])
    ritz_values, coeffs = np.linalg.eigh(
        orthonormal.T @ gram[:basis_size, basis_size:] @ orthonormal
    )
    return (
        ritz_values[::-1][:_RESTART_BASIS_SIZE],
        orthonormal @ coeffs[:, ::-1][:, :_RESTART_BASIS_SIZE],
    )


def _leading_eigenpair(
    matrix_df: DataFrame, symbols_df: DataFrame
) -> tuple[float, DataFrame]:
    """Return the largest eigenvalue of AA' and each symbol's ``loading`` in the corresponding unit eigenvector."""
    init_block = array(
        *(xxhash64("symbol", lit(i)) / 2.0**63 for i in range(_BLOCK_SIZE))
    )
    state_df = symbols_df.select(
        "symbol",
        array().alias("basis"),
        array().alias("images"),
        init_block.alias("block"),
    )
    while True:
        hourly_df = _multiply_block(
            matrix_df, state_df.select("symbol", "block"), "symbol", "window_start"
        )
        image_df = _multiply_block(
            matrix_df, hourly_df, "window_start", "symbol"
        ).withColumnRenamed("block", "image")
        vectors = concat("basis", "block", "images", "image").alias("vectors")
        subspace_df = materialize(
            state_df.join(image_df, "symbol").select("symbol", vectors)
        )
        gram = _gram_matrix(subspace_df)
        ritz_values, coeffs = _rayleigh_ritz(gram)
        basis = np.vstack([coeffs, 0 * coeffs])
        images = np.vstack([0 * coeffs, coeffs])
        residuals = np.pad(images - basis * ritz_values, ((0, 0), (0, _BLOCK_SIZE)))[
            :, :_BLOCK_SIZE
        ]
        residual_norms = np.sqrt(np.abs(np.sum(residuals * (gram @ residuals), axis=0)))
        if residual_norms[0] <= _RESIDUAL_TOLERANCE * ritz_values[0]:
            loadings_df = _linear_combinations(subspace_df, first=basis[:, :1])
            return float(ritz_values[0]), loadings_df.select(
                "symbol", col("first")[0].alias("loading")
            )
        block = residuals / np.where(
            residual_norms > _ZERO_TOLERANCE * ritz_values[0], residual_norms, np.inf
        )
        state_df = _linear_combinations(
            subspace_df, basis=basis, images=images, block=block
        )


def market_factor(returns_df: DataFrame, min_returns: int = 15) -> DataFrame:
    """Return each symbol's ``loading`` on the first principal component, and its explained variance ratio."""
    returns_df = materialize(returns_df)
    log_return = col("log_return")
    stats_df = returns_df.groupBy("symbol").agg(
        count("*").alias("return_count"), F.sum(log_return * log_return).alias("energy")
    )
    symbols_df = materialize(
        stats_df.filter((col("return_count") >= min_returns) & (col("energy") > 0))
    )
    symbol_count = symbols_df.count()
    if symbol_count == 0:
        return create_empty_df(returns_df.sparkSession, FACTOR_SCHEMA)

    normalized_return = (log_return / sqrt("energy")).alias("value")
    matrix_df = materialize(
        returns_df.join(symbols_df, "symbol").select(
            "symbol", "window_start", normalized_return
        )
    )
    eigenvalue, loadings_df = _leading_eigenpair(matrix_df, symbols_df)
    loading = col("loading") * math.copysign(
        1, loadings_df.agg(F.sum("loading")).first()[0]
    )
    factor_cols = {
        "loading": loading,
        "explained_share": lit(eigenvalue / symbol_count),
    }
    return (
        symbols_df.join(loadings_df, "symbol")
        .withColumns(factor_cols)
        .select(*FACTOR_SCHEMA.names)
    )
