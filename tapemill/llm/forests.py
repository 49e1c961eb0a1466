"""Partition-local edge reduction that preserves a graph's connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapemill.llm.batches import chunk_by_size


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a 2 x N edge array into edges from each node to the smallest node in its component, without self-loops."""
    nodes, endpoints = np.unique_inverse(edges)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.array([nodes, nodes[parents]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def reduce_to_spanning_edges(edges: DataFrame, chunk_size: int = 2**18) -> DataFrame:
    """Reduce edges (pairs of non-null longs) to a smaller set with the same connected components, without a shuffle.

    Each task merges its edges into a spanning forest, ``chunk_size`` edges at a time. To bound memory usage, it flushes
    the forest and starts a new one whenever the forest reaches that size.
    """
    column_names = edges.columns

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = empty_forest = np.empty((2, 0), np.int64)
        for chunk in chunk_by_size(batches, len, chunk_size):
            forest = _to_star_edges(
                np.hstack(
                    [
                        forest,
                        *(
                            [column.to_numpy() for column in batch.columns]
                            for batch in chunk
                        ),
                    ]
                )
            )
            if forest.shape[1] >= chunk_size:
                yield pa.record_batch(list(forest), names=column_names)
                forest = empty_forest
        yield pa.record_batch(list(forest), names=column_names)

    return edges.mapInArrow(reduce_partition, edges.schema)
