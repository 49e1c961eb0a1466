"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so adjacency lists are never collected. The number of iterations
grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tapemill.operators.distribution import join_lookup, prepare_lookup_table
from tapemill.session import materialize


def _get_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with its minimum neighbour. The root of a large component is a hot key."""
    joined_df = join_lookup(edges_df, _get_min_neighbours(edges_df, "low"), "low")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = edges_df.join(
        prepare_lookup_table(_get_min_neighbours(edges_df, "high")), "high", "left"
    )
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(
    nodes_df: DataFrame, id_col: str, links_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Add ``component`` to ``nodes_df``: the smallest node ID reachable via the undirected edges in ``links_df``."""
    oriented_df = links_df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges_df = materialize(oriented_df.filter(col("high") != col("low")))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    roots_df = edges_df.select(col("high").alias(id_col), col("low").alias("component"))
    return nodes_df.join(roots_df, id_col, "left").withColumn(
        "component", coalesce("component", id_col)
    )
