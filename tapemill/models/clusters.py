"""K-means clustering of symbols by their hourly trading activity.

Implements Lloyd's algorithm with one aggregation per iteration. Unlike MLlib's k-means, initialization depends on
symbol hashes rather than partitioning, so results are reproducible across runs, and no cluster is left empty.
"""

import json

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    collect_list,
    from_json,
    lit,
    log,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from tapemill.functions.times import utc_hour
from tapemill.schemas import DOUBLE, INT, LONG, TEXT, record
from tapemill.session import materialize, create_empty_df

CLUSTER_SCHEMA = record(
    symbol=TEXT, tick_count=LONG, cluster_no=INT, center_distance=DOUBLE
)

# Once no center moves more than this, no symbol is closer to another center than to its own by more than twice this.
_CONVERGENCE_TOLERANCE = 4e-5


def build_activity_profiles(ticks: DataFrame, min_ticks: int) -> DataFrame:
    """Return each symbol's ``profile``, its fraction of ticks per UTC hour, for symbols with at least ``min_ticks``."""
    hourly_counts = map_from_entries(collect_list(struct("hour", "count")))
    hours = sequence(lit(0), lit(23))
    fractions = transform(
        hours,
        lambda hour: zeroifnull(try_element_at("counts", hour)) / col("tick_count"),
    )
    return (
        ticks.groupBy("symbol", utc_hour("ts").alias("hour"))
        .count()
        .groupBy("symbol")
        .agg(F.sum("count").alias("tick_count"), hourly_counts.alias("counts"))
        .filter(col("tick_count") >= min_ticks)
        .select("symbol", "tick_count", fractions.alias("profile"))
    )


def _squared_distances(centers: list[list[float]]) -> Column:
    def squared_distance(center: Column) -> Column:
        diffs = zip_with("profile", center, lambda x, y: x - y)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    # Passing one JSON string to Spark is much faster than creating a literal per value.
    return transform(
        from_json(lit(json.dumps(centers)), "array<array<double>>"), squared_distance
    )


def _nearest_center(centers: list[list[float]]) -> Column:
    distances = _squared_distances(centers)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centers(
    profiles: DataFrame, centers: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Add centers by sampling profiles in proportion to their squared distance from the nearest center (k-means++)."""
    centers = list(centers)
    while len(centers) < num_clusters:
        weight = array_min(_squared_distances(centers)) if centers else lit(1.0)
        uniform = (F.hash("symbol", lit(len(centers))) + (2**31 + 0.5)) / 2**32
        sampled_row = (
            profiles.filter(weight > 0).orderBy(weight / log(uniform), "symbol").first()
        )
        if sampled_row is None:
            break
        centers.append(sampled_row.profile)
    return centers


def _summarize_clusters(profiles: DataFrame, centers: list[list[float]]) -> list[Row]:
    """Return the ``mean`` and ``first_symbol`` of each non-empty cluster, ordered by center index."""
    mean = vector_to_array(Summarizer.mean(array_to_vector(col("profile"))))
    grouped = profiles.groupBy(_nearest_center(centers).alias("cluster"))
    return sorted(
        grouped.agg(mean.alias("mean"), F.min("symbol").alias("first_symbol")).collect()
    )


def activity_profile_clusters(
    ticks: DataFrame, num_clusters: int = 3, min_ticks: int = 50
) -> DataFrame:
    """Return each symbol's cluster and distance to the cluster mean. Clusters are numbered in order of first symbol."""
    profiles = materialize(build_activity_profiles(ticks, min_ticks))
    centers = _init_centers(profiles, [], num_clusters)
    if not centers:
        return create_empty_df(ticks.sparkSession, CLUSTER_SCHEMA)
    while True:
        summaries = _summarize_clusters(profiles, centers)
        means = [cluster.mean for cluster in summaries]
        if (
            len(means) == len(centers)
            and np.linalg.norm(np.subtract(means, centers), axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            break
        centers = _init_centers(profiles, means, len(centers))

    first_symbols = sorted(cluster.first_symbol for cluster in summaries)
    cluster_numbers = lit(
        [first_symbols.index(cluster.first_symbol) + 1 for cluster in summaries]
    )
    return profiles.withColumn("cluster", _nearest_center(centers)).select(
        "symbol",
        "tick_count",
        cluster_numbers[col("cluster")].alias("cluster_no"),
        sqrt(_squared_distances(means)[col("cluster")]).alias("center_distance"),
    )
