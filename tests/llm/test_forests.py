import random
from itertools import combinations

import pytest

from tapemill.llm.forests import reduce_to_spanning_edges
from tests.llm.corpora import collect_tuples


def connected_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


@pytest.fixture
def short_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("portion_links", [1, 25, 10_000])
def test_preserves_connected_components_for_any_chunk_size(
    spark, short_batches, portion_links
):
    rng = random.Random(3)
    edges = [(rng.randrange(-400, 400), rng.randrange(-400, 400)) for _ in range(450)]
    edges += [(node, node + 1) for node in range(1_000, 1_200)] + [
        (-(2**63), 2**63 - 1),
        (5_000, 5_000),
    ] * 2
    reduced_df = reduce_to_spanning_edges(
        spark.createDataFrame(edges, "one long, other long").repartition(3),
        portion_links,
    )
    assert connected_components(collect_tuples(reduced_df)) == connected_components(
        edges
    )


def test_reduces_clique_in_one_partition_to_star_graph(spark, short_batches):
    edges_df = spark.createDataFrame(
        list(combinations(range(100), 2)), "one long, other long"
    ).coalesce(1)
    assert collect_tuples(reduce_to_spanning_edges(edges_df, 200)) == [
        (node, 0) for node in range(1, 100)
    ]


def test_empty_input_returns_no_edges(spark):
    assert (
        collect_tuples(
            reduce_to_spanning_edges(spark.createDataFrame([], "one long, other long"))
        )
        == []
    )
