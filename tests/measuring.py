"""Helpers that measure how much data a query shuffles or reads, using its physical plan metrics."""

from pyspark.sql import DataFrame

from tapemill.streaming.service import Service


def _total(node, node_prefix: str, metric: str) -> int:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _total(node.executedPlan(), node_prefix, metric)
    if node.nodeName().endswith("QueryStage"):
        return _total(node.plan(), node_prefix, metric)
    node_value = (
        node.metrics().apply(metric).value()
        if node.nodeName().startswith(node_prefix)
        else 0
    )
    return node_value + sum(
        _total(node.children().apply(i), node_prefix, metric)
        for i in range(node.children().size())
    )


def _run_and_sum_metric(rows: DataFrame, node_prefix: str, metric: str) -> int:
    rows.collect()
    return _total(rows._jdf.queryExecution().executedPlan(), node_prefix, metric)


def count_shuffled_rows(rows: DataFrame) -> int:
    return _run_and_sum_metric(rows, "Exchange", "shuffleRecordsWritten")


def scanned_rows(rows: DataFrame) -> int:
    return _run_and_sum_metric(rows, "Scan parquet", "numOutputRows")


def count_shuffle_partitions(rows: DataFrame) -> int:
    return _run_and_sum_metric(rows, "Exchange", "numPartitions")


def count_source_rows_read(service: Service) -> int:
    """Process the service's available input and return the number of source rows read, including re-reads."""
    query = service._start(None)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)
