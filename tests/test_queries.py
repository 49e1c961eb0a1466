"""Check the built-in queries against their reference SQL and inspect their physical plans."""

import importlib
import re

import pytest

from tapemill.operators.distribution import MAX_BROADCAST_BYTES_SETTING
from tapemill.queries import catalog
from tests.comparing import assert_matches_sql

QUERIES = catalog()

# These queries return approximations or fitted models and are tested separately.
QUERIES_WITHOUT_SQL = {
    "feed_delay_quantiles",
    "distinct_activity_estimates",
    "return_tail_quantiles",
    *(name for name, query in QUERIES.items() if query.__module__.endswith(".models")),
}

# One representative query for each OrderedGroups usage pattern.
ORDER_DEPENDENT_QUERIES = [
    "late_ticks",
    "moving_averages",
    "sma_crossovers",
    "exponential_averages",
    "signal_forward_returns",
    "resume_ledger",
    "trade_outbox",
    "feed_health",
    "price_spikes",
    "volume_bars",
    "moving_average_bands",
    "realized_volatility",
]


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql_without_cross_joins_or_row_udfs(
    spark, any_folder, capsys, name
):
    result = QUERIES[name](spark, any_folder)
    assert_matches_sql(result, get_reference_sql(name), any_folder)
    result.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_slicing_hot_groups_preserves_results(spark, odd_folder, sliced, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), get_reference_sql(name), odd_folder
    )


@pytest.mark.parametrize("name", ["closed_candles", "warm_start_signals"])
def test_lookups_over_broadcast_limit_fall_back_to_shuffle_join(
    spark, odd_folder, capsys, name
):
    spark.conf.set(MAX_BROADCAST_BYTES_SETTING, "100")
    try:
        result = QUERIES[name](spark, odd_folder)
    finally:
        spark.conf.unset(MAX_BROADCAST_BYTES_SETTING)
    result.explain()
    # Only a Bloom filter may be broadcast, as its size is fixed.
    assert all(
        "_filter_word" in join
        for join in re.findall("Broadcast.*Join.*", capsys.readouterr().out)
    )
    assert_matches_sql(result, get_reference_sql(name), odd_folder)


@pytest.mark.parametrize(
    "name",
    [
        "stream_candles",
        "closed_candles_with_grace",
        "drop_late_ticks",
        "grace_period_losses",
    ],
)
def test_late_data_queries_match_reference_sql_with_large_input_plans(
    spark, odd_folder, sliced, no_broadcasts, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), get_reference_sql(name), odd_folder
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_folder, name):
    result = QUERIES[name](spark, empty_folder)
    if name in QUERIES_WITHOUT_SQL:
        assert result.collect() == []
    else:
        assert_matches_sql(result, get_reference_sql(name), empty_folder)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("latest_open_trade", r"PushedFilters: .*EqualTo\(status,OPEN\)"),
        ("pending_outbox", r"PushedFilters: .*Not\(EqualTo\(published,true\)\)"),
        ("top_movers", r"PushedFilters: .*EqualTo\(window_size,1h\)"),
        ("top_movers", r"row_number\(\), 5, Partial"),
        ("hot_symbols_per_shard", r"ReadSchema: struct<symbol:string,shard_no:int>"),
        ("multi_resolution_candles", r"partial_min_by"),
        ("daily_bars", r"HashAggregate.*\n.*\n.*\nFunctions .*partial_min_by"),
    ],
)
def test_plan_uses_pushdown_pruning_or_partial_aggregation(
    spark, sample_folder, capsys, name, expected
):
    QUERIES[name](spark, sample_folder).explain("formatted")
    assert re.search(expected, capsys.readouterr().out)


@pytest.mark.parametrize(
    "name",
    [
        "moving_averages",
        "sma_crossovers",
        "trade_ledger",
        "trade_outbox",
        "price_spikes",
    ],
)
def test_unskewed_groups_are_shuffled_once(spark, sample_folder, capsys, name):
    QUERIES[name](spark, sample_folder).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
