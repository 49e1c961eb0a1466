import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lag, lead, timestamp_micros, unix_micros

from tapemill.operators.asof import asof_join
from tapemill.operators.components import connected_components
from tapemill.operators.ordered import (
    MIN_HOT_ROWS_SETTING,
    SLICE_COL,
    OrderedGroups,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from tapemill.operators.ranges import add_first_breakout, add_price_extremes
from tests.comparing import as_tuples, assert_same_rows

ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from("aaab"), st.none() | st.integers(-9, 9)),
    min_size=30,
    max_size=300,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_ordered_groups(spark, rows):
    indexed_df = spark.createDataFrame(
        [(key, n, v) for n, (key, v) in enumerate(rows)], "key string, n int, v int"
    )
    return OrderedGroups.of(indexed_df, ["key"], ["n"])


@HYPOTHESIS_SETTINGS
@given(ROWS_STRATEGY)
def test_running_aggregates_carry_across_slices(spark, sliced, rows):
    result = make_ordered_groups(spark, rows).running(
        a=running_count(), b=running_sum("v"), c=running_max("v"), d=running_min("v")
    )
    expected = []
    for n, (key, value) in enumerate(rows):
        prefix = [v for k, v in rows[: n + 1] if k == key]
        non_null = [v for v in prefix if v is not None]
        expected.append(
            (
                key,
                n,
                value,
                len(prefix),
                *(agg(non_null) if non_null else None for agg in (sum, max, min)),
            )
        )
    assert result.hot is not None
    assert_same_rows(as_tuples(result.rows), expected)


@HYPOTHESIS_SETTINGS
@given(ROWS_STRATEGY, st.integers(1, 25), st.integers(1, 25))
def test_lag_and_lead_span_short_or_empty_slices(spark, sliced, rows, before, after):
    def add_lag_lead(df, window):
        return df.withColumns(
            {
                "back": lag("n", before).over(window),
                "ahead": lead("n", after).over(window),
            }
        )

    result = (
        make_ordered_groups(spark, rows)
        .transform(lambda df: df.filter("v >= 0"))
        .with_neighbours(add_lag_lead, before, after)
    )
    expected = []
    for key in "ab":
        indices = [
            n for n, (k, v) in enumerate(rows) if k == key and v is not None and v >= 0
        ]
        expected += zip(
            indices, [None] * before + indices, indices[after:] + [None] * after
        )
    assert_same_rows(as_tuples(result.rows.select("n", "back", "ahead")), expected)


def test_only_hot_groups_are_sliced_and_slices_are_balanced(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) as key", "7 as ts", "id * id as seq"
    )
    spark.conf.set(MIN_HOT_ROWS_SETTING, "20000")
    try:
        groups = OrderedGroups.of(df, ["key"], ["ts", "seq"])
    finally:
        spark.conf.unset(MIN_HOT_ROWS_SETTING)
    slice_counts = groups.hot_slices().groupBy("key", SLICE_COL).count().collect()
    assert {row.key for row in slice_counts} == {-1}
    assert sum(row["count"] for row in slice_counts) == 100_000
    assert max(row["count"] for row in slice_counts) < 12_000


def test_hot_rows_can_be_recomputed_instead_of_materialized(spark, sliced, monkeypatch):
    monkeypatch.delattr("tapemill.operators.ordered.materialize")
    groups = OrderedGroups.of(
        spark.range(600).selectExpr("id % 2 as key", "id"),
        ["key"],
        ["id"],
        store_hot=False,
    )
    assert groups.hot is not None
    assert_same_rows(
        as_tuples(groups.running(n=running_count()).rows),
        [(n % 2, n, n // 2 + 1) for n in range(600)],
    )


def test_uniformly_distributed_keys_are_not_hot(spark, sliced):
    assert (
        OrderedGroups.of(
            spark.range(50_000).selectExpr("id % 1000 as key", "id"), ["key"], ["id"]
        ).hot
        is None
    )


def timed(spark, rows, schema, *time_columns):
    return spark.createDataFrame(rows, schema).withColumns(
        {name: timestamp_micros(name) for name in time_columns}
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, whole_and_sliced, forward):
    rng = random.Random(3)
    left_rows, right_rows = (
        [(rng.choice(keys), seq, rng.randint(-20, 20)) for seq in range(80)]
        for keys in ("aabc", "aabd")
    )
    dfs = [
        timed(spark, rows, "symbol string, seq long, ts long", "ts")
        for rows in (left_rows, right_rows)
    ]
    result = asof_join(dfs[0], "ts", dfs[1], "ts", "fact", forward)

    def find_nearest_seq(symbol, ts):
        candidates = [
            (t, seq)
            for s, seq, t in right_rows
            if s == symbol and (t >= ts if forward else t <= ts)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    assert_same_rows(
        as_tuples(result.select("seq", "fact.seq")),
        [(seq, find_nearest_seq(s, ts)) for s, seq, ts in left_rows],
    )


@pytest.fixture
def scattered():
    """Generate random candles and intervals, microseconds to years apart, around the epoch and with frequent ties."""
    rng = random.Random(5)

    def random_micros():
        return rng.randint(-40, 40) * 2 ** rng.choice(
            [0, 26, 32, 32, 38, 38, 44]
        ) + rng.choice([-1, 0, 0, 1])

    candle_keys = sorted({(rng.choice("aab"), random_micros()) for _ in range(500)})
    candles = [
        (symbol, start, -rng.expovariate(1), rng.expovariate(1))
        for symbol, start in candle_keys
    ]
    intervals = [
        (
            n,
            rng.choice("aabc"),
            random_micros(),
            rng.choice([random_micros(), random_micros(), None]),
        )
        for n in range(400)
    ]
    return candles, intervals


CANDLE_SCHEMA = "symbol string, window_start long, low_price double, high_price double"
INTERVAL_SCHEMA = "n int, symbol string, start long, end long"


@pytest.mark.parametrize("block_bits", [2, 6])
def test_price_extremes_match_brute_force(spark, scattered, sliced, block_bits):
    candles, intervals = scattered
    intervals_df = timed(spark, intervals, INTERVAL_SCHEMA, "start", "end")
    candles_df = timed(spark, candles, CANDLE_SCHEMA, "window_start")
    result = add_price_extremes(
        intervals_df, "n", "start", "end", candles_df, block_bits
    )
    expected = []
    for n, symbol, start, end in intervals:
        in_range = [
            c
            for c in candles
            if c[0] == symbol and start <= c[1] and (end is None or c[1] < end)
        ]
        highest = max((c[3] for c in in_range), default=None)
        lowest = min((c[2] for c in in_range), default=None)
        expected.append((n, len(in_range), highest, lowest))
    assert_same_rows(
        as_tuples(result.select("n", "candle_count", "highest_price", "lowest_price")),
        expected,
    )


@pytest.mark.parametrize("block_bits", [2, 6])
def test_first_breakout_matches_brute_force(spark, scattered, block_bits):
    candles, intervals = scattered
    thresholds_df = timed(spark, intervals, INTERVAL_SCHEMA, "start").selectExpr(
        "*", "-(n % 7) as floor", "n % 9 as ceiling"
    )
    candles_df = timed(spark, candles, CANDLE_SCHEMA, "window_start")
    result = add_first_breakout(
        thresholds_df, "n", "start", ("floor", "ceiling"), candles_df, block_bits
    )
    expected = []
    for n, symbol, start, _ in intervals:
        candidates = [
            candle[1:]
            for candle in candles
            if candle[0] == symbol and candle[1] >= start
        ]
        breakout_times = [
            ts for ts, low, high in candidates if low <= -(n % 7) or high >= n % 9
        ]
        expected.append((n, min(breakout_times, default=None)))
    assert_same_rows(
        as_tuples(result.select("n", unix_micros("breakout.window_start"))), expected
    )


def test_connected_components_handles_long_chains_cycles_and_isolated_nodes(spark):
    chain = random.Random(7).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), (70, 71), (71, 72), (72, 70), (71, 70), (80, 80)]
    nodes_df = spark.range(90).toDF("node")
    result = connected_components(
        nodes_df, "node", spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert_same_rows(
        as_tuples(result),
        [(n, 0 if n < 60 else 70 if 70 <= n <= 72 else n) for n in range(90)],
    )
