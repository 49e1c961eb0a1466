"""Check that work scales with the data requested, not with the total size of the log or its history."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lit,
    nullif,
    spark_partition_id,
    unix_millis,
)

from tapemill.analytics.audits import signal_replay_audit
from tapemill.operators import lateness
from tapemill.operators.candles import (
    WINDOW_SIZES,
    multi_resolution_candles,
    build_ohlcv_candles,
)
from tapemill.operators.distribution import (
    MAX_BROADCAST_BYTES_SETTING,
    is_broadcastable,
    join_lookup,
    salted_join,
    prefiltered_join,
)
from tapemill.operators.ordered import OrderedGroups, running_count
from tapemill.plans.replay import warm_start_signals
from tapemill.schemas import FRAMES, SIGNALS, TICKS, TRADE_EVENTS
from tapemill.session import materialize
from tapemill.sources.stores import Table
from tapemill.streaming import ingestion
from tapemill.streaming.consumers import PortfolioService, UniqueEventService
from tapemill.streaming.fills import FillService
from tapemill.streaming.trading import TradingService
from tests.comparing import as_tuples, assert_same_rows
from tests.measuring import scanned_rows, count_shuffle_partitions, count_shuffled_rows
from tests.rows import make_frames, signals, table, ticks, trade_events, write_table

HISTORY_ROW_COUNT = 30_000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_prefiltered_join_avoids_shuffling_unmatched_rows(spark, no_broadcasts, how):
    left_df = spark.range(20_000).select(
        nullif("id", lit(7)).alias("id"), col("id").alias("own")
    )
    right_df = spark.range(0, 30_000, 100).withColumn("other", col("id") * 2)
    joined_df = prefiltered_join(left_df, right_df, ["id"], how)
    assert count_shuffled_rows(joined_df) < 1_500
    assert_same_rows(as_tuples(joined_df), as_tuples(left_df.join(right_df, "id", how)))


@pytest.mark.parametrize(
    "value",
    ["text", "binary(text)", "map(1, text)", "map(text, 1)", "array(struct(text))"],
)
def test_large_values_of_any_type_count_against_broadcast_limit(
    spark, no_broadcasts, value
):
    spark.conf.set(MAX_BROADCAST_BYTES_SETTING, "1000")
    small_df, large_df = (
        spark.range(1).select(lit("x" * length).alias("text")) for length in (10, 2_000)
    )
    assert is_broadcastable(small_df.selectExpr(value)) and not is_broadcastable(
        large_df.selectExpr(value)
    )


def make_skewed_rows(spark):
    """Build a skewed DataFrame in which a third of the rows have key 0 and another third have a null key."""
    return spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    left_df = make_skewed_rows(spark)
    right_df = spark.range(200).selectExpr("id DIV 2 AS key", "id AS other")
    salted_df = salted_join(left_df, right_df, ["key"], how)
    plain_df = left_df.join(right_df, "key", how)
    assert Counter(salted_df.collect()) == Counter(plain_df.collect())


def test_join_lookup_handles_skew_without_broadcast_or_aqe(
    spark, no_broadcasts, fixed_plans
):
    joined_df = join_lookup(
        make_skewed_rows(spark),
        spark.range(100).selectExpr("id AS key", "id AS entry"),
        "key",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 22_000


def test_windows_without_late_data_skip_deadline_join_shuffle(spark, request):
    seconds = [i / 10 for i in range(24_000)]
    seconds[5_000] = 30
    ticks_df = table(
        spark, TICKS, ticks(*((second, 1 + second, 1) for second in seconds))
    )
    transforms = [
        lateness.closed_candles,
        lambda df: lateness.drop_late_ticks(df, "1m")[0],
    ]
    expected = [as_tuples(transform(ticks_df)) for transform in transforms]
    request.getfixturevalue("no_broadcasts")
    for transform, expected_rows in zip(transforms, expected):
        result = transform(ticks_df)
        assert 600 <= count_shuffled_rows(result) < 1_000
        assert_same_rows(as_tuples(result), expected_rows)


def test_late_tick_detection_avoids_full_sort(spark, sliced, monkeypatch):
    seconds = [i / 10 for i in range(24_000)]
    seconds[5_000], seconds[5_004] = 30, 400
    row_counts = []
    original_of = lateness.OrderedGroups.of
    monkeypatch.setattr(
        lateness.OrderedGroups,
        "of",
        lambda df, *args: row_counts.append(df.count()) or original_of(df, *args),
    )
    late_df = lateness.late_ticks(
        table(spark, TICKS, ticks(*((second, 1, 1) for second in seconds)))
    )
    actual = as_tuples(
        late_df.select("seq", "window_size", unix_millis("clock") % 3_600_000)
    )
    assert sorted(actual) == [
        (5_001, "1m", 499_900),
        (5_001, "5m", 499_900),
        (5_005, "1m", 500_300),
    ]
    assert max(row_counts) < 100


def test_ingestion_shuffles_frames_once_and_never_shuffles_ticks(
    spark, tmp_path, monkeypatch
):
    frame = '{"type":"trade","data":[%s]}' % ",".join(
        ['{"s":"ACME","p":1,"v":1,"t":0}'] * 5
    )
    service = ingestion.IngestionService(
        spark, "", str(tmp_path / "output"), str(tmp_path / "progress"), ["ACME"]
    )
    captured_dfs = []
    monkeypatch.setattr(
        ingestion,
        "materialize",
        lambda df: captured_dfs.append(df.select("*")) or materialize(df),
    )
    monkeypatch.setattr(service.ticks, "append", lambda df, _: captured_dfs.append(df))
    service.process(table(spark, FRAMES, make_frames(*[frame] * 100)), 0)
    parsed_df, appended_df = captured_dfs
    assert (count_shuffled_rows(parsed_df), count_shuffled_rows(appended_df)) == (
        100,
        0,
    )
    assert parsed_df.filter("frame_text is not null").isEmpty()
    assert sorted(row.seq for row in appended_df.collect()) == list(range(1, 501))


def test_heavily_duplicated_frame_is_combined_before_shuffle(
    spark, sliced, tmp_path, monkeypatch
):
    hot_frame, *other_frames = make_frames(
        *['{"type":"trade","data":[{"s":"ACME","p":1,"v":1,"t":0}]}'] * 20
    )
    service = ingestion.IngestionService(
        spark, "", str(tmp_path / "output"), str(tmp_path / "progress"), ["ACME"]
    )
    captured_dfs = []
    monkeypatch.setattr(
        ingestion,
        "materialize",
        lambda df: captured_dfs.append(df.select("*")) or materialize(df),
    )
    service.process(table(spark, FRAMES, [hot_frame] * 3_000 + other_frames * 2), 0)
    assert count_shuffled_rows(captured_dfs[0]) < 300
    assert as_tuples(service.ticks.read().orderBy("frame_no").select("seq")) == [
        (seq,) for seq in range(1, 21)
    ]


@pytest.mark.parametrize("keys", [1, 2_000], ids=["one hot group", "many groups"])
def test_ordered_groups_keep_partition_size_bounded(spark, sliced, small_tasks, keys):
    groups = OrderedGroups.of(
        spark.range(100_000).selectExpr(f"id % {keys} AS key", "id"), ["key"], ["id"]
    )
    numbered_df = groups.running(place=running_count()).rows.filter(
        f"place = id DIV {keys} + 1"
    )
    lagged_groups = groups.with_neighbours(
        lambda df, window: df.withColumn("back", lag("id").over(window)), before=1
    )
    for result in (
        numbered_df,
        lagged_groups.rows.filter(f"id < {keys} OR back = id - {keys}"),
    ):
        partition_sizes = [
            row["count"]
            for row in result.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 4_000


def make_oscillating_candles(spark):
    """Build 400 minutes of candles for 100 symbols, repeating every seventh candle with a different close price."""
    ids_df = spark.range(40_000).union(spark.range(40_000, 80_000, 7))
    return ids_df.selectExpr("id AS seq", "id % 40000 DIV 100 AS minute").selectExpr(
        "seq",
        "string(seq % 100) AS symbol",
        "if(seq % 2 = 0, '1m', '5m') AS window_size",
        "timestamp_seconds(60 * minute) AS window_start",
        "timestamp_seconds(60 * minute + 60) AS window_end",
        "10 + sin(minute / 9 + seq % 100) + seq DIV 40000 AS close_price",
    )


def test_replay_audit_repartitions_large_input_in_one_shuffle(spark, request):
    candles_df = make_oscillating_candles(spark)
    expected = as_tuples(signal_replay_audit(candles_df))
    request.getfixturevalue("small_tasks")
    audit_df = signal_replay_audit(candles_df)
    assert (
        expected
        and count_shuffle_partitions(audit_df) > 24
        and count_shuffled_rows(audit_df) < 1.5 * candles_df.count()
    )
    assert_same_rows(as_tuples(audit_df), expected)


def test_warm_start_repartitions_large_history(spark, request):
    history_df = make_oscillating_candles(spark)
    shifted_ts = col("window_start") + expr("INTERVAL 400 MINUTES")
    ticks_df = history_df.select(
        "seq",
        "symbol",
        col("close_price").alias("price"),
        lit(1).alias("volume"),
        shifted_ts.alias("ts"),
    )
    expected = as_tuples(warm_start_signals(history_df, ticks_df))
    request.getfixturevalue("small_tasks")
    signals_df = warm_start_signals(history_df, ticks_df)
    assert expected and count_shuffle_partitions(signals_df) > 24
    assert_same_rows(as_tuples(signals_df), expected)


def make_evenly_spaced_ticks(spark, minutes, per_minute):
    """Build evenly spaced ticks for one symbol, half of them before the epoch."""
    return spark.range(minutes * per_minute).selectExpr(
        "id AS seq",
        "'ACME' AS symbol",
        "10 + sin(id) AS price",
        "double(id % 7) AS volume",
        f"timestamp_seconds(id * 60 DIV {per_minute} - 30 * {minutes}) AS ts",
    )


@pytest.mark.parametrize(
    "sizes", [WINDOW_SIZES, ("2m", "3m", "7m")], ids=["nested", "overlapping"]
)
def test_candle_rollup_keeps_partition_size_bounded(spark, small_tasks, sizes):
    ticks_df = make_evenly_spaced_ticks(spark, minutes=20_000, per_minute=10)
    candles_df = multi_resolution_candles(ticks_df, sizes)
    assert (
        max(
            row["count"]
            for row in candles_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1_500
    )
    assert count_shuffled_rows(candles_df) < 41_000
    assert Counter(candles_df.collect()) == Counter(
        row for size in sizes for row in build_ohlcv_candles(ticks_df, size).collect()
    )


def test_ticks_are_repartitioned_first_when_candles_would_overload_shuffle_partitions(
    spark, small_tasks
):
    ticks_df = make_evenly_spaced_ticks(spark, minutes=150_000, per_minute=1)
    candles_df = multi_resolution_candles(ticks_df, ["1m"])
    assert (
        count_shuffle_partitions(candles_df) - candles_df.rdd.getNumPartitions() > 100
    )
    assert Counter(candles_df.collect()) == Counter(
        build_ohlcv_candles(ticks_df, "1m").collect()
    )


def make_long_history(kind):
    """Build a long history followed by one row whose processing requires a lookup into that history."""
    if kind is SIGNALS:
        return signals(*[("BUY", 5)] * HISTORY_ROW_COUNT, ("SELL", 6))
    if kind is TICKS:
        return ticks(
            *((60 * minute + 61, 1, 1) for minute in range(HISTORY_ROW_COUNT)),
            (60, 2, 1),
        )
    lots = [(lot, "OPEN", None) for lot in range(HISTORY_ROW_COUNT)] + [
        (0, "CLOSED", 1.0)
    ]
    return [
        {**event, "symbol": f"S{event['trade_id']}"} for event in trade_events(*lots)
    ]


@pytest.mark.parametrize(
    ("service_type", "kind"),
    [
        (TradingService, SIGNALS),
        (UniqueEventService, TRADE_EVENTS),
        (PortfolioService, TRADE_EVENTS),
        (FillService, TICKS),
    ],
    ids=["trades", "unique events", "positions", "fills"],
)
def test_single_row_batch_avoids_scanning_or_rewriting_full_history(
    spark, tmp_path, monkeypatch, service_type, kind
):
    *history, new_row = make_long_history(kind)
    dirs = [
        str(tmp_path / name)
        for name in (service_type.reads.table, "output", "progress")
    ]
    if service_type is FillService:
        write_table(tmp_path / SIGNALS.table, SIGNALS, signals(("BUY", 1)))
        dirs.append(str(tmp_path / kind.table))
    write_table(tmp_path / kind.table, kind, history, "history")
    service = service_type(spark, *dirs).catch_up()

    captured_dfs = []
    for cls, name in [(Table, "read"), (FillService, "_rows_in")]:

        def capture_read(*args, read=getattr(cls, name), **kwargs):
            captured_dfs.append(read(*args, **kwargs))
            return captured_dfs[-1]

        monkeypatch.setattr(cls, name, capture_read)
    write_table(tmp_path / kind.table, kind, [new_row], "newest")
    service.catch_up()
    assert (
        1
        <= sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("*/*/*=1/*.parquet")
        )
        <= 3
    )
    assert sum(map(scanned_rows, captured_dfs)) <= 3_000
