"""Check approximate aggregates against exact results."""

import math
from collections import defaultdict
from datetime import timedelta

from tapemill.queries.inputs_sql import VALID_TICKS, kept_candles, utc_date
from tapemill.queries.markets import return_tail_quantiles
from tapemill.queries.monitoring import (
    distinct_activity_estimates,
    feed_delay_quantiles,
)
from tapemill.schemas import TICKS
from tests.comparing import as_tuples, run_sql
from tests.rows import ticks, write_table


def is_approx_quantile(estimate, sorted_values, probability, tolerance=0.002):
    min_rank = max(math.floor((probability - tolerance) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((probability + tolerance) * len(sorted_values)), len(sorted_values)
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def index_by_first_two_columns(rows):
    return {row[:2]: row[2:] for row in as_tuples(rows)}


def test_delay_quantiles(spark, any_folder):
    sql = f"""select shard_no, {utc_date("sent_at")}, list_sort(list((epoch_us(sent_at) - epoch_us(ts)) / 1000))
        from ticks where ts is not null group by all"""
    exact = index_by_first_two_columns(run_sql(sql, any_folder))
    estimated = index_by_first_two_columns(feed_delay_quantiles(spark, any_folder))
    assert estimated.keys() == exact.keys()
    for key, (count, max_delay, *quantiles) in estimated.items():
        (delays,) = exact[key]
        assert (count, max_delay) == (len(delays), delays[-1])
        assert all(
            is_approx_quantile(value, delays, probability)
            for value, probability in zip(quantiles, (0.5, 0.95, 0.99))
        )


def test_return_quantiles(spark, any_folder, whole_and_sliced):
    sql = f"""with {kept_candles()},
        moves as (
            select *,
                close_price / lag(close_price) over (partition by symbol, window_size order by window_start) - 1 as r
            from kept_candles where close_price > 0
        )
        select symbol, window_size, list_sort(list(r))
        from moves where r is not null group by all having count(*) >= 50"""
    exact = index_by_first_two_columns(run_sql(sql, any_folder))
    estimated = index_by_first_two_columns(return_tail_quantiles(spark, any_folder))
    assert estimated.keys() == exact.keys()
    for key, (count, worst_return, *quantiles) in estimated.items():
        (returns,) = exact[key]
        assert (count, worst_return) == (len(returns), returns[0])
        assert all(
            is_approx_quantile(value, returns, probability)
            for value, probability in zip(quantiles, (0.01, 0.05))
        )


def test_distinct_counts(spark, any_folder):
    trades_by_day = defaultdict(list)
    sql = f"with {VALID_TICKS} select {utc_date('ts')}, symbol, ts, price, volume from valid_ticks"
    for day, *trade in as_tuples(run_sql(sql, any_folder)):
        trades_by_day[day].append(tuple(trade))
    estimated = as_tuples(distinct_activity_estimates(spark, any_folder))
    assert sorted(row[0] for row in estimated) == sorted(trades_by_day)
    for day, count, *estimates in estimated:
        trailing_week_symbols = {
            trade[0]
            for days_ago in range(7)
            for trade in trades_by_day.get(day - timedelta(days=days_ago), [])
        }
        exact = (
            len(set(trades_by_day[day])),
            len({trade[0] for trade in trades_by_day[day]}),
            len(trailing_week_symbols),
        )
        assert count == len(trades_by_day[day])
        assert all(
            abs(estimate - value) <= 0.03 * value
            for estimate, value in zip(estimates, exact)
        )


def test_duplicate_ticks_across_files_change_only_tick_count(spark, tmp_path):
    trades = [(index, 1 + index % 97, 1) for index in range(40_000)]
    write_table(tmp_path / "ticks.parquet", TICKS, ticks(*trades), "first")
    ((day, _, trade_estimate, *symbol_estimates),) = as_tuples(
        distinct_activity_estimates(spark, str(tmp_path))
    )
    write_table(
        tmp_path / "ticks.parquet",
        TICKS,
        ticks(*trades[::10], first_seq=50_000),
        "again",
    )
    assert as_tuples(distinct_activity_estimates(spark, str(tmp_path))) == [
        (day, 44_000, trade_estimate, *symbol_estimates)
    ]
    assert abs(trade_estimate - 40_000) <= 0.03 * 40_000
