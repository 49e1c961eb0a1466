"""DuckDB SQL reference implementations of the candle queries."""

from tapemill.queries.inputs_sql import (
    OHLCV_BY_ARRIVAL,
    OHLCV_BY_TRADE_TIME,
    VALID_TICKS,
    floor_time,
    kept_candles,
    windowed,
)


def watermarked_ticks_cte(time_col: str, partition_col: str) -> str:
    """Build the ``windowed`` CTE: ticks per window size, with the watermark on arrival and at the end of the input.

    The two watermarks are the columns ``clock`` and ``final_clock``.
    """
    return f"""{VALID_TICKS},
timed as (
    select *, max({time_col}) over (partition by {partition_col}) as final_clock,
        max({time_col}) over (partition by {partition_col} order by seq rows between unbounded preceding and 1 preceding) as clock
    from valid_ticks
), {windowed("timed", time_col)}"""


def _closed_candles_sql(time_col: str, partition_col: str, grace_seconds: int) -> str:
    return f"""with {watermarked_ticks_cte(time_col, partition_col)},
flagged as (
    select *, coalesce(window_end + to_seconds({grace_seconds}) <= clock, false) as late,
        count(*) filter (late) over (partition by {partition_col}, symbol, window_size, window_start) as dropped
    from windowed where window_end + to_seconds({grace_seconds}) <= final_clock
)
select {"" if partition_col == "symbol" else f"{partition_col},"} symbol, window_size, window_start, window_end, {OHLCV_BY_ARRIVAL},
    max(dropped) as dropped_ticks
from flagged where not late group by all"""


MULTI_RESOLUTION_CANDLES = f"""with {VALID_TICKS}, {windowed("valid_ticks", "ts")}
select symbol, window_size, window_start, window_end, {OHLCV_BY_ARRIVAL}, count(*) as tick_count
from windowed group by all"""

OHLCV_CANDLES = f"select * from ({MULTI_RESOLUTION_CANDLES}) where window_size = '1h'"

CLOSED_CANDLES = _closed_candles_sql("sent_at", "shard_no", 0)

STREAM_CANDLES = f"select * exclude (dropped_ticks) from ({CLOSED_CANDLES})"

CLOSED_CANDLES_WITH_GRACE = _closed_candles_sql("ts", "symbol", 30)

LATE_TICKS = f"""with {watermarked_ticks_cte("sent_at", "shard_no")}
select seq, window_size, shard_no, symbol, sent_at, window_end, clock as shard_clock
from windowed where window_end <= clock"""

DROP_LATE_TICKS = (
    f"with {VALID_TICKS} select * from valid_ticks anti join ({LATE_TICKS}) using (seq)"
)

STREAM_REVISED_CANDLES = f"""with {VALID_TICKS}
select symbol, {floor_time("ts", 300)} as window_start, {OHLCV_BY_TRADE_TIME}, count(*) as tick_count,
    max(seq) as last_seq
from valid_ticks group by all"""

BACKFILL_CANDLES = f"""with {kept_candles()},
rebuilt as (select * exclude (tick_count) from ({MULTI_RESOLUTION_CANDLES}))
select rebuilt.*, if(seq is null, 'inserted', 'updated') as merge_action
from rebuilt left join kept_candles using (symbol, window_size, window_start)
union all by name
select * exclude (seq), 'kept' as merge_action
from kept_candles anti join rebuilt using (symbol, window_size, window_start)"""
