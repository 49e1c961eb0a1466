"""Reference DuckDB SQL for the signal queries."""

from tapemill.queries.candles_sql import MULTI_RESOLUTION_CANDLES
from tapemill.queries.inputs_sql import (
    DIRECTIONAL_SIGNALS,
    VALID_CANDLES,
    VALID_TICKS,
    crossings,
    kept_candles,
)

MOVING_AVERAGES = f"""with {kept_candles()}, {crossings("kept_candles", "window_start")}
select symbol, window_size, window_start, candle_no, close_price, sma_short, sma_long,
    if(candle_no >= 50, side, null) as trend
from averaged"""

SMA_CROSSOVERS = f"""with {kept_candles()}, {crossings("kept_candles", "window_start")}
select symbol, window_size, window_start, signal_type, execute_price, sma_short, sma_long, ts, candle_no = 50 as warm_up
from crossings"""

SIGNAL_EVENTS = f"""with {VALID_CANDLES}, {crossings("valid_candles", "seq")}
select seq, symbol, window_size, signal_type, execute_price, sma_short, sma_long, ts from crossings"""

STREAM_SIGNALS = f"select seq as candle_seq, * exclude (seq) from ({SIGNAL_EVENTS})"

WARM_START_SIGNALS = f"""with {kept_candles()},
fresh as ({MULTI_RESOLUTION_CANDLES}),
spliced as (
    select * from fresh
    union all by name
    select * from kept_candles k
    where window_start < (select min(window_start) from fresh where symbol = k.symbol and window_size = k.window_size)
), {crossings("spliced", "window_start")}
select symbol, window_size, ts, signal_type, execute_price, sma_short, sma_long from crossings where seq is null"""

EXPONENTIAL_AVERAGES = f"""with recursive {kept_candles()},
numbered as (
    select *, row_number() over (partition by symbol, window_size order by window_start) as candle_no from kept_candles
),
smoothed as (
    select *, close_price as ema_short, close_price as ema_long, 0::double as previous_gap
    from numbered where candle_no = 1
    union all
    select c.*, ema_short + 2 / 21 * (c.close_price - ema_short), ema_long + 2 / 51 * (c.close_price - ema_long),
        ema_short - ema_long
    from smoothed p join numbered c
        on c.symbol = p.symbol and c.window_size = p.window_size and c.candle_no = p.candle_no + 1
)
select symbol, window_size, window_start, close_price, ema_short, ema_long,
    case when candle_no < 50 then null
        when previous_gap < -1e-9 and ema_short - ema_long > 1e-9 then 'BUY'
        when previous_gap > 1e-9 and ema_short - ema_long < -1e-9 then 'SELL' end as signal_type
from smoothed"""

SIGNAL_FORWARD_RETURNS = f"""with {DIRECTIONAL_SIGNALS}, {VALID_CANDLES}
select s.seq, horizon_minutes, s.symbol, signal_type, window_end as priced_at, close_price as later_price,
    (close_price / execute_price - 1) * if(signal_type = 'BUY', 1, -1) as signed_return
from (select *, unnest([5, 30, 120]) as horizon_minutes from directional_signals) s
join valid_candles c on c.symbol = s.symbol and window_end > ts and window_end <= ts + to_minutes(horizon_minutes)
where c.window_size = '1m' and close_price > 0
qualify row_number() over (partition by s.seq, horizon_minutes order by window_end desc, c.seq desc) = 1"""

TREND_CONFIRMED_SIGNALS = f"""with {DIRECTIONAL_SIGNALS}
select s.seq, s.symbol, s.window_size, s.signal_type, s.ts, t.seq as trend_seq, t.signal_type as trend_type,
    s.signal_type = t.signal_type as confirmed
from directional_signals s
left join (select * from directional_signals where window_size = '1h') t on t.symbol = s.symbol and t.ts <= s.ts
where s.window_size in ('1m', '5m')
qualify row_number() over (partition by s.seq order by t.ts desc, t.seq desc) = 1"""

STREAM_SIGNAL_FILLS = f"""with {DIRECTIONAL_SIGNALS}, {VALID_TICKS}
select s.seq as signal_seq, s.symbol, signal_type, execute_price, t.seq as tick_seq, t.ts as fill_ts,
    price as fill_price, (price / execute_price - 1) * if(signal_type = 'BUY', 10000, -10000) as slippage_bps
from directional_signals s
join valid_ticks t on t.symbol = s.symbol and price > 0 and t.ts between s.ts and s.ts + interval 5 minutes
qualify row_number() over (partition by s.seq order by t.ts, t.seq) = 1"""
