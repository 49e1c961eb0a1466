"""DuckDB reference SQL for the market queries. Approximate queries have no exact result and are omitted."""

from tapemill.queries.inputs_sql import (
    HOURLY_RETURNS,
    OHLCV_BY_ARRIVAL,
    OHLCV_BY_TRADE_TIME,
    VALID_TICKS,
    floor_time,
    kept_candles,
    utc_date,
)

_POSITIVE_TICKS = f"{VALID_TICKS}, real_trades as (select * from valid_ticks where price > 0 and volume > 0)"

DAILY_BARS = f"""with {_POSITIVE_TICKS},
days as (
    select symbol, {utc_date("ts")} as trade_date, {OHLCV_BY_TRADE_TIME}, count(*) as tick_count,
        sum(price * volume) / sum(volume) as vwap
    from real_trades group by all
)
select *, lag(close_price) over (partition by symbol order by trade_date) as previous_close from days"""

RUNNING_VWAP = f"""with {_POSITIVE_TICKS},
minutes as (
    select symbol, {floor_time("ts", 60)} as window_start, sum(price * volume) as turnover, sum(volume) as traded
    from real_trades group by all
)
select symbol, window_start, turnover / traded as minute_vwap,
    sum(turnover) over today / sum(traded) over today as day_vwap, sum(traded) over today as day_volume
from minutes window today as (partition by symbol, {utc_date("window_start")} order by window_start)"""

VOLUME_BARS = f"""with {_POSITIVE_TICKS},
numbered as (
    select *, (volume::decimal(28,6) * 1000000)::hugeint as millionths,
        ((sum(millionths) over (partition by symbol order by seq) - millionths) // 5000000000)::bigint as bar_no
    from real_trades
)
select symbol, bar_no, {OHLCV_BY_ARRIVAL}, count(*) as tick_count, min(ts) as first_ts, max(ts) as last_ts
from (select * replace (millionths / 1000000 as volume) from numbered) group by all"""

FILL_CANDLE_GAPS = f"""with {kept_candles("window_size = '1m' and epoch_us(window_start) % 60000000 = 0")},
minutes as (
    select symbol, unnest(generate_series(min(window_start), max(window_start), interval 1 minute)) as minute_start
    from kept_candles group by symbol, {utc_date("window_start")}
),
carried as (
    select c.*, minute_start, minute_start > window_start as filled
    from minutes m asof join kept_candles c on c.symbol = m.symbol and window_start <= minute_start
)
select symbol, minute_start as window_start, if(filled, close_price, open_price) as open_price,
    if(filled, close_price, high_price) as high_price, if(filled, close_price, low_price) as low_price, close_price,
    if(filled, 0, volume) as volume, filled,
    date_diff('minute', carried.window_start, minute_start)::int as stale_minutes
from carried"""

STREAM_LATEST_PRICES = f"""with {VALID_TICKS}
select symbol, seq, ts, price, volume, count(*) over (partition by symbol) as tick_count
from valid_ticks where price > 0 qualify row_number() over (partition by symbol order by ts desc, seq desc) = 1"""

STREAM_PRICE_ALERTS = f"""with {VALID_TICKS},
spans as (
    select symbol, {floor_time("ts", 300)} - to_minutes(back) as window_start, min(price) as low_price,
        max(price) as high_price, count(*) as tick_count
    from valid_ticks, (values (0), (5), (10)) s(back) where price > 0 group by all
)
select symbol, window_start, window_start + interval 15 minutes as window_end, low_price, high_price, tick_count
from spans where high_price::decimal(28,6) >= 1.01 * low_price::decimal(28,6)"""

MOVING_AVERAGE_BANDS = f"""with {kept_candles()}
select symbol, window_size, window_start, close_price, avg(close_price) over recent as middle_band,
    middle_band + 2 * stddev_pop(close_price) over recent as upper_band,
    middle_band - 2 * stddev_pop(close_price) over recent as lower_band
from kept_candles window recent as (partition by symbol, window_size order by window_start rows 19 preceding)
qualify count(*) over recent = 20"""

REALIZED_VOLATILITY = f"""with {kept_candles("window_size = '5m' and close_price > 0")},
moves as (
    select symbol, {utc_date("window_start")} as trade_date,
        ln(close_price / lag(close_price) over (partition by symbol, trade_date order by window_start)) as move
    from kept_candles
)
select symbol, trade_date, count(*) as return_count, sqrt(sum(move * move)) as volatility,
    max(abs(move)) as largest_move
from moves where move is not null group by all"""

TOP_MOVERS = f"""with {kept_candles("window_size = '1h' and close_price > 0")},
ratios as (select *, close_price / open_price as price_ratio from kept_candles where open_price > 0),
ranked as (
    select *, 'up' as direction,
        row_number() over (partition by window_start order by price_ratio desc, symbol) as place
    from ratios where price_ratio > 1
    union all
    select *, 'down', row_number() over (partition by window_start order by price_ratio, symbol)
    from ratios where price_ratio < 1
)
select window_start, direction, place::int as place, symbol, price_ratio, close_price, volume
from ranked where place <= 5"""

WATCHLIST_CORRELATIONS = f"""with {HOURLY_RETURNS},
subscribed as (select * from hourly_returns where symbol in (select symbol from watchlist))
select a.symbol as symbol_a, b.symbol as symbol_b, count(*) as shared_hours,
    corr(a.log_return, b.log_return) as correlation
from subscribed a join subscribed b on a.window_start = b.window_start and a.symbol < b.symbol
group by all
having count(*) >= 15 and min(a.log_return) < max(a.log_return) and min(b.log_return) < max(b.log_return)"""

CORRELATED_SYMBOL_GROUPS = f"""with recursive {HOURLY_RETURNS},
links as (
    select unnest([symbol_a, symbol_b]) as symbol, unnest([symbol_b, symbol_a]) as neighbour
    from ({WATCHLIST_CORRELATIONS}) where correlation >= 0.7
),
reach(symbol, reached) as (
    select symbol, symbol from hourly_returns where symbol in (select symbol from watchlist)
    union select reach.symbol, neighbour from reach join links on links.symbol = reached
)
select symbol, min(reached) as group_symbol, count(*) as group_size from reach group by symbol"""
