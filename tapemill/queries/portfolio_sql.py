"""Reference DuckDB SQL for the portfolio and backtest queries."""

from tapemill.queries.inputs_sql import (
    SIGNAL_TIME_LOTS,
    TRADABLE_SIGNALS,
    VALID_CANDLES,
    VALID_TRADE_EVENTS,
    crossings,
    fits_cents,
    kept_candles,
    lifo_lots_cte,
    utc_date,
)

_LAST_CLOSE = "last(close_price order by window_start, seq)::decimal(18,6)"
_MINUTE_CANDLES = kept_candles("window_size = '1m'")

PORTFOLIO_VALUATION = f"""with {VALID_CANDLES},
positions as (
    select symbol, count(*) filter (status = 'OPEN') as open_lots,
        sum(if(status = 'OPEN', quantity, 0))::bigint as open_quantity,
        sum(if(status = 'OPEN', quantity * open_price, 0))::decimal(28,2) as open_cost,
        sum(if(status = 'CLOSED', coalesce(pnl, 0), 0))::decimal(28,2) as realized_pnl
    from trades group by symbol
),
marks as (
    select symbol, {_LAST_CLOSE} as last_price
    from valid_candles where window_size = '1m' and close_price > 0 and {fits_cents("close_price")} group by symbol
)
select *, (open_quantity * last_price - open_cost)::decimal(32,6) as unrealized_pnl
from positions left join marks using (symbol)"""

STREAM_PORTFOLIO = f"""with {VALID_TRADE_EVENTS},
described as (
    select * from valid_trade_events
    where status in ('OPEN', 'CLOSED') and {fits_cents("greatest(abs(open_price), abs(close_price), abs(pnl))")}
    qualify row_number() over (partition by trade_id order by status = 'CLOSED' desc, seq desc) = 1
)
select symbol, count(*) filter (status = 'OPEN') as open_lots,
    sum(if(status = 'OPEN', quantity, 0))::bigint as open_quantity,
    sum(if(status = 'OPEN', quantity * open_price::decimal(28,6), 0))::decimal(32,6) as open_cost,
    count(*) filter (status = 'CLOSED') as closed_lots,
    sum(if(status = 'CLOSED', coalesce(pnl, 0), 0)::decimal(18,6))::decimal(32,6) as realized_pnl
from described group by symbol"""

STRATEGY_PERFORMANCE = """
select symbol, count(*) as closed_lots, count(*) filter (pnl > 0) as wins, count(*) filter (pnl < 0) as losses,
    sum(pnl)::decimal(28,2) as total_pnl, max(pnl) as best_pnl, min(pnl) as worst_pnl, wins / closed_lots as win_rate,
    sum(greatest(pnl, 0))::double / -(sum(pnl) filter (pnl < 0))::double as profit_factor,
    rank() over (order by total_pnl desc) as pnl_rank
from trades where status = 'CLOSED' and pnl is not null group by symbol"""

DAILY_EQUITY = f"""with {SIGNAL_TIME_LOTS}, {VALID_CANDLES},
marks as (
    select symbol, {utc_date("window_start")} as trade_date, {_LAST_CLOSE} as mark_price
    from valid_candles where window_size = '1m' and {fits_cents("close_price")} group by all
),
states as (
    select *, coalesce({utc_date("closed_at")} <= trade_date, false) as is_closed,
        {utc_date("created_at")} <= trade_date and not is_closed as is_open
    from marks join lots using (symbol)
)
select symbol, trade_date, mark_price, count(*) filter (is_open) as open_lots,
    sum(if(is_closed, pnl, 0))::decimal(28,2) as realized_pnl,
    (realized_pnl + sum(if(is_open, (mark_price - open_price) * 10, 0)))::decimal(32,6) as equity
from states group by symbol, trade_date, mark_price"""

MAX_DRAWDOWN = f"""with {VALID_TRADE_EVENTS},
closings as (
    select symbol, seq, pnl::decimal(18,6) as gain
    from valid_trade_events where status = 'CLOSED' and {fits_cents("pnl")}
    qualify seq = min(seq) over (partition by trade_id)
),
curve as (
    select *, sum(gain) over history as equity, sum(if(gain >= 0, 1, 0)) over history as streak_no
    from closings window history as (partition by symbol order by seq)
),
falls as (
    select *, greatest(max(equity) over (partition by symbol order by seq), 0) - equity as drawdown,
        count(*) filter (gain < 0) over (partition by symbol, streak_no) as streak
    from curve
)
select symbol, count(*) as closed_lots, arg_max(equity, seq)::decimal(28,6) as total_pnl,
    max(drawdown)::decimal(28,6) as max_drawdown,
    first(seq order by drawdown desc, seq) filter (drawdown > 0) as trough_seq, max(streak) as losing_streak
from falls group by symbol"""

CAPITAL_IN_USE = f"""with {SIGNAL_TIME_LOTS},
moves as (
    select opening.ts as ts, opening.seq as seq, 1 as step, open_price from lots
    union all select closing.ts, closing.seq, -1, open_price from lots where status = 'CLOSED'
),
levels as (
    select *, (sum(step * 10 * open_price) over history)::decimal(28,2) as capital,
        (sum(step) over history)::bigint as held
    from moves window history as (order by ts, seq)
)
select {utc_date("ts")} as trade_date, max(capital) as peak_capital, first(ts order by capital desc, ts) as peak_at,
    max(held) as peak_lots, last(capital order by ts, seq) as end_capital, last(held order by ts, seq) as end_lots
from levels group by all"""

_GRID_LOTS = f"""
grid as (select * from (values (5), (10), (20)) s(short_period), (values (30), (50), (100)) l(long_period)),
sides as (
    select *, if(row_number() over series < long_period, null,
        sign(sum(close_price::decimal(28,6)) over (series rows short_period - 1 preceding) * long_period
            - sum(close_price::decimal(28,6)) over (series rows long_period - 1 preceding) * short_period)) as side
    from kept_candles, grid
    window series as (partition by symbol, window_size, short_period, long_period order by window_start)
),
grid_signals as (
    select symbol, window_size, short_period, long_period, window_start as ts, close_price as execute_price,
        if(side > 0, 'BUY', 'SELL') as signal_type, 10 as quantity
    from sides
    qualify side * lag(side) over (partition by symbol, window_size, short_period, long_period order by ts) < 0
), {lifo_lots_cte("grid_signals", "ts", "symbol, window_size, short_period, long_period")},
grid_lots as (
    select symbol, opening.window_size as window_size, opening.short_period as short_period,
        opening.long_period as long_period, closed_at, (closing.price - opening.price) * 10 as gain
    from lots
)"""

SMA_PARAMETER_SWEEP = f"""with {kept_candles()}, {_GRID_LOTS}
select symbol, window_size, short_period, long_period, count(*) as lots_opened, count(gain) as lots_closed,
    count(*) filter (gain > 0) as wins, coalesce(sum(gain), 0)::decimal(28,6) as pnl
from grid_lots group by all"""

WALK_FORWARD_SELECTION = f"""with {_MINUTE_CANDLES}, {_GRID_LOTS},
weeks as (
    select distinct symbol, date_trunc('week', {utc_date("window_start")})::date as week_start, grid.*
    from kept_candles, grid
),
profits as (
    select symbol, week_start, short_period, long_period, coalesce(sum(gain), 0)::decimal(28,6) as profit
    from weeks left join (select *, date_trunc('week', {utc_date("closed_at")})::date as week_start from grid_lots)
        using (symbol, week_start, short_period, long_period)
    group by all
)
select symbol, w.week_start, short_period, long_period, p.profit as prior_pnl, w.profit as week_pnl
from profits w join profits p using (symbol, short_period, long_period) where p.week_start = w.week_start - 7
qualify row_number() over (partition by symbol, w.week_start order by p.profit desc, short_period, long_period) = 1"""

LOT_MATCHING_COMPARISON = f"""with {TRADABLE_SIGNALS},
booked as (
    select *, 'lifo' as matching_rule, '' as stack from tradable_signals
    union all select *, 'lifo_per_size', window_size from tradable_signals
), {lifo_lots_cte("booked", "ts, seq", "symbol, matching_rule, stack")},
shared_lots as (
    select *, row_number() over (partition by symbol order by closing.place nulls last) as closing_no
    from lots where opening.matching_rule = 'lifo'
),
matched as (
    select symbol, opening.matching_rule as matching_rule, open_price, pnl from lots
    union all
    select o.symbol, 'fifo', o.open_price, round((c.closing.price - o.open_price) * 10, 2)
    from shared_lots o join shared_lots c on c.symbol = o.symbol and c.closing_no = o.lot_no
),
sells as (
    select *, unnest(['lifo', 'fifo', 'lifo_per_size']) as matching_rule
    from (select symbol, count(*) filter (signal_type = 'SELL') as sell_count from tradable_signals group by symbol)
)
select symbol, matching_rule, count(pnl) as lots_closed, count(open_price) - count(pnl) as lots_open,
    max(sell_count) - count(pnl) as discarded_sells, coalesce(sum(pnl), 0)::decimal(28,2) as realized_pnl,
    coalesce(sum(10 * open_price) filter (pnl is null), 0)::decimal(28,2) as open_cost
from sells left join matched using (symbol, matching_rule) group by all"""

SLIPPAGE_COSTS = f"""with {SIGNAL_TIME_LOTS},
slipped as (
    select symbol, slippage_bps, slippage_bps * 0.0001 as slip,
        round((closing.price::decimal(24,6) * (1 - slip) - round(opening.price::decimal(24,6) * (1 + slip), 2)) * 10, 2)
            as gain
    from lots, (values (0), (5), (25)) s(slippage_bps) where status = 'CLOSED'
)
select symbol, slippage_bps, count(*) as closed_lots, count(*) filter (gain > 0) as wins,
    sum(gain)::decimal(28,2) as realized_pnl
from slipped group by all"""

LOT_EXCURSIONS = f"""with {SIGNAL_TIME_LOTS}, {_MINUTE_CANDLES},
holdings as (
    select opening.seq as open_seq, symbol, created_at, closed_at, opening.execute_price as entry_price from lots
)
select h.*, count(window_start) as candle_count, max(high_price) as highest_price, min(low_price) as lowest_price
from holdings h left join kept_candles c
    on c.symbol = h.symbol and window_start >= created_at and window_start < coalesce(closed_at, 'infinity')
group by all"""

STOP_AND_TARGET_HITS = f"""with {_MINUTE_CANDLES},
hits as (
    select trade_id, window_start, low_price::decimal(28,6) <= 0.98 * t.open_price as stopped,
        high_price::decimal(28,6) >= 1.04 * t.open_price as reached
    from trades t join kept_candles c on c.symbol = t.symbol and window_start >= created_at where stopped or reached
    qualify row_number() over (partition by trade_id order by window_start) = 1
)
select trade_id, symbol,
    case when stopped and reached then 'both' when stopped then 'stop' when reached then 'target' else 'none' end
        as outcome,
    window_start as hit_at
from trades left join hits using (trade_id)"""

PORTFOLIO_VALUE_AT_RISK = f"""with {kept_candles("window_size = '1h' and close_price > 0")},
exposures as (
    select symbol, sum(quantity) * (select arg_max(close_price, window_start) from kept_candles where symbol = t.symbol)
        as exposure
    from trades t where status = 'OPEN' group by symbol
),
losses as (
    select symbol, c.window_start, -exposure * (c.close_price / p.close_price - 1) as loss
    from exposures join kept_candles c using (symbol) join kept_candles p using (symbol)
    where p.window_start = c.window_start - interval 1 hour
),
tail as (
    select window_start, sum(loss) as total, count(*) over () as scenarios from losses group by window_start
    qualify (row_number() over (order by total desc, window_start) - 1) * 20 < scenarios
),
parts as (select symbol, sum(loss) as loss from losses semi join tail using (window_start) group by symbol)
select symbol, exposure, coalesce(loss, 0) / (select nullif(count(*), 0) from tail) as contribution,
    (select coalesce(max(scenarios), 0) from tail) as scenario_count, (select min(total) from tail) as value_at_risk,
    (select avg(total) from tail) as expected_shortfall
from exposures left join parts using (symbol)"""

STRATEGY_VS_BUY_AND_HOLD = f"""with {kept_candles(fits_cents("close_price"))},
{crossings("kept_candles", "window_start")}, {lifo_lots_cte("crossings", "candle_no", "symbol, window_size")},
moves as (
    select *, close_price::decimal(18,6) as price,
        (price - lag(price) over (partition by symbol, window_size order by candle_no))::decimal(28,6) * 10 as gain
    from averaged qualify candle_no > 50
),
held as (
    select m.symbol, m.window_size, m.window_start, gain,
        count(*) filter (opening.candle_no < m.candle_no) as lots_before,
        count(lot_no) filter (closing.candle_no is distinct from m.candle_no) as lots_after
    from moves m left join lots on lots.symbol = m.symbol and opening.window_size = m.window_size
        and m.candle_no between opening.candle_no and coalesce(closing.candle_no, 1e18)
    group by all
),
days as (
    select symbol, window_size, sum(gain * lots_before::int) as strategy, sum(gain) as hold,
        count(*) filter (lots_after > 0) as invested, count(*) as candle_count
    from held group by symbol, window_size, {utc_date("window_start")}
)
select symbol, window_size, sum(strategy)::decimal(32,6) as strategy_pnl, sum(hold)::decimal(32,6) as hold_pnl,
    sum(invested) / sum(candle_count) as invested_share, count(*) as day_count,
    if(min(strategy) < max(strategy), avg(strategy) / stddev_samp(strategy), null) as strategy_sharpe,
    if(min(hold) < max(hold), avg(hold) / stddev_samp(hold), null) as hold_sharpe
from days group by all"""
