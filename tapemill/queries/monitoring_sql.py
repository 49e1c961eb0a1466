"""Reference DuckDB SQL for the monitoring queries. Approximate queries have no exact result and are omitted."""

from tapemill.queries.candles_sql import watermarked_ticks_cte
from tapemill.queries.inputs_sql import (
    FRAME_ELEMENTS,
    LOT_IMAGES,
    SIZES,
    VALID_TICKS,
    floor_time,
    kept_candles,
    utc_date,
)
from tapemill.queries.signals_sql import SIGNAL_EVENTS, SMA_CROSSOVERS

OUTBOX_DELIVERY_AUDIT = f"""with {LOT_IMAGES},
recorded as (
    select trade_id, status, count(*) as written, count(*) filter (published) as marked from images group by all
),
received as (
    select trade_id, status, count(distinct seq) as arrived
    from trade_events where trade_id is not null and status is not null group by all
)
select trade_id, status, coalesce(written, 0) as outbox_rows, coalesce(marked, 0) as published_rows,
    coalesce(arrived, 0) as deliveries,
    case when outbox_rows = 0 then 'orphan' when published_rows = 0 then if(deliveries = 0, 'pending', 'unmarked')
        when deliveries < published_rows then 'lost' when deliveries > published_rows then 'repeated'
        else 'delivered' end as verdict
from recorded full join received using (trade_id, status)"""

RELAY_DELAYS = f"""with {LOT_IMAGES},
waits as (
    select min(changed_at) as since, (epoch_us(min(sent_at)) - epoch_us(min(changed_at))) / 1000000 as waited
    from images join trade_events using (trade_id, status) group by trade_id, status
)
select {floor_time("since", 3600)} as hour_start, count(*) as changes, count(*) filter (waited > 60) as overdue,
    avg(waited) as mean_seconds, max(waited) as longest_seconds
from waits group by all"""

SIGNAL_REPLAY_AUDIT = f"""
with live as (
    select s.symbol, s.window_size, window_start, signal_type, count(*) as raised
    from ({SIGNAL_EVENTS}) s join candles using (seq) group by all
)
select symbol, window_size, window_start, signal_type, coalesce(raised, 0) as live_signals,
    (ts is not null)::bigint as replayed_signals,
    case when ts is null then 'spurious' when raised is null then 'missed' else 'repeated' end as problem
from live full join ({SMA_CROSSOVERS}) using (symbol, window_size, window_start, signal_type)
where live_signals <> replayed_signals"""

TRADE_LIFECYCLE_AUDIT = """
with histories as (
    select trade_id, string_agg(status[1], '' order by seq) as story,
        min(seq) filter (status = 'OPEN') as first_open_seq,
        min(seq) filter (status = 'CLOSED') as first_close_seq, arg_max(status, seq) as last_status,
        count(*) as event_count
    from (select distinct * from trade_events) where trade_id is not null and status in ('OPEN', 'CLOSED') group by all
)
select trade_id,
    case when story not like '%O%' then 'no_opening' when story like 'C%' then 'closed_first'
        when story like '%C%O%' then 'reopened' end as problem,
    first_open_seq, first_close_seq, last_status, event_count
from histories where problem is not null"""

REALIZED_PNL_AUDIT = """
select trade_id, symbol, status, pnl,
    ((close_price - open_price)::decimal(28,2) * quantity)::decimal(28,2) as expected_pnl,
    case when status not in ('OPEN', 'CLOSED') then 'unknown_status'
        when status = 'OPEN' and coalesce(close_price, pnl) is not null then 'open_with_result'
        when status = 'CLOSED' and (close_price is null or pnl is null) then 'closed_without_result'
        when abs(pnl - expected_pnl) > 0.005 * (abs(quantity) + 1) then 'wrong_pnl' end as problem
from trades where problem is not null"""

CANDLE_ROLLUP_AUDIT = f"""with {kept_candles()}, {SIZES},
rolled as (
    select symbol, sizes.window_size, {floor_time("m.window_start", "seconds")} as window_start, count(*) as minutes,
        [arg_min(open_price, m.window_start), max(high_price), min(low_price), arg_max(close_price, m.window_start)]
            as prices,
        sum(volume) as rolled_volume
    from kept_candles m, sizes where m.window_size = '1m' and seconds > 60 group by all
)
select symbol, window_size, window_start,
    case when seq is null then 'missing' when minutes is null then 'no_minutes'
        when prices <> [open_price, high_price, low_price, close_price] then 'price'
        when abs(volume - rolled_volume) > 0.0001 then 'volume' end as problem,
    coalesce(minutes, 0) as minute_count, close_price as stored_close, prices[4] as rolled_close
from rolled full join (select * from kept_candles where window_size in ('5m', '1h'))
    using (symbol, window_size, window_start)
where problem is not null"""

FEED_HEALTH = f"""with {FRAME_ELEMENTS},
spaced as (
    select *, epoch_us(received_at) - lag(epoch_us(received_at)) over (order by received_at, frame_no) as gap
    from frames
)
select {floor_time("received_at", 3600)} as hour_start, count(*) filter (frame_type = 'trade') as trade_frames,
    count(*) filter (frame_type = 'ping') as ping_frames,
    count(*) filter (frame_type not in ('trade', 'ping')) as other_frames,
    count(*) filter (frame_type is null) as unreadable_frames, coalesce(sum(len(items)), 0)::bigint as element_count,
    coalesce(max(gap), 0) / 1000000 as longest_gap_seconds
from spaced group by all"""

WATCHLIST_COVERAGE = f"""
select coalesce(t.symbol, w.symbol) as symbol,
    case when w.symbol is null then 'unlisted' when t.symbol is null then 'silent' else 'active' end as coverage,
    count(seq) as tick_count, count(distinct {utc_date("sent_at")}) as active_days, max(sent_at) as last_sent_at
from (select * from ticks where symbol is not null) t
full join (select distinct symbol from watchlist) w on w.symbol = t.symbol
group by all"""

GRACE_PERIOD_LOSSES = f"""with {watermarked_ticks_cte("ts", "symbol")}
select choices.window_size, grace_seconds, (select count(*) from valid_ticks) as total_ticks,
    count(seq) as dropped_ticks,
    count(distinct (symbol, window_start)) filter (seq is not null) as affected_candles
from (select window_size, unnest([0, 1, 5, 30, 300, 3600]) as grace_seconds from sizes) choices
left join windowed on windowed.window_size = choices.window_size
    and epoch_us(clock) - epoch_us(window_end) >= grace_seconds * 1000000::bigint
group by choices.window_size, grace_seconds"""

CANDLE_CLOCK_DIFFERENCES = f"""with {VALID_TICKS},
placed as (select *, {floor_time("ts", 60)} as traded, {floor_time("sent_at", 60)} as recorded from valid_ticks),
by_trade as (
    select symbol, traded as window_start, count(*) as ticks, count(*) filter (traded = recorded) as shared,
        arg_max(price, seq) as last_price
    from placed group by all
),
by_record as (
    select symbol, recorded as window_start, count(*) as ticks, arg_max(price, seq) as last_price
    from placed group by all
)
select symbol, window_start, coalesce(t.ticks, 0) as trade_time_ticks, coalesce(r.ticks, 0) as record_time_ticks,
    coalesce(shared, 0) as shared_ticks, t.last_price as trade_time_close, r.last_price as record_time_close
from by_trade t full join by_record r using (symbol, window_start)
where trade_time_ticks <> shared_ticks or record_time_ticks <> shared_ticks"""

PRICE_SPIKES = f"""with {VALID_TICKS},
compared as (
    select *, list_sort(list(price::decimal(28,6)) over
        (partition by symbol order by ts, seq rows between 21 preceding and 1 preceding)) as recent
    from valid_ticks
)
select seq, symbol, ts, price, recent[11]::double as median_price
from compared where len(recent) = 21 and abs(price::decimal(28,6) - recent[11]) * 10 > abs(recent[11])"""

STREAM_TRADING_SESSIONS = f"""with {VALID_TICKS},
spaced as (
    select *, sent_at > lag(sent_at) over (partition by symbol order by sent_at, seq) + interval 30 minutes as resumes
    from valid_ticks
),
numbered as (
    select *, sum(if(resumes, 1, 0)) over (partition by symbol order by sent_at, seq) as session_no from spaced
)
select symbol, min(sent_at) as session_start, max(sent_at) as last_sent_at, count(*) as tick_count,
    sum(volume) as volume
from numbered group by symbol, session_no"""

HOT_SYMBOLS_PER_SHARD = """
select shard_no, symbol, (sum(count(*)) over (partition by shard_no))::bigint as shard_ticks,
    count(*) as estimated_ticks
from ticks where symbol is not null group by shard_no, symbol qualify estimated_ticks * 20 >= shard_ticks"""
