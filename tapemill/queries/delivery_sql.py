"""DuckDB reference SQL for the delivery queries."""

from tapemill.queries.inputs_sql import (
    ARRIVAL_LOTS,
    FRAME_ELEMENTS,
    LOT_IMAGES,
    VALID_TRADE_EVENTS,
    crossings,
    lifo_lots_cte,
    windowed,
)

_CHANGES_CTE = """
changes as (
    select symbol, lot_no, quantity, created_at, opening, opening as cause, 'OPEN' as status,
        opening.price as open_price, null::decimal(18,6) as close_price, null::decimal(18,6) as pnl
    from lots
    union all
    select symbol, lot_no, quantity, created_at, opening, closing, status,
        open_price::decimal(18,6), closing.price, ((closing.price - open_price) * quantity)::decimal(18,6)
    from lots where status = 'CLOSED'
)"""


def _format_dollars(column: str) -> str:
    amount = f"{column}::double"
    scientific = (
        rf"regexp_replace(printf('%.14E', {amount}), '(\.\d+?)0*E\+?(-?)0*', '\1E\2')"
    )
    use_plain_notation = (
        f"{amount} = 0 or (abs({amount}) >= 0.001 and abs({amount}) < 10000000)"
    )
    return f"coalesce('$' || if({use_plain_notation}, {amount}::varchar, {scientific}), '—')"


_SUBJECT_AND_BODY = f"""'Trades: ' || symbol || ' position ' || lower(status) as subject,
    concat_ws(chr(10), 'Trade update:', '', 'Symbol: ' || symbol, 'Status: ' || status,
        'Open price: ' || {_format_dollars("open_price")}, 'Close price: ' || {_format_dollars("close_price")},
        'PnL: ' || {_format_dollars("pnl")}, 'Quantity: ' || quantity) as body"""

TRADE_OUTBOX = f"""with {ARRIVAL_LOTS}, {_CHANGES_CTE}
select symbol, row_number() over (partition by symbol order by cause.seq) as change_no, lot_no,
    if(status = 'OPEN', 'TRADE_OPENED', 'TRADE_CLOSED') as event_type, open_price, close_price, pnl,
    cause.ts as changed_at, false as published,
    concat('{{"id":', opening.seq, ',"symbol":', to_json(symbol), ',"quantity":', quantity, ',"openPrice":', open_price,
        ',"closePrice":', coalesce(close_price::varchar, 'null'), ',"pnl":', coalesce(pnl::varchar, 'null'),
        ',"status":"', status, '","createdAt":"',
        strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%dT%H:%M:%S.%fZ'), '"}}') as payload
from changes"""

PENDING_OUTBOX = "select * from outbox where not published"

TRADE_EVENTS = f"""with {LOT_IMAGES}
select outbox_id, trade_id, symbol, quantity, open_price::double as open_price, close_price::double as close_price,
    pnl::double as pnl, status, created_at
from images"""

RELAY_OUTBOX = f"{TRADE_EVENTS} where not published"

TRADE_SNAPSHOT = f"with {LOT_IMAGES} select * from newest_images"

MERGE_TRADE_CHANGES = f"""with {LOT_IMAGES},
applied as (
    select i.* exclude (closed_at, change_count), if(t.status is null, 'inserted', 'updated') as merge_action
    from newest_images i left join trades t on t.trade_id = i.trade_id
    where i.status = 'CLOSED' or t.status is distinct from 'CLOSED'
)
select * from applied union all select *, 'kept' from trades anti join applied using (trade_id)"""

STREAM_UNIQUE_TRADE_EVENTS = f"""with {VALID_TRADE_EVENTS}
select * exclude (sent_at) from valid_trade_events qualify seq = min(seq) over (partition by trade_id, status)"""

TRADE_NOTIFICATIONS = f"""with {VALID_TRADE_EVENTS}
select seq, 'alerts@example.invalid' as sender, 'desk@example.invalid' as recipient, {_SUBJECT_AND_BODY}
from valid_trade_events"""

FEED_TO_NOTIFICATIONS = f"""with {FRAME_ELEMENTS},
timed as (
    select *, max(received_at) over (partition by symbol) as final_clock,
        max(received_at) over (partition by symbol order by frame_no, element_no) as clock
    from delivered where symbol in (select symbol from watchlist)
), {windowed("timed", "received_at")},
closes as (
    select symbol, window_size, seconds, window_end, last(price order by frame_no, element_no) as close_price
    from windowed where clock < window_end and window_end <= final_clock group by all
), {crossings("closes", "window_end")}, {lifo_lots_cte("crossings", "ts, seconds")}, {_CHANGES_CTE}
select symbol, lot_no, status, cause.window_size as window_size, cause.price::double as execute_price, cause.ts as ts,
    {_SUBJECT_AND_BODY}
from changes"""
