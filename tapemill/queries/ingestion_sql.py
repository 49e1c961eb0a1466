"""DuckDB reference SQL for the ingestion queries."""

from tapemill.queries.inputs_sql import (
    FRAME_ELEMENTS,
    VALID_CANDLES,
    VALID_SIGNALS,
    VALID_TICKS,
    VALID_TRADE_EVENTS,
    utc_date,
)
from tapemill.schemas import DOUBLE, EVENT_RECORD_TYPES

PARSE_TICKS = f"with {FRAME_ELEMENTS} select frame_no, element_no, symbol, price, volume, ts from delivered"

INGEST_FEED = f"{PARSE_TICKS} where symbol in (select symbol from watchlist)"

RECOVER_LOST_TICKS = f"""with {FRAME_ELEMENTS}
select frame_no, element_no, symbol, price, volume, ts from elements where good and element_no > first_bad"""

REJECTED_FRAMES = f"""with {FRAME_ELEMENTS}
select frame_no,
    case when frame_type is null then 'unreadable' when items is null then 'no_data' else 'bad_element' end as reason,
    first_bad as element_no, (len(items) - first_bad)::int as lost_elements, frame_text
from frames left join (select distinct frame_no, first_bad from elements) using (frame_no)
where frame_type is null or (frame_type = 'trade' and items is null) or first_bad is not null"""

WATCHLIST_TICKS = f"with {VALID_TICKS} select * from valid_ticks where symbol in (select symbol from watchlist)"

DEDUPE_TICKS = f"""with {VALID_TICKS}
select seq, symbol, price, volume, ts, sent_at, count(*) over trade as copies
from valid_ticks window trade as (partition by symbol, ts, price, volume) qualify seq = min(seq) over trade"""

_FIELD_ERRORS = " union ".join(
    f"""select '{record_type.name}' as kind, seq, {field_index} as place, '{field.name}' as field_name,
        if({field.name} is null, 'missing', 'not_finite') as reason
    from {record_type.table}
    where {"false" if field.name in record_type.optional else f"{field.name} is null"}
        or {f"not isfinite({field.name})" if field.dataType == DOUBLE else "false"}"""
    for record_type in EVENT_RECORD_TYPES
    for field_index, field in enumerate(record_type.schema)
)

CONFORM_EVENTS = f"""
select kind, seq, arg_min(field_name, place) as field_name, arg_min(reason, place) as reason,
    count(*)::int as bad_fields
from ({_FIELD_ERRORS}) group by kind, seq"""

EVENT_FILES_ROUND_TRIP = f"""with {VALID_TICKS}, {VALID_CANDLES}, {VALID_SIGNALS}, {VALID_TRADE_EVENTS},
records(kind, record_key, seq, symbol, price, moment) as (
    select 'tick', symbol, seq, symbol, price, ts from valid_ticks
    union all select 'candle', symbol, seq, symbol, close_price, window_end from valid_candles
    union all select 'signal', symbol || ':' || window_size, seq, symbol, execute_price, ts from valid_signals
    union all select 'trade_event', symbol, seq, symbol, close_price, created_at from valid_trade_events
)
select kind, record_key, count(*) over same_key as record_count, seq as last_seq, symbol, price as last_price,
    date_trunc('millisecond', moment) as last_time
from records window same_key as (partition by kind, record_key) qualify seq = max(seq) over same_key"""

WRITE_EVENTS = f"""with {VALID_SIGNALS}
select * replace (date_trunc('millisecond', ts) as ts), symbol || ':' || window_size as record_key from valid_signals"""

READ_EVENTS = f"""with {VALID_TRADE_EVENTS}
select * replace (date_trunc('millisecond', created_at) as created_at, date_trunc('millisecond', sent_at) as sent_at),
    symbol as record_key
from valid_trade_events"""

ARCHIVE_TICKS = f"""with {VALID_TICKS}
select {utc_date("ts")} as trade_date, symbol, count(*) as tick_count, min(seq) as first_seq, max(seq) as last_seq,
    min(price) as low_price, max(price) as high_price, sum(volume) as volume
from valid_ticks group by all"""
