"""Common table expressions (CTEs) and SQL helpers shared by the DuckDB reference queries."""


def floor_time(time_column: str, seconds: int | str) -> str:
    return f"make_timestamptz(epoch_us({time_column}) // ({seconds} * 1000000::bigint) * ({seconds} * 1000000::bigint))"


def utc_date(time_column: str) -> str:
    return f"make_timestamp(epoch_us({time_column}))::date"


def fits_cents(amount: str) -> str:
    return f"try_cast({amount} as decimal(10,2)) is not null"


SIZES = "sizes(window_size, seconds) as (values ('1m', 60), ('5m', 300), ('1h', 3600))"

VALID_TICKS = """
valid_ticks as (select * from ticks where columns(*) is not null and isfinite(price) and isfinite(volume))"""

VALID_CANDLES = """
valid_candles as (
    select * from (select * from candles where columns(*) is not null) where isfinite(columns('_price|volume'))
)"""

VALID_SIGNALS = """
valid_signals as (
    select distinct * from signals
    where columns(*) is not null and isfinite(execute_price) and isfinite(sma_short) and isfinite(sma_long)
)"""

VALID_TRADE_EVENTS = """
valid_trade_events as (
    select distinct * from trade_events
    where columns(* exclude (close_price, pnl)) is not null
        and isfinite(open_price) and isfinite(coalesce(close_price, 0)) and isfinite(coalesce(pnl, 0))
)"""

TRADABLE_SIGNALS = f"""{VALID_SIGNALS},
tradable_signals as (select *, 10 as quantity from valid_signals where {fits_cents("execute_price")})"""

DIRECTIONAL_SIGNALS = f"""{VALID_SIGNALS},
directional_signals as (select * from valid_signals where signal_type in ('BUY', 'SELL') and execute_price > 0)"""

OHLCV_BY_ARRIVAL = """arg_min(price, seq) as open_price, max(price) as high_price, min(price) as low_price,
    arg_max(price, seq) as close_price, sum(volume) as volume"""

OHLCV_BY_TRADE_TIME = """first(price order by ts, seq) as open_price, max(price) as high_price,
    min(price) as low_price, last(price order by ts, seq) as close_price, sum(volume) as volume"""


def kept_candles(condition: str = "true") -> str:
    """Build the ``kept_candles`` CTE: valid candles matching ``condition``, deduplicated to the latest revision."""
    return f"""{VALID_CANDLES},
kept_candles as (
    select * from valid_candles where {condition}
    qualify row_number() over (partition by symbol, window_size, window_start order by seq desc) = 1
)"""


def windowed(source: str, time_column: str) -> str:
    """Build the ``windowed`` CTE, which assigns each row to one tumbling window per window size."""
    return f"""{SIZES},
windowed as (
    select *, {floor_time(time_column, "seconds")} as window_start, window_start + to_seconds(seconds) as window_end
    from {source}, sizes
)"""


def crossings(source: str, order_by: str) -> str:
    """Build the ``averaged`` (20- and 50-candle moving averages) and ``crossings`` (crossover signals) CTEs."""
    return f"""
summed as (
    select *, row_number() over series as candle_no,
        if(candle_no < 20, 0, sum(close_price::decimal(28,6)) over (series rows 19 preceding)) as short_sum,
        if(candle_no < 50, 0, sum(close_price::decimal(28,6)) over (series rows 49 preceding)) as long_sum
    from {source} window series as (partition by symbol, window_size order by {order_by})
),
averaged as (
    select *, short_sum::double / 20 as sma_short, long_sum::double / 50 as sma_long,
        sign(short_sum * 50 - long_sum * 20)::int as side
    from summed
),
crossings as (
    select *, if(side > 0, 'BUY', 'SELL') as signal_type, close_price as execute_price, window_end as ts, 10 as quantity
    from averaged
    qualify candle_no >= 50 and side * lag(side) over (partition by symbol, window_size order by candle_no) < 0
)"""


def lifo_lots_cte(source: str, order_by: str, partition_by: str = "symbol") -> str:
    """Build the ``walk`` (numbered signals with a running net count) and ``lots`` (LIFO-matched lots) CTEs."""
    return f"""
walk as (
    select *, row_number() over queue as place, sum(if(signal_type = 'SELL', -1, 1)) over queue as net,
        execute_price::decimal(18,6) as price, dense_rank() over (order by {partition_by}) as book_no
    from {source} window queue as (partition by {partition_by} order by {order_by})
),
lots as (
    select o as opening, c as closing, o.symbol, o.quantity,
        row_number() over (partition by o.book_no order by o.place) as lot_no,
        round(o.price, 2)::decimal(10,2) as open_price, round(c.price, 2)::decimal(10,2) as close_price,
        round((c.price - round(o.price, 2))::decimal(28,6) * o.quantity, 2)::decimal(18,2) as pnl,
        if(c.place is null, 'OPEN', 'CLOSED') as status, o.ts as created_at, c.ts as closed_at
    from (select * from walk where signal_type <> 'SELL') o
    asof left join walk c on c.book_no = o.book_no and c.net = o.net - 1 and c.place > o.place
)"""


SIGNAL_TIME_LOTS = (
    f"""{TRADABLE_SIGNALS}, {lifo_lots_cte("tradable_signals", "ts, seq")}"""
)
ARRIVAL_LOTS = f"""{TRADABLE_SIGNALS}, {lifo_lots_cte("tradable_signals", "seq")}"""

FRAME_ELEMENTS = """
documents as (
    select distinct frame_no, received_at, frame_text, if(json_valid(frame_text), frame_text, null) as document
    from feed_frames
),
frames as (
    select *, lower(document ->> '$.type') as frame_type,
        if(frame_type = 'trade' and json_type(document, '$.data') = 'ARRAY', document -> '$.data[*]', null) as items
    from documents
),
fields as (
    select frame_no, received_at, (place - 1)::int as element_no,
        if(json_type(item, '$.s') = 'VARCHAR', item ->> '$.s', null) as symbol,
        try_cast(item ->> '$.p' as double) as price, try_cast(item ->> '$.v' as double) as volume,
        make_timestamptz(1000 * if(regexp_full_match(item ->> '$.t', '-?[0-9]+'), item ->> '$.t', null)::bigint) as ts
    from (select frame_no, received_at, unnest(items) as item, generate_subscripts(items, 1) as place from frames)
),
elements as (
    select *, coalesce(symbol is not null and isfinite(price) and isfinite(volume) and ts is not null, false) as good,
        min(if(good, null, element_no)) over (partition by frame_no) as first_bad
    from fields
),
delivered as (select * from elements where first_bad is null or element_no < first_bad)"""

LOT_IMAGES = f"""
images as (
    select outbox_id, published, created_at as changed_at, (image ->> '$.id')::bigint as trade_id,
        image ->> '$.symbol' as symbol, (image ->> '$.quantity')::int as quantity,
        image ->> '$.openPrice' as open_price, image ->> '$.closePrice' as close_price, image ->> '$.pnl' as pnl,
        image ->> '$.status' as status, (image ->> '$.createdAt')::timestamptz as created_at
    from (select *, if(json_valid(payload), payload, null) as image from outbox)
    where json_type(image, '$.id') like '%INT' and json_type(image, '$.quantity') like '%INT'
        and json_type(image, '$.symbol') = 'VARCHAR' and (image ->> '$.status') in ('OPEN', 'CLOSED')
        and json_type(image, '$.openPrice') in ('BIGINT', 'UBIGINT', 'DOUBLE')
        and coalesce(json_type(image, '$.closePrice'), 'NULL') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        and coalesce(json_type(image, '$.pnl'), 'NULL') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        and try_cast(image ->> '$.createdAt' as timestamptz) is not null
),
newest_images as (
    select trade_id, symbol, quantity, open_price::decimal(10,2) as open_price,
        close_price::decimal(10,2) as close_price, pnl::decimal(10,2) as pnl, status, created_at,
        if(status = 'CLOSED', changed_at, null) as closed_at, count(*) over (partition by trade_id) as change_count
    from images
    where {fits_cents("images.open_price")} and {fits_cents("coalesce(images.close_price, '0')")}
        and {fits_cents("coalesce(images.pnl, '0')")}
    qualify row_number() over (partition by trade_id order by outbox_id desc) = 1
)"""

HOURLY_RETURNS = f"""{kept_candles("window_size = '1h' and close_price > 0")},
hourly_returns as (
    select c.symbol, c.window_start, ln(c.close_price / p.close_price) as log_return
    from kept_candles c join kept_candles p on p.symbol = c.symbol and p.window_start = c.window_start - interval 1 hour
)"""
