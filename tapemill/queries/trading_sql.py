"""Reference DuckDB SQL for the trading queries."""

from tapemill.queries.inputs_sql import (
    ARRIVAL_LOTS,
    SIGNAL_TIME_LOTS,
    TRADABLE_SIGNALS,
    VALID_TICKS,
    crossings,
    fits_cents,
    lifo_lots_cte,
    windowed,
)

_LOT_VALUES = "open_price, close_price, pnl, status, created_at, closed_at"

TRADE_LEDGER = (
    f"with {SIGNAL_TIME_LOTS} select symbol, lot_no, quantity, {_LOT_VALUES} from lots"
)

REALIZED_PNL = f"""with {SIGNAL_TIME_LOTS}
select closing.seq as seq, symbol, opening.seq as trade_id, quantity, open_price, closing.price as exit_price, pnl
from lots where status = 'CLOSED'"""

STREAM_TRADES = f"with {ARRIVAL_LOTS} select opening.seq as trade_id, symbol, lot_no, quantity, {_LOT_VALUES} from lots"

DISCARDED_SELLS = f"""with {ARRIVAL_LOTS}
select seq, symbol, window_size, execute_price, ts
from tradable_signals s anti join lots on closing.seq = s.seq where signal_type = 'SELL'"""

LATEST_OPEN_TRADE = """
select symbol, trade_id, quantity, open_price, created_at, count(*) over (partition by symbol) as open_lots
from trades where status = 'OPEN'
qualify row_number() over (partition by symbol order by created_at desc, trade_id desc) = 1"""

RESUME_LEDGER = f"""with {TRADABLE_SIGNALS},
orders as (
    select 'stored' as origin, trade_id as seq, symbol, 'BUY' as signal_type, open_price::double as execute_price,
        quantity, created_at as ts
    from trades where status = 'OPEN'
    union all
    select 'new', seq, symbol, signal_type, execute_price, quantity, null
    from tradable_signals where ts > all (select created_at from trades)
), {lifo_lots_cte("orders", "ts nulls last, seq")}
select opening.origin as origin, opening.seq as origin_id, symbol, quantity, open_price, close_price,
    pnl::decimal(28,2) as pnl, status, closing.seq as close_seq
from lots"""

REPLAY_TICKS_TO_LEDGER = f"""with {VALID_TICKS}, {windowed("valid_ticks", "ts")},
closes as (
    select symbol, window_size, seconds, window_end, arg_max(price, seq) as close_price
    from windowed where {fits_cents("price")} group by all
), {crossings("closes", "window_end")}, {lifo_lots_cte("crossings", "ts, seconds")}
select symbol, lot_no, {_LOT_VALUES} from lots"""
