"""Paper trading by lot matching: a SELL closes one open lot of its symbol, and every other signal opens a lot.

Matching uses a running sum instead of iterating over a stack. Counting +1 per opening and -1 per SELL gives the stack
depth. Under LIFO, the opening that raises the depth to a level is closed by the next SELL that lowers it from that
level. A lot's two signals are therefore adjacent within their level, and a SELL with no preceding opening on its level
is unmatched. Fees and short positions are not modeled.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tapemill.functions.numbers import fits_money_type, profit
from tapemill.operators.ordered import (
    OrderedGroups,
    running_count,
    running_min,
    running_sum,
)
from tapemill.schemas import (
    LEDGER_MONEY_TYPES,
    BOOLEAN,
    CENTS_TYPE,
    CLOSED,
    DOUBLE,
    INT,
    LONG,
    OPEN,
    PNL_TYPE,
    SELL,
    TEXT,
    TIME,
    TOTAL_TYPE,
    TRADE_CLOSED,
    TRADE_OPENED,
    MoneyTypes,
    record,
)
from tapemill.session import materialize

LOT_QUANTITY = 10

ARRIVAL_ORDER = ("seq",)
SIGNAL_TIME_ORDER = ("ts", "seq")

DISCARDED, HELD = "DISCARDED", "HELD"

LEDGER_SCHEMA = record(
    symbol=TEXT,
    lot_no=LONG,
    quantity=INT,
    open_price=CENTS_TYPE,
    close_price=CENTS_TYPE,
    pnl=PNL_TYPE,
    status=TEXT,
    created_at=TIME,
    closed_at=TIME,
)

# Fields stored for a lot's opening and closing signals. ``is_new`` is false for the opening of a held lot.
_TRADE_SIDE_SCHEMA = record(
    seq=LONG, ts=TIME, execute_price=DOUBLE, quantity=INT, lot_no=LONG, is_new=BOOLEAN
)


def filter_tradable_signals(signals: DataFrame) -> DataFrame:
    """Return the signals whose execution price fits the money type."""
    return signals.filter(fits_money_type("execute_price"))


def _build_orders(
    signals: DataFrame, quantity: int, held: DataFrame | None
) -> DataFrame:
    orders = signals.withColumns(
        {
            "_is_new": lit(True),
            "_sells": col("signal_type") == SELL,
            "quantity": lit(quantity),
            "lot_no": lit(None).cast("long"),
        }
    )
    if held is None:
        return orders
    held_orders = held.select(
        "symbol",
        col("trade_id").alias("seq"),
        col("created_at").alias("ts"),
        col("open_price").cast("double").alias("execute_price"),
        lit(False).alias("_is_new"),
        lit(False).alias("_sells"),
        "quantity",
        "lot_no",
    )
    return orders.unionByName(held_orders, allowMissingColumns=True)


def _assign_matching_slots(grouped_orders: OrderedGroups, rule: str) -> OrderedGroups:
    """Add ``slot``, a grouping key within which each opening is directly followed by the SELL that closes it."""
    is_sell = col("_sells")
    opened_count = col("_opened")
    net_count = col("_net")
    with_counts = grouped_orders.running(
        _net=running_sum(when(is_sell, -1).otherwise(1)),
        _opened=running_count(~is_sell),
        _new_lots=running_count(~is_sell & col("_is_new")),
    )
    if rule == "lifo":
        return with_counts.transform(
            lambda orders: orders.withColumn("slot", net_count + is_sell.cast("int"))
        )
    if rule == "fifo":
        open_lot_count = net_count - least(col("_lowest_net"), lit(0))
        fifo_slot = when(is_sell, opened_count - open_lot_count).otherwise(opened_count)
        return with_counts.running(_lowest_net=running_min(net_count)).transform(
            lambda orders: orders.withColumn("slot", fifo_slot)
        )
    raise ValueError(f"Unknown matching rule {rule!r}; use 'lifo' or 'fifo'.")


def _match_orders(orders: DataFrame, slot: WindowSpec) -> DataFrame:
    is_sell = col("_sells")
    lot_no = coalesce("lot_no", "_new_lots")
    trade_side = struct(
        "seq", "ts", "execute_price", "quantity", lot_no, "_is_new"
    ).cast(_TRADE_SIDE_SCHEMA)
    matched_df = orders.withColumns(
        {
            "opening": when(
                is_sell, lag(when(~is_sell, trade_side)).over(slot)
            ).otherwise(trade_side),
            "closing": when(is_sell, trade_side).otherwise(lead(trade_side).over(slot)),
        }
    )
    action = (
        when(col("opening").isNull(), DISCARDED)
        .when(is_sell, TRADE_CLOSED)
        .when(col("_is_new"), TRADE_OPENED)
        .otherwise(HELD)
    )
    return matched_df.withColumn("action", action)


def execute_signals(
    signals: DataFrame,
    order: Sequence[str] = SIGNAL_TIME_ORDER,
    quantity: int = LOT_QUANTITY,
    held: DataFrame | None = None,
    rule: Literal["lifo", "fifo"] = "lifo",
    book_by: Sequence[str] = ("symbol",),
) -> OrderedGroups:
    """Apply signals in ``order`` and return the outcome of each.

    Signals are deduplicated. Each gets an ``action`` (TRADE_OPENED, TRADE_CLOSED or DISCARDED) and the ``opening`` and
    ``closing`` structs of its lot. Under "lifo", an opening's ``slot`` is the running count of openings minus SELLs.

    ``held`` contains previously open trades, ordered by ``lot_no``. They are returned with the action HELD and keep
    their lot numbers, while new lots are numbered from 1 in each book.
    """
    orders = _build_orders(signals, quantity, held)
    if held is not None:
        orders, order = orders.withColumn("_held_no", coalesce("lot_no", lit(0))), [
            "_is_new",
            "_held_no",
            *order,
        ]
    grouped_orders = OrderedGroups.of(orders, book_by, order).transform(
        lambda df: df.dropDuplicates([*book_by, *order])
    )
    return _assign_matching_slots(grouped_orders, rule).with_neighbours(
        _match_orders, before=1, after=1, within=["slot"]
    )


def realized_pnl(
    executions: DataFrame, money_types: MoneyTypes = LEDGER_MONEY_TYPES
) -> DataFrame:
    """Add each execution's lot details, status and ``pnl``, which is null while the lot is open.

    ``entry_price`` and ``exit_price`` have six decimals; other amounts are rounded to cents, half away from zero.
    ``trade_id`` is the ``seq`` of the opening signal, which is unique and stable across reruns.
    """
    entry_price, exit_price = (
        col(side)["execute_price"].try_cast(money_types.price)
        for side in ("opening", "closing")
    )
    return executions.withColumns(
        {
            "trade_id": col("opening.seq"),
            "lot_no": col("opening.lot_no"),
            "quantity": col("opening.quantity"),
            "entry_price": entry_price,
            "exit_price": exit_price,
            "open_price": entry_price.cast(money_types.cents),
            "close_price": exit_price.cast(money_types.cents),
            "pnl": F.round(
                profit(
                    entry_price, exit_price, col("opening.quantity"), money_types.cents
                ),
                2,
            ),
            "status": when(col("closing").isNull(), OPEN).otherwise(CLOSED),
            "created_at": col("opening.ts"),
            "closed_at": col("closing.ts"),
        }
    )


def build_lots(executions: DataFrame) -> DataFrame:
    """Return one row per lot in its final state."""
    return realized_pnl(executions.filter(col("action").isin(TRADE_OPENED, HELD)))


def trade_ledger(
    signals: DataFrame,
    order: Sequence[str] = SIGNAL_TIME_ORDER,
    quantity: int = LOT_QUANTITY,
) -> DataFrame:
    """Build a LIFO ledger from the signals, with the realized PnL of each closed lot."""
    ledger = build_lots(
        execute_signals(filter_tradable_signals(signals), order, quantity).rows
    )
    return ledger.withColumn("pnl", col("pnl").cast(PNL_TYPE)).select(
        *LEDGER_SCHEMA.names
    )


def discarded_sells(executions: DataFrame) -> DataFrame:
    """Return the SELL signals that matched no open lot."""
    return executions.filter(col("action") == DISCARDED).select(
        "seq", "symbol", "window_size", "execute_price", "ts"
    )


def number_open_trades(trades: DataFrame) -> DataFrame:
    """Return the open trades of a snapshot, with ``lot_no`` assigned per symbol from oldest to newest."""
    open_trades = OrderedGroups.of(
        trades.filter(col("status") == OPEN), ["symbol"], ["created_at", "trade_id"]
    )
    return materialize(open_trades.running(lot_no=running_count()).rows)


def resume_ledger(
    trades: DataFrame, signals: DataFrame, quantity: int = LOT_QUANTITY
) -> DataFrame:
    """Resume from a snapshot of the lot table, applying signals newer than its latest lot to its open lots.

    ``origin`` distinguishes ``stored`` lots, identified by trade ID, from ``new`` lots, identified by their signal.
    """
    cutoff_micros = trades.agg(F.max(unix_micros("created_at"))).first()[0]
    new_signals = (
        signals
        if cutoff_micros is None
        else signals.filter(col("ts") > timestamp_micros(lit(cutoff_micros)))
    )
    executions = execute_signals(
        filter_tradable_signals(new_signals),
        ARRIVAL_ORDER,
        quantity,
        held=number_open_trades(trades),
    )
    return build_lots(executions.rows).select(
        when(col("action") == HELD, "stored").otherwise("new").alias("origin"),
        col("trade_id").alias("origin_id"),
        "symbol",
        "quantity",
        "open_price",
        "close_price",
        col("pnl").cast(TOTAL_TYPE),
        "status",
        col("closing.seq").alias("close_seq"),
    )


def latest_open_trade(trades: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return each symbol's latest open lot, which the next SELL would close, and its ``open_lots`` count."""
    filtered_trades = (
        trades if symbol is None else trades.filter(col("symbol") == symbol)
    )
    latest_lot = F.max(struct("created_at", "trade_id", "quantity", "open_price"))
    return (
        filtered_trades.filter(col("status") == OPEN)
        .groupBy("symbol")
        .agg(latest_lot.alias("newest"), count("*").alias("open_lots"))
        .select(
            "symbol",
            "newest.trade_id",
            "newest.quantity",
            "newest.open_price",
            "newest.created_at",
            "open_lots",
        )
    )
