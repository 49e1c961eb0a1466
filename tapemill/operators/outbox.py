"""The lot table's change log (outbox): building change records and decoding them into trade events and row images.

A change record holds the lot as JSON with the fields id, symbol, quantity, openPrice, closePrice, pnl, status and
createdAt. Its amounts have higher precision than the table, which stores cents: the execution price is not yet rounded.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    lit,
    max_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType

from tapemill.functions.json_values import (
    as_instant,
    as_text,
    literal,
    once,
    parse_json_object,
)
from tapemill.functions.numbers import is_finite, profit
from tapemill.operators.ledger import realized_pnl
from tapemill.operators.ordered import OrderedGroups, running_count
from tapemill.schemas import (
    LEDGER_MONEY_TYPES,
    CENTS_TYPE,
    CLOSED,
    DOUBLE,
    OPEN,
    TRADE_CLOSED,
    TRADE_OPENED,
    TRADES,
    MoneyTypes,
)

MONEY_COLUMNS = ("open_price", "close_price", "pnl")

# Maps each lot column to its JSON payload field.
_PAYLOAD_FIELD_NAMES = {
    "trade_id": "id",
    "symbol": "symbol",
    "quantity": "quantity",
    "open_price": "openPrice",
    "close_price": "closePrice",
    "pnl": "pnl",
    "status": "status",
    "created_at": "createdAt",
}
_PAYLOAD_FIELDS = (
    "id: long, symbol: variant, quantity: int, openPrice: variant, closePrice: variant, pnl: variant, status: string, "
    "createdAt: string"
)
_PAYLOAD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def is_trade_change() -> Column:
    return col("action").isin(TRADE_OPENED, TRADE_CLOSED)


def _build_payload_amounts(
    is_close: Column, money_types: MoneyTypes
) -> dict[str, Column]:
    entry_price = col("entry_price")
    exit_price = col("exit_price")
    quantity = col("quantity")
    exact_amounts = {
        "open_price": when(is_close, col("open_price")).otherwise(entry_price),
        "close_price": when(is_close, exit_price),
        "pnl": when(
            is_close, profit(entry_price, exit_price, quantity, money_types.cents)
        ),
    }
    if money_types.refuses_overflow:
        return {
            name: amount.cast(money_types.price)
            for name, amount in exact_amounts.items()
        }
    buy_price = col("opening.execute_price")
    sell_price = when(is_close, col("closing.execute_price"))
    pnl = (sell_price - buy_price) * quantity
    fallback_amounts = {
        "open_price": buy_price,
        "close_price": sell_price,
        "pnl": when(is_finite(pnl), pnl),
    }
    return {
        name: coalesce(amount.cast(DOUBLE), fallback_amounts[name])
        for name, amount in exact_amounts.items()
    }


def build_change_records(
    executions: DataFrame, money_types: MoneyTypes = LEDGER_MONEY_TYPES
) -> DataFrame:
    """Build one unpublished change record per lot opening or closing, with the lot's state at that time."""
    is_close = col("action") == TRADE_CLOSED
    row_image = {
        **_build_payload_amounts(is_close, money_types),
        "status": when(is_close, CLOSED).otherwise(OPEN),
    }
    payload = struct(
        *(col(column).alias(field) for column, field in _PAYLOAD_FIELD_NAMES.items())
    )
    envelope = {
        "event_type": col("action"),
        "changed_at": col("ts"),
        "published": lit(False),
        "payload": to_json(payload, _PAYLOAD_JSON_OPTIONS),
    }
    return (
        realized_pnl(executions.filter(is_trade_change()), money_types)
        .withColumns(row_image)
        .withColumns(envelope)
    )


def trade_outbox(executions: OrderedGroups) -> DataFrame:
    """Return the full change log, with each symbol's changes numbered from 1."""
    changes = build_change_records(
        executions.running(change_no=running_count(is_trade_change())).rows
    )
    return changes.select(
        "symbol",
        "change_no",
        "lot_no",
        "event_type",
        *MONEY_COLUMNS,
        "changed_at",
        "published",
        "payload"
    )


def pending_outbox(outbox: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Return the unpublished records whose ``outbox_id`` is not in ``delivered``."""
    pending = outbox.filter(~col("published"))
    return (
        pending
        if delivered is None
        else pending.join(delivered, "outbox_id", "left_anti")
    )


def _parse_row_image(payload: Column) -> Column:
    parsers = {
        "symbol": as_text,
        "created_at": as_instant,
        **dict.fromkeys(MONEY_COLUMNS, literal),
    }
    values = {column: payload[field] for column, field in _PAYLOAD_FIELD_NAMES.items()}
    values |= {column: parse(values[column]) for column, parse in parsers.items()}
    return struct(*(value.alias(column) for column, value in values.items()))


def decode_payloads(outbox: DataFrame) -> DataFrame:
    """Parse each payload into the struct column ``image``, which is null if the payload is malformed or invalid.

    Amounts are kept as strings so that they can be rounded without first being converted to a double.
    """
    image = col("image")
    not_null_checks = [
        image[column].isNotNull()
        for column in _PAYLOAD_FIELD_NAMES
        if column not in TRADES.optional
    ]
    numeric_checks = [
        image[column].isNull() | is_finite(image[column].try_cast("double"))
        for column in MONEY_COLUMNS
    ]
    is_valid = reduce(
        operator.and_,
        [*not_null_checks, *numeric_checks, image["status"].isin(OPEN, CLOSED)],
    )
    parsed = outbox.withColumn(
        "image", once(parse_json_object("payload", _PAYLOAD_FIELDS, _parse_row_image))
    )
    return parsed.withColumn("image", once(when(is_valid, image)))


def _lot_columns(money_type: DataType) -> list[Column]:
    return [
        (
            col("image")[name].try_cast(money_type)
            if name in MONEY_COLUMNS
            else col("image")[name]
        ).alias(name)
        for name in _PAYLOAD_FIELD_NAMES
    ]


def trade_events(decoded: DataFrame) -> DataFrame:
    """Return one trade event per valid record, with unrounded amounts. ``created_at`` is the lot's opening time."""
    return decoded.filter(col("image").isNotNull()).select(
        "outbox_id", *_lot_columns(DOUBLE)
    )


def storage_rejection_reason() -> Column:
    """Return the reason a decoded record cannot be stored in the lot table, or null if it can."""
    amounts = array(*(col("image")[name] for name in MONEY_COLUMNS))
    has_overflow = exists(
        amounts,
        lambda amount: amount.isNotNull() & amount.try_cast(CENTS_TYPE).isNull(),
    )
    return when(col("image").isNull(), "unreadable").when(
        has_overflow, "money_overflow"
    )


def build_trade_snapshot(decoded: DataFrame) -> DataFrame:
    """Return the latest storable row image of each lot, rounded to cents, with its closing time and change count."""
    closed_at = when(col("image.status") == CLOSED, col("created_at")).alias(
        "closed_at"
    )
    latest_image = max_by(struct(*_lot_columns(CENTS_TYPE), closed_at), "outbox_id")
    return (
        decoded.filter(storage_rejection_reason().isNull())
        .groupBy("image.trade_id")
        .agg(latest_image.alias("lot"), count("*").alias("change_count"))
        .select("lot.*", "change_count")
    )
