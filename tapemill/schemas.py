"""Record types and their schemas. Inputs are always read with these explicit schemas, never with schema inference.

``seq``, ``frame_no`` and ``outbox_id`` are log positions: a higher value means a later arrival. Spark does not
guarantee row order, so arrival order must be stored in a column.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
TIME = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# Monetary amounts are stored with two decimal places; trades execute with six.
CENTS_TYPE = DecimalType(10, 2)
PNL_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)
PRICE_TYPE = DecimalType(18, 6)
EXACT_TYPE = DecimalType(28, 6)
VALUE_TYPE = DecimalType(32, 6)


@dataclass(frozen=True)
class MoneyTypes:
    """A ledger's decimal types for stored amounts, execution prices and PnL, and whether it rejects price overflow."""

    cents: DecimalType
    price: DecimalType
    profit: DecimalType
    refuses_overflow: bool


LEDGER_MONEY_TYPES = MoneyTypes(CENTS_TYPE, PRICE_TYPE, PNL_TYPE, refuses_overflow=True)

# Accepts any finite price. Amounts of 10^21 or more are null in the lot table and are published as doubles.
WIDE_MONEY_TYPES = MoneyTypes(
    DecimalType(24, 2), DecimalType(27, 6), DecimalType(35, 2), refuses_overflow=False
)

# Signal types, lot statuses and change event types as they appear in the data.
BUY, SELL = "BUY", "SELL"
OPEN, CLOSED = "OPEN", "CLOSED"
TRADE_OPENED = "TRADE_OPENED"
TRADE_CLOSED = "TRADE_CLOSED"


def record(base_schema: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from the given fields, appended to those of ``base_schema`` if provided."""
    return StructType(
        [
            *(base_schema or ()),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


@dataclass(frozen=True)
class RecordType:
    """The schema, table name and validation rules for one type of record.

    ``key`` lists the message key fields. ``optional`` fields may be null in a valid row. ``repeats`` indicates
    whether at-least-once delivery can write exact duplicates to the log.
    """

    name: str
    table: str
    schema: StructType
    key: tuple[str, ...] = ("symbol",)
    optional: tuple[str, ...] = ()
    position: str = "seq"
    repeats: bool = False


OHLCV_FIELDS = {
    "open_price": DOUBLE,
    "high_price": DOUBLE,
    "low_price": DOUBLE,
    "close_price": DOUBLE,
    "volume": DOUBLE,
}

WATCHLIST = RecordType(
    "subscription", "watchlist", record(symbol=TEXT), position="symbol", repeats=True
)

FRAMES = RecordType(
    "frame",
    "feed_frames",
    record(frame_no=LONG, received_at=TIME, frame_text=TEXT),
    key=("frame_no",),
    position="frame_no",
    repeats=True,
)

TICKS = RecordType(
    "tick",
    "ticks",
    record(
        seq=LONG,
        symbol=TEXT,
        price=DOUBLE,
        volume=DOUBLE,
        ts=TIME,
        sent_at=TIME,
        shard_no=INT,
    ),
)

CANDLES = RecordType(
    "candle",
    "candles",
    record(
        seq=LONG,
        symbol=TEXT,
        **OHLCV_FIELDS,
        window_start=TIME,
        window_end=TIME,
        window_size=TEXT,
    ),
)

SIGNALS = RecordType(
    "signal",
    "signals",
    record(
        seq=LONG,
        symbol=TEXT,
        window_size=TEXT,
        signal_type=TEXT,
        execute_price=DOUBLE,
        sma_short=DOUBLE,
        sma_long=DOUBLE,
        ts=TIME,
    ),
    key=("symbol", "window_size"),
    repeats=True,
)

TRADES = RecordType(
    "trade",
    "trades",
    record(
        trade_id=LONG,
        symbol=TEXT,
        quantity=INT,
        open_price=CENTS_TYPE,
        close_price=CENTS_TYPE,
        pnl=CENTS_TYPE,
        status=TEXT,
        created_at=TIME,
    ),
    optional=("close_price", "pnl"),
    position="trade_id",
)

OUTBOX = RecordType(
    "change",
    "outbox",
    record(
        outbox_id=LONG,
        event_type=TEXT,
        payload=TEXT,
        published=BOOLEAN,
        created_at=TIME,
    ),
    key=("outbox_id",),
    position="outbox_id",
)

TRADE_EVENTS = RecordType(
    "trade_event",
    "trade_events",
    record(
        seq=LONG,
        trade_id=LONG,
        symbol=TEXT,
        quantity=INT,
        open_price=DOUBLE,
        close_price=DOUBLE,
        pnl=DOUBLE,
        status=TEXT,
        created_at=TIME,
        sent_at=TIME,
    ),
    optional=("close_price", "pnl"),
    repeats=True,
)

EVENT_RECORD_TYPES = (TICKS, CANDLES, SIGNALS, TRADE_EVENTS)

# Records in the format of Spark's Kafka source, with the event as JSON in ``value``.
BROKER_RECORDS = RecordType(
    "broker record",
    "broker_records",
    record(topic=TEXT, partition=INT, offset=LONG, timestamp=TIME, value=TEXT),
    key=("topic", "partition"),
    optional=("timestamp",),
    position="offset",
)
