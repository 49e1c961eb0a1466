"""Parse broker records from external producers, whose JSON values contain only business fields.

Ordering, shard and record time are derived from the broker envelope: its offset, partition and timestamp.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, try_add, try_multiply, when
from pyspark.sql.types import StructField, StructType

from tapemill.functions.json_values import once, with_json_struct
from tapemill.functions.times import from_epoch_millis
from tapemill.operators.conform import is_valid
from tapemill.schemas import (
    CANDLES,
    INT,
    LONG,
    SIGNALS,
    TEXT,
    TICKS,
    TIME,
    TRADE_EVENTS,
    RecordType,
    record,
)

# Producer topics, and the mapping from column names to producer field names where they differ.
TOPICS = {
    "raw-ticks": TICKS,
    "candles": CANDLES,
    "signals": SIGNALS,
    "trade-events": TRADE_EVENTS,
}
FIELD_NAMES = {
    "tick": {"ts": "timestamp"},
    "candle": {
        "open_price": "open",
        "high_price": "high",
        "low_price": "low",
        "close_price": "close",
        "window_start": "windowStart",
        "window_end": "windowEnd",
        "window_size": "windowSize",
    },
    "signal": {
        "window_size": "windowSize",
        "signal_type": "signalType",
        "execute_price": "executePrice",
        "sma_short": "smaShort",
        "sma_long": "smaLong",
        "ts": "timestamp",
    },
    "trade_event": {
        "trade_id": "id",
        "open_price": "openPrice",
        "close_price": "closePrice",
        "created_at": "createdAt",
    },
}

DEFAULT_MAX_PARTITIONS = 2**16

_ENVELOPE_FIELDS = {"seq": LONG, "sent_at": TIME, "shard_no": INT, "log_offset": LONG}


def imported_schema(record_type: RecordType) -> StructType:
    extra_fields = {
        name: dtype
        for name, dtype in _ENVELOPE_FIELDS.items()
        if name not in record_type.schema.names
    }
    return record(record_type.schema, **extra_fields)


def get_value_record_type(record_type: RecordType) -> RecordType:
    """Return the record type of the message value, which excludes the envelope fields."""
    value_schema = StructType(
        [field for field in record_type.schema if field.name not in _ENVELOPE_FIELDS]
    )
    return RecordType(
        record_type.name, record_type.table, value_schema, optional=record_type.optional
    )


def parse_envelopes(records_df: DataFrame) -> DataFrame:
    """Rename the envelope columns and derive a ``seq`` that is unique within a topic and increases with the offset.

    ``seq`` depends only on the envelope, so it is stable across batches. It is null if the envelope is invalid.
    """
    partition = col("partition")
    default_seq = try_multiply("offset", lit(DEFAULT_MAX_PARTITIONS)) + partition
    # Partition numbers outside the default range need 32 bits, so they map to negative ``seq`` values.
    fallback_seq = try_add(
        try_multiply("offset", lit(2**32)), pmod(partition, lit(2**32)) + -(2**63)
    )
    return records_df.select(
        "topic",
        col("partition").alias("shard_no"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("sent_at"),
        when(partition.between(0, DEFAULT_MAX_PARTITIONS - 1), default_seq)
        .otherwise(fallback_seq)
        .alias("seq"),
        col("value").cast("string"),
    )


def decode_values(
    envelopes_df: DataFrame, record_type: RecordType, field_names: Mapping[str, str]
) -> DataFrame:
    """Parse the JSON ``value`` into columns and add a rejection ``reason``. Input timestamps are epoch milliseconds."""
    value_type = get_value_record_type(record_type)
    json_keys = {
        field.name: field_names.get(field.name, field.name)
        for field in value_type.schema
    }

    def extract_field(field: StructField) -> Column:
        raw_value = col("event")[json_keys[field.name]]
        return (
            from_epoch_millis(raw_value) if field.dataType == TIME else raw_value
        ).alias(field.name)

    reason = (
        when(col("seq").isNull(), "bad_envelope")
        .when(col("event").isNull(), "unreadable")
        .when(~is_valid(value_type), "incomplete")
    )
    wire_types = {
        json_keys[f.name]: LONG if f.dataType == TIME else f.dataType
        for f in value_type.schema
    }
    parsed_df = with_json_struct(envelopes_df, "event", "value", wire_types).withColumn(
        "event", once(col("event"))
    )
    return (
        parsed_df.select("*", *map(extract_field, value_type.schema))
        .withColumn("reason", reason)
        .drop("event")
    )
