"""Batch and streaming readers and writers for exchanging events as typed record files or keyed JSON messages.

Record files are Avro, Parquet, ORC or JSON. Messages have a ``key`` and a JSON ``value`` and are stored in Parquet
files (format ``messages``) or a topic (format ``kafka``, which requires Spark's Kafka connector). Timestamps are
serialized with millisecond precision.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tapemill.functions.times import from_epoch_millis
from tapemill.operators.conform import require_columns
from tapemill.schemas import (
    BROKER_RECORDS,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIME,
    RecordType,
    record,
)
from tapemill.sources.tables import stream_files, build_trigger_options

MESSAGE_FORMATS = ("messages", "kafka")
FORMATS = ("parquet", "avro", "orc", "json", *MESSAGE_FORMATS)

# Use Avro's fully qualified class name, which resolves even when the short name is not registered.
_SPARK_FORMATS = {
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "messages": "parquet",
}
_AVRO_TYPES = {
    TEXT: "string",
    INT: "int",
    LONG: "long",
    DOUBLE: "double",
    TIME: {"type": "long", "logicalType": "timestamp-millis"},
}


def avro_schema(kind: RecordType) -> str:
    """Return a record type's Avro schema. Only optional fields are nullable, so writing an incomplete event fails."""

    def to_avro_field(field: StructField) -> dict:
        if field.name in kind.optional:
            return {
                "name": field.name,
                "type": ["null", _AVRO_TYPES[field.dataType]],
                "default": None,
            }
        return {"name": field.name, "type": _AVRO_TYPES[field.dataType]}

    fields = [to_avro_field(field) for field in keyed_schema(kind)]
    return json.dumps(
        {"type": "record", "name": kind.name, "namespace": "tapemill", "fields": fields}
    )


def keyed_schema(kind: RecordType) -> StructType:
    return record(kind.schema, record_key=TEXT)


def record_key(kind: RecordType) -> Column:
    """Build an event's message key. The key is never parsed, because a symbol may itself contain a colon."""
    return concat_ws(":", *kind.key)


def _convert_time_fields(
    kind: RecordType, convert_time: Callable[[str], Column], prefix: str = ""
) -> list[Column]:
    return [
        (
            convert_time(prefix + field.name)
            if field.dataType == TIME
            else col(prefix + field.name)
        ).alias(field.name)
        for field in kind.schema
    ]


def to_keyed_records(events_df: DataFrame, kind: RecordType) -> DataFrame:
    """Add ``record_key`` and truncate timestamps to milliseconds, matching a round trip through any format."""
    fields = _convert_time_fields(
        kind, lambda column: timestamp_millis(unix_millis(column))
    )
    return events_df.select(*fields, record_key(kind).alias("record_key"))


def _encode(events_df: DataFrame, kind: RecordType, file_format: str) -> DataFrame:
    if file_format in MESSAGE_FORMATS:
        value = to_json(
            struct(*_convert_time_fields(kind, unix_millis)),
            {"ignoreNullFields": "false"},
        )
        return events_df.select(record_key(kind).alias("key"), value.alias("value"))
    return to_keyed_records(events_df, kind)


def write_events(
    events_df: DataFrame,
    kind: RecordType,
    target: str,
    file_format: str = "avro",
    progress: str | None = None,
    poll_seconds: float | None = None,
    **options: str,
) -> StreamingQuery | None:
    """Append valid events with their message keys to the directory or topic ``target``.

    Streaming writes require a checkpoint directory, ``progress``. They trigger every ``poll_seconds`` or, if that is
    None, process all available data and stop.
    """
    encoded_df = _encode(events_df, kind, file_format)
    options["topic" if file_format == "kafka" else "path"] = target
    if file_format == "avro":
        options["avroSchema"] = avro_schema(kind)
    spark_format = _SPARK_FORMATS.get(file_format, file_format)
    if not events_df.isStreaming:
        return (
            encoded_df.write.format(spark_format)
            .options(**options)
            .mode("append")
            .save()
        )
    if progress is None:
        raise ValueError("Writing a stream needs a progress folder.")
    writer = encoded_df.writeStream.format(spark_format).trigger(
        **build_trigger_options(poll_seconds)
    )
    return writer.start(checkpointLocation=progress, **options)


def decode_messages(messages_df: DataFrame, kind: RecordType) -> DataFrame:
    """Parse each message's JSON ``value`` into an event. Unparseable fields become null and fail validation later."""
    wire_schema = record(
        **{
            field.name: LONG if field.dataType == TIME else field.dataType
            for field in kind.schema
        }
    )
    parsed_df = messages_df.select(
        "key", from_json(col("value").cast("string"), wire_schema).alias("event")
    )
    return parsed_df.select(
        *_convert_time_fields(kind, from_epoch_millis, "event."),
        col("key").cast("string").alias("record_key"),
    )


def read_events(
    spark: SparkSession,
    kind: RecordType,
    source: str,
    file_format: str = "avro",
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read events from the beginning of the directory or topic ``source``, including ``record_key`` if stored."""
    spark_format = _SPARK_FORMATS.get(file_format, file_format)
    schema = (
        record(key=TEXT, value=TEXT)
        if file_format in MESSAGE_FORMATS
        else keyed_schema(kind)
    )
    if file_format == "kafka":
        reader = (spark.readStream if streaming else spark.read).format(spark_format)
        raw_df = reader.options(
            **{"subscribe": source, "startingOffsets": "earliest", **options}
        ).load()
    elif streaming:
        raw_df = stream_files(spark, source, schema, spark_format, **options)
    else:
        raw_df = (
            spark.read.format(spark_format)
            .schema(schema)
            .options(**options)
            .load(source)
            .select(*schema.names)
        )
    return (
        decode_messages(raw_df, kind)
        if file_format in MESSAGE_FORMATS and kind != BROKER_RECORDS
        else raw_df
    )


@dataclass(frozen=True)
class EventSource:
    """A directory or topic that a service streams from, with its format and any Spark reader options."""

    location: str
    file_format: str = "parquet"
    options: Mapping[str, str] | None = None

    def check_columns(self, spark: SparkSession, kind: RecordType) -> None:
        """Reject Parquet files of a different record type, since all of their rows would be dead-lettered."""
        if self.file_format == "parquet":
            files = (
                spark.read.schema(kind.schema)
                .parquet(self.location, recursiveFileLookup=True)
                .inputFiles()
            )
            if files:
                require_columns(
                    spark.read.parquet(self.location, recursiveFileLookup=True).columns,
                    kind,
                )

    def stream(self, spark: SparkSession, kind: RecordType) -> DataFrame:
        events_df = read_events(
            spark,
            kind,
            self.location,
            self.file_format,
            streaming=True,
            **(self.options or {}),
        )
        return events_df.drop("record_key")


def to_event_source(source: str | EventSource) -> EventSource:
    """Convert ``source`` to an ``EventSource``, treating a plain path as Parquet files."""
    return EventSource(source) if isinstance(source, str) else source
