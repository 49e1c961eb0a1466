"""Import service: decodes broker records from external producers into logs that the other services can consume."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tapemill.schemas import BROKER_RECORDS, INT, LONG, TEXT, TIME, RecordType, record
from tapemill.session import run_concurrently, materialize
from tapemill.sources.broker import (
    FIELD_NAMES,
    TOPICS,
    decode_values,
    imported_schema,
    parse_envelopes,
)
from tapemill.sources.stores import AppendOnlyLog, VersionedStore
from tapemill.streaming.service import Service

_DEAD_LETTER_SCHEMA = record(
    topic=TEXT, shard_no=INT, log_offset=LONG, sent_at=TIME, value=TEXT, reason=TEXT
)


@dataclass
class BrokerImport(Service):
    """Appends each topic's complete records to a log named after its table, and all others to ``dead_letters``.

    ``field_names`` overrides the default mapping from columns to producer field names. Each key is a column name, such
    as ``ts``, or a column name qualified by record type, such as ``tick.ts``.

    Filters are not pushed down to a micro-batch's source, so filtering by topic would re-read the whole batch for each
    one. Instead, ``topics`` are split off in order from the remaining records, so list the highest-volume topic first.
    """

    reads = BROKER_RECORDS

    field_names: Mapping[str, str] = field(default_factory=dict)
    topics: Mapping[str, RecordType] = field(default_factory=TOPICS.copy)

    def __post_init__(self) -> None:
        columns = [
            (record_type.name, column)
            for record_type in self.topics.values()
            for column in record_type.schema.names
        ]
        if unknown_keys := set(self.field_names) - {
            key
            for type_name, column in columns
            for key in (column, f"{type_name}.{column}")
        }:
            raise ValueError(
                f"No topic has the columns {', '.join(sorted(unknown_keys))}."
            )
        if len({record_type.table for record_type in self.topics.values()}) < len(
            self.topics
        ):
            raise ValueError("Each kind of record can come from one topic only.")
        self.logs = {
            topic: AppendOnlyLog(
                self.spark,
                f"{self.output}/{record_type.table}",
                imported_schema(record_type),
            )
            for topic, record_type in self.topics.items()
        }
        self.dead_letters = AppendOnlyLog(
            self.spark, f"{self.output}/dead_letters", _DEAD_LETTER_SCHEMA
        )

    def stores(self) -> list[VersionedStore]:
        return [*self.logs.values(), self.dead_letters]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_dfs = {}
        remaining_df = parse_envelopes(batch_df).withColumn(
            "reason", lit("unknown_topic")
        )
        for topic in self.topics:
            valid_dfs[topic], remaining_df = self._import(remaining_df, topic)
        run_concurrently(
            self.spark,
            *(
                partial(log.append, valid_dfs[topic], batch_id)
                for topic, log in self.logs.items()
            ),
        )
        self.dead_letters.append(remaining_df, batch_id)

    def _names(self, record_type: RecordType) -> dict[str, str]:
        prefix = f"{record_type.name}."
        type_overrides = {
            key.removeprefix(prefix): name
            for key, name in self.field_names.items()
            if key.startswith(prefix)
        }
        return {**FIELD_NAMES[record_type.name], **self.field_names, **type_overrides}

    def _import(self, records_df: DataFrame, topic: str) -> tuple[DataFrame, DataFrame]:
        """Return a topic's valid records and all remaining records. Other topics pass through unparsed."""
        record_type = self.topics[topic]
        in_topic = col("topic") == topic
        is_remaining = col("reason").isNotNull()
        raw_df = records_df.withColumnsRenamed({"value": "_value", "reason": "_reason"})
        decoded_df = decode_values(
            raw_df.withColumn("value", when(in_topic, col("_value"))),
            record_type,
            self._names(record_type),
        )
        validated_df = decoded_df.withColumn(
            "reason", when(in_topic, col("reason")).otherwise(col("_reason"))
        )
        materialized_df = materialize(
            validated_df.withColumn("value", when(is_remaining, col("_value"))).drop(
                "_value", "_reason"
            )
        )
        return materialized_df.filter(~is_remaining), materialized_df.filter(
            is_remaining
        ).select(*records_df.columns)
