"""Preparing event logs for downstream systems: quarantining invalid rows and exporting the rest with checksums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, xxhash64

from tapemill.operators.conform import conform_events
from tapemill.schemas import CANDLES, SIGNALS, TICKS, TRADE_EVENTS, RecordType
from tapemill.session import run_concurrently
from tapemill.sources.events import to_keyed_records, read_events, write_events
from tapemill.sources.folders import Folder
from tapemill.sources.stores import save_table, new_staging_dir

EXPORT_FORMATS = ("avro", "messages")

# The price and timestamp columns used to summarize each record type.
_HEADLINE_FIELDS = {
    TICKS.name: ("price", "ts"),
    CANDLES.name: ("close_price", "window_end"),
    SIGNALS.name: ("execute_price", "ts"),
    TRADE_EVENTS.name: ("close_price", "created_at"),
}


def validate_and_quarantine(
    event_log: DataFrame, kind: RecordType, output: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the record type's ``valid`` and ``dead_letters`` tables under ``output`` and return them as stored."""
    valid_df, invalid_df = conform_events(event_log, kind)
    stored_valid_df, stored_invalid_df = run_concurrently(
        event_log.sparkSession,
        lambda: save_table(valid_df, f"{output}/{kind.name}/valid"),
        lambda: save_table(invalid_df, f"{output}/{kind.name}/dead_letters"),
    )
    return stored_valid_df, stored_invalid_df


def _add_row_hash(records: DataFrame) -> DataFrame:
    """Add the row hash as a separate column, which is cheaper than hashing inside an observed aggregate."""
    return records.withColumn(
        "_row_hash", xxhash64(*records.columns, *map(isnull, records.columns))
    )


def _checksum_aggregates() -> tuple[Column, Column]:
    """Return the row count and the sum of row hashes, a checksum independent of row order and file layout."""
    return count("*").alias("row_count"), F.sum(
        col("_row_hash").cast("decimal(19,0)")
    ).alias("hash_sum")


def export_events(
    event_log: DataFrame,
    kind: RecordType,
    output: str,
    formats: Sequence[str] = EXPORT_FORMATS,
) -> DataFrame:
    """Publish valid events as the record type's next ``version=N``, with one folder per format, and return the records.

    A version is published only if the checksums of all formats match. Each version is a full snapshot, so an export is
    safe to rerun. The log is read once: each later format is written from the previous one, which is checksummed in
    the same pass.
    """
    spark = event_log.sparkSession
    events, _ = conform_events(event_log, kind)
    export_dir = Folder(spark, output) / kind.name
    staging_dir = new_staging_dir(export_dir)

    records = to_keyed_records(events, kind)
    checksums = set()
    for file_format in formats:
        format_path = (staging_dir / file_format).path
        observation = Observation()
        write_events(
            _add_row_hash(records).observe(observation, *_checksum_aggregates()),
            kind,
            format_path,
            file_format,
        )
        checksums.add(tuple(observation.get.values()))
        records = read_events(spark, kind, format_path, file_format)
    checksums.add(tuple(_add_row_hash(records).agg(*_checksum_aggregates()).first()))

    if len(formats) > 1 and len(checksums) > 1:
        raise RuntimeError(
            f"The {kind.name} records under {staging_dir.path} differ between {' and '.join(formats)}."
        )
    version_dir = (
        export_dir
        / f"version={max(map(int, export_dir.partitions('version')), default=-1) + 1}"
    )
    staging_dir.rename(version_dir)
    return read_events(spark, kind, (version_dir / formats[0]).path, formats[0])


def get_latest_per_key(records: DataFrame, kind: RecordType) -> DataFrame:
    """Return the record count and latest record per message key, i.e. the state of a fully caught-up consumer."""
    price_col, time_col = _HEADLINE_FIELDS[kind.name]
    latest = F.max(struct("seq", "symbol", price_col, time_col))
    return records.groupBy(lit(kind.name).alias("kind"), "record_key").agg(
        count("*").alias("record_count"),
        latest["seq"].alias("last_seq"),
        latest["symbol"].alias("symbol"),
        latest[price_col].alias("last_price"),
        latest[time_col].alias("last_time"),
    )
