"""Ingestion queries: frame parsing, validation, event file I/O and the tick archive."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapemill.analytics import feed_quality
from tapemill.operators import conform, frames
from tapemill.operators.distribution import spread
from tapemill.plans import archive, exchange
from tapemill.queries.inputs import run_service
from tapemill.schemas import (
    EVENT_RECORD_TYPES,
    FRAMES,
    SIGNALS,
    TICKS,
    TRADE_EVENTS,
    WATCHLIST,
    RecordType,
)
from tapemill.session import run_concurrently, create_scratch_dir
from tapemill.sources import events
from tapemill.sources.stores import save_table
from tapemill.sources.tables import read_table, read_valid, table_path
from tapemill.streaming.ingestion import IngestionService

_FRAME_TICK_COLUMNS = ("frame_no", "element_no", "symbol", "price", "volume", "ts")


def _read_parsed_frames(spark: SparkSession, folder: str) -> DataFrame:
    return frames.parse_frames(spread(read_table(spark, folder, FRAMES)))


def _run_for_each_event_type(
    spark: SparkSession, job: Callable[[RecordType], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(job, record_type) for record_type in EVENT_RECORD_TYPES)
        ),
    )


def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed frames through the ingestion service and return the ticks for watchlist symbols."""
    service = run_service(
        spark, folder, IngestionService, symbols=read_table(spark, folder, WATCHLIST)
    )
    return service.ticks.read().select(*_FRAME_TICK_COLUMNS)


def parse_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all captured trade frames into ticks, without filtering by symbol."""
    return frames.parse_ticks(_read_parsed_frames(spark, folder)).select(
        *_FRAME_TICK_COLUMNS
    )


def rejected_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected frames to a dead-letter table, with the rejection reason and the number of dropped elements."""
    return save_table(
        frames.rejected_frames(_read_parsed_frames(spark, folder)),
        f"{create_scratch_dir(spark)}/rejected_frames",
    )


def recover_lost_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid ticks that ingestion dropped because they follow a malformed element in their frame."""
    return frames.extract_lost_ticks(_read_parsed_frames(spark, folder)).select(
        *_FRAME_TICK_COLUMNS
    )


def watchlist_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid ticks for watchlist symbols."""
    return frames.filter_watchlist_ticks(
        read_valid(spark, folder, TICKS), read_table(spark, folder, WATCHLIST)
    )


def dedupe_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate ticks, keeping the first arrival of each trade with its occurrence count."""
    return feed_quality.dedupe_ticks(read_valid(spark, folder, TICKS))


def conform_events(spark: SparkSession, folder: str) -> DataFrame:
    """Split each event log into a valid table and a dead-letter table, and return the validation errors."""
    output_dir = create_scratch_dir(spark)

    def validate_event_log(record_type: RecordType) -> DataFrame:
        # Read with the file's own schema: the declared schema would make a missing column look like an all-null one.
        _, invalid_df = exchange.validate_and_quarantine(
            spark.read.parquet(table_path(folder, record_type)), record_type, output_dir
        )
        return invalid_df.select(
            lit(record_type.name).alias("kind"),
            "seq",
            "field_name",
            "reason",
            "bad_fields",
        )

    return _run_for_each_event_type(spark, validate_event_log)


def event_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export each event log as Avro records and as keyed JSON messages, and summarize the files per key."""
    output_dir = create_scratch_dir(spark)

    def export_and_summarize(record_type: RecordType) -> DataFrame:
        return exchange.get_latest_per_key(
            exchange.export_events(
                read_table(spark, folder, record_type), record_type, output_dir
            ),
            record_type,
        )

    return _run_for_each_event_type(spark, export_and_summarize)


def write_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid signals as keyed JSON messages and read them back as a consumer would."""
    output_path = f"{create_scratch_dir(spark)}/signals"
    signals_df, _ = conform.conform_events(read_table(spark, folder, SIGNALS), SIGNALS)
    events.write_events(signals_df, SIGNALS, output_path, "messages")
    return events.read_events(spark, SIGNALS, output_path, "messages")


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the trade event log as a typed stream from its earliest record and write the valid events as Avro."""
    scratch_dir = create_scratch_dir(spark)
    record_type = TRADE_EVENTS
    stream_df = events.read_events(
        spark, record_type, table_path(folder, record_type), "parquet", streaming=True
    )
    valid_df = stream_df.filter(conform.is_valid(record_type))
    events.write_events(
        valid_df,
        record_type,
        f"{scratch_dir}/landed",
        progress=f"{scratch_dir}/progress",
    ).awaitTermination()
    return conform.deduplicate_by_position(
        events.read_events(spark, record_type, f"{scratch_dir}/landed"), record_type
    )


def archive_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ticks by date, reload the latest date partition, and summarize the archive per date and symbol."""
    ticks_df = read_table(spark, folder, TICKS)
    tick_archive = archive.TickArchive(spark, create_scratch_dir(spark))
    tick_archive.load(ticks_df)
    if dates := tick_archive.dates():
        tick_archive.reload(ticks_df, max(dates))
    return archive.summarize_archive(tick_archive.read())
