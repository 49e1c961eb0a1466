"""Batch and streaming queries that aggregate ticks into candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapemill.operators import candles, lateness
from tapemill.plans.upserts import CandleHistoryTable
from tapemill.queries.inputs import run_service
from tapemill.schemas import CANDLES, TICKS
from tapemill.session import create_scratch_dir
from tapemill.sources.tables import read_valid
from tapemill.streaming.candles import CandleService
from tapemill.streaming.tick_views import RevisedCandles


def ohlcv_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all stored ticks into hourly candles by trade time."""
    return candles.build_ohlcv_candles(read_valid(spark, folder, TICKS), "1h")


def multi_resolution_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all stored ticks into 1m, 5m and 1h candles by trade time."""
    return candles.multi_resolution_candles(read_valid(spark, folder, TICKS))


def stream_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ticks through the candle service and return its log of closed candles."""
    return (
        run_service(spark, folder, CandleService)
        .candles.read()
        .select("shard_no", *candles.CANDLE_COLUMNS)
    )


def closed_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the candle service's output in batch, with the number of late ticks dropped per candle."""
    return lateness.closed_candles(read_valid(spark, folder, TICKS))


def closed_candles_with_grace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trade-time candles a streaming run would emit with a 30-second watermark delay per symbol."""
    return lateness.closed_candles(
        read_valid(spark, folder, TICKS),
        clock=lateness.WatermarkPolicy("ts", "symbol", 30),
    )


def late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late ticks that the candle service drops, one row per window size whose window had already closed."""
    late_df = lateness.late_ticks(read_valid(spark, folder, TICKS))
    shard_watermark = col("clock").alias("shard_clock")
    return late_df.select(
        "seq",
        "window_size",
        "shard_no",
        "symbol",
        "sent_at",
        "window_end",
        shard_watermark,
    )


def drop_late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticks that arrive on time for their 1m candle, and therefore for all larger window sizes."""
    on_time_df, _ = lateness.drop_late_ticks(read_valid(spark, folder, TICKS), "1m")
    return on_time_df


def stream_revised_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ticks into a table of 5m trade-time candles that is updated as late ticks arrive."""
    return run_service(spark, folder, RevisedCandles).table.read()


def backfill_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the candle history into a table, then upsert the candles rebuilt from ticks."""
    history = CandleHistoryTable(spark, create_scratch_dir(spark))
    history.load(read_valid(spark, folder, CANDLES))
    history.backfill(read_valid(spark, folder, TICKS))
    return history.candles.read()
