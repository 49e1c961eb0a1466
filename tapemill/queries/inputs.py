"""Input loaders and helpers shared by the query modules."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tapemill.operators.candles import build_latest_revision_series
from tapemill.operators.distribution import spread
from tapemill.operators.ledger import (
    SIGNAL_TIME_ORDER,
    execute_signals,
    filter_tradable_signals,
)
from tapemill.operators.ordered import OrderedGroups
from tapemill.operators.outbox import decode_payloads
from tapemill.schemas import CANDLES, OUTBOX, SIGNALS
from tapemill.session import create_scratch_dir
from tapemill.sources.tables import read_table, read_valid, table_path
from tapemill.streaming.service import Service

S = TypeVar("S", bound=Service)


def read_candle_series(spark: SparkSession, folder: str) -> OrderedGroups:
    return build_latest_revision_series(read_valid(spark, folder, CANDLES))


def read_decoded_outbox(spark: SparkSession, folder: str) -> DataFrame:
    return decode_payloads(spread(read_table(spark, folder, OUTBOX)))


def tradable_signals(spark: SparkSession, folder: str) -> DataFrame:
    return filter_tradable_signals(read_valid(spark, folder, SIGNALS))


def load_signal_executions(
    spark: SparkSession, folder: str, order_by: tuple[str, ...] = SIGNAL_TIME_ORDER
) -> OrderedGroups:
    return execute_signals(tradable_signals(spark, folder), order_by)


def run_service(
    spark: SparkSession, folder: str, service_cls: type[S], **service_kwargs
) -> S:
    """Run a streaming service over its entire input table, with output and checkpoints in a scratch directory."""
    scratch_dir = create_scratch_dir(spark)
    source_path = table_path(folder, service_cls.reads)
    return service_cls(
        spark,
        source_path,
        f"{scratch_dir}/output",
        f"{scratch_dir}/progress",
        **service_kwargs,
    ).catch_up()
