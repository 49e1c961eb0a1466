"""Batch and streaming readers for the input tables, stored as one Parquet file or directory per record type."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapemill.operators.conform import is_valid
from tapemill.schemas import RecordType
from tapemill.sources.folders import Folder


def table_path(base_dir: str, record_type: RecordType) -> str:
    return f"{base_dir.rstrip('/')}/{record_type.table}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, record_type: RecordType
) -> DataFrame:
    """Read all rows of a table using its declared schema."""
    return spark.read.schema(record_type.schema).parquet(
        table_path(base_dir, record_type)
    )


def read_valid(
    spark: SparkSession, base_dir: str, record_type: RecordType
) -> DataFrame:
    """Read the rows that have all required fields and only finite numbers. Does not deduplicate."""
    return read_table(spark, base_dir, record_type).filter(is_valid(record_type))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream a single file, or all existing and new files under a directory, starting from the earliest record."""
    if Folder(spark, path).is_file():
        # The file source accepts only directories and globs, so convert a single file to a glob that matches it.
        path = re.sub(r"([^/]+)\Z", r"{\1}", path)
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, **options)
        .load(path)
    )


def build_trigger_options(poll_seconds: float | None) -> dict:
    """Return options for a processing-time trigger every ``poll_seconds``, or for ``availableNow`` if it is None."""
    if poll_seconds is None:
        return {"availableNow": True}
    return {"processingTime": f"{round(poll_seconds * 1_000)} milliseconds"}
