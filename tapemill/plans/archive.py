"""The historical tick archive, partitioned by trade date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import DateType

from tapemill.functions.times import utc_date, utc_midnight
from tapemill.operators.conform import conform_events, dead_letter_schema, is_valid
from tapemill.schemas import INT, TICKS, record
from tapemill.session import run_concurrently, create_empty_df
from tapemill.sources.folders import Folder
from tapemill.sources.stores import Table, new_staging_dir

_STORED_SCHEMA = record(TICKS.schema, trade_date=DateType(), load=INT)


def _get_latest_load_number(date_dir: Folder) -> int:
    return max(map(int, date_dir.partitions("load")), default=0)


class TickArchive:
    """Stores valid ticks as ``ticks/trade_date=D/load=N`` under ``path``, and invalid ones in ``invalid_ticks``.

    The highest load number is a date's current version. Reloading a date adds a load with a single rename, so readers
    never see a partially written date, other dates are unaffected, and a bad reload can be rolled back.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path) / "ticks"
        self.invalid_ticks = Table(
            spark, f"{path}/invalid_ticks", dead_letter_schema(TICKS), ["seq"]
        )

    def load(self, tick_log: DataFrame) -> None:
        """Replace every date partition that has a valid tick in ``tick_log``."""
        valid_df, invalid_df = conform_events(tick_log, TICKS)
        run_concurrently(
            self.spark,
            lambda: self._replace_dates(valid_df),
            lambda: self.invalid_ticks.upsert(invalid_df),
        )

    def reload(self, tick_log: DataFrame, trade_date: date) -> None:
        """Replace one date partition with its valid ticks from ``tick_log``, if there are any."""
        date_filter = (col("ts") >= utc_midnight(trade_date)) & (
            col("ts") < utc_midnight(trade_date + timedelta(days=1))
        )
        self._replace_dates(tick_log.filter(is_valid(TICKS) & date_filter))

    def dates(self) -> list[date]:
        return sorted(map(date.fromisoformat, self.folder.partitions("trade_date")))

    def read(self) -> DataFrame:
        """Read the latest load of each date. Filters on the ``trade_date`` column use partition pruning."""
        date_dirs = [
            self.folder / f"trade_date={day}"
            for day in self.folder.partitions("trade_date")
        ]
        latest_paths = [
            (date_dir / f"load={load_no}").path
            for date_dir in date_dirs
            if (load_no := _get_latest_load_number(date_dir))
        ]
        reader = self.spark.read.schema(_STORED_SCHEMA).option(
            "basePath", self.folder.path
        )
        return (
            reader.parquet(*latest_paths)
            if latest_paths
            else create_empty_df(self.spark, _STORED_SCHEMA)
        ).drop("load")

    def _replace_dates(self, ticks: DataFrame) -> None:
        # The log is nearly sorted by time, so each task holds few dates and no shuffle is needed.
        staging_dir = new_staging_dir(self.folder)
        ticks.withColumn("trade_date", utc_date("ts")).write.partitionBy(
            "trade_date"
        ).parquet(staging_dir.path)
        for partition in (
            f"trade_date={day}" for day in staging_dir.partitions("trade_date")
        ):
            date_dir = self.folder / partition
            date_dir.create()
            (staging_dir / partition).rename(
                date_dir / f"load={_get_latest_load_number(date_dir) + 1}"
            )


def summarize_archive(archived_ticks: DataFrame) -> DataFrame:
    """Return the tick count, sequence range, price range and total volume per trade date and symbol."""
    return archived_ticks.groupBy("trade_date", "symbol").agg(
        count("*").alias("tick_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.sum("volume").alias("volume"),
    )
