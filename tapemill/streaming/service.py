"""Base class for streaming services: output and checkpoint directories, triggers and failure recovery.

A service tags every write with the micro-batch ID and reads its own state as of the previous batch, which makes
batches idempotent. After a partial failure, Spark replays the batch; the replay computes the same rows, skips the
committed writes and performs the rest. Because a micro-batch is a static DataFrame, services use the same operators as
batch jobs, including their handling of hot keys.
"""

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tapemill.schemas import RecordType
from tapemill.sources.events import EventSource, to_event_source
from tapemill.sources.folders import Folder
from tapemill.sources.stores import VersionedStore
from tapemill.sources.tables import build_trigger_options

_log = logging.getLogger(__name__)

_IDENTITY_FILE = "service.json"


def validate_log_order(df: DataFrame, state_df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` unless each ``seq`` exceeds its key's ``last_seq`` in ``state_df``. Call before writing."""
    min_seq_df = df.groupBy(*keys).agg(F.min("seq").alias("seq"))
    violation = (
        min_seq_df.join(state_df.select(*keys, "last_seq"), list(keys))
        .filter(col("seq") <= col("last_seq"))
        .first()
    )
    if violation is not None:
        key = ", ".join(f"{name} {violation[name]!r}" for name in keys)
        raise ValueError(
            f"The input is out of log order: seq {violation.seq} arrived after seq {violation.last_seq} for {key}. "
            "Files are read by modification time; deliver them in log order to new output and progress folders."
        )


def advance_state_store(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since Spark's state store only commits once a batch is fully read."""
    batch_df.write.format("noop").mode("append").save()


@dataclass
class Service(ABC):
    """Streams from ``source``, writes logs and tables to ``output`` and keeps checkpoints and state in ``progress``."""

    spark: SparkSession
    source: str | EventSource
    output: str
    progress: str

    reads: ClassVar[RecordType]
    output_mode: ClassVar[str] = "append"
    default_poll_seconds: ClassVar[float] = 5
    # Settings that the stored state depends on, which therefore cannot change across a restart.
    fixed_settings: ClassVar[tuple[str, ...]] = ()

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process."""
        return to_event_source(self.source).stream(self.spark, self.reads)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def start(self, poll_seconds: float | None = None) -> StreamingQuery:
        """Start the streaming query with a trigger interval of ``poll_seconds``."""
        return self._start(
            self.default_poll_seconds if poll_seconds is None else poll_seconds
        )

    def catch_up(self) -> Self:
        """Process all available input, then stop."""
        query = self._start(None)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def stores(self) -> list[VersionedStore]:
        """Return the logs and tables that the service writes, including its state tables."""
        return [
            value for value in vars(self).values() if isinstance(value, VersionedStore)
        ]

    def _start(self, poll_seconds: float | None) -> StreamingQuery:
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        self._claim_folders()
        return writer.trigger(**build_trigger_options(poll_seconds)).start(
            checkpointLocation=f"{self.progress}/checkpoint"
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        self.process(batch_df, batch_id)
        _log.info(
            "%s finished batch %d in %.1f s",
            type(self).__name__,
            batch_id,
            time.monotonic() - start_time,
        )

    def _claim_folders(self) -> None:
        """Reject a new checkpoint over existing output, or a restart with changed settings. Both corrupt results."""
        progress_dir = Folder(self.spark, self.progress)
        if not (progress_dir / "checkpoint").exists():
            for store in self.stores():
                if store.writes():
                    raise ValueError(
                        f"{store.path} was written under another progress folder than {self.progress}."
                    )
                store.folder.create()
        settings = {name: getattr(self, name) for name in self.fixed_settings}
        identity = json.dumps(
            {"service": type(self).__name__, **settings}, default=repr
        )
        if not (progress_dir / _IDENTITY_FILE).exists():
            progress_dir.write_note(_IDENTITY_FILE, identity)
        elif (stored_identity := progress_dir.read_note(_IDENTITY_FILE)) != identity:
            raise ValueError(
                f"{self.progress} holds the state of {stored_identity}, which {identity} cannot continue."
            )
