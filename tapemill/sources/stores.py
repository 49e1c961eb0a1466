"""Parquet stores with atomic, idempotent writes, so a retried job never loses, duplicates or partially exposes rows.

Each write goes to a hidden staging directory and is committed by renaming it to a numbered one. Readers therefore see
all of a write or none of it, and a write whose number already exists is skipped, which makes replaying a micro-batch
safe. Nothing is ever overwritten or deleted. Like streaming checkpoints, this requires a file system with atomic
renames and a single writer.
"""

import json
import operator
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, min_by, struct
from pyspark.sql.types import StructType

from tapemill.operators.distribution import (
    broadcast_if_small,
    build_pushdown_filter,
    add_sequential_ids,
)
from tapemill.session import materialize, create_empty_df
from tapemill.sources.folders import Folder

_METADATA_FILE = "_note.json"
_NO_POSITION = -(2**63)
_UPSERTS_PER_COMPACTION = 8

# Parquet skips data at page granularity, so a key lookup reads about this many rows of a file sorted by that key.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def new_staging_dir(parent: Folder) -> Folder:
    """Return a unique staging path under ``parent`` that Spark's readers ignore."""
    return parent / f"_staging-{uuid.uuid4().hex}"


class VersionedStore:
    """A directory of commits with a declared schema, numbered consecutively from 0, with optional JSON metadata."""

    label: str

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.folder = Folder(spark, path)

    def writes(self) -> list[int]:
        """Return the IDs of the committed writes in ascending order."""
        return sorted(map(int, self.folder.partitions(self.label)))

    def has_written(self, commit_id: int) -> bool:
        return self._folder(commit_id).exists()

    def _folder(self, commit_id: int) -> Folder:
        return self.folder / f"{self.label}={commit_id}"

    def _note(self, commit_id: int) -> dict:
        return json.loads(self._folder(commit_id).read_note(_METADATA_FILE))

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                for f in self.schema
            )
        )

    def _read(self, commit_ids: Sequence[int]) -> DataFrame:
        if not commit_ids:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(self._folder(commit_id).path for commit_id in commit_ids)
        )

    def _write(self, df: DataFrame, commit_id: int, metadata: dict | None) -> None:
        staging_dir = new_staging_dir(self.folder)
        self._typed(df).write.options(**_SMALL_PAGE_OPTIONS).parquet(staging_dir.path)
        if metadata:
            staging_dir.write_note(_METADATA_FILE, json.dumps(metadata))
        staging_dir.rename(self._folder(commit_id))


class AppendOnlyLog(VersionedStore):
    """An append-only log with one directory per batch, readable by any Parquet reader or file stream.

    If a ``position`` column is given, each batch records the high-water mark of all earlier batches. A lookup of
    recent positions then scans only the latest batches, regardless of the log's length.
    """

    label = "batch"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        position: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.position = position

    def read(self) -> DataFrame:
        return self._read(self.writes())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([batch_id])

    def read_from(self, min_position: int, before: int) -> DataFrame:
        """Read the rows at or above ``min_position`` from the batches preceding batch ``before``."""
        index = bisect_left(
            range(before),
            min_position,
            key=lambda batch_id: self._note(batch_id)["earlier_high_water"],
        )
        return self._read(range(max(index - 1, 0), before)).filter(
            col(self.position) >= min_position
        )

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows whose position does not appear in any batch preceding batch ``before``."""
        min_position, max_position = (
            df.agg(F.min(self.position), F.max(self.position)).first()
            if before > 0
            else (None, None)
        )
        if min_position is None:
            return df
        existing_df = self.read_from(min_position, before).filter(
            col(self.position) <= max_position
        )
        return df.join(existing_df, self.position, "left_anti").select(*df.columns)

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.has_written(batch_id):
            self._write(
                df,
                batch_id,
                (
                    {"earlier_high_water": self._high_water(batch_id)}
                    if self.position
                    else None
                ),
            )

    def append_unseen(self, df: DataFrame, batch_id: int) -> None:
        self.append(self.unseen(df, batch_id), batch_id)

    def with_new_positions(
        self, materialized_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Assign the next available positions to the rows in their stored order."""
        numbered_df, _ = add_sequential_ids(
            materialized_df, self.position, first=max(self._high_water(batch_id), 0) + 1
        )
        return numbered_df

    def append_in_order(
        self, df: DataFrame, batch_id: int, order_by: Sequence[Column | str]
    ) -> None:
        """Sort the rows by ``order_by`` and append them with new consecutive positions."""
        self.append(
            self.with_new_positions(materialize(df.orderBy(*order_by)), batch_id),
            batch_id,
        )

    def _high_water(self, before: int) -> int:
        if before == 0:
            return _NO_POSITION
        previous_high_water = lit(self._note(before - 1)["earlier_high_water"])
        return (
            self._read([before - 1])
            .agg(greatest(F.max(self.position), previous_high_water))
            .first()[0]
        )


class _Segment(NamedTuple):
    """The directory of version ``last``, which holds the latest row for each key written since version ``first``."""

    first: int
    last: int


class Table(VersionedStore):
    """A versioned merge-on-read table with one current row per ``key``. Earlier versions remain readable.

    An upsert writes only the changed rows, and a read takes each key from the latest segment that contains it.
    Consecutive upserts are compacted, so the number of segments to read grows logarithmically with the version count.
    """

    label = "version"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the existing table at ``path``, loading its schema and key from the stored metadata."""
        table = cls(spark, path, StructType())
        if not (versions := table.writes()):
            raise FileNotFoundError(f"No table has been written to {path}.")
        metadata = table._note(versions[-1])
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), metadata["key"]
        )

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``, optionally for the keys in ``keys_of``."""
        segment_dfs = [self._read([segment.last]) for segment in self._live(before)]
        if not segment_dfs:
            return self._read([])
        if keys_of is not None:
            keys_df = materialize(keys_of.select(*self.key).distinct())
            pushdown_filter = reduce(
                operator.and_,
                (build_pushdown_filter(keys_df, column) for column in self.key),
            )
            keys_df = broadcast_if_small(keys_df)
            segment_dfs = [
                df.filter(pushdown_filter)
                .join(keys_df, self.key, "left_semi")
                .select(*df.columns)
                for df in segment_dfs
            ]
        if len(segment_dfs) == 1:
            return segment_dfs[0]
        updates_df = self._newest(segment_dfs[1:])
        return (
            segment_dfs[0]
            .join(updates_df, self.key, "left_anti")
            .select(*self.schema.names)
            .unionByName(updates_df)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as a full snapshot at ``version``, which defaults to the next version."""
        version = self._or_next(version)
        if not self.has_written(version):
            self._write_span(df, _Segment(0, version))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert rows with new keys and replace those with existing keys. Keys must be unique within ``df``."""
        if not self.key:
            raise ValueError("A table without a key can only be replaced.")
        first_version = version = self._or_next(version)
        if self.has_written(version):
            return
        live_segments = self._live(version)
        while True:
            compactable = [
                s
                for s in live_segments
                if s.last < first_version
                and s.last - s.first <= version - first_version
            ]
            if len(compactable) < _UPSERTS_PER_COMPACTION:
                break
            first_version = compactable[0].first
        dfs_to_compact = [
            self._read([segment.last])
            for segment in live_segments
            if segment.first >= first_version
        ]
        self._write_span(
            self._newest([*dfs_to_compact, self._typed(df)]),
            _Segment(first_version, version),
        )

    def superseded(self) -> list[str]:
        """List the directories not needed to read or replay the current version, for a retention job to delete."""
        versions = self.writes()
        retained_versions = {
            segment.last
            for recent_version in versions[-2:]
            for segment in self._live(recent_version + 1)
        }
        return [
            self._folder(version).path
            for version in versions
            if version not in retained_versions
        ]

    def _or_next(self, version: int | None) -> int:
        return max(self.writes(), default=-1) + 1 if version is None else version

    def _write_span(self, df: DataFrame, segment: _Segment) -> None:
        df = df.sortWithinPartitions(*self.key) if self.key else df
        self._write(
            df,
            segment.last,
            {
                "first": segment.first,
                "key": self.key,
                "schema": self.schema.jsonValue(),
            },
        )

    def _live(self, before: int | None) -> list[_Segment]:
        """Return the segments of the snapshot preceding version ``before``, oldest first."""
        segments, before = [], self._or_next(before)
        while before > 0:
            segments.insert(0, _Segment(self._note(before - 1)["first"], before - 1))
            before = segments[0].first
        return segments

    def _newest(self, dfs_oldest_first: Sequence[DataFrame]) -> DataFrame:
        if len(dfs_oldest_first) == 1:
            return dfs_oldest_first[0]
        union_df = reduce(
            DataFrame.union,
            (df.withColumn("_age", lit(-i)) for i, df in enumerate(dfs_oldest_first)),
        )
        latest_row = min_by(struct(*self.schema.names), "_age")
        return (
            union_df.groupBy(*self.key).agg(latest_row.alias("_row")).select("_row.*")
        )


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return the stored rows."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
