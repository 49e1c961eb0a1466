from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tapemill.schemas import LONG, record
from tapemill.sources.stores import AppendOnlyLog, Table
from tests.comparing import as_tuples

SCHEMA = record(id=LONG, value=LONG)


def rows(spark, start, end, value=0):
    return spark.range(start, end, numPartitions=1).withColumn("value", lit(value))


def test_append_is_idempotent_and_log_is_readable_as_plain_parquet(spark, tmp_path):
    log = AppendOnlyLog(spark, str(tmp_path), SCHEMA)
    assert log.read().collect() == []
    for batch_id in (0, 1, 1):
        log.append(rows(spark, batch_id, batch_id + 1), batch_id)
    assert sorted(as_tuples(spark.read.parquet(log.path).select("batch", "id"))) == [
        (0, 0),
        (1, 1),
    ]


def test_read_from_prunes_batches_by_offset(spark, tmp_path):
    log = AppendOnlyLog(spark, str(tmp_path), SCHEMA, "id")
    for batch_id, (start, end) in enumerate(
        [(0, 10), (10, 20), (0, 0), (20, 30), (5, 32)]
    ):
        log.append_unseen(rows(spark, start, end), batch_id)
    assert sorted(row.id for row in log.read().collect()) == list(range(32))
    recent_df = log.read_from(25, before=5)
    assert sorted(row.id for row in recent_df.collect()) == list(range(25, 32))
    assert len({Path(file).parent for file in recent_df.inputFiles()}) == 2


def test_append_in_order_assigns_consecutive_offsets_across_batches(spark, tmp_path):
    log = AppendOnlyLog(spark, str(tmp_path), SCHEMA, "value")
    for batch_id, (start, end) in enumerate([(0, 50), (0, 0), (50, 90)]):
        log.append_in_order(spark.range(start, end).repartition(4), batch_id, ["id"])
    offsets = [row.value for row in log.read().orderBy("id").collect()]
    assert offsets == list(range(1, 91))


def test_upsert_keeps_latest_row_per_key_and_compacts_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, ["id"])
    snapshots = [{}]
    for version in range(20):
        start = version * 7 % 30
        table.upsert(rows(spark, start, start + 5, version))
        snapshots.append(
            snapshots[-1] | dict.fromkeys(range(start, start + 5), version)
        )
    table.upsert(rows(spark, 0, 99, -1), version=19)
    for before_version in (0, 1, 8, 9, 10, 20):
        assert sorted(as_tuples(table.read(before_version))) == sorted(
            snapshots[before_version].items()
        )
    assert len(table.writes()) - len(table.superseded()) == 4
    assert sorted(as_tuples(Table.open(spark, table.path).read())) == sorted(
        snapshots[-1].items()
    )


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(rows(spark, 0, 2))
    failing_df = spark.range(8, numPartitions=4).withColumn(
        "value", expr("if(id = 7, raise_error('disk full'), 1)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(failing_df)
    assert sorted(as_tuples(table.read())) == [(0, 0), (1, 0)]
    table.replace(rows(spark, 5, 6))
    assert as_tuples(table.read()) == [(5, 0)]
