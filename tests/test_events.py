import pytest
from pyspark.sql.functions import expr, lit, udf

from tapemill.operators.conform import conform_events
from tapemill.plans import exchange
from tapemill.plans.exchange import export_events, validate_and_quarantine
from tapemill.schemas import EVENT_RECORD_TYPES, SIGNALS, TICKS, TRADE_EVENTS
from tapemill.sources.events import read_events, write_events
from tapemill.sources.tables import read_table
from tests.comparing import as_tuples, assert_same_rows
from tests.rows import timestamp_at, signals, table, ticks, trade_events


@pytest.mark.parametrize("kind", EVENT_RECORD_TYPES, ids=lambda kind: kind.name)
def test_every_seq_is_either_valid_or_quarantined(spark, odd_folder, tmp_path, kind):
    events_df = read_table(spark, odd_folder, kind)
    valid_df, invalid_df = validate_and_quarantine(events_df, kind, str(tmp_path))
    assert set(kind.schema.names) < set(invalid_df.columns)
    routed_df = valid_df.select("seq").union(invalid_df.select("seq"))
    assert_same_rows(
        as_tuples(routed_df), as_tuples(events_df.select("seq").distinct())
    )


def test_missing_required_column_raises_and_missing_optional_column_is_null(
    spark, odd_folder
):
    events_df = read_table(spark, odd_folder, TRADE_EVENTS)
    with pytest.raises(ValueError, match="lacks the required columns status"):
        conform_events(events_df.drop("status"), TRADE_EVENTS)
    valid_df, _ = conform_events(events_df.drop("pnl"), TRADE_EVENTS)
    assert as_tuples(valid_df.select("pnl").distinct()) == [(None,)]


def test_values_are_cast_to_schema_types(spark):
    raw_df = table(spark, TICKS, ticks((0, 1, 1), (1, 1, 1))).withColumn(
        "price", expr("if(seq = 1, '1.5', 'n/a')")
    )
    valid_df, invalid_df = conform_events(raw_df, TICKS)
    assert as_tuples(valid_df.select("seq", "price")) == [(1, 1.5)]
    assert as_tuples(
        invalid_df.select("seq", "field_name", "reason", "bad_fields")
    ) == [(2, "price", "missing", 1)]


@pytest.mark.parametrize("file_format", ["avro", "messages", "parquet", "orc", "json"])
def test_events_round_trip_with_timestamps_truncated_to_milliseconds(
    spark, tmp_path, file_format
):
    symbols = ["", " padded ", "X:BTC", "Ü😀", 'line\n"break"']
    rows = [
        {
            **signals(("BUY", 0.1 + 0.2), symbol=symbol)[0],
            "seq": 2**63 - 1 - index,
            "ts": timestamp_at(0.001999),
        }
        for index, symbol in enumerate(symbols)
    ]
    write_events(table(spark, SIGNALS, rows), SIGNALS, str(tmp_path), file_format)
    expected = [
        (*{**row, "ts": timestamp_at(0.001)}.values(), f"{row['symbol']}:1m")
        for row in rows
    ]
    assert_same_rows(
        as_tuples(read_events(spark, SIGNALS, str(tmp_path), file_format)), expected
    )


def test_event_stream_resumes_from_checkpoint(spark, tmp_path):
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("source", "target", "progress")
    )
    for seq in (1, 2):
        write_events(
            table(spark, TICKS, ticks((0, 1, 1), first_seq=seq)),
            TICKS,
            source,
            "messages",
        )
        stream_df = read_events(spark, TICKS, source, "messages", streaming=True)
        write_events(stream_df, TICKS, target, "avro", checkpoint).awaitTermination()
    assert sorted(row.seq for row in read_events(spark, TICKS, target).collect()) == [
        1,
        2,
    ]


def test_repeated_export_returns_same_records(spark, tmp_path):
    ticks_df = table(spark, TICKS, ticks((0, 1, 1), (1, 2, 1)))
    first, second = (
        sorted(as_tuples(export_events(ticks_df, TICKS, str(tmp_path))))
        for _ in range(2)
    )
    assert len(first) == 2 and first == second


def test_export_raises_and_is_not_published_when_formats_differ(
    spark, tmp_path, monkeypatch
):
    def write_with_dropped_message(events, kind, folder, file_format):
        write_events(
            events.filter("seq > 1") if file_format == "messages" else events,
            kind,
            folder,
            file_format,
        )

    monkeypatch.setattr(exchange, "write_events", write_with_dropped_message)
    with pytest.raises(RuntimeError, match="differ between avro and messages"):
        export_events(
            table(spark, TICKS, ticks((0, 1, 1), (1, 2, 1))), TICKS, str(tmp_path)
        )
    assert list(tmp_path.glob("tick/version=*")) == []


def test_export_raises_and_is_not_published_when_first_format_is_corrupted(
    spark, tmp_path, monkeypatch
):
    def write_with_corrupted_avro(events, kind, folder, file_format):
        output_df = (
            events.withColumn("price", lit(0.0)) if file_format == "avro" else events
        )
        write_events(output_df, kind, folder, file_format)

    monkeypatch.setattr(exchange, "write_events", write_with_corrupted_avro)
    with pytest.raises(RuntimeError, match="differ between avro and messages"):
        export_events(table(spark, TICKS, ticks((0, 1, 1))), TICKS, str(tmp_path))
    assert list(tmp_path.glob("tick/version=*")) == []


def test_export_reads_source_once_for_all_formats(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(seq):
        rows_read.add(1)
        return seq

    ticks_df = table(spark, TICKS, ticks((0.001999, 1, 1), (1, 2, 1)))
    ticks_df = ticks_df.withColumn(
        "seq", udf(count_read, "long").asNondeterministic()("seq")
    )
    assert (
        export_events(
            ticks_df,
            TICKS,
            str(tmp_path),
            ["avro", "messages", "parquet", "orc", "json"],
        ).count()
        == 2
    )
    assert rows_read.value == 2


def test_every_format_contains_valid_rows_deduplicated_by_seq(spark, tmp_path):
    rows = trade_events(
        (1, "OPEN", None),
        (1, "CLOSED", -0.0),
        (2, None, None),
        (2, "CLOSED", float("nan")),
    )
    rows += [
        {**rows[0], "seq": 5, "symbol": None},
        {**rows[0], "seq": 6, "symbol": ""},
        {**rows[0], "seq": None},
    ]
    export_events(table(spark, TRADE_EVENTS, rows * 2), TRADE_EVENTS, str(tmp_path))
    for file_format in exchange.EXPORT_FORMATS:
        stored_df = read_events(
            spark,
            TRADE_EVENTS,
            str(tmp_path / "trade_event/version=0" / file_format),
            file_format,
        )
        actual = sorted(as_tuples(stored_df.select("seq", "record_key", "pnl")))
        assert actual == [(1, "ACME", None), (2, "ACME", 0), (6, "", None)]


@pytest.mark.parametrize("kind", [TICKS, SIGNALS], ids=lambda kind: kind.name)
def test_empty_input_is_published_as_empty_version(spark, empty_folder, tmp_path, kind):
    for empty_df in (table(spark, kind, []), read_table(spark, empty_folder, kind)):
        assert export_events(empty_df, kind, str(tmp_path)).isEmpty()
    assert len(list(tmp_path.glob(f"{kind.name}/version=*/*"))) == 2 * len(
        exchange.EXPORT_FORMATS
    )
