"""Tests for ingesting Kafka records from external producers. All records are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tapemill.cli import main
from tapemill.schemas import BROKER_RECORDS, TICKS
from tapemill.sources.broker import FIELD_NAMES, TOPICS, decode_values, parse_envelopes
from tapemill.streaming.candles import CandleService
from tapemill.streaming.imports import BrokerImport
from tests.comparing import as_tuples, assert_same_rows
from tests.measuring import count_source_rows_read
from tests.rows import timestamp_at, table, write_table
from tests.test_streaming import fail_after_writing, service_dirs


def make_kafka_record(
    offset: int, value, second: float = 0, topic: str = "raw-ticks", partition: int = 2
) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "topic": topic,
        "partition": partition,
        "offset": offset,
        "timestamp": timestamp_at(second),
        "value": payload,
    }


def tick(price: float | None) -> dict:
    return {"symbol": "ACME", "price": price, "volume": 1, "timestamp": 0}


def test_envelope_determines_order_shard_and_record_time_after_failure_recovery(
    spark, tmp_path, monkeypatch
):
    records = [
        make_kafka_record(offset, tick(price), second)
        for offset, price, second in [(1, 7, 5), (0, 5, 9)]
    ]
    write_table(tmp_path / "input", BROKER_RECORDS, records, "first")
    fail_after_writing(
        monkeypatch, BrokerImport(spark, *service_dirs(tmp_path)), "ticks"
    )
    records = [
        make_kafka_record(offset, tick(price), second)
        for offset, price, second in [(2, 6, 7), (3, 9, 60)]
    ]
    write_table(tmp_path / "input", BROKER_RECORDS, records, "second")
    tick_log = BrokerImport(spark, *service_dirs(tmp_path)).catch_up().logs["raw-ticks"]
    service = CandleService(
        spark, tick_log.path, str(tmp_path / "candles"), str(tmp_path / "place")
    ).catch_up()
    candles_df = service.candles.read().select(
        "shard_no", "window_start", "open_price", "close_price", "volume"
    )
    assert as_tuples(candles_df) == [(2, timestamp_at(0), 5, 6, 3)]


def test_invalid_records_are_dead_lettered_unchanged_with_reason(spark, tmp_path):
    open_event = {
        "id": 4,
        "symbol": "ACME",
        "quantity": 10,
        "openPrice": 1.5,
        "status": "OPEN",
        "createdAt": 0,
    }
    rejected = [
        (make_kafka_record(0, json.dumps(tick(1))[:-1]), "unreadable"),
        (make_kafka_record(1, None), "unreadable"),
        (make_kafka_record(2, tick(None)), "incomplete"),
        (make_kafka_record(3, {**tick(1), "symbol": 5}), "incomplete"),
        (make_kafka_record(4, tick(1), partition=None), "bad_envelope"),
        (make_kafka_record(5, tick(1), topic="news"), "unknown_topic"),
    ]
    records = [
        make_kafka_record(0, open_event, topic="trade-events"),
        *(record for record, _ in rejected),
    ]
    write_table(tmp_path / "input", BROKER_RECORDS, records)
    service = BrokerImport(spark, *service_dirs(tmp_path)).catch_up()
    dead_letters = as_tuples(service.dead_letters.read().orderBy("log_offset"))
    assert dead_letters == [(*record.values(), reason) for record, reason in rejected]
    assert as_tuples(
        service.logs["trade-events"].read().select("trade_id", "open_price", "pnl")
    ) == [(4, 1.5, None)]


def test_micro_batch_is_read_once_for_all_topics(spark, tmp_path):
    records = [
        make_kafka_record(0, tick(1), topic=topic) for topic in (*TOPICS, "news")
    ]
    write_table(tmp_path / "input", BROKER_RECORDS, records)
    assert count_source_rows_read(BrokerImport(spark, *service_dirs(tmp_path))) == len(
        records
    )


def test_malformed_and_duplicate_records_are_validated_only_against_their_topic_schema(
    spark, tmp_path
):
    open_event = {
        "id": 4,
        "symbol": "",
        "quantity": 10,
        "openPrice": 1.5,
        "status": "OPEN",
        "createdAt": 0,
    }
    rejected = [
        *(
            (make_kafka_record(0, value, topic=topic), "unreadable")
            for topic in TOPICS
            for value in (None, "")
        ),
        *(
            (make_kafka_record(None, tick(1), topic=topic), "bad_envelope")
            for topic in TOPICS
        ),
        *(
            (make_kafka_record(1, tick(1), topic=topic), "incomplete")
            for topic in ("candles", "signals", "trade-events")
        ),
        (make_kafka_record(1, open_event), "incomplete"),
        *(
            (make_kafka_record(None, value, topic=topic), "unknown_topic")
            for topic in (None, "")
            for value in (None, "{}")
        ),
    ]
    accepted = [
        make_kafka_record(2, {**tick(3), "open": "no"}),
        make_kafka_record(2, open_event, topic="trade-events"),
    ]
    write_table(
        tmp_path / "input",
        BROKER_RECORDS,
        [*accepted, *(record for record, _ in rejected)] * 2,
    )
    service = BrokerImport(spark, *service_dirs(tmp_path)).catch_up()
    assert_same_rows(
        as_tuples(service.dead_letters.read()),
        [(*record.values(), reason) for record, reason in rejected] * 2,
    )
    symbols_by_topic = {
        topic: as_tuples(log.read().select("symbol"))
        for topic, log in service.logs.items()
    }
    assert symbols_by_topic == {
        "raw-ticks": [("ACME",)] * 2,
        "candles": [],
        "signals": [],
        "trade-events": [("",)] * 2,
    }


def test_flat_records_are_decoded_without_hashing_or_variant_parsing(
    spark, monkeypatch
):
    for slow_path_function in ("xxhash64", "schema_of_variant"):
        monkeypatch.setattr(
            F,
            slow_path_function,
            lambda _: raise_error("A flat record took the slow way.").cast("string"),
        )
    values = [
        tick(1.5),
        {**tick(2), "symbol": "3M", "venues": ["X"]},
        json.dumps(tick(None), indent=2) + "\n",
    ]
    records_df = table(
        spark,
        BROKER_RECORDS,
        [
            make_kafka_record(*offset_and_value)
            for offset_and_value in enumerate(values)
        ],
    )
    decoded_df = decode_values(
        parse_envelopes(records_df), TICKS, FIELD_NAMES["tick"]
    ).orderBy("seq")
    expected = [("ACME", 1.5, None), ("3M", 2, None), ("ACME", None, "incomplete")]
    assert as_tuples(decoded_df.select("symbol", "price", "reason")) == expected


def test_field_names_can_be_overridden_from_cli(spark, tmp_path):
    value = {"s": "A", "last": 3, "volume": 1, "timestamp": 0}
    write_table(tmp_path / "input", BROKER_RECORDS, [make_kafka_record(0, value)])
    options = [
        f"--{name}={tmp_path / name}" for name in ("input", "output", "progress")
    ]
    main(["import", *options, "--once", "--field-names", "symbol=s", "tick.price=last"])
    assert as_tuples(
        spark.read.parquet(str(tmp_path / "output/ticks")).select("symbol", "price")
    ) == [("A", 3)]
    with pytest.raises(ValueError, match="No topic has the columns tick.pnl"):
        BrokerImport(spark, *service_dirs(tmp_path), {"tick.pnl": "gain"})
