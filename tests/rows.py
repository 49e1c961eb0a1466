"""Builders for small test inputs."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tapemill.schemas import RecordType

T0 = datetime(2024, 1, 1, 10, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def make_arrow_table(record_type: RecordType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(record_type.schema))


def table(
    spark: SparkSession, record_type: RecordType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(record_type, rows), record_type.schema
    )


def write_table(
    directory: Path,
    record_type: RecordType,
    rows: Iterable[dict],
    name: str | None = None,
) -> None:
    """Write Parquet to a hidden file and rename it, so that a running stream never reads a partial file."""
    directory.mkdir(parents=True, exist_ok=True)
    target_path = directory / f"{name or record_type.table}.parquet"
    temp_path = target_path.with_name(f".{target_path.name}")
    pq.write_table(make_arrow_table(record_type, rows), temp_path)
    temp_path.rename(target_path)


def ticks(
    *trades: tuple[float, float, float], symbol: str = "ACME", first_seq: int = 1
) -> list[dict]:
    """Build ticks in arrival order from (seconds after T0, price, volume) tuples."""
    return [
        {
            "seq": seq,
            "symbol": symbol,
            "price": price,
            "volume": volume,
            "ts": timestamp_at(s),
            "sent_at": timestamp_at(s),
            "shard_no": 0,
        }
        for seq, (s, price, volume) in enumerate(trades, first_seq)
    ]


def candles(
    closes: Iterable[float], symbol: str = "ACME", minutes: int = 1, first_seq: int = 1
) -> list[dict]:
    """Build consecutive candles starting at T0, each with all four OHLC prices set to its close."""
    return [
        {
            "seq": first_seq + index,
            "symbol": symbol,
            **dict.fromkeys(
                ("open_price", "high_price", "low_price", "close_price"), float(close)
            ),
            "volume": 1.0,
            "window_start": timestamp_at(60 * minutes * index),
            "window_end": timestamp_at(60 * minutes * (index + 1)),
            "window_size": "1h" if minutes == 60 else f"{minutes}m",
        }
        for index, close in enumerate(closes)
    ]


def signals(
    *orders: tuple[str, float],
    symbol: str = "ACME",
    size: str = "1m",
    first_seq: int = 1,
) -> list[dict]:
    """Build signals one minute apart from (signal type, price) tuples."""
    return [
        {
            "seq": seq,
            "symbol": symbol,
            "window_size": size,
            "signal_type": signal_type,
            "execute_price": price,
            "sma_short": 1.0,
            "sma_long": 1.0,
            "ts": timestamp_at(60 * seq),
        }
        for seq, (signal_type, price) in enumerate(orders, first_seq)
    ]


def make_frames(*texts: str, first_no: int = 1) -> list[dict]:
    return [
        {
            "frame_no": frame_no,
            "received_at": timestamp_at(frame_no),
            "frame_text": text,
        }
        for frame_no, text in enumerate(texts, first_no)
    ]


def changes(*payloads: str, published: bool = False, first_id: int = 1) -> list[dict]:
    return [
        {
            "outbox_id": outbox_id,
            "event_type": "TRADE_OPENED",
            "payload": payload,
            "published": published,
            "created_at": timestamp_at(outbox_id),
        }
        for outbox_id, payload in enumerate(payloads, first_id)
    ]


def trades(
    *lots: tuple[str, float | None, float | None], symbol: str = "ACME"
) -> list[dict]:
    """Build trades with quantity 10 and open price 1 from (status, close price, PnL) tuples."""
    common_fields = {
        "symbol": symbol,
        "quantity": 10,
        "open_price": 1,
        "created_at": T0,
    }
    return [
        {"trade_id": trade_id, "status": status, **common_fields}
        | {
            name: Decimal(str(amount))
            for name, amount in zip(("close_price", "pnl"), amounts)
            if amount is not None
        }
        for trade_id, (status, *amounts) in enumerate(lots, 1)
    ]


def trade_events(*events: tuple[int, str, float | None]) -> list[dict]:
    """Build trade events in arrival order from (trade ID, status, PnL) tuples."""
    common_fields = {
        "symbol": "ACME",
        "quantity": 10,
        "open_price": 1.0,
        "created_at": T0,
        "sent_at": T0,
    }
    return [
        {
            "seq": seq,
            "trade_id": trade_id,
            "status": status,
            "pnl": pnl,
            **common_fields,
        }
        for seq, (trade_id, status, pnl) in enumerate(events, 1)
    ]
