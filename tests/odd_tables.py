"""Small synthetic input tables that cover edge cases.

They include symbol skew, ties, duplicates, out-of-order records, nulls, non-finite and oversized numbers, malformed
JSON, unusual symbols, and log offsets at both ends of the 64-bit range.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tapemill.schemas import (
    CANDLES,
    FRAMES,
    OUTBOX,
    SIGNALS,
    TICKS,
    TRADE_EVENTS,
    TRADES,
    WATCHLIST,
    RecordType,
)
from tests.rows import write_table

SYMBOLS = ["HOT"] * 5 + ["", " HOT", "hot", "X:BTC", "Ａ", "😀", 'Q"\\']
START_TIME = datetime(2025, 3, 23, 20, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")


def _generate_offsets(rng: random.Random, count: int) -> list[int]:
    return sorted(
        {
            -(2**63),
            2**63 - 1,
            *(rng.randrange(-(2**63) + 1, 2**63 - 1) for _ in range(count - 2)),
        }
    )


def _random_price(rng: random.Random) -> float:
    typical_price = round(100 + rng.randint(-600, 600) * 0.005, 3)
    return rng.choice(
        [typical_price] * 30
        + [0.0, -1.5, 0.0001, 1000.5, 99_999_999.99, 2.5e9, NAN, INF, -INF]
    )


def _inject_nulls(rng: random.Random, row: dict, non_nullable: tuple[str, ...]) -> dict:
    return {
        name: None if name not in non_nullable and rng.random() < 0.01 else value
        for name, value in row.items()
    }


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [row for row in rows for _ in range(rng.choice([1] * 12 + [2, 5]))]


def _generate_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for index, seq in enumerate(_generate_offsets(rng, 3_000)):
        base_time = START_TIME + timedelta(seconds=15 * index + 7_200 * (index // 700))
        trade = {
            "symbol": rng.choice(SYMBOLS),
            "price": _random_price(rng),
            "volume": rng.choice(
                [rng.randint(1, 900)] * 9 + [0.125, 0.000_001, 12_000.5, 0.0, -3.0, NAN]
            ),
            "ts": base_time
            - timedelta(
                seconds=rng.choice([0] * 9 + [15, 30, 45, 90, 300, 4_000, 100_000])
            ),
        }
        if rows and rng.random() < 0.1:
            trade = {name: rows[-1][name] for name in trade}
        sent_at = base_time - timedelta(
            microseconds=rng.choice(
                [0] * 9 + [1, 60_000_000, 1_800_000_000, 4_000_000_000]
            )
        )
        row = {
            "seq": seq,
            **trade,
            "sent_at": sent_at,
            "shard_no": rng.choice([0, 0, 0, 1, -7]),
        }
        rows.append(_inject_nulls(rng, row, ("seq", "sent_at", "shard_no")))
    return rows


def _candles(rng: random.Random) -> list[dict]:
    rows = []
    for seq in _generate_offsets(rng, 5_000):
        size, minutes, max_windows = rng.choice(
            [("1m", 1, 400)] * 4 + [("5m", 5, 150), ("1h", 60, 35), ("1M", 1, 50)]
        )
        misalignment = timedelta(microseconds=rng.choice([0] * 30 + [1, 7_000_000]))
        offset = (
            timedelta(minutes=minutes * rng.randint(-max_windows, max_windows))
            + misalignment
        )
        start = START_TIME + offset - timedelta(days=rng.choice([0] * 9 + [8, 400]))
        prices = {
            name: _random_price(rng)
            for name in ("open_price", "high_price", "low_price", "close_price")
        }
        symbol = rng.choice(SYMBOLS)
        row = {
            "seq": seq,
            "symbol": symbol,
            **(dict.fromkeys(prices, 0.1) if symbol == "hot" else prices),
            "volume": float(rng.randint(0, 5)),
            "window_start": start,
            "window_end": start
            + timedelta(minutes=rng.choice([minutes] * 20 + [0, -5])),
            "window_size": size,
        }
        rows.append(_inject_nulls(rng, row, ("seq",)))
    return rows


def _generate_signals(rng: random.Random) -> list[dict]:
    rows = []
    for index, seq in enumerate(_generate_offsets(rng, 900)):
        favored_type = "BUY" if index % 300 < 150 else "SELL"
        row = {
            "seq": seq,
            "symbol": rng.choice(SYMBOLS),
            "window_size": rng.choice(["1m", "1m", "5m", "1h", "", "1M"]),
            "signal_type": rng.choice(
                [favored_type] * 3
                + ["BUY", "SELL", "SELL", "SELL", "sell", "HOLD", "SELL "]
            ),
            "execute_price": _random_price(rng),
            "sma_short": _random_price(rng),
            "sma_long": 100.0,
            "ts": START_TIME
            + timedelta(minutes=index // 2 - rng.choice([0] * 6 + [1, 200, 3_000])),
        }
        rows.append(_inject_nulls(rng, row, ("seq",)))
    return _inject_duplicates(rng, rows)


def _generate_trades(rng: random.Random) -> list[dict]:
    def random_decimal_price() -> Decimal:
        return (
            Decimal(
                rng.choice([rng.randint(9_800, 10_200)] * 9 + [0, -150, 9_999_999_999])
            )
            / 100
        )

    return [
        {
            "trade_id": trade_id,
            "symbol": rng.choice([*SYMBOLS, "NO CANDLES"]),
            "quantity": rng.choice([10] * 6 + [1, 0, -4, 1_000_000]),
            "open_price": random_decimal_price(),
            "close_price": rng.choice(
                [random_decimal_price(), random_decimal_price(), None]
            ),
            "pnl": rng.choice([Decimal(rng.randint(-2, 2)), Decimal(0), None]),
            "status": rng.choice(["OPEN", "OPEN", "CLOSED", "CLOSED", "closed"]),
            "created_at": START_TIME
            - timedelta(
                minutes=rng.choice([0, 1, rng.randint(0, 400), 20_000, 900_000])
            ),
        }
        for trade_id in range(-20, 180)
    ]


def _generate_outbox(rng: random.Random) -> list[dict]:
    rows = []
    for index, outbox_id in enumerate(_generate_offsets(rng, 500)):
        row_image = {
            "id": rng.randint(100, 260),
            "symbol": rng.choice(SYMBOLS),
            "quantity": 10,
            "openPrice": rng.choice(
                [100.005, 1.005, 7, -2.675, 1e-7, 99_999_999.994, 99_999_999.995]
            ),
            "closePrice": rng.choice([None, 100.014, 0]),
            "pnl": rng.choice([None, 0.045, -0.045, 1.5, 3e12]),
            "status": rng.choice(["OPEN", "CLOSED"]),
            "createdAt": rng.choice(
                [
                    "2025-03-24T20:02:00.026Z",
                    "2025-03-24T20:02:00Z",
                    "2025-03-24T22:02:00+02:00",
                ]
            ),
        }
        if rng.random() < 0.25:
            row_image[rng.choice([*row_image, "note"])] = rng.choice(
                [None, "7", 7.5, True, [], {"a": 1}, "open"]
            )
        if rng.random() < 0.1:
            del row_image[rng.choice(list(row_image))]
        payload = json.dumps(row_image)
        row = {
            "outbox_id": outbox_id,
            "event_type": rng.choice(["TRADE_OPENED", "TRADE_CLOSED", ""]),
            "payload": rng.choice(
                [payload] * 25
                + [payload[:-9], f"{payload} x", f"[{payload}]", "", "null"]
            ),
            "published": rng.random() < 0.5,
            "created_at": START_TIME + timedelta(seconds=index),
        }
        rows.append(row)
    return rows


def _generate_trade_events(rng: random.Random) -> list[dict]:
    rows = []
    for index, seq in enumerate(_generate_offsets(rng, 600)):
        row = {
            "seq": seq,
            "trade_id": rng.randint(90, 300),
            "symbol": rng.choice([*SYMBOLS, f"RARE{index}"]),
            "quantity": rng.choice([10, 10, 10, -3, 2**31 - 1]),
            "open_price": _random_price(rng),
            "close_price": rng.choice([None, _random_price(rng)]),
            "pnl": rng.choice(
                [None, 0.0, 0.0005, -1.25e7, NAN, *[rng.randint(-9, 9) / 2] * 9]
            ),
            "status": rng.choice(
                ["OPEN", "OPEN", "CLOSED", "CLOSED", "Closed", "ÖFFEN"]
            ),
            "created_at": START_TIME + timedelta(microseconds=1_999 * index),
            "sent_at": START_TIME + timedelta(seconds=index),
        }
        rows.append(_inject_nulls(rng, row, ("seq", "sent_at")))
    return _inject_duplicates(rng, rows)


def _frames(rng: random.Random) -> list[dict]:
    def random_element():
        price = 100 + rng.randint(-300, 300) / 100
        timestamp = rng.choice([17, "1742848368633"])
        valid = {
            "s": rng.choice(SYMBOLS),
            "p": rng.choice([price, str(price)]),
            "v": 3,
            "t": timestamp,
        }
        corrupted = {
            **valid,
            rng.choice("spvt"): rng.choice([None, "n/a", "NaN", True, [1], 1.5]),
        }
        return rng.choice(
            [valid] * 25 + [{**valid, "tags": []}, corrupted, corrupted, None, 5, {}]
        )

    rows = []
    for index, frame_no in enumerate(_generate_offsets(rng, 1_500)):
        data = rng.choice(
            [[random_element() for _ in range(rng.randint(0, 5))]] * 30
            + [None, {}, "x"]
        )
        frame_type = rng.choice(
            ["trade"] * 20 + ["TRADE", "trade ", "Ping", "quote", 5, None]
        )
        text = json.dumps({"data": data, "type": frame_type})
        row = {
            "frame_no": frame_no,
            "received_at": START_TIME
            + timedelta(seconds=20 * index - rng.choice([0] * 9 + [20, 100, 5_000])),
            "frame_text": rng.choice(
                [text] * 60
                + [text[:-5], text[9:], f"{text}{text}", f"[{text}]", "", "{}"]
            ),
        }
        rows.append(row)
    return _inject_duplicates(rng, rows)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Return each table's rows in log order, keyed by table name."""
    rng = random.Random(seed)
    return {
        WATCHLIST.table: [
            {"symbol": symbol} for symbol in [*SYMBOLS, "SILENT"] if symbol != " HOT"
        ],
        FRAMES.table: _frames(rng),
        TICKS.table: _generate_ticks(rng),
        CANDLES.table: _candles(rng),
        SIGNALS.table: _generate_signals(rng),
        TRADES.table: _generate_trades(rng),
        OUTBOX.table: _generate_outbox(rng),
        TRADE_EVENTS.table: _generate_trade_events(rng),
    }


ALL_KINDS: tuple[RecordType, ...] = (
    WATCHLIST,
    FRAMES,
    TICKS,
    CANDLES,
    SIGNALS,
    TRADES,
    OUTBOX,
    TRADE_EVENTS,
)


def write_edge_case_tables(directory: Path, seed: int = 1) -> Path:
    """Write the tables in random row order, since results must not depend on the order within a file."""
    tables = generate_edge_case_rows(seed)
    for record_type in ALL_KINDS:
        write_table(
            directory,
            record_type,
            random.Random(seed).sample(
                tables[record_type.table], len(tables[record_type.table])
            ),
        )
    return directory
