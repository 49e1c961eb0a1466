"""Streaming service that executes signals and maintains the lot table and its change log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, lit, sequence, when
from pyspark.sql.types import StructType

from tapemill.operators.conform import (
    dead_letter_schema,
    dead_letters,
    get_dead_letters_with_overflows,
    is_valid,
)
from tapemill.operators.ledger import (
    ARRIVAL_ORDER,
    DISCARDED,
    LEDGER_SCHEMA,
    LOT_QUANTITY,
    discarded_sells,
    execute_signals,
    realized_pnl,
    filter_tradable_signals,
)
from tapemill.operators.outbox import build_change_records
from tapemill.schemas import (
    LEDGER_MONEY_TYPES,
    DOUBLE,
    INT,
    LONG,
    OUTBOX,
    SELL,
    SIGNALS,
    TEXT,
    TIME,
    TRADE_CLOSED,
    TRADE_OPENED,
    MoneyTypes,
    record,
)
from tapemill.session import run_concurrently, materialize
from tapemill.sources.stores import AppendOnlyLog, Table
from tapemill.streaming.service import Service, validate_log_order

_OUTBOX_SCHEMA = record(OUTBOX.schema, symbol=TEXT, lot_no=LONG)
_SIGNAL_SCHEMA = record(
    seq=LONG, symbol=TEXT, window_size=TEXT, execute_price=DOUBLE, ts=TIME
)
_BOOK_STATE_SCHEMA = record(
    symbol=TEXT, open_lots=LONG, lots_so_far=LONG, last_seq=LONG
)
_LOT_STACK_SCHEMA = record(
    symbol=TEXT,
    level=LONG,
    trade_id=LONG,
    lot_no=LONG,
    quantity=INT,
    open_price=DOUBLE,
    created_at=TIME,
)


def _trade_schema(money_types: MoneyTypes) -> StructType:
    column_types = {field.name: field.dataType for field in LEDGER_SCHEMA}
    amount_types = {
        "open_price": money_types.cents,
        "close_price": money_types.cents,
        "pnl": money_types.profit,
    }
    return record(trade_id=LONG, **column_types | amount_types)


def _opens_unclosed_lot() -> Column:
    return (col("action") == TRADE_OPENED) & col("closing").isNull()


def _build_stack_entries(executions_df: DataFrame) -> DataFrame:
    """Return the lots that a batch pushes onto the stacks.

    The batch's discarded SELLs all precede these lots and have decremented their ``slot``, so the count is added back.
    """
    discarded_counts_df = executions_df.groupBy("symbol").agg(
        count_if(col("action") == DISCARDED).alias("discarded")
    )
    return (
        executions_df.filter(_opens_unclosed_lot())
        .join(discarded_counts_df, "symbol")
        .select(
            "symbol",
            (col("out_of_reach") + col("slot") + col("discarded")).alias("level"),
            "opening.*",
        )
        .withColumnsRenamed(
            {"seq": "trade_id", "execute_price": "open_price", "ts": "created_at"}
        )
    )


def _build_book_states(executions_df: DataFrame) -> DataFrame:
    return executions_df.groupBy("symbol").agg(
        (F.max("out_of_reach") + count_if(col("closing").isNull())).alias("open_lots"),
        (F.max("lots_so_far") + count_if(col("action") == TRADE_OPENED)).alias(
            "lots_so_far"
        ),
        F.max("seq").alias("last_seq"),
    )


@dataclass
class TradingService(Service):
    """Maintains the ``trades`` table and appends to ``outbox``, ``discarded_sells`` and ``invalid_signals``.

    A lot's ``trade_id`` and a change's ``outbox_id`` are the ``seq`` of the originating signal, so signals can be
    deduplicated against the logs. The outbox is written after the table: no change is published before it is
    stored, and a failure between the two writes is recovered when the batch is replayed.

    The state holds each symbol's open lots as a LIFO stack keyed by level, plus the stack's size. A batch reads only as
    many lots from the top as it has SELLs, and writes only the lots that it leaves open.
    """

    reads = SIGNALS
    fixed_settings = ("money",)

    quantity: int = LOT_QUANTITY
    money: MoneyTypes = LEDGER_MONEY_TYPES

    def __post_init__(self) -> None:
        self.trades = Table(
            self.spark, f"{self.output}/trades", _trade_schema(self.money), ["trade_id"]
        )
        self.outbox = AppendOnlyLog(
            self.spark, f"{self.output}/outbox", _OUTBOX_SCHEMA, "outbox_id"
        )
        self.discarded_sells = AppendOnlyLog(
            self.spark, f"{self.output}/discarded_sells", _SIGNAL_SCHEMA, "seq"
        )
        self.invalid_signals = AppendOnlyLog(
            self.spark,
            f"{self.output}/invalid_signals",
            dead_letter_schema(SIGNALS),
            "seq",
        )
        self._stacks = Table(
            self.spark,
            f"{self.progress}/stacks",
            _LOT_STACK_SCHEMA,
            ["symbol", "level"],
        )
        self._books = Table(
            self.spark, f"{self.progress}/books", _BOOK_STATE_SCHEMA, ["symbol"]
        )

    def current(self) -> DataFrame:
        """Return the lot table as of the outbox's last batch, so the two are consistent even right after a failure."""
        return self.trades.read(before=max(self.outbox.writes(), default=-1) + 1)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        signals_df, invalid_df = batch_df.filter(is_valid(SIGNALS)).drop(
            "sma_short", "sma_long"
        ), dead_letters(batch_df, SIGNALS)
        if self.money.refuses_overflow:
            signals_df, invalid_df = filter_tradable_signals(
                signals_df
            ), get_dead_letters_with_overflows(batch_df, SIGNALS, "execute_price")
        executions_df = materialize(
            self._execute(self._unapplied(signals_df, batch_id), batch_id)
        )
        changed_lots_df = realized_pnl(
            executions_df.filter(
                _opens_unclosed_lot() | (col("action") == TRADE_CLOSED)
            ),
            self.money,
        )
        envelope_cols = {"outbox_id": col("seq"), "created_at": col("changed_at")}

        def write_trades_then_outbox() -> None:
            self.trades.upsert(changed_lots_df, batch_id)
            self.outbox.append(
                build_change_records(executions_df, self.money).withColumns(
                    envelope_cols
                ),
                batch_id,
            )

        run_concurrently(
            self.spark,
            write_trades_then_outbox,
            lambda: self._stacks.upsert(_build_stack_entries(executions_df), batch_id),
            lambda: self._books.upsert(_build_book_states(executions_df), batch_id),
            lambda: self.discarded_sells.append(
                discarded_sells(executions_df), batch_id
            ),
            lambda: self.invalid_signals.append_unseen(invalid_df, batch_id),
        )

    def _unapplied(self, signals_df: DataFrame, batch_id: int) -> DataFrame:
        not_in_outbox_df = self.outbox.unseen(
            signals_df.withColumn("outbox_id", col("seq")), batch_id
        ).drop("outbox_id")
        return self.discarded_sells.unseen(not_in_outbox_df, batch_id)

    def _books_of(self, signals_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the book state of the signals' symbols. ``out_of_reach`` counts open lots too deep for their SELLs."""
        books_df = self._books.read(before=batch_id, keys_of=signals_df)
        validate_log_order(signals_df, books_df, ["symbol"])
        sell_counts_df = signals_df.groupBy("symbol").agg(
            count_if(col("signal_type") == SELL).alias("sells")
        )
        unreachable_lot_count = greatest(col("open_lots") - col("sells"), lit(0))
        return materialize(
            books_df.join(sell_counts_df, "symbol").withColumn(
                "out_of_reach", unreachable_lot_count
            )
        )

    def _execute(self, signals_df: DataFrame, batch_id: int) -> DataFrame:
        """Execute signals against the open lots they could close, continuing each symbol's lot numbering."""
        count_cols = ["lots_so_far", "out_of_reach"]
        if batch_id == 0:
            executions_df = execute_signals(
                signals_df, ARRIVAL_ORDER, self.quantity
            ).rows
            executions_df = executions_df.withColumns(dict.fromkeys(count_cols, lit(0)))
        else:
            signals_df = materialize(signals_df)
            books_df = self._books_of(signals_df, batch_id)
            levels = explode(sequence(col("out_of_reach") + 1, "open_lots")).alias(
                "level"
            )
            stack_keys_df = books_df.filter(
                col("out_of_reach") < col("open_lots")
            ).select("symbol", levels)
            open_lots_df = self._stacks.read(before=batch_id, keys_of=stack_keys_df)
            executions_df = execute_signals(
                signals_df, ARRIVAL_ORDER, self.quantity, open_lots_df
            ).rows
            executions_df = executions_df.join(
                books_df.select("symbol", *count_cols), "symbol", "left"
            ).fillna(0, count_cols)
        lot_no_offset = when(col("opening.is_new"), col("lots_so_far")).otherwise(0)
        opening = (
            col("opening")
            .withField("lot_no", col("opening.lot_no") + lot_no_offset)
            .alias("opening")
        )
        return executions_df.select(
            *_SIGNAL_SCHEMA.names, "action", opening, "closing", "slot", *count_cols
        )
