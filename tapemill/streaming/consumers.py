"""Consumers of trade events, which may be delivered more than once and out of order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tapemill.functions.numbers import fits_money_type
from tapemill.operators.conform import conform_events, dead_letter_schema, is_valid
from tapemill.operators.notifications import (
    DEFAULT_NOTIFICATION_CONFIG,
    MESSAGE_SCHEMA,
    NotificationConfig,
    build_trade_notifications,
)
from tapemill.operators.outbox import MONEY_COLUMNS
from tapemill.schemas import (
    CLOSED,
    INT,
    LONG,
    OPEN,
    PRICE_TYPE,
    TEXT,
    TRADE_EVENTS,
    VALUE_TYPE,
    record,
)
from tapemill.session import run_concurrently, materialize
from tapemill.sources.stores import AppendOnlyLog, Table
from tapemill.streaming.service import Service, advance_state_store

_LOT_SCHEMA = record(
    trade_id=LONG,
    seq=LONG,
    symbol=TEXT,
    status=TEXT,
    quantity=INT,
    open_price=PRICE_TYPE,
    pnl=PRICE_TYPE,
)
_POSITION_SCHEMA = record(
    symbol=TEXT,
    open_lots=LONG,
    open_quantity=LONG,
    open_cost=VALUE_TYPE,
    closed_lots=LONG,
    realized_pnl=VALUE_TYPE,
)


@dataclass
class NotificationService(Service):
    """Appends one message per ``seq`` to ``messages``, and the events it cannot render to ``invalid_events``."""

    reads = TRADE_EVENTS

    letterhead: NotificationConfig = DEFAULT_NOTIFICATION_CONFIG

    def __post_init__(self) -> None:
        self.messages = AppendOnlyLog(
            self.spark, f"{self.output}/messages", MESSAGE_SCHEMA, "seq"
        )
        self.invalid_events = AppendOnlyLog(
            self.spark,
            f"{self.output}/invalid_events",
            dead_letter_schema(TRADE_EVENTS),
            "seq",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = conform_events(batch_df, TRADE_EVENTS)
        run_concurrently(
            self.spark,
            lambda: self.messages.append_unseen(
                build_trade_notifications(valid_df, self.letterhead), batch_id
            ),
            lambda: self.invalid_events.append_unseen(invalid_df, batch_id),
        )


@dataclass
class UniqueEventService(Service):
    """Deduplicates events, appending the first delivery of each lot's open and close events to ``unique_events``.

    Spark's state store tracks which keys have been seen. ``dropDuplicates`` keeps an arbitrary row within a
    micro-batch, so it is only used to flag new keys; ``process`` then selects the row with the lowest ``seq``.
    """

    reads = TRADE_EVENTS
    fixed_settings = ("identity",)
    identity = ("trade_id", "status")

    def __post_init__(self) -> None:
        self.unique_events = AppendOnlyLog(
            self.spark, f"{self.output}/unique_events", TRADE_EVENTS.schema
        )

    def stream(self) -> DataFrame:
        events_df = super().stream().filter(is_valid(TRADE_EVENTS))
        new_keys_df = (
            events_df.select(*self.identity)
            .dropDuplicates()
            .withColumn("is_new", lit(True))
        )
        return events_df.unionByName(new_keys_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.unique_events.has_written(batch_id):
            return advance_state_store(batch_df)
        first_event = min_by(struct(*TRADE_EVENTS.schema.names), "seq").alias("first")
        deduplicated_df = batch_df.groupBy(*self.identity).agg(
            first_event, bool_or("is_new").alias("is_new")
        )
        self.unique_events.append(
            deduplicated_df.filter("is_new").select("first.*"), batch_id
        )


def _lot_event_precedence(lot: Column) -> Column:
    """Return a sort key that ranks close events above open events, then later events above earlier ones."""
    return struct((lot["status"] == CLOSED).alias("is_closed"), lot["seq"].alias("seq"))


def _position_contribution(lot: Column, sign: int) -> list[Column]:
    """Return a lot's signed contribution to its symbol's position, in ``_POSITION_SCHEMA`` column order."""
    open_lots, closed_lots = (
        when(lot["status"] == status, sign).otherwise(0).cast("long")
        for status in (OPEN, CLOSED)
    )
    open_quantity = open_lots * lot["quantity"]
    realized_pnl = closed_lots * coalesce(lot["pnl"], lit(0))
    return [
        lot["symbol"],
        open_lots,
        open_quantity,
        open_quantity * lot["open_price"],
        closed_lots,
        realized_pnl,
    ]


@dataclass
class PortfolioService(Service):
    """Maintains ``positions`` per symbol by retracting each changed lot's old contribution and adding its new one."""

    reads = TRADE_EVENTS

    def __post_init__(self) -> None:
        self.positions = Table(
            self.spark, f"{self.output}/positions", _POSITION_SCHEMA, ["symbol"]
        )
        self._lots = Table(
            self.spark, f"{self.progress}/lots", _LOT_SCHEMA, ["trade_id"]
        )

    def current(self) -> DataFrame:
        """Return the current positions, excluding those whose lots have all been corrected to other symbols."""
        return self.positions.read().filter(col("open_lots") + col("closed_lots") > 0)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_storable = fits_money_type(greatest(*map(F.abs, MONEY_COLUMNS))) & col(
            "status"
        ).isin(OPEN, CLOSED)
        lot_event = struct(
            *(
                col(field.name).cast(field.dataType).alias(field.name)
                for field in _LOT_SCHEMA
            )
        )
        new_lot, old_lot = col("new"), col("old")
        events_df = batch_df.filter(is_valid(TRADE_EVENTS) & is_storable)
        existing_lots_df = self._lots.read(before=batch_id, keys_of=events_df).select(
            "trade_id", struct("*").alias("old")
        )
        changed_lots_df = materialize(
            events_df.groupBy("trade_id")
            .agg(max_by(lot_event, _lot_event_precedence(lot_event)).alias("new"))
            .join(existing_lots_df, "trade_id", "left")
            .filter(
                old_lot.isNull()
                | (_lot_event_precedence(new_lot) > _lot_event_precedence(old_lot))
            )
        )
        added_df = changed_lots_df.select(*_position_contribution(new_lot, 1))
        retracted_df = changed_lots_df.filter(old_lot.isNotNull())
        deltas_df = added_df.union(
            retracted_df.select(*_position_contribution(old_lot, -1))
        ).toDF(*_POSITION_SCHEMA.names)
        sum_exprs = (F.sum(name).alias(name) for name in _POSITION_SCHEMA.names[1:])
        positions_df = (
            self.positions.read(before=batch_id, keys_of=deltas_df)
            .union(deltas_df)
            .groupBy("symbol")
            .agg(*sum_exprs)
        )
        run_concurrently(
            self.spark,
            lambda: self.positions.upsert(positions_df, batch_id),
            lambda: self._lots.upsert(changed_lots_df.select("new.*"), batch_id),
        )
