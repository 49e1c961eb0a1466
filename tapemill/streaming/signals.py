"""Streaming service that computes moving-average crossover signals from candles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tapemill.operators.averages import (
    DEFAULT_PERIODS,
    SmaPeriods,
    to_signal_events,
    sma_crossovers,
)
from tapemill.operators.candles import SERIES_KEY
from tapemill.operators.conform import dead_letter_schema, dead_letters, is_valid
from tapemill.operators.ordered import OrderedGroups
from tapemill.schemas import CANDLES, DOUBLE, LONG, SIGNALS, TEXT, record
from tapemill.session import run_concurrently
from tapemill.sources.events import keyed_schema, record_key
from tapemill.sources.stores import AppendOnlyLog, Table
from tapemill.streaming.service import Service, validate_log_order

_ARRIVAL_ORDER = ("is_new", "seq")
_RECENT_CLOSES_SCHEMA = record(
    symbol=TEXT, window_size=TEXT, closes=ArrayType(DOUBLE), last_seq=LONG
)


@dataclass
class SignalService(Service):
    """Appends to ``signals`` and ``invalid_candles``. Each signal has the ``seq`` of the candle that triggered it.

    Candles are processed in arrival order. The state holds the last ``periods.long`` close prices of each series;
    prepending them to the new candles gives the same averages as the full history would.
    """

    reads = CANDLES
    fixed_settings = ("periods",)

    periods: SmaPeriods = DEFAULT_PERIODS

    def __post_init__(self) -> None:
        self.signals = AppendOnlyLog(
            self.spark, f"{self.output}/signals", keyed_schema(SIGNALS)
        )
        self.invalid_candles = AppendOnlyLog(
            self.spark, f"{self.output}/invalid_candles", dead_letter_schema(CANDLES)
        )
        self._recent = Table(
            self.spark,
            f"{self.progress}/recent_closes",
            _RECENT_CLOSES_SCHEMA,
            SERIES_KEY,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(is_valid(CANDLES))
        state_df = self._recent.read(before=batch_id, keys_of=valid_df)
        validate_log_order(valid_df, state_df, SERIES_KEY)
        new_df = valid_df.select(
            *SERIES_KEY, lit(True).alias("is_new"), "seq", "close_price", "window_end"
        )
        history_df = state_df.select(
            *SERIES_KEY,
            lit(False).alias("is_new"),
            posexplode("closes").alias("seq", "close_price"),
        )
        candles_df = new_df.unionByName(history_df, allowMissingColumns=True)
        run_concurrently(
            self.spark,
            lambda: self.signals.append(self._new_signals(candles_df), batch_id),
            lambda: self._recent.upsert(self._last_closes(candles_df), batch_id),
            lambda: self.invalid_candles.append(
                dead_letters(batch_df, CANDLES), batch_id
            ),
        )

    def _new_signals(self, candles_df: DataFrame) -> DataFrame:
        crossovers_df = sma_crossovers(
            OrderedGroups.of(candles_df, SERIES_KEY, _ARRIVAL_ORDER), self.periods
        )
        return to_signal_events(
            crossovers_df.filter("is_new"), keep=["seq"]
        ).withColumn("record_key", record_key(SIGNALS))

    def _last_closes(self, candles_df: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*SERIES_KEY).orderBy(*map(desc, _ARRIVAL_ORDER))
        )
        closes = sort_array(collect_list(struct(*_ARRIVAL_ORDER, "close_price")))[
            "close_price"
        ]
        recent_df = candles_df.withColumn("age", recency_rank).filter(
            col("age") <= self.periods.long
        )
        last_seq = F.max(when(col("is_new"), col("seq")))
        return recent_df.groupBy(*SERIES_KEY).agg(
            closes.alias("closes"), last_seq.alias("last_seq")
        )
