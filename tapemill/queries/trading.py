"""Queries that build the ledger of lots from trading signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapemill.operators import ledger
from tapemill.plans.replay import replay_ticks
from tapemill.queries.inputs import load_signal_executions, run_service
from tapemill.schemas import PNL_TYPE, SIGNALS, TICKS, TRADE_CLOSED, TRADES
from tapemill.session import create_scratch_dir
from tapemill.sources.tables import read_table, read_valid
from tapemill.streaming.trading import TradingService


def trade_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build a LIFO ledger with realized PnL from the stored signals, in signal-time order."""
    return ledger.trade_ledger(read_valid(spark, folder, SIGNALS))


def realized_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matched lot and realized PnL for each SELL that closes a lot, matching in signal-time order."""
    closed_df = ledger.realized_pnl(
        load_signal_executions(spark, folder).rows.filter(col("action") == TRADE_CLOSED)
    )
    pnl = col("pnl").cast(PNL_TYPE)
    return closed_df.select(
        "seq", "symbol", "trade_id", "quantity", "open_price", "exit_price", pnl
    )


def discarded_sells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SELL signals that the trading service drops because no lot is open when they arrive."""
    return ledger.discarded_sells(
        load_signal_executions(spark, folder, ledger.ARRIVAL_ORDER).rows
    )


def stream_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the signals through the trading service and return its lot table."""
    return run_service(spark, folder, TradingService).current()


def latest_open_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest open lot for each symbol, which its next SELL would close."""
    return ledger.latest_open_trade(read_table(spark, folder, TRADES))


def resume_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Resume trading from a snapshot of the lot table by applying newer signals to its open lots."""
    return ledger.resume_ledger(
        read_table(spark, folder, TRADES), read_valid(spark, folder, SIGNALS)
    )


def replay_ticks_to_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored ticks by trade time into candle, signal and lot tables, and return the lots."""
    return replay_ticks(
        read_table(spark, folder, TICKS), create_scratch_dir(spark)
    ).drop("quantity")
