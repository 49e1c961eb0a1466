"""Command-line interface: one subcommand per streaming service and batch job, plus ``query`` for built-in queries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tapemill.operators.averages import DEFAULT_PERIODS, SmaPeriods
from tapemill.operators.candles import WINDOW_SIZES
from tapemill.operators.conform import is_valid
from tapemill.operators.lateness import SHARD_WATERMARK, WatermarkPolicy
from tapemill.operators.ledger import LOT_QUANTITY
from tapemill.operators.notifications import (
    DEFAULT_NOTIFICATION_CONFIG,
    NotificationConfig,
)
from tapemill.plans.archive import TickArchive
from tapemill.plans.exchange import (
    EXPORT_FORMATS,
    export_events,
    validate_and_quarantine,
)
from tapemill.plans.replay import replay_ticks
from tapemill.plans.upserts import CandleHistoryTable, TradeTable
from tapemill.queries import catalog
from tapemill.schemas import (
    CANDLES,
    EVENT_RECORD_TYPES,
    OUTBOX,
    TICKS,
    TRADES,
    WATCHLIST,
)
from tapemill.session import build_session
from tapemill.sources.events import FORMATS, EventSource, write_events
from tapemill.sources.tables import read_table, read_valid, table_path
from tapemill.streaming.candles import CandleService
from tapemill.streaming.consumers import (
    NotificationService,
    PortfolioService,
    UniqueEventService,
)
from tapemill.streaming.fills import FillService
from tapemill.streaming.imports import BrokerImport
from tapemill.streaming.ingestion import IngestionService
from tapemill.streaming.relay import OutboxRelay
from tapemill.streaming.service import Service
from tapemill.streaming.sessions import SessionService
from tapemill.streaming.signals import SignalService
from tapemill.streaming.system import StreamingPipeline
from tapemill.streaming.tick_views import LatestPrices, PriceAlerts, RevisedCandles
from tapemill.streaming.trading import TradingService

# An option group adds its flags to a command and returns a function that turns their values into keyword arguments.
SettingsFactory = Callable[[SparkSession, Namespace], dict]


def _add_symbol_options(command: ArgumentParser) -> SettingsFactory:
    symbol_group = command.add_mutually_exclusive_group(required=True)
    symbol_group.add_argument("--symbols", nargs="+", help="the subscribed symbols")
    symbol_group.add_argument(
        "--watchlist", help="a Parquet table of the subscribed symbols"
    )
    return lambda spark, args: {
        "symbols": args.symbols
        or spark.read.schema(WATCHLIST.schema).parquet(args.watchlist)
    }


def _add_size_options(command: ArgumentParser) -> SettingsFactory:
    command.add_argument(
        "--sizes", nargs="+", default=WINDOW_SIZES, help="window sizes such as 1m or 4h"
    )
    return lambda _, args: {"sizes": args.sizes}


def _add_clock_options(command: ArgumentParser) -> SettingsFactory:
    command.add_argument(
        "--time",
        choices=["sent_at", "ts"],
        default=SHARD_WATERMARK.time_col,
        help="what windows lie on",
    )
    command.add_argument(
        "--clock-by",
        choices=["shard_no", "symbol"],
        default=SHARD_WATERMARK.by,
        help="one clock each",
    )
    command.add_argument(
        "--grace-seconds",
        type=int,
        default=SHARD_WATERMARK.grace_seconds,
        help="wait for stragglers",
    )
    return lambda _, args: {
        "clock": WatermarkPolicy(args.time, args.clock_by, args.grace_seconds)
    }


def _add_period_options(command: ArgumentParser) -> SettingsFactory:
    command.add_argument(
        "--short",
        type=int,
        default=DEFAULT_PERIODS.short,
        help="candles in the short average",
    )
    command.add_argument(
        "--long",
        type=int,
        default=DEFAULT_PERIODS.long,
        help="candles in the long average",
    )
    return lambda _, args: {"periods": SmaPeriods(args.short, args.long)}


def _add_quantity_options(command: ArgumentParser) -> SettingsFactory:
    command.add_argument(
        "--quantity", type=int, default=LOT_QUANTITY, help="units per lot"
    )
    return lambda _, args: {"quantity": args.quantity}


def _add_email_options(command: ArgumentParser) -> SettingsFactory:
    command.add_argument(
        "--subject-prefix",
        default=DEFAULT_NOTIFICATION_CONFIG.subject_prefix,
        help="starts every subject",
    )
    command.add_argument(
        "--sender", default=DEFAULT_NOTIFICATION_CONFIG.sender, help="mail address"
    )
    command.add_argument(
        "--recipient",
        default=DEFAULT_NOTIFICATION_CONFIG.recipient,
        help="mail address",
    )
    return lambda _, args: {
        "letterhead": NotificationConfig(
            args.subject_prefix, args.sender, args.recipient
        )
    }


def _add_lateness_options(command: ArgumentParser) -> SettingsFactory:
    command.add_argument(
        "--max-lateness", help="forget windows older than this, for example '2 days'"
    )
    return lambda _, args: {"max_lateness": args.max_lateness}


def _add_tick_source_options(command: ArgumentParser) -> SettingsFactory:
    command.add_argument(
        "--ticks", required=True, help="the tick log to follow beside the signals"
    )
    return lambda _, args: {
        "tick_source": replace(_build_event_source(args), location=args.ticks)
    }


def _add_field_name_options(command: ArgumentParser) -> SettingsFactory:
    help_text = (
        "what the producers call a column, for example ts=time or tick.price=last"
    )
    command.add_argument(
        "--field-names",
        nargs="+",
        type=_parse_key_value,
        default=[],
        metavar="COLUMN=FIELD",
        help=help_text,
    )
    return lambda _, args: {"field_names": dict(args.field_names)}


_SERVICES = {
    "live": (
        StreamingPipeline,
        "feed frames to notification messages, through all stages",
        [_add_symbol_options, _add_period_options, _add_email_options],
    ),
    "ingest": (IngestionService, "feed frames to ticks", [_add_symbol_options]),
    "import": (
        BrokerImport,
        "outside producers' broker records to event logs",
        [_add_field_name_options],
    ),
    "candles": (
        CandleService,
        "ticks to closed candles",
        [_add_size_options, _add_clock_options],
    ),
    "signals": (SignalService, "candles to crossover signals", [_add_period_options]),
    "trades": (
        TradingService,
        "signals to the lot table and its outbox",
        [_add_quantity_options],
    ),
    "relay": (OutboxRelay, "unpublished outbox records to trade events", []),
    "notify": (
        NotificationService,
        "trade events to mail messages",
        [_add_email_options],
    ),
    "unique-events": (UniqueEventService, "trade events to their first deliveries", []),
    "positions": (PortfolioService, "trade events to positions per symbol", []),
    "latest-prices": (LatestPrices, "ticks to each symbol's most recent trade", []),
    "revised-candles": (
        RevisedCandles,
        "ticks to candles that late ticks revise",
        [_add_lateness_options],
    ),
    "price-alerts": (
        PriceAlerts,
        "ticks to alerts for wide price spans",
        [_add_lateness_options],
    ),
    "sessions": (SessionService, "ticks to trading sessions", []),
    "fills": (
        FillService,
        "signals to the market trades that fill them",
        [_add_tick_source_options],
    ),
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_stream_parser(
    subparsers, name: str, summary: str, description: str
) -> ArgumentParser:
    command = subparsers.add_parser(name, help=summary, description=description)
    command.add_argument(
        "--input", required=True, help="the file, folder or topic to follow"
    )
    command.add_argument("--input-format", choices=FORMATS, default="parquet")
    command.add_argument(
        "--input-options",
        nargs="+",
        type=_parse_key_value,
        default=[],
        metavar="NAME=VALUE",
    )
    command.add_argument("--output", required=True, help="where the results go")
    command.add_argument(
        "--progress", required=True, help="the folder from which a restart resumes"
    )
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--poll-seconds",
        type=float,
        help="time between looks for new input (the relay: 60, others: 5)",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="process the input that is there and stop"
    )
    return command


def _build_event_source(args: Namespace) -> EventSource:
    return EventSource(args.input, args.input_format, dict(args.input_options))


def _add_service_command(
    subparsers,
    name: str,
    service_cls: type,
    summary: str,
    option_groups: Sequence[Callable],
) -> None:
    command = _add_stream_parser(
        subparsers, name, f"stream {summary}", inspect.getdoc(service_cls)
    )
    settings_factories = [add_options(command) for add_options in option_groups]

    def run(spark: SparkSession, args: Namespace) -> None:
        settings = {
            key: value
            for factory in settings_factories
            for key, value in factory(spark, args).items()
        }
        _build_event_source(args).check_columns(spark, service_cls.reads)
        service = service_cls(
            spark, _build_event_source(args), args.output, args.progress, **settings
        )
        if args.once:
            service.catch_up()
        else:
            service.start(args.poll_seconds)
            spark.streams.awaitAnyTermination()

    command.set_defaults(run=run)


def _add_forward_command(subparsers) -> None:
    summary = (
        "stream the valid events of a log to files of another format or to a topic"
    )
    record_types = {record_type.name: record_type for record_type in EVENT_RECORD_TYPES}
    command = _add_stream_parser(subparsers, "forward", summary, summary)
    command.add_argument("--kind", choices=record_types, required=True)
    command.add_argument("--output-format", choices=FORMATS, default="avro")
    command.add_argument(
        "--output-options",
        nargs="+",
        type=_parse_key_value,
        default=[],
        metavar="NAME=VALUE",
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        record_type = record_types[args.kind]
        poll_seconds = (
            None if args.once else args.poll_seconds or Service.default_poll_seconds
        )
        events = (
            _build_event_source(args)
            .stream(spark, record_type)
            .filter(is_valid(record_type))
        )
        options = dict(args.output_options)
        query = write_events(
            events,
            record_type,
            args.output,
            args.output_format,
            args.progress,
            poll_seconds,
            **options,
        )
        query.awaitTermination()

    command.set_defaults(run=run)


def _add_job_parser(subparsers, name: str, summary: str) -> ArgumentParser:
    command = subparsers.add_parser(name, help=summary, description=summary)
    command.add_argument(
        "--input",
        required=True,
        help="the folder of the input tables, each named TABLE.parquet",
    )
    command.add_argument("--output", required=True, help="the folder for the results")
    return command


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    archive = TickArchive(spark, args.output)
    ticks = read_table(spark, args.input, TICKS)
    if args.date:
        archive.reload(ticks, args.date)
    else:
        archive.load(ticks)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    history = CandleHistoryTable(spark, args.output)
    if not history.candles.writes():
        history.load(read_valid(spark, args.input, CANDLES))
    history.backfill(read_valid(spark, args.input, TICKS))


def _run_merge_trades(spark: SparkSession, args: Namespace) -> None:
    trade_table = TradeTable(spark, args.output)
    if not trade_table.trades.writes():
        trade_table.load(read_table(spark, args.input, TRADES))
    trade_table.merge(read_table(spark, args.input, OUTBOX))


def _run_conform(spark: SparkSession, args: Namespace) -> None:
    for record_type in EVENT_RECORD_TYPES:
        validate_and_quarantine(
            spark.read.parquet(table_path(args.input, record_type)),
            record_type,
            args.output,
        )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    for record_type in EVENT_RECORD_TYPES:
        export_events(
            read_table(spark, args.input, record_type),
            record_type,
            args.output,
            args.formats,
        )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result = catalog()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _add_job_commands(subparsers) -> None:
    replay_parser = _add_job_parser(
        subparsers,
        "replay",
        "replay stored ticks into tables of candles, signals and lots",
    )
    get_sizes = _add_size_options(replay_parser)
    get_periods = _add_period_options(replay_parser)
    get_quantity = _add_quantity_options(replay_parser)

    def run_replay(spark: SparkSession, args: Namespace) -> None:
        settings = (
            get_sizes(spark, args)
            | get_periods(spark, args)
            | get_quantity(spark, args)
        )
        replay_ticks(read_table(spark, args.input, TICKS), args.output, **settings)

    replay_parser.set_defaults(run=run_replay)
    archive_parser = _add_job_parser(
        subparsers, "archive", "load ticks into a history with one folder per date"
    )
    archive_parser.add_argument(
        "--date", type=date.fromisoformat, help="reload only this date"
    )
    archive_parser.set_defaults(run=_run_archive)
    _add_job_parser(
        subparsers,
        "backfill",
        "upsert candles rebuilt from ticks into the candle history",
    ).set_defaults(run=_run_backfill)
    _add_job_parser(
        subparsers, "merge-trades", "upsert the outbox into a dump of the lot table"
    ).set_defaults(run=_run_merge_trades)
    _add_job_parser(
        subparsers, "conform", "split the event logs into valid and dead-letter tables"
    ).set_defaults(run=_run_conform)
    export_parser = _add_job_parser(
        subparsers,
        "export",
        "publish the event logs as a new version of keyed record files",
    )
    export_parser.add_argument(
        "--formats",
        nargs="+",
        default=EXPORT_FORMATS,
        help="avro, parquet, orc, json or messages",
    )
    export_parser.set_defaults(run=_run_export)


def _add_query_commands(subparsers) -> None:
    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query; 'query --help' lists them"
    )
    query_parser.set_defaults(run=_run_query)
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_fn in catalog().items():
        command = query_subparsers.add_parser(
            name, help=inspect.getdoc(query_fn).replace("%", "%%")
        )
        command.add_argument(
            "--input",
            required=True,
            help="the folder of the input tables, each named TABLE.parquet",
        )
        command.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it the top is printed",
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tapemill", description="Market-data jobs and services on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, definition in _SERVICES.items():
        _add_service_command(subparsers, name, *definition)
    _add_forward_command(subparsers)
    _add_job_commands(subparsers)
    _add_query_commands(subparsers)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapemill").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"tapemill: {error}\n")
