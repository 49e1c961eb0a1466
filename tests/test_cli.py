import pytest

from tapemill.cli import main
from tapemill.queries import catalog
from tapemill.schemas import TICKS, TRADE_EVENTS
from tapemill.sources.stores import Table
from tapemill.sources.tables import table_path
from tests.comparing import as_tuples
from tests.rows import ticks, write_table


def run_once(command, input_path, work_dir, *options):
    main(
        [
            command,
            f"--input={input_path}",
            f"--output={work_dir}/out",
            f"--progress={work_dir}/{command}",
            "--once",
            *options,
        ]
    )


def test_chained_services_consume_upstream_logs_and_apply_options(spark, tmp_path):
    write_table(
        tmp_path / "ticks",
        TICKS,
        ticks(*((30 * n, price, 1) for n, price in enumerate([9, 5, 8, 6, 7]))),
    )
    run_once(
        "candles",
        tmp_path / "ticks",
        tmp_path,
        "--sizes",
        "30s",
        "--time=ts",
        "--clock-by=symbol",
    )
    run_once("signals", tmp_path / "out/candles", tmp_path, "--short=1", "--long=2")
    run_once("trades", tmp_path / "out/signals", tmp_path, "--quantity=3")
    trades_df = Table.open(spark, str(tmp_path / "out/trades")).read()
    assert as_tuples(
        trades_df.select("quantity", "open_price", "close_price", "pnl")
    ) == [(3, 8, 6, -6)]


def test_service_consumes_log_forwarded_as_messages(spark, tmp_path):
    write_table(
        tmp_path / "ticks", TICKS, ticks((0, 1, 1), (1, 2, 1), (2, float("nan"), 1))
    )
    run_once(
        "forward",
        tmp_path / "ticks",
        tmp_path / "relayed",
        "--kind=tick",
        "--output-format=messages",
    )
    options = ["--input-format=messages", "--input-options", "maxFilesPerTrigger=1"]
    run_once("latest-prices", tmp_path / "relayed/out", tmp_path, *options)
    prices_df = Table.open(spark, str(tmp_path / "out/latest_prices")).read()
    assert as_tuples(prices_df.select("price", "tick_count")) == [(2, 2)]


def test_notifications_use_email_headers_from_cli_options(spark, odd_folder, tmp_path):
    # These are dummy email addresses.
    options = [
        "--subject-prefix=Desk",
        "--sender=a@example.invalid",
        "--recipient=b@example.invalid",
    ]
    run_once("notify", table_path(odd_folder, TRADE_EVENTS), tmp_path, *options)
    messages_df = spark.read.parquet(str(tmp_path / "out/messages")).selectExpr(
        "left(subject, 5)", "sender", "recipient"
    )
    assert as_tuples(messages_df.distinct()) == [
        ("Desk:", "a@example.invalid", "b@example.invalid")
    ]


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("replay", "ledger"),
        ("archive", "ticks/trade_date=2025-03-24"),
        ("backfill", "candles"),
        ("merge-trades", "trades"),
        ("conform", "signal/dead_letters"),
        ("export", "trade_event/version=0/messages"),
        ("query latest_open_trade", "."),
    ],
)
def test_batch_commands_write_output(spark, data_root, tmp_path, command, written):
    main(
        [
            *command.split(),
            f"--input={data_root / 'sf0.001'}",
            f"--output={tmp_path / 'out'}",
        ]
    )
    assert list((tmp_path / "out" / written).rglob("*.parquet"))


@pytest.mark.parametrize(
    ("kind", "options", "message"),
    [
        (TICKS, ["--sizes", "1M"], "'1M' is not a window size"),
        (TICKS, ["--sizes", "1m", "60s"], "different window sizes"),
        (TRADE_EVENTS, [], "lacks the required columns price, volume, ts, shard_no"),
    ],
)
def test_reports_validation_errors_before_writing_output(
    spark, odd_folder, tmp_path, capsys, kind, options, message
):
    with pytest.raises(SystemExit, match="1"):
        run_once("candles", table_path(odd_folder, kind), tmp_path, *options)
    assert message in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(catalog()) <= set(capsys.readouterr().out.split())
