import pytest

from tapemill.analytics.signal_quality import signal_fills
from tapemill.schemas import SIGNALS, TICKS
from tapemill.streaming import fills
from tapemill.streaming.fills import FillService
from tests.comparing import as_tuples
from tests.measuring import count_source_rows_read, scanned_rows
from tests.rows import signals, ticks, write_table


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one signal file and one tick file and builds a service that has not read them."""

    def write_batch(
        file_name: str, signal_rows: list[dict], tick_rows: list[dict]
    ) -> FillService:
        write_table(tmp_path / "signals", SIGNALS, signal_rows, file_name)
        write_table(tmp_path / "ticks", TICKS, tick_rows, file_name)
        return FillService(
            spark,
            *(
                str(tmp_path / folder)
                for folder in ("signals", "output", "progress", "ticks")
            )
        )

    return write_batch


def read_fill_pairs(service: FillService) -> list[tuple]:
    return sorted(as_tuples(service.fills.read().select("signal_seq", "tick_seq")))


def test_each_micro_batch_is_read_once(deliver):
    service = deliver("first", signals(("BUY", 1)), ticks((70, 2, 1), (80, 3, 1)))
    assert count_source_rows_read(service) == 3
    assert read_fill_pairs(service) == [(1, 1)]
    service = deliver(
        "second",
        signals(("SELL", 1), first_seq=2),
        ticks((65, 4, 1), (130, 5, 1), first_seq=3),
    )
    assert count_source_rows_read(service) == 3
    assert read_fill_pairs(service) == [(1, 3), (2, 4)]


def test_fill_matching_does_not_rescan_timeline(deliver, monkeypatch):
    fill_dfs = []

    def spy_signal_fills(*args):
        fill_dfs.append(signal_fills(*args))
        return fill_dfs[-1]

    monkeypatch.setattr(fills, "signal_fills", spy_signal_fills)
    assert read_fill_pairs(
        deliver("only", signals(("BUY", 1)), ticks((70, 2, 1))).catch_up()
    ) == [(1, 1)]
    assert list(map(scanned_rows, fill_dfs)) == [0]


@pytest.mark.parametrize("after_empty_batch", [False, True])
def test_null_and_duplicate_rows_produce_same_fills_in_first_and_later_batches(
    deliver, after_empty_batch
):
    if after_empty_batch:
        assert read_fill_pairs(deliver("empty", [], []).catch_up()) == []
    signal_rows = [
        *signals(("BUY", 1), (None, 1)) * 2,
        *signals(("BUY", 1), symbol=None, first_seq=3),
        *signals(("SELL", 1), symbol="", first_seq=4),
    ]
    tick_rows = [
        *ticks((60, None, 1), (60, 0, 1), (130, 2, 1), (130, 3, 1)) * 2,
        *ticks((180, 2, 1), symbol=None, first_seq=5),
        *ticks((239, 2, 1), (540, 2, 1), symbol="", first_seq=6),
    ]
    assert read_fill_pairs(deliver("odd", signal_rows, tick_rows).catch_up()) == [
        (1, 3),
        (4, 7),
    ]
