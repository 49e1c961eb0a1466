"""Tests for frame parsing. All frames, including the malformed ones, are synthetic."""

import json

from tapemill.operators.frames import (
    extract_lost_ticks,
    parse_frames,
    parse_ticks,
    rejected_frames,
    filter_watchlist_ticks,
)
from tapemill.schemas import FRAMES, TICKS, WATCHLIST
from tests.comparing import as_tuples
from tests.rows import T0, make_frames, table, ticks

VALID_ELEMENT = {"s": "ACME", "p": 1.5, "v": 2, "t": 1704103200000}


def trade(*elements, frame_type="trade"):
    return json.dumps({"type": frame_type, "data": elements})


def parse_frame_texts(spark, *texts):
    return parse_frames(table(spark, FRAMES, make_frames(*texts) * 2))


def test_trade_frames_match_case_insensitively_and_yield_one_tick_per_element(spark):
    quoted_element = {
        "s": "ACME",
        "p": "1.5",
        "v": "2e0",
        "t": "1704103200000",
        "extra": [1],
    }
    ticks_df = parse_ticks(
        parse_frame_texts(
            spark,
            trade(VALID_ELEMENT, VALID_ELEMENT, frame_type="TRADE"),
            trade(quoted_element),
        )
    ).drop("received_at")
    assert sorted(as_tuples(ticks_df)) == [
        (*position, "ACME", 1.5, 2.0, T0) for position in [(1, 0), (1, 1), (2, 0)]
    ]


def test_duplicate_json_key_uses_last_value(spark):
    text = (
        '{"type":"ping","type":"trade","data":[{"s":"ACME","p":1,"p":2,"v":3,"t":4}]}'
    )
    assert as_tuples(parse_ticks(parse_frame_texts(spark, text)).select("price")) == [
        (2,)
    ]


def test_non_trade_and_empty_frames_are_ignored(spark):
    parsed_df = parse_frame_texts(
        spark,
        '{"type":"ping"}',
        trade(VALID_ELEMENT, frame_type="trade "),
        trade(VALID_ELEMENT, frame_type=7),
        trade(),
    )
    assert parse_ticks(parsed_df).isEmpty() and rejected_frames(parsed_df).isEmpty()


def test_malformed_frames_are_rejected_with_reason(spark):
    invalid_json = ['{"type":"tra', "", "{'type':'trade'}", trade(VALID_ELEMENT) + "}"]
    unreadable = [*invalid_json, "null", f"[{trade(VALID_ELEMENT)}]", '{"type":null}']
    no_data = [
        '{"type":"trade"}',
        '{"type":"trade","data":null}',
        '{"type":"trade","data":{"s":"ACME"}}',
    ]
    rejected_df = (
        rejected_frames(parse_frame_texts(spark, *unreadable, *no_data))
        .orderBy("frame_no")
        .drop("frame_no")
    )
    expected = [("unreadable", None, None, text) for text in unreadable] + [
        ("no_data", None, None, t) for t in no_data
    ]
    assert as_tuples(rejected_df) == expected


def test_invalid_element_truncates_frame_and_later_ticks_are_recoverable(spark):
    invalid_numbers = [
        {"p": None},
        {"p": "1.5d"},
        {"p": "1e999"},
        {"v": "NaN"},
        {"v": True},
    ]
    invalid_fields = [*invalid_numbers, {"s": 5}, {"t": 1.5}, {"t": 10**18}]
    invalid_elements = [
        None,
        5,
        "text",
        [VALID_ELEMENT],
        {},
        *({**VALID_ELEMENT, **override} for override in invalid_fields),
    ]
    parsed_df = parse_frame_texts(
        spark,
        *(
            trade(VALID_ELEMENT, element, VALID_ELEMENT, element, VALID_ELEMENT)
            for element in invalid_elements
        ),
    )
    frame_nos = range(1, len(invalid_elements) + 1)
    assert sorted(
        as_tuples(parse_ticks(parsed_df).select("frame_no", "element_no"))
    ) == [(frame_no, 0) for frame_no in frame_nos]
    assert sorted(
        as_tuples(extract_lost_ticks(parsed_df).select("frame_no", "element_no"))
    ) == [(frame_no, element_no) for frame_no in frame_nos for element_no in (2, 4)]
    rejected_df = rejected_frames(parsed_df).drop("frame_text")
    assert sorted(as_tuples(rejected_df)) == [
        (frame_no, "bad_element", 1, 4) for frame_no in frame_nos
    ]


def test_watchlist_filter_matches_exact_symbols_from_list_or_dataframe(spark):
    ticks_df = table(
        spark,
        TICKS,
        [
            ticks((0, 1, 1), symbol=symbol)[0]
            for symbol in ["ACME", "acme", "ACME ", "B"]
        ],
    )
    for watchlist in (
        ["ACME", "ACME"],
        table(spark, WATCHLIST, [{"symbol": "ACME"}] * 2),
    ):
        assert as_tuples(
            filter_watchlist_ticks(ticks_df, watchlist).select("symbol")
        ) == [("ACME",)]
