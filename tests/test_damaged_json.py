"""Check parsing against Python's JSON parser, using synthetic frames and payloads corrupted at every position."""

import json
import math
import re

from pyspark.sql.functions import col

from tapemill.functions.json_values import as_text, parse_json_object, with_json_struct
from tapemill.operators.frames import classify_frames, parse_frames
from tapemill.operators.outbox import decode_payloads
from tapemill.schemas import DOUBLE, FRAMES, INT, LONG, OUTBOX, TEXT
from tests.comparing import as_tuples
from tests.rows import changes, make_frames, table

ELEMENTS_JSON = (
    '[{"p":1.5,"s":"A","t":17,"v":2,"x":["y"]},{"p":"2","s":"B","t":"18","v":3}]'
)
FRAME_TEXTS = [
    '{"type":"trade","data":%s}' % ELEMENTS_JSON,
    '{"data":%s,"type":"trade"}' % ELEMENTS_JSON,
]
PAYLOAD = '{"id":1,"symbol":"A","quantity":2,"status":"OPEN","createdAt":"2025-01-01T00:00:00Z","openPrice":3.5,"pnl":4.5}'

# Suffixes that would be valid JSON inside an enclosing value.
INJECTION_FRAGMENTS = [
    *(',"x":1', ',"x":null', ",{}", "]", "}}"),
    *(',"whole":true} junk', ',"x":null}} junk', '},"entries":{"x":null'),
]

VALID_ELEMENT = '{"p":1,"s":"A","t":1742848368633,"v":2}'
EDGE_CASE_ELEMENTS = [
    "7",
    "null",
    f"[{VALID_ELEMENT}]",
    json.dumps(VALID_ELEMENT),
    json.dumps(VALID_ELEMENT).replace('\\"', "\\u0022"),
    VALID_ELEMENT.replace("633", "633.0"),
    VALID_ELEMENT.replace("1742848368633", "17e3"),
    VALID_ELEMENT.replace("{", '{"x":1,"x":{"y":1,"y":2},'),
    VALID_ELEMENT.replace('"A"', '{"y":1,"y":2}'),
    VALID_ELEMENT.replace('"A"', json.dumps('A"\\')),
    VALID_ELEMENT.replace('"p":1', '"p":1e999'),
]
EDGE_CASE_FRAMES = [
    '{"k":1,"k":2,"type":"trade","data":%s}' % data
    for element in EDGE_CASE_ELEMENTS
    for data in (
        element,
        f"[{element}]",
        f"[{element},7]",
        f"[{VALID_ELEMENT},{element}]",
        json.dumps(f"[{element}]"),
    )
]


def generate_corrupted_variants(text):
    variants = {text + suffix for suffix in INJECTION_FRAGMENTS} | {
        'null},"entries":{"x":' + text,
        f"{text},{text}",
        f"[{text}]",
    }
    for index in range(len(text) + 1):
        head, tail = text[:index], text[index:]
        variants |= {
            head,
            tail,
            head + tail[1:],
            *(head + char + tail for char in '{}[],:"x\\'),
        }
    return sorted(variants)


def as_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def is_valid_element(element):
    try:
        has_finite_numbers = math.isfinite(float(element["p"])) and math.isfinite(
            float(element["v"])
        )
        return (
            has_finite_numbers
            and isinstance(element["s"], str)
            and bool(re.fullmatch(r"\d+", str(element["t"])))
        )
    except (KeyError, TypeError, ValueError):
        return False


def expected_parse_result(text):
    """Return the frame type, element count and index of the first invalid element."""
    frame = as_object(text)
    if frame.get("type") != "trade":
        return "unreadable" if frame.get("type") is None else "other", 0, None
    elements = frame["data"] if isinstance(frame.get("data"), list) else []
    return (
        "trade",
        len(elements),
        next(
            (
                index
                for index, element in enumerate(elements)
                if not is_valid_element(element)
            ),
            None,
        ),
    )


def test_malformed_frames_match_reference_parser(spark):
    texts = [
        *EDGE_CASE_FRAMES,
        *(
            text
            for original in FRAME_TEXTS
            for text in generate_corrupted_variants(original)
        ),
    ]
    expected = {text: expected_parse_result(text) for text in texts}
    frames_df = table(spark, FRAMES, make_frames(*expected))
    element_count_expr = "zeroifnull(array_size(elements))"
    parsed_df = parse_frames(frames_df).selectExpr(
        "frame_text", "frame_type", element_count_expr, "first_bad"
    )
    classified_df = classify_frames(frames_df).select(
        "frame_text", "frame_type", "element_count"
    )
    assert [row for row in as_tuples(parsed_df) if row[1:] != expected[row[0]]] == []
    assert [
        row for row in as_tuples(classified_df) if row[1:] != expected[row[0]][:2]
    ] == []


def test_decodes_only_valid_json_payloads(spark):
    decoded_df = decode_payloads(
        table(spark, OUTBOX, changes(*generate_corrupted_variants(PAYLOAD)))
    )
    accepted_payloads = [
        row.payload
        for row in decoded_df.filter("image is not null").select("payload").collect()
    ]
    assert PAYLOAD in accepted_payloads
    assert [text for text in accepted_payloads if not as_object(text)] == []


def test_with_json_struct_matches_parse_json_object(spark):
    base_fields = {"s": '"1m"', "p": "1.5", "t": "17", "fault": "2"}
    literals = "5 -0.0 1E+3 1e999 -1e999 2147483648 9223372036854775808 01 NaN true false null [] [1] {} 'A'".split()
    values = [
        *literals,
        *map(json.dumps, [*literals, "", " ", "5\n", '"', "é😀", "\ud800", {"s": "A"}]),
    ]

    def format_json_object(fields):
        return "{%s}" % ",".join(f'"{name}":{value}' for name, value in fields.items())

    valid_json = format_json_object(base_fields)
    texts = [
        None,
        "{}",
        *generate_corrupted_variants(valid_json),
        *(f"{padding}{valid_json}{padding}" for padding in " \n\x0b\0"),
    ]
    texts += [
        format_json_object({**base_fields, name: value})
        for name in [*base_fields, "other"]
        for value in values
    ]
    texts += [
        f'{valid_json[:-1]},"{name}":{value}}}'
        for name in base_fields
        for value in values
    ]
    input_df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = with_json_struct(
        input_df, "found", "text", {"s": TEXT, "p": DOUBLE, "t": LONG, "fault": INT}
    )
    schema = "s: variant, p: double, t: long, fault: int"
    reference_col = parse_json_object(
        "text", schema, lambda value: value.withField("s", as_text(value["s"]))
    )
    rows = parsed_df.withColumn("sealed", reference_col).collect()
    assert [row for row in rows if row.found != row.sealed] == []
    assert parsed_df.filter(col("text") == valid_json).first().found == (
        "1m",
        1.5,
        17,
        2,
    )
