"""Parse raw feed frames into ticks.

A trade frame is ``{"type": "trade", "data": [{"s": symbol, "p": price, "v": volume, "t": epoch milliseconds}, ...]}``.
Ingestion processes its elements in order and stops at the first invalid one, so earlier ticks are delivered and later
ones are lost. ``parse_frames`` parses the JSON; the other functions select from its result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from tapemill.functions.json_values import (
    parse_number,
    as_text,
    once,
    parse_json_object,
    parse_json_array_field,
)
from tapemill.functions.numbers import is_finite
from tapemill.functions.times import from_epoch_millis
from tapemill.schemas import INT, LONG, TEXT, record

REJECTED_FRAME_SCHEMA = record(
    frame_no=LONG, reason=TEXT, element_no=INT, lost_elements=INT, frame_text=TEXT
)

TRADE = "trade"
PING = "ping"
OTHER = "other"
UNREADABLE = "unreadable"

# Numeric fields are read as strings to accept both quoted and unquoted values.
_ELEMENT_FIELDS = "s: variant, p: string, v: string, t: string"


def _parse_frame_json(
    element_type: str, fallback_data: Column, extract: Callable[[Column], Column]
) -> Column:
    """Apply ``extract`` to a frame's ``type`` and ``data``, using ``fallback_data`` if the data violates the schema."""
    full_frame = parse_json_object(
        "frame_text", f"type: string, data: array<{element_type}>"
    )
    fallback_frame = parse_json_object(
        "frame_text",
        "type: string",
        lambda frame: frame.withField("data", fallback_data),
    )
    return once(transform(array(coalesce(full_frame, fallback_frame)), extract)[0])


def _element_to_tick(element: Column) -> Column:
    return struct(
        as_text(element["s"]).alias("symbol"),
        parse_number(element["p"]).alias("price"),
        parse_number(element["v"]).alias("volume"),
        from_epoch_millis(element["t"].try_cast("long")).alias("ts"),
    )


def _is_valid_tick(tick: Column) -> Column:
    has_finite_values = coalesce(
        is_finite(tick["price"]) & is_finite(tick["volume"]), lit(False)
    )
    return tick["symbol"].isNotNull() & tick["ts"].isNotNull() & has_finite_values


def _frame_type(frame: Column) -> Column:
    is_trade, is_ping = (
        frame["type"].rlike(rf"(?i)\A{name}\z") for name in (TRADE, PING)
    )
    return (
        when(is_trade, TRADE).when(is_ping, PING).when(frame["type"].isNotNull(), OTHER)
    )


def classify_frames(frames: DataFrame) -> DataFrame:
    """Add ``frame_type`` and a trade frame's ``element_count``, without parsing the individual elements."""

    def summarize_frame(frame: Column) -> Column:
        element_count = when(_frame_type(frame) == TRADE, array_size(frame["data"]))
        return struct(
            _frame_type(frame).alias("frame_type"), element_count.alias("element_count")
        )

    return frames.withColumn(
        "_outline", _parse_frame_json("string", lit(None), summarize_frame)
    ).select(
        *frames.columns,
        coalesce("_outline.frame_type", lit(UNREADABLE)).alias("frame_type"),
        zeroifnull("_outline.element_count").alias("element_count"),
    )


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``frame_type``, a trade frame's ``elements`` as ticks, and ``first_bad``, the first invalid tick's index."""

    def extract_content(frame: Column) -> Column:
        elements = when(
            _frame_type(frame) == TRADE, transform(frame["data"], _element_to_tick)
        )
        return struct(
            _frame_type(frame).alias("frame_type"), elements.alias("elements")
        )

    invalid_indices = transform(
        "_content.elements", lambda tick, index: when(~_is_valid_tick(tick), index)
    )
    fallback_data = parse_json_array_field("frame_text", "data", _ELEMENT_FIELDS)
    return frames.withColumn(
        "_content",
        _parse_frame_json(f"struct<{_ELEMENT_FIELDS}>", fallback_data, extract_content),
    ).select(
        *frames.columns,
        coalesce("_content.frame_type", lit(UNREADABLE)).alias("frame_type"),
        "_content.elements",
        array_min(invalid_indices).alias("first_bad"),
    )


def _extract_ticks(parsed_df: DataFrame, condition: Column) -> DataFrame:
    exploded_df = parsed_df.select(
        "*", posexplode("elements").alias("element_no", "tick")
    )
    return exploded_df.filter(condition).select(
        "frame_no", "element_no", "tick.*", "received_at"
    )


def extract_delivered_ticks(parsed_df: DataFrame) -> DataFrame:
    """Return the ticks before each frame's first invalid element, in frame order and without a shuffle."""
    return _extract_ticks(
        parsed_df, col("first_bad").isNull() | (col("element_no") < col("first_bad"))
    )


def parse_ticks(parsed_df: DataFrame) -> DataFrame:
    """Return the delivered ticks, deduplicated to one row per ``frame_no`` and ``element_no``."""
    return extract_delivered_ticks(parsed_df).distinct()


def extract_lost_ticks(parsed_df: DataFrame) -> DataFrame:
    """Return the valid ticks that ingestion drops because they follow an invalid element."""
    return _extract_ticks(
        parsed_df, (col("element_no") > col("first_bad")) & _is_valid_tick(col("tick"))
    ).distinct()


def rejection_reason() -> Column:
    """Return the reason ingestion rejects a parsed frame, or null if the frame is accepted."""
    return (
        when(col("frame_type") == UNREADABLE, "unreadable")
        .when((col("frame_type") == TRADE) & col("elements").isNull(), "no_data")
        .when(col("first_bad").isNotNull(), "bad_element")
    )


def rejected_frames(parsed_df: DataFrame) -> DataFrame:
    """Return one row per rejected frame, with the reason and the number of elements lost."""
    rejected_df = parsed_df.filter(rejection_reason().isNotNull()).select(
        "frame_no",
        rejection_reason().alias("reason"),
        col("first_bad").alias("element_no"),
        (array_size("elements") - col("first_bad")).alias("lost_elements"),
        "frame_text",
    )
    return rejected_df.dropDuplicates(["frame_no"])


def filter_watchlist_ticks(
    ticks: DataFrame, symbols: DataFrame | Sequence[str]
) -> DataFrame:
    """Filter ticks to the subscribed ``symbols``, given as a list or as a DataFrame with a ``symbol`` column."""
    if isinstance(symbols, DataFrame):
        return ticks.join(symbols, "symbol", "left_semi").select(*ticks.columns)
    return ticks.filter(col("symbol").isin(list(symbols)))
