from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tapemill.functions.fixed_point import FixedPoint
from tapemill.functions.numbers import to_shortest_string, to_decimal6

SEVEN_DECIMAL_FLOATS = st.integers(-(10**16), 10**16).map(
    lambda unscaled: unscaled / 10**7
)


@settings(max_examples=5, deadline=None, database=None)
@given(numbers=st.lists(SEVEN_DECIMAL_FLOATS | st.floats(-1e15, 1e15), min_size=100))
@example(
    numbers=[
        1.0000005,
        -1.0000005,
        0.9999995,
        0.00000049,
        99_999_999.999_999_5,
        123_456_789_012.345_68,
    ]
)
def test_decimal_and_fixed_point_round_half_up_from_float_repr(spark, numbers):
    fixed_point = FixedPoint.rounded("number")
    df = spark.createDataFrame([(number,) for number in numbers], "number double")
    actual = df.select(
        to_decimal6("number"),
        fixed_point.units,
        fixed_point.millionths,
        fixed_point.wide,
    ).collect()
    expected = [
        Decimal(repr(number)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        for number in numbers
    ]
    assert [decimal for decimal, *_ in actual] == expected
    assert [
        units + Decimal(millionths) / 10**6 + (wide or 0)
        for _, units, millionths, wide in actual
    ] == expected


def test_amounts_are_formatted_as_shortest_round_trip_string(spark):
    plain = ["0.0", "-0.5", "0.001", "0.002", "9999999.99", "0.30000000000000004"]
    scientific = [
        "5.0E-4",
        "1.0E7",
        "-1.25E7",
        "1.0E10",
        "2.0E23",
        "2.82879384806159E17",
        "1.7976931348623157E308",
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in plain + scientific], "text string"
    )
    formatted_df = input_df.select(to_shortest_string(col("text").cast("double")))
    assert [row[0] for row in formatted_df.collect()] == plain + scientific
