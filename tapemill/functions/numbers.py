"""Validation, exact rounding and formatting of prices, which arrive as doubles but are accounted for as decimals."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import DataType

from tapemill.schemas import CENTS_TYPE, EXACT_TYPE

# The smallest amount that overflows the stored money type once rounded to six decimals and then to cents.
_MONEY_LIMIT = 99_999_999.994_999_5

# Magnitudes in this half-open range are formatted in plain notation, all others in scientific notation.
_PLAIN_FROM, _PLAIN_BELOW = 1e-3, 1e7


def is_finite(number: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def fits_money_type(amount: Column | str) -> Column:
    """Check whether a double fits in the stored money type."""
    return F.abs(amount) < _MONEY_LIMIT


def to_decimal6(number: Column | str) -> Column:
    """Cast a double to six decimals, rounding half away from zero. Decimal sums compare exactly; double sums do not."""
    return (col(number) if isinstance(number, str) else number).cast(EXACT_TYPE)


def compare_as_decimals(predicate: Callable[..., Column], *numbers: Column) -> Column:
    """Apply ``predicate`` to doubles rounded to six decimals, or to the raw doubles if any is too large to cast."""
    return coalesce(
        predicate(*(number.try_cast(EXACT_TYPE) for number in numbers)),
        predicate(*numbers),
    )


def profit(
    entry_price: Column,
    exit_price: Column,
    quantity: Column | int,
    cents_type: DataType = CENTS_TYPE,
) -> Column:
    """Compute a lot's unrounded profit from its entry price rounded to cents and its exact exit price."""
    return (exit_price - entry_price.cast(cents_type)) * quantity


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a non-empty array from a single literal, which is much cheaper to build and plan than one per element."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")


def sum_where(condition: Column, amount: Column, result_type: DataType | str) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, or return 0 if there are none."""
    return coalesce(F.sum(when(condition, amount)), lit(0)).cast(result_type)


def to_shortest_string(number: Column) -> Column:
    """Format a finite double with the fewest digits that round-trip: ``225.0``, ``-0.5``, ``5.0E-4``, ``1.25E7``.

    Before Java 19, casting to string emits extra digits for some very large and very small numbers, so shorter formats
    are tried first for those.
    """
    candidates = [format_string(f"%.{decimals}E", number) for decimals in (14, 15, 16)]
    padded = coalesce(
        *(when(text.cast("double") == number, text) for text in candidates)
    )
    scientific = regexp_replace(padded, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    use_plain_notation = (number == 0) | (
        (F.abs(number) >= _PLAIN_FROM) & (F.abs(number) < _PLAIN_BELOW)
    )
    return when(use_plain_notation, number.cast("string")).otherwise(scientific)
