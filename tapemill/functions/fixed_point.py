"""Exact six-decimal fixed-point arithmetic on longs, for sums over all ticks or candles.

Spark's high-precision decimals allocate objects on every operation, and a single long of millionths overflows on long
series. Storing whole units and millionths in separate longs is as exact as the former and nearly as fast as the latter.
The rare value that is too large for this goes into a separate component, so that any finite double can be summed: a
decimal up to 10^22, and beyond that a double, whose sums are subject to normal floating-point rounding.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, rint, when

from tapemill.functions.numbers import to_decimal6
from tapemill.schemas import EXACT_TYPE

_MILLION = 1_000_000
_MAX_LONG = 2**63 - 1

# Below this magnitude a double differs from its decimal representation by less than 1e-8, and a long can hold the sum
# of 90 billion such values.
_LARGE_VALUE_THRESHOLD = 1e8

# The largest values are scaled down by this factor so that their sums stay finite.
_LARGE_VALUE_UNIT = 2.0**64


def _null_safe_subtract(value: Column, other: Column) -> Column:
    return coalesce(value - other, value, -other)


@dataclass(frozen=True)
class FixedPoint:
    """A number represented as ``units + millionths / 1,000,000 + wide + huge * 2^64``.

    After summing, ``millionths`` may exceed one unit. ``wide`` and ``huge`` are null unless a large value is involved.
    """

    units: Column
    millionths: Column
    wide: Column
    huge: Column

    @classmethod
    def rounded(cls, column: str) -> "FixedPoint":
        """Round a double like ``to_decimal6``, falling back to it only near a tie, where the decimal digits matter."""
        number = col(column)
        is_in_range = F.abs(number) < _LARGE_VALUE_THRESHOLD
        units = number.try_cast("long")
        fraction = (number - units) * _MILLION
        is_unambiguous = F.abs(fraction - rint(fraction)) < 0.45
        exact_millionths = ((to_decimal6(number) - units) * _MILLION).cast("long")
        return cls(
            when(is_in_range, units).otherwise(0),
            when(~is_in_range, 0)
            .when(is_unambiguous, rint(fraction).cast("long"))
            .otherwise(exact_millionths),
            when(~is_in_range, number.try_cast(EXACT_TYPE)),
            when(
                ~is_in_range & number.try_cast(EXACT_TYPE).isNull(),
                number / _LARGE_VALUE_UNIT,
            ),
        )

    @classmethod
    def named(cls, name: str) -> "FixedPoint":
        """Reference a number that was added to a DataFrame with ``columns(name)``."""
        return cls(*(col(f"{name}_{field.name}") for field in fields(cls)))

    def columns(self, name: str) -> dict[str, Column]:
        return {f"{name}_{component}": value for component, value in vars(self).items()}

    def each(
        self,
        linear_fn: Callable[[Column], Column],
        large_value_fn: Callable[[Column], Column] | None = None,
    ) -> "FixedPoint":
        """Apply a linear operation (e.g. sum) per component; ``wide`` and ``huge`` use ``large_value_fn`` if given."""
        large_value_fn = large_value_fn or linear_fn
        return FixedPoint(
            linear_fn(self.units),
            linear_fn(self.millionths),
            large_value_fn(self.wide),
            large_value_fn(self.huge),
        )

    def __sub__(self, other: "FixedPoint") -> "FixedPoint":
        large_components = _null_safe_subtract(
            self.wide, other.wide
        ), _null_safe_subtract(self.huge, other.huge)
        return FixedPoint(
            self.units - other.units,
            self.millionths - other.millionths,
            *large_components,
        )

    def __mul__(self, factor: int) -> "FixedPoint":
        return self.each(lambda component: component * factor)

    def _with_wide(self) -> Column:
        return self.wide + self.units + self.millionths.cast("decimal(19,0)") / _MILLION

    def __truediv__(self, divisor: int) -> Column:
        """Return the quotient as a double. Dividing integers rounds only once, so equal quotients are equal doubles."""
        in_range_quotient = (self.units * float(_MILLION) + self.millionths) / (
            divisor * _MILLION
        )
        quotient_without_huge = coalesce(
            self._with_wide().cast("double") / divisor, in_range_quotient
        )
        return quotient_without_huge + coalesce(
            self.huge / divisor * _LARGE_VALUE_UNIT, lit(0.0)
        )

    def __floordiv__(self, divisor: int) -> Column:
        """Return the integer quotient of a non-negative number, capped at the maximum long value."""
        whole_units = self.units + call_function("div", self.millionths, lit(_MILLION))
        return (
            when(
                self.wide.isNull() & self.huge.isNull(),
                call_function("div", whole_units, lit(divisor)),
            )
            .when(self / divisor > 0.999_999 * _MAX_LONG, _MAX_LONG)
            .when(self.huge > 0, (self / divisor).cast("long"))
            .otherwise(
                call_function(
                    "div", coalesce(self._with_wide(), whole_units), lit(divisor)
                )
            )
        )

    def to_double(self) -> Column:
        return self / 1
