"""Column expressions for text processing, and helpers for adding columns and constants to a query plan."""

import json
import string
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches every whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def drop_first(items: Column, n: int) -> Column:
    """Return the array without its first ``n`` elements."""
    return F.slice(items, n + 1, size(items))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, which unlike ``/`` is exact for all long values."""
    return call_function("div", dividend, lit(divisor))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: func(x))[0]


def create_lookup_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a lookup table of settings, such as templates, that executors can read without a Python worker."""
    parsed = from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing existing columns of the same name."""
    temp_name = unique_column_name(df, "results")
    # The generator stops the optimizer from inlining the expression into every filter and column that uses a field.
    struct_df = df.withColumn(temp_name, explode(array(struct_col)))
    return struct_df.withColumns(
        {
            field: col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
