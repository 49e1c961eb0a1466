"""Record validation: required fields must be non-null and floating-point values finite. Nothing else is checked."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, size, struct, when
from pyspark.sql.types import StructField, StructType

from tapemill.functions.numbers import fits_money_type, is_finite
from tapemill.schemas import DOUBLE, INT, TEXT, RecordType, record


def require_columns(columns: list[str], record_type: RecordType) -> None:
    """Raise ``ValueError`` if a required column is missing, since it would otherwise be read as null in every row."""
    missing = [
        name
        for name in record_type.schema.names
        if name not in columns and name not in record_type.optional
    ]
    if missing:
        raise ValueError(
            f"The {record_type.name} input lacks the required columns {', '.join(missing)}."
        )


def _is_field_valid(field: StructField, record_type: RecordType) -> Column:
    value = col(field.name)
    has_valid_value = (
        value.isNotNull() & is_finite(value)
        if field.dataType == DOUBLE
        else value.isNotNull()
    )
    return (
        value.isNull() | has_valid_value
        if field.name in record_type.optional
        else has_valid_value
    )


def is_valid(record_type: RecordType) -> Column:
    return reduce(
        operator.and_,
        (_is_field_valid(field, record_type) for field in record_type.schema),
    )


def deduplicate_by_position(df: DataFrame, record_type: RecordType) -> DataFrame:
    """Keep one row per log position. Partial aggregation drops duplicates before the shuffle, however many exist."""
    return df.dropDuplicates([record_type.position]) if record_type.repeats else df


def dead_letter_schema(record_type: RecordType) -> StructType:
    return record(record_type.schema, field_name=TEXT, reason=TEXT, bad_fields=INT)


def dead_letters(df: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the invalid rows with all columns, plus the first invalid field, the reason and the invalid field count."""

    def build_field_error(field: StructField) -> Column:
        reason = when(col(field.name).isNull(), "missing").otherwise("not_finite")
        return when(
            ~_is_field_valid(field, record_type),
            struct(lit(field.name).alias("field_name"), reason.alias("reason")),
        )

    invalid_df = deduplicate_by_position(df.filter(~is_valid(record_type)), record_type)
    errors = col("_faults")
    return invalid_df.withColumn(
        "_faults", array_compact(array(*map(build_field_error, record_type.schema)))
    ).select(
        *df.columns,
        errors[0]["field_name"].alias("field_name"),
        errors[0]["reason"].alias("reason"),
        size(errors).alias("bad_fields"),
    )


def get_dead_letters_with_overflows(
    df: DataFrame, record_type: RecordType, price_col: str
) -> DataFrame:
    """Return dead letters plus rows whose ``price_col`` overflows the money type, for jobs using exact arithmetic."""
    overflow_df = deduplicate_by_position(
        df.filter(is_valid(record_type) & ~fits_money_type(price_col)), record_type
    )
    error_cols = {
        "field_name": lit(price_col),
        "reason": lit("money_overflow"),
        "bad_fields": lit(1),
    }
    return dead_letters(df, record_type).unionByName(
        overflow_df.withColumns(error_cols)
    )


def conform_events(
    df: DataFrame, record_type: RecordType
) -> tuple[DataFrame, DataFrame]:
    """Cast rows to the record schema and split them into valid rows and dead letters, each deduplicated by position.

    A value that cannot be cast to its declared type is treated as missing.
    """
    require_columns(df.columns, record_type)
    padded_df = df.withColumns(
        {name: lit(None) for name in record_type.optional if name not in df.columns}
    )
    typed_df = padded_df.select(
        *(col(field.name).try_cast(field.dataType) for field in record_type.schema)
    )
    return deduplicate_by_position(
        typed_df.filter(is_valid(record_type)), record_type
    ), dead_letters(typed_df, record_type)
