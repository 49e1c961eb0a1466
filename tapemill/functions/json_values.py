"""Strict parsing of untrusted JSON. Every expression returns null for invalid input instead of raising an error.

Fields whose JSON type matters are read as variants, since not all of Spark's other types can distinguish 5 from "5".
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DataType, StringType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_NUMBER_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
)

# An object whose only closing brace is at the end of the text cannot have trailing content.
_FLAT_OBJECT_PATTERN = r"\A[ \t\r\n]*+\{[^}]*+\}[ \t\r\n]*+\z"
# Matches non-string JSON values that Spark coerced into a string field. Spark quotes numbers that overflow.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*+)\z)'


def once(value: Column) -> Column:
    """Evaluate ``value`` once per row. Spark would otherwise inline it into every filter that uses it."""
    return explode(array(value))


def parse_json_object(
    text: Column | str,
    fields_ddl: str,
    extract: Callable[[Column], Column] = lambda obj: obj,
) -> Column:
    """Parse ``text`` and apply ``extract`` if it is exactly one JSON object matching the field list ``fields_ddl``.

    Spark ignores anything after the first value, so the text is wrapped as the first of two map entries. The keys
    contain the text's own hash and so cannot be forged, which exposes input that injects entries or closes the map
    early. The parser also recovers from some syntax errors, so its result is used only if it reports no corrupt record.
    """
    first_key = xxhash64(text).cast("string")
    last_key = concat(first_key, lit("."))
    wrapped = concat(
        lit('{"entries":{"'),
        first_key,
        lit('":'),
        text,
        lit(',"'),
        last_key,
        lit('":null}}'),
    )
    parsed = from_json(
        wrapped,
        f"entries map<string, struct<{fields_ddl}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(wrapper: Column) -> Column:
        has_expected_keys = map_keys(wrapper["entries"]) == array(first_key, last_key)
        document = get(map_values(wrapper["entries"]), 0)
        return when(
            wrapper["fault"].isNull() & has_expected_keys & document.isNotNull(),
            extract(document),
        )

    # Bind the result to a lambda variable so that it is parsed once but can be referenced several times.
    return transform(array(parsed), extract_if_valid)[0]


def with_json_struct(
    df: DataFrame, output_col: str, text: str, fields: Mapping[str, DataType]
) -> DataFrame:
    """Add a struct of scalar ``fields``, parsed like ``parse_json_object``. String fields accept only JSON strings.

    Most records are flat and have unambiguous strings. These take a fast path without the map wrapper or variants,
    which cost several times as much as the parsing itself.
    """
    string_fields = [
        field for field, data_type in fields.items() if data_type == StringType()
    ]
    field_types = {
        field: data_type.simpleString() for field, data_type in fields.items()
    }
    corrupt_col = "_".join([*fields, "fault"])
    fast_result = col(output_col)

    def build_ddl(overrides: Mapping[str, str]) -> str:
        return ", ".join(
            f"`{field}`: {data_type}"
            for field, data_type in {**field_types, **overrides}.items()
        )

    def convert_variants(obj: Column) -> Column:
        return struct(
            *(
                (as_text(obj[key]) if key in string_fields else obj[key]).alias(key)
                for key in fields
            )
        )

    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": corrupt_col}
    parsed = when(
        col(text).rlike(_FLAT_OBJECT_PATTERN),
        from_json(text, f"struct<{build_ddl({corrupt_col: 'string'})}>", options),
    )
    use_fast_path = fast_result.isNotNull() & fast_result[corrupt_col].isNull()
    for field in string_fields:
        use_fast_path &= fast_result[field].isNull() | ~fast_result[field].rlike(
            _MAYBE_NON_STRING_PATTERN
        )
    strict_result = parse_json_object(
        text, build_ddl(dict.fromkeys(string_fields, "variant")), convert_variants
    )
    result = when(
        use_fast_path, struct(*(fast_result[field].alias(field) for field in fields))
    ).otherwise(strict_result)
    return df.withColumn(output_col, parsed).withColumn(output_col, result)


def parse_json_array_field(
    text: Column | str, field_name: str, fields_ddl: str
) -> Column:
    """Parse an array field of a JSON object element by element, so that only invalid elements become null."""

    def extract_elements(source: Column | str) -> Column:
        return parse_json_object(source, f"{field_name}: array<string>")[field_name]

    # String elements are returned unquoted and could be mistaken for objects. With escapes masked, they cannot
    # contain quotes.
    masked_elements = extract_elements(regexp_replace(text, r'\\(?:["\\]|u0022)', "_"))
    return zip_with(
        extract_elements(text),
        masked_elements,
        lambda element, masked: when(
            masked.contains('"'), parse_json_object(element, fields_ddl)
        ),
    )


def literal(value: Column) -> Column:
    """Serialize a variant to JSON text, or return null if it is missing or a JSON null."""
    return when(~is_variant_null(value), to_json(value))


def as_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp string that includes a date, time and UTC offset."""
    return when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a double, rejecting the suffixes and hexadecimal forms that a cast would accept."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
