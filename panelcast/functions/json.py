"""Parsing of JSON documents that may be truncated or contain values of any type."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
)

from panelcast.functions import ColumnOrName, as_column
from panelcast.functions.numbers import parse_number

# JSON values that count as false for a flag, as serialized by Spark.
_FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def parse_object(text: ColumnOrName, schema: str, allow_nan: bool = True) -> Column:
    """Parse ``text`` as a struct or map of type ``schema``, returning null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. Wrapping the text as the first element of a
    two-element array forces all of it to be well formed. ``allow_nan`` accepts NaN and Infinity as numbers.
    """
    array_json = concat(lit("["), text, lit(",null]"))
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    parsed = from_json(array_json, f"array<{schema}>", options)
    return get(
        flatten(F.filter(array(parsed), lambda elements: size(elements) == 2)), 0
    )


def may_be_objects(
    text: ColumnOrName, extract_values: Callable[[Column], Column]
) -> Column:
    """Return a flag per string that ``extract_values`` extracts from ``text``: false if it cannot be a non-empty object.

    Once extracted, a string containing encoded JSON is indistinguishable from an object. Its quotes were escaped, though,
    so masking all escape sequences removes them. Returns null if the text has no escapes, and hence no such strings.
    """
    masked_values = extract_values(regexp_replace(text, r"\\.", "_"))
    return when(
        as_column(text).contains("\\"),
        transform(masked_values, lambda value: value.contains('"')),
    )


def parse_entry(text: ColumnOrName, schema: str) -> Column:
    return from_json(text, schema, {"allowSingleQuotes": "false"})


def variant_to_number(value: Column) -> Column:
    """Extract the number from a variant, returning null for any other type, including numeric strings."""
    return parse_number(to_json(value))


def has_truthy_flag(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Check whether any of the top-level ``keys`` of the JSON object has a truthy value."""
    any_truthy = lit(False)
    for key in keys:
        # Only a variant distinguishes "false" from false, but it cannot represent an object with duplicate keys.
        variant_json = to_json(
            parse_object(text, f"struct<`{key}`: variant>", allow_nan=False)[key]
        )
        string_value = parse_object(text, f"struct<`{key}`: string>", allow_nan=False)[
            key
        ]
        any_truthy |= ~coalesce(variant_json, string_value, lit("null")).isin(
            *_FALSY_JSON_VALUES
        )
    return any_truthy
