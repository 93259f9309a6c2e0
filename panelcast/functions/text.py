"""Name normalization and CSV line parsing."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from unicodedata import category

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from panelcast.functions import ColumnOrName

# Unicode whitespace, as regex classes and as literal characters.
SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
_SPACE_CHARACTERS = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if category(c).startswith("Z")
)

# Matches one CSV field and its trailing comma. Quotes only escape commas when they enclose the whole field.
_CSV_FIELD_PATTERN = rf'{SPACE}*+("(?:[^"]++|"")*+"|[^,]*?){SPACE}*+,'
_QUOTED_CONTENT_PATTERN = rf'(?s)^"{SPACE}*+(.*?){SPACE}*+"\z'


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` does not remove tabs or line breaks."""
    return btrim(text, lit(_SPACE_CHARACTERS))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name for comparison."""
    return lower(trim(name))


def lookup_name(name: ColumnOrName) -> Column:
    """Normalize a place name for gazetteer lookup, keeping only ASCII letters, digits, whitespace and hyphens."""
    return normalize_name(regexp_replace(name, rf"[^a-zA-Z0-9{SPACE}-]", ""))


def snake_case(name: ColumnOrName) -> Column:
    """Apply ``normalize_name`` and replace each space with an underscore."""
    return replace(normalize_name(name), lit(" "), lit("_"))


def slug(name: ColumnOrName) -> Column:
    """Convert a name to a path-safe slug: "St. Vell's" becomes ``st__vell_s``."""
    return regexp_replace(snake_case(name), "[^a-z0-9_]+", "_")


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(substring) for substring in substrings))


def has_open_quote(line: Column) -> Column:
    """Check whether a CSV line ends inside a quoted field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted, trimmed fields."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(fields)


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, _QUOTED_CONTENT_PATTERN, 1), lit('""'), lit('"')
    )
    return when(field.like('"%"'), content).otherwise(field)
