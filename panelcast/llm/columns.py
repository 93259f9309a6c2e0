"""Text column helpers using built-in Spark expressions. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")
