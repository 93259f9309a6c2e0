"""Numeric parsing for dirty text. Missing values are always null, never NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nanvl, regexp_extract_all, try_divide, when

from panelcast.functions import ColumnOrName, as_column
from panelcast.functions.text import SPACE

# Optional sign, digits with at most one decimal point, optional exponent. A plain cast also accepts "1d", "nan" and "inf".
_DECIMAL_PATTERN = rf"^{SPACE}*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+){SPACE}*+\z"
# Fast paths for the common formats, which match in half the time.
_PLAIN_DECIMAL_PATTERN = r"^-?+\d++\.?+\d*+\z"
_PLAIN_ID_PATTERN = r"^\d{1,18}+\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    # Infinity times zero is NaN. Unlike CASE WHEN, this form lets Spark evaluate an expensive ``value`` only once.
    return nanvl(value + value * 0.0, lit(None))


def parse_number(text: ColumnOrName) -> Column:
    """Parse ``text`` as a finite decimal number, returning null for anything else, such as "N/A" or "1,200"."""
    return finite(_extract_decimal_text(text).cast("double"))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a decimal string as a 64-bit id, so that "12" and "12.0" are equal. Fractional parts are truncated."""
    text = as_column(text)
    truncated = (
        _extract_decimal_text(text).try_cast("decimal(38,19)").try_cast("bigint")
    )
    return when(text.rlike(_PLAIN_ID_PATTERN), text.cast("bigint")).otherwise(truncated)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if the result is not finite."""
    return finite(try_divide(numerator, denominator))


def _extract_decimal_text(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), text).otherwise(
        get(regexp_extract_all(text, lit(_DECIMAL_PATTERN)), 0)
    )
