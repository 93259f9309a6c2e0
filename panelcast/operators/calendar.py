"""Calendar features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Encoded column prefix -> (date part column, SQL expression, period).
_CYCLICAL_FEATURES = {
    "dow": ("day_of_week", "weekday(obs_date)", 7),
    "woy": ("week_of_year", "weekofyear(obs_date)", 52),
    "mon": ("month_of_year", "month(obs_date)", 12),
}


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add weekday (Monday is 0), ISO week and month, along with their cyclical sine/cosine encodings.

    The encoding keeps the end of a cycle close to its start, e.g. December and January.
    """
    date_parts = {
        part: expr(sql_expr) for part, sql_expr, _ in _CYCLICAL_FEATURES.values()
    }
    encodings = {
        f"{prefix}_{trig_fn}": expr(f"{trig_fn}(2 * pi() * {part} / {period})")
        for prefix, (part, _, period) in _CYCLICAL_FEATURES.items()
        for trig_fn in ("sin", "cos")
    }
    return df.withColumns(date_parts).withColumns(encodings)
