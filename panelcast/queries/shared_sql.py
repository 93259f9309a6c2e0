"""DuckDB expression builders shared by the SQL query modules."""

WHITESPACE_PATTERN = r"[\s\pZ\x0B\x85]"
MEASURES = ("temp_max", "temp_min", "temp_mean", "precip_mm")


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def finite_or_null_sql(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def extract_decimal_sql(expr: str) -> str:
    return rf"nullif(regexp_extract({trim_sql(expr)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '')"


def parse_number_sql(expr: str) -> str:
    return finite_or_null_sql(f"try_cast({extract_decimal_sql(expr)} AS DOUBLE)")


def format_per_measure(template: str, separator: str = ", ") -> str:
    """Substitute each weather measure for ``{m}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("{m}", measure) for measure in MEASURES)


def build_weekly_rollup_sql(predictions_sql: str, by: str = "") -> str:
    return f"""
    SELECT {by} location_id, date_trunc('week', obs_date)::DATE AS week_start,
        coalesce(sum(daily_tips), 0) AS true_weekly, coalesce(sum(pred_tips), 0) AS pred_weekly,
        count(daily_tips) AS n_days, avg(daily_tips) AS true_avg_per_day, avg(pred_tips) AS pred_avg_per_day,
        count(daily_tips) < 5 AS is_partial_week
    FROM ({predictions_sql}) GROUP BY ALL
    """
