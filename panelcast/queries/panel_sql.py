"""DuckDB SQL equivalents of the queries in ``queries.panel``."""

from panelcast.queries.shared_sql import (
    finite_or_null_sql,
    parse_number_sql,
    format_per_measure,
    trim_sql,
)

_TIP_RATE = finite_or_null_sql("daily_tips / nullif(daily_sales, 0)")
_WEATHER_FLAGS = """
    coalesce(temp_mean, temp_max) AS temperature,
    coalesce(precip_mm > 1, false)::INT AS rain_flag, coalesce(precip_mm > 10, false)::INT AS storm_flag
"""


def build_imputation_sql(panel_sql: str, rate_filter: str = "true") -> str:
    """Build a query that imputes missing sales and tips, using tip rates from rows matching ``rate_filter``."""
    return f"""
    WITH rated AS (SELECT *, {_TIP_RATE} AS tip_rate FROM ({panel_sql})),
    with_rates AS (
        SELECT *, median(tip_rate) FILTER ({rate_filter}) OVER (PARTITION BY location_id) AS own_rate,
            (SELECT coalesce(median(tip_rate), 0.15) FROM rated WHERE {rate_filter}) AS overall_rate
        FROM rated
    )
    SELECT location_id, obs_date, city_id,
        CASE WHEN r.daily_sales IS NOT NULL THEN r.daily_sales
            WHEN r.daily_tips IS NULL THEN 0
            WHEN own_rate <> 0 THEN r.daily_tips / own_rate
            WHEN overall_rate <> 0 THEN r.daily_tips / overall_rate
            ELSE 0 END AS daily_sales,
        coalesce(r.daily_tips, r.daily_sales * own_rate, r.daily_sales * overall_rate, 0) AS daily_tips,
        tip_rate,
        r.daily_sales IS NULL AND r.daily_tips IS NOT NULL AS imputed_sales,
        r.daily_tips IS NULL AND r.daily_sales IS NOT NULL AS imputed_tips
    FROM with_rates r
    """


def build_weather_join_sql(panel_sql: str, weather_sql: str) -> str:
    return f"""
    SELECT location_id, obs_date, city_id, {format_per_measure("{m}")}, w.city_id IS NOT NULL AS has_weather_row
    FROM ({panel_sql}) p LEFT JOIN ({weather_sql}) w USING (city_id, obs_date)
    """


def build_weather_fill_sql(joined_sql: str, backward_fill: bool = True) -> str:
    next_value = "first_value({m} IGNORE NULLS) OVER later" if backward_fill else "NULL"
    filled_columns = format_per_measure(
        f"coalesce(last_value({{m}} IGNORE NULLS) OVER earlier, {next_value}) AS {{m}}"
    )
    return f"""
    SELECT *, {_WEATHER_FLAGS} FROM (
        SELECT location_id, obs_date, city_id, {filled_columns} FROM ({joined_sql})
        WINDOW earlier AS (PARTITION BY city_id ORDER BY obs_date),
            later AS (PARTITION BY city_id ORDER BY obs_date RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    )
    """


TABLE_COUNTS = """
SELECT 'panel' AS input_name, count(*) AS n_rows, count(DISTINCT city_id) AS n_cities FROM daily_panel
UNION ALL SELECT 'weather', count(*), count(DISTINCT city_id) FROM city_weather
"""

WEATHER_COVERAGE = f"""
SELECT city_id, count(*) AS n_total, count({finite_or_null_sql("temp_mean")}) AS n_with_weather,
    min(obs_date) AS first_date, max(obs_date) AS last_date,
    100 * n_with_weather / n_total AS weather_coverage_pct, weather_coverage_pct < 90 AS is_low
FROM daily_panel LEFT JOIN city_weather USING (city_id, obs_date)
WHERE city_id IS NOT NULL GROUP BY city_id
"""

CLEAN_PANEL = f"""
SELECT location_id, obs_date, row_id, city_id,
    {parse_number_sql("daily_sales")} AS daily_sales, {parse_number_sql("daily_tips")} AS daily_tips, count(*) OVER copies AS n_copies
FROM daily_panel WINDOW copies AS (PARTITION BY location_id, obs_date) QUALIFY row_id = min(row_id) OVER copies
"""

CLEAN_WEATHER = f"""
SELECT city_id, obs_date, row_id, lower({trim_sql("city")}) AS city, {format_per_measure(finite_or_null_sql("{m}") + " AS {m}")}
FROM city_weather QUALIFY row_id = min(row_id) OVER (PARTITION BY city_id, obs_date)
"""

WEATHER_FOR_PANEL_CITIES = f"SELECT * FROM ({CLEAN_WEATHER}) WHERE city_id IN (SELECT city_id FROM daily_panel)"

JOINED_WEATHER = build_weather_join_sql(CLEAN_PANEL, CLEAN_WEATHER)

FILLED_WEATHER = build_weather_fill_sql(JOINED_WEATHER)

ROW_ORDER_FILLED_WEATHER = f"""
WITH forward AS (
    SELECT location_id, obs_date, city_id, {format_per_measure("last_value({m} IGNORE NULLS) OVER earlier AS {m}")}
    FROM ({JOINED_WEATHER}) WINDOW earlier AS (PARTITION BY city_id ORDER BY location_id, obs_date)
), backward AS (
    SELECT location_id, obs_date, city_id, {format_per_measure("last_value({m} IGNORE NULLS) OVER later AS {m}")}
    FROM forward WINDOW later AS (ORDER BY location_id DESC, obs_date DESC)
)
SELECT *, {_WEATHER_FLAGS} FROM backward
"""

IMPUTED_PANEL = build_imputation_sql(CLEAN_PANEL)

TIP_RATE_SUMMARY = f"""
SELECT location_id, median(rate) AS tip_rate_median, avg(rate) AS tip_rate_mean,
    stddev_samp(rate) AS tip_rate_std, count(rate) AS n_rates,
    count(daily_tips) FILTER (daily_sales IS NULL) AS imputed_sales,
    count(daily_sales) FILTER (daily_tips IS NULL) AS imputed_tips
FROM (SELECT *, {_TIP_RATE} AS rate FROM ({CLEAN_PANEL})) GROUP BY location_id
"""

GLOBAL_TIP_RATE = f"""
SELECT count(*) AS n_rows, count(DISTINCT location_id) AS n_locations, count(DISTINCT city_id) AS n_cities,
    count({_TIP_RATE}) AS n_rates, coalesce(median({_TIP_RATE}), 0.15) AS global_tip_rate
FROM ({CLEAN_PANEL})
"""

PREPARED_PANEL = f"""
SELECT location_id, obs_date, p.city_id, daily_sales, daily_tips, {format_per_measure("{m}")},
    temperature, rain_flag, storm_flag, tip_rate, imputed_sales, imputed_tips
FROM ({IMPUTED_PANEL}) p JOIN ({FILLED_WEATHER}) USING (location_id, obs_date)
"""
