"""DuckDB SQL equivalents of the queries in ``queries.extraction``."""

from panelcast.queries.features_sql import (
    FEATURE_COLUMNS,
    build_baselines_sql,
    build_features_sql,
    build_rolling_sql,
)
from panelcast.queries.panel_sql import (
    build_weather_fill_sql,
    build_imputation_sql,
    build_weather_join_sql,
)
from panelcast.queries.shared_sql import (
    format_per_measure,
    trim_sql,
    build_weekly_rollup_sql,
)
from panelcast.queries.stations_sql import CITY_WEATHER

ELIGIBLE_LOCATIONS = f"""
WITH objects AS (
    SELECT location_id, if(json_valid(metadata), metadata, NULL) AS object FROM locations
), flags AS (
    SELECT location_id, arg_max(value, place) AS value FROM (
        SELECT location_id, unnest(json_keys(object)) AS name, unnest(json_extract(object, '$.*'))::VARCHAR AS value,
            generate_subscripts(json_keys(object), 1) AS place
        FROM objects WHERE json_type(object) = 'OBJECT'
    )
    WHERE name IN ('allow_event_shifts', 'is_comparison_location') GROUP BY location_id, name
)
SELECT location_id, location_name, nickname AS location_nickname,
    nullif(lower({trim_sql("city")}), '') AS location_city, province, event_location_id
FROM locations
WHERE is_active AND NOT is_simple_onboarding
    AND lower(location_name) IS DISTINCT FROM 'updated design test location'
    AND location_id NOT IN (
        SELECT location_id FROM flags
        WHERE value NOT IN ('null', 'false', '""', '[]', '{{}}') AND try_cast(value AS DOUBLE) IS DISTINCT FROM 0
    )
"""

CITY_DIMENSION = f"""
SELECT city_name, row_number() OVER (ORDER BY city_name) - 1 AS city_id
FROM (SELECT DISTINCT location_city AS city_name FROM ({ELIGIBLE_LOCATIONS}) WHERE location_city IS NOT NULL)
"""

_SHIFTS = """
SELECT shift_id, location_id, make_timestamp(epoch_us(business_date))::DATE AS obs_date,
    coalesce(
        obs_date BETWEEN DATE '2024-05-01' AND DATE '2025-09-01'
        AND NOT payments_paused AND NOT is_simple_onboarding AND shift_period = '', false
    ) AS is_counted
FROM shifts
"""

_FACTS = f"""
FROM (
    SELECT 'sales' AS fact_kind, fact_id, shift_id, net_sales AS amount, recorded_at FROM sales_facts
    UNION ALL SELECT 'tips', fact_id, shift_id, total_tips, recorded_at FROM tip_facts
) JOIN ({_SHIFTS}) USING (shift_id)
"""

_DAILY_TOTAL_COLUMNS = """
    location_id, obs_date,
    (sum(amount) FILTER (fact_kind = 'sales'))::DECIMAL(28, 4) AS daily_sales,
    (sum(amount) FILTER (fact_kind = 'tips'))::DECIMAL(28, 4) AS daily_tips,
    count(*) FILTER (fact_kind = 'sales') AS n_sales_facts, count(*) FILTER (fact_kind = 'tips') AS n_tip_facts
"""

ELIGIBLE_SHIFTS = (
    f"SELECT shift_id, location_id, obs_date FROM ({_SHIFTS}) WHERE is_counted"
)

SHIFT_FACTS = f"SELECT fact_kind, fact_id, shift_id, location_id, obs_date, amount, is_counted {_FACTS}"

DAILY_TOTALS = f"SELECT {_DAILY_TOTAL_COLUMNS} {_FACTS} WHERE is_counted GROUP BY ALL"

MERGED_DAILY_TOTALS = f"""
SELECT {_DAILY_TOTAL_COLUMNS},
    CASE WHEN bool_and(is_early) THEN 'unchanged' WHEN bool_or(is_early) THEN 'updated' ELSE 'inserted' END
        AS row_change
FROM (SELECT *, make_timestamp(epoch_us(recorded_at)) < TIMESTAMP '2025-06-01' AS is_early {_FACTS})
WHERE is_counted GROUP BY ALL
"""

SALES_DAYS = (
    f"SELECT DISTINCT obs_date {_FACTS} WHERE is_counted AND fact_kind = 'sales'"
)

NET_EVENT_AMOUNTS = f"""
WITH totals AS ({DAILY_TOTALS}), days AS (
    SELECT DISTINCT l.location_id, event_location_id, obs_date
    FROM (SELECT *, unnest([location_id, event_location_id]) AS source_id FROM ({ELIGIBLE_LOCATIONS})) l
    JOIN totals t ON t.location_id = source_id
)
SELECT d.location_id, d.obs_date,
    (own.daily_sales - coalesce(other.daily_sales, 0))::DECIMAL(28, 4) AS daily_sales,
    (own.daily_tips - coalesce(other.daily_tips, 0))::DECIMAL(28, 4) AS daily_tips,
    greatest(own.n_sales_facts, other.n_sales_facts) > 0 AS has_sales,
    greatest(own.n_tip_facts, other.n_tip_facts) > 0 AS has_tips
FROM days d
LEFT JOIN totals own ON own.location_id = d.location_id AND own.obs_date = d.obs_date
LEFT JOIN totals other ON other.location_id = d.event_location_id AND other.obs_date = d.obs_date
"""

DENSE_PANEL = f"""
SELECT location_id, obs_date, location_name, location_nickname, location_city, city_id, province,
    daily_sales, daily_tips, has_sales IS NOT TRUE AS sales_missing, has_tips IS NOT TRUE AS tips_missing
FROM (SELECT *, unnest((SELECT list(obs_date) FROM ({SALES_DAYS}))) AS obs_date FROM ({ELIGIBLE_LOCATIONS}))
LEFT JOIN ({CITY_DIMENSION}) ON city_name = location_city
LEFT JOIN ({NET_EVENT_AMOUNTS}) USING (location_id, obs_date)
"""

_NUMERIC_PANEL = f"""
SELECT location_id, obs_date, city_id, daily_sales::DOUBLE AS daily_sales, daily_tips::DOUBLE AS daily_tips
FROM ({DENSE_PANEL})
"""
_PANEL_WITH_ROLLING = build_rolling_sql(build_imputation_sql(_NUMERIC_PANEL))

WEEKLY_BASELINE = build_weekly_rollup_sql(
    f"SELECT *, coalesce(ma_7_fallback, 0) AS pred_tips FROM ({build_baselines_sql(_PANEL_WITH_ROLLING)})"
)

_WEATHER_BY_CITY_NAME = f"""
SELECT d.city_id, obs_date, {format_per_measure("{m}")}
FROM ({CITY_DIMENSION}) d
JOIN (SELECT lower({trim_sql("city_name")}) AS name, min(city_id) AS source_id FROM cities GROUP BY ALL)
    ON name = d.city_name
JOIN ({CITY_WEATHER}) w ON w.city_id = source_id
QUALIFY report_year = min(report_year) OVER (PARTITION BY d.city_id, obs_date)
"""

FEATURES_FROM_SOURCE = f"""
SELECT location_id, obs_date, city_id, daily_tips, {FEATURE_COLUMNS}, offset_tips
FROM ({build_features_sql(_PANEL_WITH_ROLLING, build_weather_fill_sql(build_weather_join_sql(_NUMERIC_PANEL, _WEATHER_BY_CITY_NAME)))})
"""
