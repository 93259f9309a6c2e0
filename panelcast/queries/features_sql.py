"""DuckDB SQL equivalents of the queries in ``queries.features``."""

from panelcast.queries.panel_sql import (
    CLEAN_PANEL,
    FILLED_WEATHER,
    IMPUTED_PANEL,
    build_imputation_sql,
)

ROLLING_COLUMNS = "ma_7, ma_28, n_obs_7, n_obs_28, ma_dow_4, ewma_03"
FEATURE_COLUMNS = (
    "ma_7_fallback, ma_28, ewma_03, baseline, temperature, precip_mm, rain_flag, storm_flag, "
    "dow_sin, dow_cos, woy_sin, woy_cos, mon_sin, mon_cos"
)
_CYCLICAL_FEATURES = """
    sin(2 * pi() * (isodow(obs_date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(obs_date) - 1) / 7) AS dow_cos,
    sin(2 * pi() * week(obs_date) / 52) AS woy_sin, cos(2 * pi() * week(obs_date) / 52) AS woy_cos,
    sin(2 * pi() * month(obs_date) / 12) AS mon_sin, cos(2 * pi() * month(obs_date) / 12) AS mon_cos
"""


def build_rolling_sql(panel_sql: str) -> str:
    return f"""
    SELECT *,
        avg(daily_tips) OVER last_7 AS ma_7, avg(daily_tips) OVER last_28 AS ma_28,
        count(daily_tips) OVER last_7 AS n_obs_7, count(daily_tips) OVER last_28 AS n_obs_28,
        avg(daily_tips) OVER same_weekday AS ma_dow_4,
        list_reduce(
            list(daily_tips) FILTER (daily_tips IS NOT NULL) OVER earlier, lambda mean, tips: 0.7 * mean + 0.3 * tips
        ) AS ewma_03
    FROM ({panel_sql})
    WINDOW last_7 AS (PARTITION BY location_id ORDER BY obs_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        last_28 AS (PARTITION BY location_id ORDER BY obs_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
        earlier AS (PARTITION BY location_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        same_weekday AS (
            PARTITION BY location_id, isodow(obs_date) ORDER BY obs_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        )
    """


def build_daily_means_sql(panel_sql: str, by_city: bool) -> str:
    city_key, partition_clause = (
        ("city_id,", "PARTITION BY city_id") if by_city else ("", "")
    )
    return f"""
    SELECT {city_key} obs_date, avg(daily_tips) AS day_mean,
        lag(avg(daily_tips)) OVER ({partition_clause} ORDER BY obs_date) AS earlier_mean, min(location_id) AS first_id
    FROM ({panel_sql}) GROUP BY {city_key} obs_date
    """


def build_baselines_sql(rolling_sql: str, lag_by_row: bool = False) -> str:
    def build_lagged_mean_sql(alias: str) -> str:
        uses_same_day = f"location_id <> {alias}.first_id" if lag_by_row else "false"
        return f"if({uses_same_day}, {alias}.day_mean, {alias}.earlier_mean)"

    return f"""
    WITH rolled AS ({rolling_sql})
    SELECT r.*, {build_lagged_mean_sql("c")} AS city_ma_7, {build_lagged_mean_sql("g")} AS global_mean,
        coalesce(CASE WHEN n_obs_7 < 7 THEN city_ma_7 ELSE ma_7 END, global_mean) AS ma_7_fallback
    FROM rolled r
    LEFT JOIN ({build_daily_means_sql("FROM rolled", by_city=True)}) c ON r.city_id = c.city_id AND r.obs_date = c.obs_date
    JOIN ({build_daily_means_sql("FROM rolled", by_city=False)}) g ON r.obs_date = g.obs_date
    """


def build_features_sql(rolling_sql: str, filled_weather_sql: str) -> str:
    return f"""
    SELECT b.*, coalesce(ma_dow_4, ma_7_fallback) AS baseline, temperature, precip_mm, rain_flag, storm_flag,
        {_CYCLICAL_FEATURES}, coalesce(ma_7_fallback, 0) AS offset_tips
    FROM ({build_baselines_sql(rolling_sql)}) b JOIN ({filled_weather_sql}) USING (location_id, obs_date)
    """


_LOCATION_DAYS = "SELECT DISTINCT location_id, obs_date FROM daily_panel"
_PANEL_WITH_ROLLING = build_rolling_sql(IMPUTED_PANEL)
_BASELINE_COLUMNS = "city_ma_7, global_mean, ma_7_fallback"

CALENDAR_FEATURES = f"""
SELECT location_id, obs_date, (isodow(obs_date) - 1)::INT AS day_of_week, week(obs_date)::INT AS week_of_year,
    month(obs_date)::INT AS month_of_year, {_CYCLICAL_FEATURES}
FROM ({_LOCATION_DAYS})
"""

ROLLING_FEATURES = f"SELECT location_id, obs_date, daily_tips, {ROLLING_COLUMNS} FROM ({_PANEL_WITH_ROLLING})"

SERIES_COUNT = f"""
SELECT location_id, obs_date, count(daily_tips) OVER (PARTITION BY location_id) AS n_obs,
    n_obs < 7 AS needs_fallback
FROM ({CLEAN_PANEL})
"""

CITY_DAY_MEAN = f"""
SELECT * EXCLUDE (first_id) FROM ({build_daily_means_sql(IMPUTED_PANEL, by_city=True)}) WHERE city_id IS NOT NULL
"""

GLOBAL_DAY_MEAN = f"SELECT * EXCLUDE (first_id) FROM ({build_daily_means_sql(IMPUTED_PANEL, by_city=False)})"

ALL_BASELINES = build_baselines_sql(_PANEL_WITH_ROLLING)

FALLBACK_BASELINE = (
    f"SELECT location_id, obs_date, city_id, {_BASELINE_COLUMNS} FROM ({ALL_BASELINES})"
)

ROW_LAGGED_BASELINE = f"""
SELECT location_id, obs_date, city_id, {_BASELINE_COLUMNS} FROM ({build_baselines_sql(_PANEL_WITH_ROLLING, lag_by_row=True)})
"""

FEATURE_TABLE = f"""
SELECT location_id, obs_date, city_id, daily_tips, {FEATURE_COLUMNS}, offset_tips,
    daily_tips - offset_tips AS residual_tips
FROM ({build_features_sql(_PANEL_WITH_ROLLING, FILLED_WEATHER)})
"""

FEATURE_PROFILE = f"""
SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    100 * count(*) FILTER (abs(x) < 1e-9) / count(*) AS pct_zero,
    CASE WHEN n_values = 0 THEN 'missing' WHEN std_value < 1e-9 THEN 'constant'
        WHEN pct_zero > 90 THEN 'mostly_zero' ELSE 'fine' END AS verdict
FROM ({FEATURE_TABLE}) UNPIVOT INCLUDE NULLS (x FOR feature IN ({FEATURE_COLUMNS})) GROUP BY feature
"""

APPENDED_FEATURES = f"""
SELECT location_id, obs_date, obs_date >= DATE '2025-06-01' AS is_appended, daily_tips, {ROLLING_COLUMNS}
FROM ({build_rolling_sql(build_imputation_sql(CLEAN_PANEL, "obs_date < DATE '2025-06-01'"))})
"""

RECURSIVE_BASELINE_FORECAST = f"""
WITH RECURSIVE steps AS (
    SELECT location_id, 0 AS days_ahead, max(obs_date) AS obs_date, list(obs_date ORDER BY obs_date) AS dates,
        list(daily_tips ORDER BY obs_date) AS plain, list(daily_tips ORDER BY obs_date) AS weekly
    FROM ({IMPUTED_PANEL}) GROUP BY location_id
    UNION ALL
    SELECT location_id, days_ahead + 1, obs_date + 1, list_append(dates, obs_date + 1),
        list_append(plain, list_avg(list_reverse(plain)[:7])),
        list_append(weekly, coalesce(
            list_avg(list_reverse(list_filter(weekly, lambda tips, i: isodow(dates[i]) = isodow(obs_date + 1)))[:4]),
            list_avg(list_reverse(weekly)[:7])
        ))
    FROM steps WHERE days_ahead < 28
)
SELECT location_id, days_ahead, obs_date, plain[-1] AS pred_trailing, weekly[-1] AS pred_weekday
FROM steps WHERE days_ahead > 0
"""

_FORWARD_FILLED_MEANS = ", ".join(
    f"last_value({column} IGNORE NULLS) OVER so_far AS {column}"
    for column in ("ma_7", "ma_28", "ma_dow_4", "ewma_03")
)
_PANEL_WITH_OPEN_DAY_ROLLING = f"""
WITH flagged AS (SELECT *, coalesce(daily_sales, daily_tips) IS NOT NULL AS is_open FROM ({CLEAN_PANEL}))
SELECT f.*, n_obs_7, n_obs_28, {_FORWARD_FILLED_MEANS}
FROM flagged f LEFT JOIN ({build_rolling_sql("FROM flagged WHERE is_open")}) USING (location_id, obs_date)
WINDOW so_far AS (PARTITION BY location_id ORDER BY obs_date)
"""

OPEN_DAY_ROLLING = f"SELECT location_id, obs_date, is_open, {ROLLING_COLUMNS} FROM ({_PANEL_WITH_OPEN_DAY_ROLLING})"

OPEN_DAY_FALLBACK = f"""
SELECT location_id, obs_date, city_id, is_open, {_BASELINE_COLUMNS} FROM ({build_baselines_sql(_PANEL_WITH_OPEN_DAY_ROLLING)})
"""

OPEN_WEEK_FEATURES = f"""
SELECT location_id, obs_date, city_id, is_open, daily_tips, {FEATURE_COLUMNS},
    (sum(is_open::INT) OVER (PARTITION BY location_id, date_trunc('week', obs_date)))::INT AS days_open_this_week,
    100 * days_open_this_week / 7 AS pct_open_week
FROM ({build_features_sql(_PANEL_WITH_OPEN_DAY_ROLLING, FILLED_WEATHER)})
"""

SPLIT_BY_TIME = f"""
SELECT location_id, obs_date, n_rows,
    CASE WHEN place > n_rows - k THEN 'test' WHEN place > n_rows - 2 * k THEN 'val' ELSE 'train' END AS data_split
FROM (
    SELECT *, count(*) OVER (PARTITION BY location_id) AS n_rows, 15 * n_rows // 100 AS k,
        row_number() OVER (PARTITION BY location_id ORDER BY obs_date) AS place
    FROM ({_LOCATION_DAYS})
)
"""

_FIRST_SEEN_DATES = f"""
SELECT id_kind, id_value, min(obs_date) AS first_date
FROM (SELECT obs_date, location_id AS location, city_id AS city FROM ({CLEAN_PANEL}))
    UNPIVOT (id_value FOR id_kind IN (location, city))
GROUP BY ALL
"""

ID_CODES = f"""
SELECT id_kind, id_value, row_number() OVER (PARTITION BY id_kind ORDER BY id_value) - 1 AS code,
    count(*) OVER (PARTITION BY id_kind) AS n_codes
FROM ({_FIRST_SEEN_DATES})
"""

APPLIED_ID_CODES = f"""
WITH codes AS (
    SELECT id_kind, id_value, first_date >= DATE '2025-06-01' AS is_new,
        row_number() OVER (PARTITION BY id_kind ORDER BY greatest(first_date, DATE '2025-05-31'), id_value) - 1 AS code
    FROM ({_FIRST_SEEN_DATES})
)
SELECT location_id, obs_date, city_id, l.code AS loc_code, c.code AS city_code,
    l.is_new AS is_new_location, coalesce(c.is_new, false) AS is_new_city
FROM ({CLEAN_PANEL})
JOIN codes l ON l.id_kind = 'location' AND l.id_value = location_id
LEFT JOIN codes c ON c.id_kind = 'city' AND c.id_value = city_id
WHERE obs_date >= DATE '2025-06-01'
"""

_SCALED_FEATURES = ", ".join(
    f"""({column} - avg({column}) FILTER (is_train) OVER ()) / if(
        stddev_pop({column}) FILTER (is_train) OVER () < 1e-9, 1, stddev_pop({column}) FILTER (is_train) OVER ()
    ) AS {column}""" for column in FEATURE_COLUMNS.split(", ")
)
STANDARDIZED_FEATURES = f"""
SELECT location_id, obs_date, data_split, {_SCALED_FEATURES}
FROM (
    SELECT location_id, obs_date, data_split, data_split = 'train' AS is_train,
        {", ".join(f"if(isfinite({column}::DOUBLE), {column}, 0)::DOUBLE AS {column}" for column in FEATURE_COLUMNS.split(", "))}
    FROM ({FEATURE_TABLE}) JOIN ({SPLIT_BY_TIME}) USING (location_id, obs_date)
)
"""
