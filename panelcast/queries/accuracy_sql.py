"""DuckDB SQL equivalents of the queries in ``queries.accuracy``."""

from panelcast.queries.features_sql import ALL_BASELINES
from panelcast.queries.panel_sql import CLEAN_WEATHER
from panelcast.queries.shared_sql import finite_or_null_sql, build_weekly_rollup_sql

_ERROR_METRICS = """
    count(*) AS n_rows, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    avg(if(e < 0, 1.5, 1) * abs(e)) AS asymmetric_mae, avg(e) AS bias, 100 * avg((e < 0)::INT) AS underpred_pct,
    avg(if(e < 0, 1.5, 1) * if(abs(e) < 5, e * e / 10, abs(e) - 2.5)) AS smooth_l1
"""

LOGGED_PREDICTIONS = f"""
SELECT *, pred_tips - daily_tips AS e FROM (
    SELECT DISTINCT location_id, city_id, obs_date, data_split,
        {finite_or_null_sql("daily_tips")} AS daily_tips, {finite_or_null_sql("pred_tips")} AS pred_tips
    FROM forecast_log
)
"""

DAILY_METRICS = f"SELECT data_split, {_ERROR_METRICS} FROM ({LOGGED_PREDICTIONS}) WHERE e IS NOT NULL GROUP BY ALL"

WEEKLY_ROLLUP = build_weekly_rollup_sql(LOGGED_PREDICTIONS)

WEEKLY_METRICS = f"""
SELECT data_split, count(*) AS n_total_weeks, count(*) FILTER (n_days < 5) AS n_partial_weeks,
    avg(abs(true_weekly - pred_weekly)) FILTER (n_days >= 5) AS mae_weekly_sum,
    avg(abs(true_avg_per_day - pred_avg_per_day)) FILTER (n_days >= 5) AS mae_weekly_avg
FROM ({build_weekly_rollup_sql(LOGGED_PREDICTIONS, by="data_split,")}) GROUP BY ALL
"""

LOCATION_PERFORMANCE = f"""
SELECT location_id, count(*) AS n_weeks, avg(n_days) AS avg_days_per_week,
    avg(is_partial_week::INT) AS partial_ratio,
    avg(abs(true_weekly - pred_weekly)) AS mae_weekly, avg(true_weekly) AS mean_true_weekly,
    mae_weekly / (mean_true_weekly + 1e-8) AS rel_mae_weekly,
    avg(abs(true_avg_per_day - pred_avg_per_day)) AS mae_avg_per_day,
    avg(true_avg_per_day) FILTER (pred_avg_per_day IS NOT NULL) AS mean_true_avg_day,
    mae_avg_per_day / (mean_true_avg_day + 1e-8) AS rel_mae_avg_day
FROM ({WEEKLY_ROLLUP}) GROUP BY location_id
"""

BEST_WORST_LOCATIONS = f"""
SELECT list_name,
    (row_number() OVER (
        PARTITION BY list_name ORDER BY if(list_name = 'best', 1, -1) * mae_avg_per_day, location_id
    ))::INT AS list_rank,
    location_id, mae_avg_per_day, rel_mae_avg_day, avg_days_per_week
FROM (SELECT *, unnest(['best', 'worst']) AS list_name FROM ({LOCATION_PERFORMANCE}))
WHERE mae_avg_per_day IS NOT NULL QUALIFY list_rank <= 10
"""

RELATIVE_ERROR_OUTLIERS = f"""
SELECT (row_number() OVER (ORDER BY rel_mae_avg_day DESC, location_id))::INT AS list_rank,
    location_id, 100 * rel_mae_avg_day AS rel_mae_pct, mae_avg_per_day, mean_true_avg_day
FROM ({LOCATION_PERFORMANCE}) WHERE rel_mae_avg_day IS NOT NULL QUALIFY list_rank <= 5
"""

COMPARISON_SERIES = f"""
WITH lists AS ({BEST_WORST_LOCATIONS})
SELECT location_id, week_start, true_weekly, pred_weekly, true_avg_per_day, pred_avg_per_day,
    mae_avg_per_day, 100 * rel_mae_avg_day AS rel_mae_pct, avg_days_per_week,
    location_id IN (SELECT location_id FROM lists WHERE list_name = 'best') AS is_best,
    location_id IN (SELECT location_id FROM lists WHERE list_name = 'worst') AS is_worst
FROM ({WEEKLY_ROLLUP}) JOIN ({LOCATION_PERFORMANCE}) USING (location_id)
"""

PAIRED_RESIDUALS = f"""
SELECT location_id, date_trunc('week', obs_date)::DATE AS week_start,
    sum(daily_tips) AS weekly_true, sum(pred_tips) AS weekly_pred, weekly_true - weekly_pred AS weekly_resid,
    avg(daily_tips) AS avg_per_day_true, avg(pred_tips) AS avg_per_day_pred,
    avg_per_day_true - avg_per_day_pred AS avg_per_day_resid
FROM ({LOGGED_PREDICTIONS}) GROUP BY location_id, week_start HAVING weekly_resid IS NOT NULL
"""

RESIDUAL_SUMMARY = f"""
SELECT location_id, count(*) AS n_values, avg(r) AS mean_resid, median(r) AS median_resid,
    stddev_samp(r) AS std_resid, avg(abs(r)) AS mae_resid
FROM (SELECT location_id, unnest([weekly_resid, avg_per_day_resid]) AS r FROM ({PAIRED_RESIDUALS})) GROUP BY ALL
"""

ERROR_BY_OPENNESS = f"""
SELECT location_id, week_start, n_days::INT AS days_open, 100 * n_days / 7 AS pct_open_week,
    abs(true_weekly - pred_weekly) AS abs_weekly_error
FROM ({WEEKLY_ROLLUP})
"""

ERROR_BY_WEATHER = f"""
SELECT city_id,
    CASE WHEN precip_mm > 10 THEN 'storm' WHEN precip_mm > 1 THEN 'rain' WHEN precip_mm <= 1 THEN 'dry'
        ELSE 'unknown' END AS weather_kind,
    {_ERROR_METRICS}
FROM ({LOGGED_PREDICTIONS}) LEFT JOIN ({CLEAN_WEATHER}) USING (city_id, obs_date)
WHERE e IS NOT NULL AND city_id IS NOT NULL GROUP BY ALL
"""

BASELINE_COMPARISON = f"""
SELECT predictor, date_trunc('month', obs_date)::DATE AS month_start, {_ERROR_METRICS}
FROM (
    SELECT *, if(abs(forecast - daily_tips) < 1e-9, 0, forecast - daily_tips) AS e
    FROM (SELECT *, coalesce(ma_dow_4, ma_7_fallback) AS baseline FROM ({ALL_BASELINES}) WHERE ma_7 IS NOT NULL)
        UNPIVOT (forecast FOR predictor IN (ma_7, ma_28, ewma_03, ma_7_fallback, baseline))
)
GROUP BY ALL
"""
