"""Compare each query that has an exact result with its reference SQL, on both typical and edge-case data."""

import pytest

from panelcast.queries import (
    accuracy,
    accuracy_sql,
    extraction,
    extraction_sql,
    features,
    features_sql,
    panel,
    panel_sql,
    stations,
    stations_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    extraction.eligible_locations: extraction_sql.ELIGIBLE_LOCATIONS,
    extraction.city_dimension: extraction_sql.CITY_DIMENSION,
    extraction.eligible_shifts: extraction_sql.ELIGIBLE_SHIFTS,
    extraction.scan_shift_facts: extraction_sql.SHIFT_FACTS,
    extraction.daily_totals: extraction_sql.DAILY_TOTALS,
    extraction.sales_days: extraction_sql.SALES_DAYS,
    extraction.net_event_amounts: extraction_sql.NET_EVENT_AMOUNTS,
    extraction.extract_panel: extraction_sql.DENSE_PANEL,
    extraction.extract_incremental_merge: extraction_sql.MERGED_DAILY_TOTALS,
    extraction.weekly_baseline_from_facts: extraction_sql.WEEKLY_BASELINE,
    extraction.features_from_source: extraction_sql.FEATURES_FROM_SOURCE,
    stations.parse_station_reports: stations_sql.REPORT_CELLS,
    stations.harmonize_wide_reports: stations_sql.WIDE_REPORT_DAYS,
    stations.pivot_long_reports: stations_sql.LONG_REPORT_DAYS,
    stations.station_daily_weather: stations_sql.STATION_DAYS,
    stations.station_valid_cells: stations_sql.STATION_VALID_CELLS,
    stations.weather_refresh_upsert: stations_sql.STATION_DAY_CHANGES,
    stations.parse_station_geojson: stations_sql.CATALOG_STATIONS,
    stations.parse_station_listing: stations_sql.LISTED_STATIONS,
    stations.geocode_cities: stations_sql.GEOCODED_CITIES,
    stations.override_stations: stations_sql.PINNED_STATIONS,
    stations.stations_within_radius: stations_sql.STATIONS_WITHIN_RADIUS,
    stations.stations_within_box: stations_sql.STATIONS_WITHIN_BOX,
    stations.shortlist_stations: stations_sql.STATION_SHORTLISTS,
    stations.resolve_station: stations_sql.CHOSEN_STATIONS,
    stations.build_city_weather: stations_sql.CITY_WEATHER,
    stations.ingest_weather: stations_sql.INGESTION_SUMMARY,
    stations.write_city_weather: stations_sql.CITY_WEATHER_MANIFEST,
    panel.table_counts: panel_sql.TABLE_COUNTS,
    panel.weather_coverage_check: panel_sql.WEATHER_COVERAGE,
    panel.clean_panel: panel_sql.CLEAN_PANEL,
    panel.weather_for_panel_cities: panel_sql.WEATHER_FOR_PANEL_CITIES,
    panel.join_weather: panel_sql.JOINED_WEATHER,
    panel.fill_weather_gaps: panel_sql.FILLED_WEATHER,
    panel.fill_weather_gaps_literal: panel_sql.ROW_ORDER_FILLED_WEATHER,
    panel.impute_by_ratio: panel_sql.IMPUTED_PANEL,
    panel.tip_rate_summary: panel_sql.TIP_RATE_SUMMARY,
    panel.global_tip_rate: panel_sql.GLOBAL_TIP_RATE,
    panel.prepare_panel: panel_sql.PREPARED_PANEL,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.rolling_features: features_sql.ROLLING_FEATURES,
    features.series_count: features_sql.SERIES_COUNT,
    features.city_day_mean: features_sql.CITY_DAY_MEAN,
    features.global_day_mean: features_sql.GLOBAL_DAY_MEAN,
    features.fallback_baseline: features_sql.FALLBACK_BASELINE,
    features.fallback_baseline_literal: features_sql.ROW_LAGGED_BASELINE,
    features.assemble_features: features_sql.FEATURE_TABLE,
    features.feature_profile: features_sql.FEATURE_PROFILE,
    features.append_daily_features: features_sql.APPENDED_FEATURES,
    features.recursive_baseline_forecast: features_sql.RECURSIVE_BASELINE_FORECAST,
    features.open_day_rolling: features_sql.OPEN_DAY_ROLLING,
    features.open_day_fallback: features_sql.OPEN_DAY_FALLBACK,
    features.open_week_features: features_sql.OPEN_WEEK_FEATURES,
    features.split_by_time: features_sql.SPLIT_BY_TIME,
    features.fit_id_codes: features_sql.ID_CODES,
    features.apply_id_codes: features_sql.APPLIED_ID_CODES,
    features.standardize_features: features_sql.STANDARDIZED_FEATURES,
    accuracy.daily_metrics: accuracy_sql.DAILY_METRICS,
    accuracy.weekly_rollup: accuracy_sql.WEEKLY_ROLLUP,
    accuracy.weekly_metrics: accuracy_sql.WEEKLY_METRICS,
    accuracy.location_performance_report: accuracy_sql.LOCATION_PERFORMANCE,
    accuracy.best_worst_locations: accuracy_sql.BEST_WORST_LOCATIONS,
    accuracy.relative_error_outliers: accuracy_sql.RELATIVE_ERROR_OUTLIERS,
    accuracy.comparison_series: accuracy_sql.COMPARISON_SERIES,
    accuracy.paired_residuals: accuracy_sql.PAIRED_RESIDUALS,
    accuracy.residual_report: accuracy_sql.RESIDUAL_SUMMARY,
    accuracy.error_by_openness: accuracy_sql.ERROR_BY_OPENNESS,
    accuracy.error_by_weather: accuracy_sql.ERROR_BY_WEATHER,
    accuracy.compare_baselines: accuracy_sql.BASELINE_COMPARISON,
}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_result_matches_sql(spark, request, capsys, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]
