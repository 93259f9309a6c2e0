"""Property tests for operators whose output cannot be checked against a single fixed table."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from panelcast.operators.features import FEATURES, assemble_features
from panelcast.operators.panel import LOCATION_DAY_KEY
from panelcast.operators.rolling import add_rolling_features
from panelcast.operators.splits import split_at_random
from panelcast.queries import accuracy, accuracy_sql, features, panel, panel_sql
from panelcast.queries.shared import load_daily_weather, load_imputed_panel
from tests.comparison import (
    assert_same_rows,
    compute_reference_loss,
    collect_sorted_rows,
    run_sql,
)

SERIES_SCHEMA = "location_id bigint, obs_date date, daily_tips double"
START_DATE = date(2020, 1, 1)


@pytest.fixture(scope="module")
def imputed(spark, awkward_dir):
    return load_imputed_panel(spark, awkward_dir).select(
        *LOCATION_DAY_KEY, "city_id", "daily_tips"
    )


def test_ewma_matches_pandas_on_multi_year_series(frame):
    rng = random.Random(1)
    tips = [
        None if rng.random() < 0.1 else rng.choice([0, 1e12, rng.uniform(-50, 500)])
        for _ in range(3000)
    ]
    rolling_df = add_rolling_features(
        frame(
            SERIES_SCHEMA,
            [(1, START_DATE + timedelta(days=n), y) for n, y in enumerate(tips)],
        )
    )
    expected = (
        pd.Series(tips, dtype=float)
        .shift()
        .ewm(alpha=0.3, adjust=False, ignore_na=True)
        .mean()
    )
    actual = np.array(
        [value for _, value in collect_sorted_rows(rolling_df, "obs_date", "ewma_03")],
        float,
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_features_do_not_leak_same_day_or_future_tips(spark, awkward_dir, imputed):
    weather_df = load_daily_weather(spark, awkward_dir)
    cutoff_date = date(2025, 5, 27)
    perturbed_df = imputed.withColumn(
        "daily_tips", col("daily_tips") + (col("obs_date") >= cutoff_date).cast("int")
    )
    before_df, after_df = (
        assemble_features(df, weather_df)
        .where(col("obs_date") <= cutoff_date)
        .select(*LOCATION_DAY_KEY, *FEATURES)
        for df in (imputed, perturbed_df.repartition(5))
    )
    assert_same_rows(after_df, before_df)


def test_random_split_has_exact_sizes_regardless_of_partitioning(frame):
    df = frame(
        SERIES_SCHEMA,
        [
            (size, START_DATE + timedelta(days=n), 0)
            for size in (6, 7, 20, 30)
            for n in range(size)
        ],
    )
    split_df = split_at_random(df)
    sizes_df = (
        split_df.groupBy("n_rows")
        .pivot("data_split", ["test", "val", "train"])
        .count()
        .fillna(0)
    )
    assert collect_sorted_rows(sizes_df) == [
        (6, 0, 0, 6),
        (7, 1, 1, 5),
        (20, 3, 3, 14),
        (30, 4, 4, 22),
    ]
    assert (
        collect_sorted_rows(split_at_random(df.repartition(3)))
        == collect_sorted_rows(split_df)
        != collect_sorted_rows(split_at_random(df, seed=1))
    )


def test_random_split_ignores_time_and_differs_between_locations(spark, medium_dir):
    split_pdf = (
        features.split_by_series(spark, medium_dir)
        .toPandas()
        .sort_values(LOCATION_DAY_KEY)
    )
    is_first_half = split_pdf.groupby("location_id").cumcount() < split_pdf.n_rows / 2
    assert is_first_half.groupby(split_pdf.data_split).mean().between(0.45, 0.55).all()
    assert split_pdf.groupby("obs_date").data_split.nunique().min() > 1


def _assert_approx_quantile(
    actual: float, values: pd.Series, probability: float
) -> None:
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(math.floor((probability - 0.001) * n), 1)
    max_rank = min(math.ceil((probability + 0.001) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= actual <= sorted_values[max_rank - 1]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_medians_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT city_id::VARCHAR AS city, tip_rate FROM ({panel_sql.IMPUTED_PANEL}) WHERE tip_rate IS NOT NULL"
    rates_pdf = run_sql(sql, data_dir).to_pandas()
    rates_by_group = {
        "all": rates_pdf.tip_rate,
        **dict(list(rates_pdf.groupby("city").tip_rate)),
    }
    medians = collect_sorted_rows(panel.approx_tip_rate_medians(spark, data_dir))
    assert [row[:2] for row in medians] == sorted(
        (key, len(values)) for key, values in rates_by_group.items()
    )
    for key, _, median in medians:
        _assert_approx_quantile(median, rates_by_group[key], 0.5)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_error_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions_pdf = (
        run_sql(accuracy_sql.LOGGED_PREDICTIONS, data_dir)
        .to_pandas()
        .dropna(subset="e")
    )
    quantiles = collect_sorted_rows(accuracy.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (split, pct) for split in ("test", "val") for pct in (5, 25, 50, 75, 95)
    ]
    for split, pct, n_rows, value in quantiles:
        residuals = -predictions_pdf.e[predictions_pdf.data_split == split]
        assert n_rows == len(residuals)
        _assert_approx_quantile(value, residuals, pct / 100)


def _find_min_loss(errors: np.ndarray) -> float:
    """Return the minimum loss over constant bias corrections using ternary search, which only assumes convexity."""
    low, high = -errors.max() - 5, -errors.min() + 5
    for _ in range(120):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (low, right)
            if compute_reference_loss(errors + left, 0)
            < compute_reference_loss(errors + right, 0)
            else (left, high)
        )
    return compute_reference_loss(errors + low, 0)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_bias_correction_minimizes_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions_pdf = (
        run_sql(accuracy_sql.LOGGED_PREDICTIONS, data_dir)
        .to_pandas()
        .dropna(subset="e")
    )
    errors_by_location = (
        predictions_pdf[predictions_pdf.data_split == "val"].groupby("location_id").e
    )
    fits = collect_sorted_rows(accuracy.fit_bias_correction(spark, data_dir))
    assert [fit[:2] for fit in fits] == list(errors_by_location.size().items())
    for location_id, _, correction, loss_before, loss_after in fits:
        errors = errors_by_location.get_group(location_id).to_numpy()
        assert loss_before == pytest.approx(compute_reference_loss(errors, 0), abs=1e-9)
        assert [loss_after] * 2 == pytest.approx(
            [compute_reference_loss(errors + correction, 0), _find_min_loss(errors)],
            abs=1e-9,
        )
