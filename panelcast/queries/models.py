"""Queries that train and evaluate the model."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count

from panelcast.functions.dates import week_start
from panelcast.model import experiments
from panelcast.model.config import TrainingConfig
from panelcast.model.forecast import forecast_ahead
from panelcast.model.residual_model import ResidualModel
from panelcast.model.training import Fit, fit_model
from panelcast.operators.accuracy import COMPLETE_WEEK_DAYS
from panelcast.operators.features import (
    FEATURES,
    OPEN_DAY_FEATURES,
    assemble_features,
    assemble_open_day_features,
)
from panelcast.operators.panel import LOCATION_DAY_KEY
from panelcast.operators.splits import split_at_random, split_by_time
from panelcast.plans.end_to_end import run_all_stages
from panelcast.plans.modelling import run_inference, run_training, materialize_features
from panelcast.plans.preparation import repair_panel, materialize_panel
from panelcast.queries.shared import (
    NEW_DATA_START,
    load_daily_weather,
    load_observed_panel,
    create_output_dir,
)
from panelcast.session import run_concurrently
from panelcast.sources.tables import read_table, get_table_path

# Enough epochs to compare models. Production models are trained with the default number of epochs.
SHORT_TRAINING_CONFIG = TrainingConfig(epochs=20)
BACKTEST_MONTHS = (date(2025, 6, 1), date(2025, 7, 1), date(2025, 8, 1))
FORECAST_ORIGIN = date(2025, 8, 18)

_AMOUNT_COLUMNS = ("daily_tips", "offset_tips")
_WEEKLY_ERROR_COLUMNS = ("mae_weekly_sum", "mae_weekly_avg")


def build_split_features(
    spark: SparkSession,
    data_dir: str,
    split_fn: Callable[[DataFrame], DataFrame] = split_at_random,
    before: date | None = None,
) -> DataFrame:
    """Build and materialize the feature table with split labels, using only dates earlier than ``before`` if set."""
    panel = load_observed_panel(spark, data_dir)
    repaired_panel = repair_panel(
        panel.filter(col("obs_date") < before) if before else panel
    ).with_stored_rates()
    return materialize_features(
        assemble_features(
            split_fn(repaired_panel.series()), load_daily_weather(spark, data_dir)
        )
    )


def train_and_save_historical_model(spark: SparkSession, data_dir: str) -> str:
    """Train on data before ``NEW_DATA_START``, save the model and return its directory."""
    model_dir = f"{create_output_dir(spark)}/model"
    fit_model(
        build_split_features(spark, data_dir, before=NEW_DATA_START),
        SHORT_TRAINING_CONFIG,
    ).model.save(model_dir)
    return model_dir


def fit_residual_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training, save the best model and return the per-epoch losses."""
    fit = fit_model(build_split_features(spark, data_dir), SHORT_TRAINING_CONFIG)
    fit.model.save(f"{create_output_dir(spark)}/model")
    return fit.history_table().drop("attempt")


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and return its predictions."""
    input_paths = get_table_path(data_dir, "daily_panel"), get_table_path(
        data_dir, "city_weather"
    )
    return run_training(
        spark, *input_paths, create_output_dir(spark), SHORT_TRAINING_CONFIG
    ).drop("city_id")


def chronological_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for each location's chronological holdout, with weekly error metrics per split."""
    input_paths = (
        get_table_path(data_dir, "daily_panel"),
        get_table_path(data_dir, "city_weather"),
    )
    output_dir = create_output_dir(spark)
    predictions = run_training(
        spark,
        *input_paths,
        output_dir,
        replace(SHORT_TRAINING_CONFIG, split="chronological"),
    )
    reader = spark.read.schema(
        "data_split string, n_total_weeks bigint, mae_weekly_sum double, mae_weekly_avg double"
    )
    # Small enough to broadcast: one row per holdout split.
    metrics = broadcast(
        reader.json(f"{output_dir}/metrics.json", multiLine=True).filter(
            "n_total_weeks IS NOT NULL"
        )
    )
    week_window = Window.partitionBy("location_id", "data_split", "week_start")
    return (
        predictions.join(metrics, "data_split")
        .withColumn("week_start", week_start("obs_date"))
        .withColumn(
            "is_partial_week", count("*").over(week_window) < COMPLETE_WEEK_DAYS
        )
        .select(
            *LOCATION_DAY_KEY,
            "data_split",
            *_AMOUNT_COLUMNS,
            "pred_tips",
            "week_start",
            "is_partial_week",
            *_WEEKLY_ERROR_COLUMNS,
        )
    )


def infer_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new data as a standalone panel using a model trained on the historical data."""
    new_panel = read_table(spark, data_dir, "daily_panel").filter(
        col("obs_date") >= NEW_DATA_START
    )
    model_dir = train_and_save_historical_model(spark, data_dir)
    return run_inference(
        spark,
        model_dir,
        new_panel,
        get_table_path(data_dir, "city_weather"),
        create_output_dir(spark),
    )


def forecast_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return its predictions."""
    return run_all_stages(
        spark, data_dir, create_output_dir(spark), SHORT_TRAINING_CONFIG
    )


def train_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation losses of an uninterrupted run and one resumed from a halfway checkpoint."""
    features_df = build_split_features(spark, data_dir)
    config = TrainingConfig(epochs=6)
    checkpoint_dir = create_output_dir(spark)

    def checkpoint_and_resume() -> Fit:
        fit_model(
            features_df, replace(config, epochs=config.epochs // 2), checkpoint_dir
        )
        return fit_model(build_split_features(spark, data_dir), config, checkpoint_dir)

    uninterrupted_fit, resumed_fit = run_concurrently(
        spark, lambda: fit_model(features_df, config), checkpoint_and_resume
    )
    return (
        resumed_fit.history_table()
        .join(
            uninterrupted_fit.history_table().selectExpr(
                "epoch", "val_loss AS val_loss_unbroken"
            ),
            "epoch",
        )
        .selectExpr(
            "epoch",
            "attempt",
            "n_train",
            "val_loss_unbroken",
            "val_loss AS val_loss_resumed",
            "is_best",
        )
    )


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions before and after a save/load round trip, giving the loaded model reordered columns."""
    features_df = build_split_features(spark, data_dir)
    model_dir = f"{create_output_dir(spark)}/model"
    model = fit_model(features_df, TrainingConfig(epochs=2)).model
    model.save(model_dir)
    scored_df = model.transform(features_df).selectExpr(
        *LOCATION_DAY_KEY,
        "city_id",
        "offset_tips",
        "pred_tips AS pred_before",
        *reversed(FEATURES),
    )
    rescored_df = ResidualModel.load(model_dir).transform(scored_df)
    return rescored_df.selectExpr(
        *LOCATION_DAY_KEY, "offset_tips", "pred_before", "pred_tips AS pred_after"
    )


def export_id_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the learned location and city embeddings to Parquet, partitioned by ``id_kind``, and read them back."""
    embeddings_dir = f"{create_output_dir(spark)}/id_vectors"
    embeddings = fit_model(
        build_split_features(spark, data_dir), SHORT_TRAINING_CONFIG
    ).model.coded_vectors()
    embeddings.write.partitionBy("id_kind").parquet(embeddings_dir)
    return spark.read.parquet(embeddings_dir).select(*embeddings.columns)


def underweight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the chronological holdout using neutral, default and strong underprediction penalties."""
    penalties = {
        "pred_even": 1.0,
        "pred_default": SHORT_TRAINING_CONFIG.underweight,
        "pred_strong": 3.0,
    }
    scored_df = experiments.sweep_underweight(
        build_split_features(spark, data_dir, split_by_time),
        penalties,
        SHORT_TRAINING_CONFIG,
    )
    return scored_df.select(*LOCATION_DAY_KEY, *_AMOUNT_COLUMNS, *penalties)


def weather_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the chronological holdout with and without weather features."""
    scored_df = experiments.ablate_features(
        build_split_features(spark, data_dir, split_by_time), SHORT_TRAINING_CONFIG
    )
    return scored_df.select(
        *LOCATION_DAY_KEY, *_AMOUNT_COLUMNS, "rain_flag", "pred_with", "pred_without"
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three months, scoring each with a model trained on the data before that month."""
    scored_df = experiments.backtest_months(
        build_split_features(spark, data_dir), BACKTEST_MONTHS, SHORT_TRAINING_CONFIG
    )
    return scored_df.select(
        *LOCATION_DAY_KEY, "fold_start", *_AMOUNT_COLUMNS, "pred_tips"
    )


def train_open_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on observed tips only, excluding closed days, and return its predictions."""
    observed_df = materialize_panel(load_observed_panel(spark, data_dir))
    labeled_df = assemble_open_day_features(
        observed_df, load_daily_weather(spark, data_dir)
    ).dropna(subset=["daily_tips"])
    features_df = materialize_features(split_by_time(labeled_df), OPEN_DAY_FEATURES)
    model = fit_model(
        features_df, replace(SHORT_TRAINING_CONFIG, features=OPEN_DAY_FEATURES)
    ).model
    return model.transform(features_df).select(
        *LOCATION_DAY_KEY, "data_split", *_AMOUNT_COLUMNS, "pred_tips"
    )


def forecast_days_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast from ``FORECAST_ORIGIN``, along with a flat baseline and the actuals."""
    features_df = build_split_features(
        spark, data_dir, before=FORECAST_ORIGIN + timedelta(days=1)
    )
    model = fit_model(features_df, SHORT_TRAINING_CONFIG).model
    forecast = forecast_ahead(
        model,
        features_df,
        load_daily_weather(spark, data_dir),
        FORECAST_ORIGIN,
        horizon=14,
    )
    actuals = load_observed_panel(spark, data_dir).filter(
        col("obs_date") > FORECAST_ORIGIN
    )
    return forecast.join(
        actuals.selectExpr(*LOCATION_DAY_KEY, "daily_tips AS actual_tips"),
        LOCATION_DAY_KEY,
        "left",
    ).select(*LOCATION_DAY_KEY, "days_ahead", "actual_tips", "flat_tips", "pred_tips")
