"""Model training and scoring jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.model.config import TrainingConfig
from panelcast.model.forecast import forecast_ahead
from panelcast.model.residual_model import ResidualModel
from panelcast.model.training import fit_model
from panelcast.operators.accuracy import daily_metrics, weekly_metrics, weekly_rollup
from panelcast.operators.features import FEATURES, assemble_features, profile_features
from panelcast.operators.panel import LOCATION_DAY_KEY, clean_panel, clean_weather
from panelcast.operators.rolling import add_rolling_features
from panelcast.operators.splits import split_at_random, split_by_time
from panelcast.plans.preparation import repair_panel
from panelcast.session import run_concurrently
from panelcast.sources.csv_files import write_csv
from panelcast.sources.exports import write_metrics
from panelcast.sources.inputs import Source, read_panel, read_weather
from panelcast.sources.scratch import materialize, write_and_read_parquet

HOLDOUT_SPLITS = ("val", "test")


def materialize_features(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Materialize the keys, split, labels and features, since training and scoring both read them several times."""
    labels = ("daily_tips", "offset_tips", "residual_tips")
    return materialize(
        df.select(*LOCATION_DAY_KEY, "city_id", "data_split", *labels, *features),
        "features",
    )


def run_training(
    spark: SparkSession,
    panel: Source,
    weather: Source,
    out_dir: str,
    config: TrainingConfig = TrainingConfig(),
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Validate and read the panel and weather inputs, then run ``train_and_evaluate`` on them."""
    return train_and_evaluate(
        read_panel(spark, panel),
        read_weather(spark, weather),
        out_dir,
        config,
        checkpoint_dir,
    )


def train_and_evaluate(
    raw_panel: DataFrame,
    raw_weather: DataFrame,
    out_dir: str,
    config: TrainingConfig,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Train and evaluate the model, and return its prediction for every location and day of the panel.

    Writes the ``model`` of the best epoch, its ``loss_history`` and ``predictions``, ``metrics.json``,
    ``val_weekly`` and ``test_weekly``, and as diagnostics the ``repaired_panel``, ``tip_rate_summary`` and
    ``feature_profile``. With a ``checkpoint_dir``, an interrupted run resumes after its last completed epoch.
    """
    spark = raw_panel.sparkSession
    daily_weather = clean_weather(raw_weather)
    repaired = repair_panel(clean_panel(raw_panel)).with_stored_rates()
    # Splitting first lets the split share the rolling features' shuffle.
    split_fn = (
        split_by_time
        if config.split == "chronological"
        else partial(split_at_random, seed=config.seed)
    )
    split_df = split_fn(repaired.series(), config.test_pct, config.val_pct)
    features = materialize_features(
        assemble_features(split_df, daily_weather), config.features
    )

    fit_result, _, _ = run_concurrently(
        spark,
        lambda: fit_model(features, config, checkpoint_dir),
        lambda: repaired.write(daily_weather, out_dir),
        lambda: write_csv(
            profile_features(features, config.features), f"{out_dir}/feature_profile"
        ),
    )
    scored = fit_result.model.transform(features).select(
        *LOCATION_DAY_KEY,
        "city_id",
        "data_split",
        "daily_tips",
        "offset_tips",
        "pred_tips",
    )
    predictions, _, _ = run_concurrently(
        spark,
        lambda: write_and_read_parquet(scored, f"{out_dir}/predictions"),
        lambda: fit_result.model.write().overwrite().save(f"{out_dir}/model"),
        lambda: write_csv(
            fit_result.history_table().orderBy("epoch"), f"{out_dir}/loss_history"
        ),
    )
    _write_evaluation(predictions, config.underweight, out_dir)
    return predictions


def run_inference(
    spark: SparkSession, model_dir: str, panel: Source, weather: Source, out_dir: str
) -> DataFrame:
    """Score a panel one day ahead with a saved model, and return the daily predictions.

    Tip rates and history come from this panel alone, so it must include earlier days for a warm start.
    Writes ``daily_predictions``, ``weekly_predictions``, the ``repaired_panel`` and its ``tip_rate_summary``.
    """
    model = ResidualModel.load(model_dir)
    raw_panel = read_panel(spark, panel)
    daily_weather = clean_weather(read_weather(spark, weather))
    repaired = repair_panel(clean_panel(raw_panel)).with_stored_rates()

    def predict() -> DataFrame:
        scored = model.transform(assemble_features(repaired.series(), daily_weather))
        columns = (
            *LOCATION_DAY_KEY,
            "city_id",
            "is_new_location",
            "daily_tips",
            "offset_tips",
            "pred_tips",
        )
        predictions = materialize(scored.select(*columns), "predictions")
        write_predictions(predictions, out_dir)
        return predictions

    predictions, _ = run_concurrently(
        spark, predict, lambda: repaired.write(daily_weather, out_dir)
    )
    return predictions


def run_forecast(
    spark: SparkSession,
    model_dir: str,
    panel: Source,
    weather: Source,
    out_dir: str,
    horizon: int = 14,
) -> DataFrame:
    """Write and return the ``forecast`` for ``horizon`` days after the panel ends. ``weather`` should cover them."""
    model = ResidualModel.load(model_dir)
    raw_panel = read_panel(spark, panel)
    daily_weather = clean_weather(read_weather(spark, weather))
    repaired = repair_panel(clean_panel(raw_panel))
    origin = repaired.observed.agg(F.max("obs_date")).first()[0]
    if origin is None:
        raise ValueError("The panel has no days to forecast from.")
    forecast = forecast_ahead(
        model, add_rolling_features(repaired.imputed), daily_weather, origin, horizon
    )
    write_csv(forecast, f"{out_dir}/forecast")
    return forecast


def write_predictions(predictions: DataFrame, out_dir: str) -> None:
    daily = predictions.select(
        "location_id", "city_id", "obs_date", "daily_tips", "pred_tips"
    )
    run_concurrently(
        predictions.sparkSession,
        lambda: write_csv(daily, f"{out_dir}/daily_predictions"),
        lambda: write_csv(weekly_rollup(predictions), f"{out_dir}/weekly_predictions"),
    )


def _write_evaluation(predictions: DataFrame, underweight: float, out_dir: str) -> None:
    holdout_df = predictions.filter(col("data_split").isin(*HOLDOUT_SPLITS))
    weekly = weekly_rollup(holdout_df, by=["data_split"])

    def write_weekly_split(split: str) -> None:
        write_csv(
            weekly.filter(col("data_split") == split).drop("data_split"),
            f"{out_dir}/{split}_weekly",
        )

    metrics = daily_metrics(holdout_df, underweight=underweight), weekly_metrics(weekly)
    run_concurrently(
        predictions.sparkSession,
        partial(write_metrics, f"{out_dir}/metrics.json", *metrics),
        *(partial(write_weekly_split, split) for split in HOLDOUT_SPLITS),
    )
