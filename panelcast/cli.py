"""The command line: one subcommand per job. Without a subcommand, ``infer`` is meant."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from panelcast.functions.dates import DateRange
from panelcast.incremental.upserts import STATION_BUCKETS
from panelcast.model.config import LABELS, SPLITS, TrainingConfig
from panelcast.operators.extraction import EXTRACTION_PERIOD
from panelcast.operators.geocoding import COUNTRY
from panelcast.operators.station_reports import WEATHER_PERIOD
from panelcast.plans.end_to_end import run_all_stages
from panelcast.plans.extraction import run_extraction
from panelcast.plans.modelling import run_forecast, run_inference, run_training
from panelcast.plans.preparation import run_preparation
from panelcast.plans.reporting import (
    run_location_report,
    run_residual_comparison,
    run_residual_report,
)
from panelcast.plans.weather import (
    run_coverage_check,
    run_pin_report,
    run_weather_ingestion,
)
from panelcast.session import build_session
from panelcast.sources.database import Database
from panelcast.streaming import jobs as streams

DEFAULT_COMMAND = "infer"

Job = Callable[[SparkSession, argparse.Namespace], object]

_PATH_HELP = {
    "data": "folder of Parquet tables",
    "panel": "panel export, as CSV or Parquet",
    "weather": "folder of per-city weather files, or a Parquet table",
    "model": "folder of a saved model",
    "weekly": "weekly predictions, as CSV or Parquet",
    "actuals": "weekly actual values by location_id and week, as CSV or Parquet",
    "predictions": "weekly predicted values under the same headers, as CSV or Parquet",
    "pins": "list of city_name and station_id, for stations that are chosen by hand",
    "inbox": "folder in which Parquet files arrive",
    "sales": "folder in which sales facts arrive",
    "tips": "folder in which tip facts arrive",
    "shifts": "the shifts table",
    "history": "the panel before the stream, as CSV or Parquet",
    "out": "output folder",
}

# Maps each target table to its streaming job and the path arguments that precede the output folder.
_STREAMS = {
    "totals": (streams.stream_daily_totals, ("sales", "tips", "shifts")),
    "panel": (streams.stream_panel, ("inbox",)),
    "accuracy": (streams.stream_weekly_accuracy, ("inbox",)),
    "stations": (streams.stream_station_weather, ("inbox",)),
    "features": (streams.stream_rolling_features, ("inbox",)),
    "predictions": (
        streams.stream_predictions,
        ("inbox", "history", "weather", "model"),
    ),
}
# These streams append days, so their input files cannot be split into arbitrary micro-batches.
_APPEND_ONLY_STREAMS = ("features", "predictions")


def main(argv: Sequence[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv.insert(0, DEFAULT_COMMAND)
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    options.job(build_session(f"panelcast {options.command}"), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg in (*path_args, "out"):
            subparser.add_argument(f"--{arg}", required=True, help=_PATH_HELP[arg])
        return subparser

    extract_parser = add_command("extract", _extract)
    source_group = extract_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=_PATH_HELP["data"])
    source_group.add_argument("--jdbc-url", help="address of the operational database")
    extract_parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="file of key=value lines, such as user and password",
    )
    _add_date_range_options(extract_parser, EXTRACTION_PERIOD)

    weather_parser = add_command("weather", _ingest_weather, "data")
    weather_parser.add_argument(
        "--cities", help="city list to use in place of the data folder's"
    )
    weather_parser.add_argument("--pins", help=_PATH_HELP["pins"])
    weather_parser.add_argument(
        "--country", default=COUNTRY, help="where the cities lie (default: %(default)s)"
    )
    _add_date_range_options(weather_parser, WEATHER_PERIOD)

    pins_parser = add_command("pins", _check_pinned_stations, "data", "pins")
    _add_date_range_options(pins_parser, WEATHER_PERIOD)

    add_command("coverage", _check_coverage, "panel", "weather")
    add_command("prepare", _prepare, "panel", "weather")

    train_parser = add_command("train", _train, "panel", "weather")
    train_parser.add_argument(
        "--checkpoints",
        help="folder in which each epoch is saved, and from which a run resumes",
    )
    _add_training_options(train_parser)

    add_command("infer", _infer, "model", "panel", "weather")

    forecast_parser = add_command("forecast", _forecast, "model", "panel", "weather")
    forecast_parser.add_argument(
        "--days", type=int, default=14, help="how far ahead (default: %(default)s)"
    )

    add_command("report", _report, "weekly")
    add_command("compare", _compare, "actuals", "predictions")

    all_parser = add_command("all", _run_all, "data")
    _add_date_range_options(all_parser, EXTRACTION_PERIOD)
    _add_training_options(all_parser)

    _add_stream_subcommands(subparsers.add_parser("stream", help=_stream.__doc__))
    return parser


def _add_stream_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="table", required=True)
    for name, (start_stream, path_args) in _STREAMS.items():
        subparser = subparsers.add_parser(
            name, help=start_stream.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=_stream, max_files=None)
        for arg in (*path_args, "out"):
            subparser.add_argument(f"--{arg}", required=True, help=_PATH_HELP[arg])
        subparser.add_argument(
            "--interval",
            help="such as '10 minutes'; without it, stop after catching up",
        )
        if name not in _APPEND_ONLY_STREAMS:
            subparser.add_argument(
                "--max-files", type=int, help="the most files to take into one batch"
            )
    subparsers.choices["stations"].add_argument(
        "--buckets",
        type=int,
        default=STATION_BUCKETS,
        help="partitions of the stored table (default: %(default)s)",
    )


def _add_date_range_options(
    parser: argparse.ArgumentParser, default: DateRange
) -> None:
    for name, day in (("first", default.first), ("last", default.last)):
        parser.add_argument(
            f"--{name}-day",
            type=date.fromisoformat,
            default=day,
            help="default: %(default)s",
        )


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    defaults = TrainingConfig()
    parser.add_argument(
        "--epochs", type=int, default=defaults.epochs, help="default: %(default)s"
    )
    parser.add_argument(
        "--underweight",
        type=float,
        default=defaults.underweight,
        help="factor on the loss of under-predictions (default: %(default)s)",
    )
    parser.add_argument(
        "--target-mode", choices=list(LABELS), default=defaults.target_mode
    )
    parser.add_argument(
        "--split",
        choices=SPLITS,
        default=defaults.split,
        help="which of a location's days to hold out",
    )
    for name, pct in (("val", defaults.val_pct), ("test", defaults.test_pct)):
        parser.add_argument(
            f"--{name}-pct",
            type=int,
            default=pct,
            help="share of the days (default: %(default)s)",
        )
    parser.add_argument(
        "--seed", type=int, default=defaults.seed, help="default: %(default)s"
    )
    parser.add_argument(
        "--shards",
        type=int,
        help="parts trained side by side (default: by the number of rows)",
    )


def _period(options: argparse.Namespace) -> DateRange:
    return DateRange(options.first_day, options.last_day)


def _build_training_config(options: argparse.Namespace) -> TrainingConfig:
    return TrainingConfig(
        epochs=options.epochs,
        underweight=options.underweight,
        target_mode=options.target_mode,
        split=options.split,
        val_pct=options.val_pct,
        test_pct=options.test_pct,
        seed=options.seed,
        n_shards=options.shards,
    )


def _build_database(options: argparse.Namespace) -> Database:
    lines = (
        options.jdbc_properties.read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return Database(
        options.jdbc_url, {key.strip(): value.strip() for key, value in pairs}
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the panel from the operational tables."""
    run_extraction(
        spark, options.data or _build_database(options), options.out, _period(options)
    )


def _ingest_weather(spark: SparkSession, options: argparse.Namespace) -> None:
    """Choose a station for each city and publish its daily weather."""
    run_weather_ingestion(
        spark,
        options.data,
        options.out,
        _period(options),
        options.cities,
        options.pins,
        options.country,
    )


def _check_pinned_stations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report for each city whether its pinned station holds, and which station it ends up with."""
    run_pin_report(spark, options.data, options.pins, options.out, _period(options))


def _check_coverage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report how much of each city's panel has weather."""
    run_coverage_check(spark, options.panel, options.weather, options.out)


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """De-duplicate and impute the panel, and add its weather."""
    run_preparation(spark, options.panel, options.weather, options.out)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and evaluate the model."""
    run_training(
        spark,
        options.panel,
        options.weather,
        options.out,
        _build_training_config(options),
        options.checkpoints,
    )


def _infer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the days of a panel with a saved model."""
    run_inference(spark, options.model, options.panel, options.weather, options.out)


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast the days after a panel's end with a saved model."""
    run_forecast(
        spark, options.model, options.panel, options.weather, options.out, options.days
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank locations by their weekly error, and summarise their residuals."""
    run_location_report(spark, options.weekly, options.out, with_charts=True)
    run_residual_report(spark, options.weekly, options.out)


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check an earlier forecast against actual values that were delivered separately."""
    run_residual_comparison(spark, options.actuals, options.predictions, options.out)


def _run_all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all stages, from the operational tables and station files to the location report."""
    run_all_stages(
        spark,
        options.data,
        options.out,
        _build_training_config(options),
        _period(options),
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a stored table current as files arrive."""
    start_stream, path_args = _STREAMS[options.table]
    trigger_config = streams.Pace(options.interval, options.max_files)
    bucket_kwargs = {"n_buckets": options.buckets} if "buckets" in options else {}
    start_stream(
        spark,
        *(getattr(options, arg) for arg in path_args),
        options.out,
        trigger_config,
        **bucket_kwargs,
    ).query.awaitTermination()
