"""Cleaning and imputation of a raw panel, the first step of both training and scoring."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.imputation import (
    TipRates,
    fit_tip_rates,
    impute_amounts,
    tip_rate_summary,
)
from panelcast.operators.panel import LOCATION_DAY_KEY, clean_panel, clean_weather
from panelcast.operators.series import by_location
from panelcast.operators.weather_gaps import WEATHER_COLUMNS, add_filled_weather
from panelcast.session import run_concurrently
from panelcast.sources.csv_files import write_csv
from panelcast.sources.inputs import PANEL_KEYS, Source, read_panel, read_weather
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import AMOUNT_COLUMNS

PANEL_COLUMNS = (*LOCATION_DAY_KEY, "city_id", *AMOUNT_COLUMNS)


class RepairedPanel(NamedTuple):
    """A panel with one row per location and day, before and after imputation."""

    observed: DataFrame
    rates: TipRates

    @property
    def imputed(self) -> DataFrame:
        return impute_amounts(self.observed, self.rates)

    def with_stored_rates(self) -> "RepairedPanel":
        """Materialize the rates for reuse, so they are computed once and Spark can decide whether to broadcast them."""
        return self._replace(
            rates=self.rates._replace(
                by_location=materialize(self.rates.by_location, "rates")
            )
        )

    def series(self) -> DataFrame:
        """Return the imputed rows, repartitioned for per-location window functions."""
        return by_location(self.imputed, self.observed.count())

    def with_weather(self, weather: DataFrame) -> DataFrame:
        return add_filled_weather(self.imputed, weather).select(
            *PANEL_COLUMNS,
            *WEATHER_COLUMNS,
            "tip_rate",
            "imputed_sales",
            "imputed_tips",
        )

    def write(self, weather: DataFrame, out_dir: str, keep: bool = False) -> DataFrame:
        """Write ``repaired_panel`` and ``tip_rate_summary``. Return the panel, materialized if ``keep`` is set."""

        def write_panel() -> DataFrame:
            df = (
                materialize(self.with_weather(weather), "repaired")
                if keep
                else self.with_weather(weather)
            )
            write_csv(df, f"{out_dir}/repaired_panel")
            return df

        def write_rates() -> None:
            write_csv(tip_rate_summary(self.observed), f"{out_dir}/tip_rate_summary")

        return run_concurrently(weather.sparkSession, write_panel, write_rates)[0]


def materialize_panel(clean_df: DataFrame) -> DataFrame:
    """Materialize the keys and amounts of a cleaned panel, since rates, means and features each scan it."""
    return materialize(clean_df.select(*PANEL_COLUMNS), "panel")


def repair_panel(clean_df: DataFrame) -> RepairedPanel:
    observed = materialize_panel(clean_df)
    return RepairedPanel(observed, fit_tip_rates(observed))


def run_preparation(
    spark: SparkSession, panel: Source, weather: Source, out_dir: str
) -> DataFrame:
    """Write and return the deduplicated, imputed panel with weather gaps filled.

    A missing amount column is accepted and treated as all null.
    """
    raw_panel = read_panel(spark, panel, PANEL_KEYS)
    daily_weather = clean_weather(read_weather(spark, weather))
    return repair_panel(clean_panel(raw_panel)).write(daily_weather, out_dir, keep=True)
