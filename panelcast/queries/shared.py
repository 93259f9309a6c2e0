"""Data loaders and cutoff dates shared by the query modules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.panel import clean_panel, clean_weather
from panelcast.plans.preparation import repair_panel
from panelcast.sources.scratch import ScratchFolder
from panelcast.sources.tables import read_table

# Data from NEW_DATA_START onward is treated as new and arrives in two incremental batches, starting on these dates.
NEW_DATA_START = date(2025, 6, 1)
SECOND_INCREMENT_START = date(2025, 8, 1)


def load_observed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel(read_table(spark, data_dir, "daily_panel"))


def load_imputed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_panel(load_observed_panel(spark, data_dir)).imputed


def load_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_weather(read_table(spark, data_dir, "city_weather"))


def create_output_dir(spark: SparkSession) -> str:
    return ScratchFolder(spark, "output").path
