"""Clean and join the raw panel and city weather data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, trunc

from panelcast.functions.numbers import finite, parse_number
from panelcast.functions.text import normalize_name
from panelcast.operators.dedup import deduplicate_by_key
from panelcast.operators.series import repartition_by_row_count
from panelcast.sources.tables import AMOUNT_COLUMNS, MEASURES

LOCATION_DAY_KEY = ["location_id", "obs_date"]
CITY_DAY_KEY = ["city_id", "obs_date"]
LOW_COVERAGE_PCT = 90.0


def parse_amounts(panel: DataFrame) -> DataFrame:
    """Convert both amount columns from string or numeric types to finite doubles."""
    dtypes = dict(panel.dtypes)
    return panel.withColumns(
        {
            name: (
                parse_number(name)
                if dtypes[name] == "string"
                else finite(col(name).cast("double"))
            )
            for name in AMOUNT_COLUMNS
        }
    )


def clean_panel(raw_panel: DataFrame) -> DataFrame:
    """Parse amounts and keep the first row per location and day, with the key's row count in ``n_copies``.

    Rows with a null location or date, such as CSV footers, are dropped.
    """
    valid_df = raw_panel.filter("location_id IS NOT NULL AND obs_date IS NOT NULL")
    parsed_df = parse_amounts(
        valid_df.select(*LOCATION_DAY_KEY, "row_id", "city_id", *AMOUNT_COLUMNS)
    )
    return deduplicate_by_key(
        parsed_df, LOCATION_DAY_KEY, "row_id", n_copies=expr("count(*)")
    )


def distinct_location_days(raw_panel: DataFrame) -> DataFrame:
    return raw_panel.select(*LOCATION_DAY_KEY).distinct()


def clean_weather(raw_weather: DataFrame) -> DataFrame:
    """Keep the first row per city and day, set non-finite measures to null and normalize the city name."""
    deduped_df = deduplicate_by_key(
        raw_weather.select(*CITY_DAY_KEY, "row_id", "city", *MEASURES),
        CITY_DAY_KEY,
        "row_id",
    )
    return deduped_df.withColumns(
        {"city": normalize_name("city"), **{name: finite(name) for name in MEASURES}}
    )


def filter_weather_to_panel_cities(weather: DataFrame, panel: DataFrame) -> DataFrame:
    return weather.join(panel.select("city_id").distinct(), "city_id", "left_semi")


def join_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join the weather measures on city and day. ``weather`` must have one row per join key."""
    measures_df = weather.selectExpr(
        *CITY_DAY_KEY, *MEASURES, "true AS has_weather_row"
    )
    return df.join(measures_df, CITY_DAY_KEY, "left").fillna(False, ["has_weather_row"])


def merge_raw_weather(
    raw_panel: DataFrame, raw_weather: DataFrame, n_rows: int = 0
) -> DataFrame:
    """Left join the raw panel to the raw weather on city and day, preserving duplicates on both sides.

    Rows are partitioned by city and month, so a location's days are co-located and its repeated strings compress well.
    ``n_rows``, if known, is the combined row count of both inputs. It limits the task count and enables a shuffle
    hash join, which avoids a sort.
    """

    def repartition_by_city_month(df: DataFrame) -> DataFrame:
        return repartition_by_row_count(
            df.withColumn("_month", trunc("obs_date", "month")),
            n_rows,
            "city_id",
            "_month",
        )

    weather = repartition_by_city_month(
        raw_weather.select(
            *CITY_DAY_KEY, *(finite(name).alias(name) for name in MEASURES), "city"
        )
    )
    weather = weather.withColumnsRenamed(
        {"city_id": "_city_id", "obs_date": "_obs_date", "_month": "_weather_month"}
    )
    # Use datediff: date equality would become a third join key and make Spark reshuffle both sides by day.
    join_condition = expr(
        "city_id = _city_id AND _month = _weather_month AND datediff(obs_date, _obs_date) = 0"
    )
    joined_df = repartition_by_city_month(raw_panel).join(
        weather.hint("shuffle_hash") if n_rows else weather, join_condition, "left"
    )
    return joined_df.select(*raw_panel.columns, *MEASURES, "city")


def weather_coverage(
    raw_panel: DataFrame,
    raw_weather: DataFrame,
    low_coverage_pct: float = LOW_COVERAGE_PCT,
) -> DataFrame:
    """Report, per city, how many rows of ``merge_raw_weather`` have a mean temperature.

    Both sides are pre-aggregated per city and day and their counts multiplied, which avoids a many-to-many join.
    """
    panel_counts = (
        raw_panel.filter("city_id IS NOT NULL")
        .groupBy(*CITY_DAY_KEY)
        .agg(expr("count(*) AS n_lines"))
    )
    weather_counts = raw_weather.groupBy(*CITY_DAY_KEY).agg(
        expr("count(*) AS n_matches"), count(finite("temp_mean")).alias("n_measured")
    )
    return (
        panel_counts.join(weather_counts, CITY_DAY_KEY, "left")
        .groupBy("city_id")
        .agg(
            expr("sum(n_lines * coalesce(n_matches, 1)) AS n_total"),
            expr("sum(n_lines * coalesce(n_measured, 0)) AS n_with_weather"),
            expr("min(obs_date) AS first_date"),
            expr("max(obs_date) AS last_date"),
        )
        .withColumn("weather_coverage_pct", expr("100D * n_with_weather / n_total"))
        .withColumn("is_low", col("weather_coverage_pct") < low_coverage_pct)
    )


def table_counts(panel: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the row count and distinct city count of each input."""
    counts = ("count(*) AS n_rows", "count(DISTINCT city_id) AS n_cities")
    return panel.selectExpr("'panel' AS input_name", *counts).unionByName(
        weather.selectExpr("'weather' AS input_name", *counts)
    )
