"""Fill missing weather values and derive weather flags."""

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, coalesce, desc, expr, last

from panelcast.operators.panel import CITY_DAY_KEY, LOCATION_DAY_KEY, join_weather
from panelcast.session import get_shuffle_partitions
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import MEASURES

# Daily precipitation above which a day is flagged as rainy or stormy, respectively.
RAIN_THRESHOLD_MM = 1.0
STORM_THRESHOLD_MM = 10.0
WEATHER_COLUMNS = (*MEASURES, "temperature", "rain_flag", "storm_flag")


def add_weather_flags(
    df: DataFrame,
    rain_mm: float = RAIN_THRESHOLD_MM,
    storm_mm: float = STORM_THRESHOLD_MM,
) -> DataFrame:
    """Add ``temperature``, ``rain_flag`` and ``storm_flag``. Null precipitation is treated as dry."""
    return df.withColumns(
        {
            "temperature": expr("coalesce(temp_mean, temp_max)"),
            "rain_flag": expr(f"if(precip_mm > {rain_mm}D, 1, 0)"),
            "storm_flag": expr(f"if(precip_mm > {storm_mm}D, 1, 0)"),
        }
    )


def fill_city_weather_gaps(city_days: DataFrame, backward: bool = True) -> DataFrame:
    """Forward-fill missing measures within each city and, if ``backward``, backward-fill the remaining nulls.

    ``city_days`` has one row per city and day.
    """
    city_window = Window.partitionBy("city_id")
    filled = _forward_fill_measures(city_days, city_window.orderBy("obs_date"))
    return (
        _forward_fill_measures(filled, city_window.orderBy(desc("obs_date")))
        if backward
        else filled
    )


def add_filled_weather(panel: DataFrame, weather: DataFrame) -> DataFrame:
    """Add weather and flags to ``panel``, filling gaps from the same city's other panel days.

    The fill runs on the distinct city-days and is joined back, so large cities do not skew it.
    """
    city_days = join_weather(panel.select(*CITY_DAY_KEY).distinct(), weather).drop(
        "has_weather_row"
    )
    return add_weather_flags(
        panel.join(fill_city_weather_gaps(city_days), CITY_DAY_KEY, "left")
    )


def add_row_order_filled_weather(
    panel: DataFrame, weather: DataFrame, n_buckets: int | None = None
) -> DataFrame:
    """Add weather using the legacy fill, to reproduce older results. Values can leak across locations and cities.

    With all rows ordered by location and date, nulls are forward-filled within each city, and any that
    remain are backward-filled across all rows. The global ordering is split into ``n_buckets`` location
    range buckets, by default one per shuffle partition. Each bucket is filled independently, and only
    boundary values are propagated between buckets.
    """
    joined = materialize(join_weather(panel, weather).drop("has_weather_row"), "merged")
    n_buckets = n_buckets or get_shuffle_partitions(panel.sparkSession)
    forward_filled = materialize(
        _forward_fill_by_city(_add_location_range_bucket(joined, n_buckets)),
        "forward-filled",
    )
    return add_weather_flags(_backward_fill(forward_filled)).drop("_range")


def _forward_fill_measures(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each null measure with the last preceding non-null value in ``window``."""
    fill_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(fill_window) for name in MEASURES}
    )


def _add_location_range_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Add ``_range``, which increases with the location ID and splits the rows into buckets of similar size."""
    quantiles = [index / n_buckets for index in range(n_buckets)]
    bounds = sorted(
        set(df.approxQuantile("location_id", quantiles, 0.1 / n_buckets))
    ) or [0.0]
    splits = [float("-inf"), *bounds, float("inf")]
    return Bucketizer(
        splits=splits, inputCol="location_id", outputCol="_range"
    ).transform(df)


def _get_boundary_values(df: DataFrame, keys: list[str], agg_func: str) -> DataFrame:
    """Return each measure's first (min_by) or last (max_by) non-null value per key, in location and date order."""
    sort_key = f"struct({', '.join(LOCATION_DAY_KEY)})"
    return df.groupBy(*keys).agg(
        *(
            expr(
                f"{agg_func}({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in MEASURES
        )
    )


def _fill_from_boundary_values(
    df: DataFrame, fill_values: DataFrame, keys: list[str]
) -> DataFrame:
    """Fill null measures in ``df`` from the ``fill_values`` row with the same join key."""
    fallback_cols = {name: f"_spare_{name}" for name in MEASURES}
    joined = df.join(fill_values.withColumnsRenamed(fallback_cols), keys, "left")
    return joined.withColumns(
        {name: coalesce(name, fallback_cols[name]) for name in MEASURES}
    ).drop(*fallback_cols.values())


def _forward_fill_by_city(df: DataFrame) -> DataFrame:
    keys = ["city_id", "_range"]
    with_city = df.where("city_id IS NOT NULL")
    preceding_buckets = (
        Window.partitionBy("city_id")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_values = _get_boundary_values(with_city, keys, "max_by").withColumns(
        {
            name: last(name, ignorenulls=True).over(preceding_buckets)
            for name in MEASURES
        }
    )
    bucket_filled = _forward_fill_measures(
        with_city, Window.partitionBy(*keys).orderBy(*LOCATION_DAY_KEY)
    )
    return _fill_from_boundary_values(bucket_filled, fill_values, keys).unionByName(
        df.where("city_id IS NULL")
    )


def _backward_fill(df: DataFrame) -> DataFrame:
    # One row per bucket, so small enough to backward-fill on the driver and broadcast.
    boundaries = _get_boundary_values(df, ["_range"], "min_by")
    fill_pdf = (
        boundaries.toPandas()
        .set_index("_range")
        .sort_index()
        .astype(float)
        .shift(-1)
        .bfill()
        .reset_index()
    )
    fill_values = df.sparkSession.createDataFrame(
        pa.Table.from_pandas(fill_pdf), boundaries.schema
    )
    bucket_filled = _forward_fill_measures(
        df, Window.partitionBy("_range").orderBy(*map(desc, LOCATION_DAY_KEY))
    )
    return _fill_from_boundary_values(bucket_filled, broadcast(fill_values), ["_range"])
