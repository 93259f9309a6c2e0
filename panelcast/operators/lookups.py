"""Skew-resistant left join to a lookup table with unique keys, where one hot key may hold a third of the input rows."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from panelcast.session import get_shuffle_partitions

MAX_BROADCAST_KEYS = 200_000
_MAX_SALTS = 1024


class CityLookup:
    """A narrow city dimension table that is joined without shuffling all of a city's rows to one partition."""

    def __init__(self, cities: DataFrame) -> None:
        self._cities = cities

    @cached_property
    def _is_small(self) -> bool:
        return self._cities.count() <= MAX_BROADCAST_KEYS

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the lookup. Broadcast it if small, otherwise salt ``city_id`` (including null) by ``location_id``."""
        if self._is_small:
            return df.join(broadcast(self._cities), "city_id", "left")
        n_salts = min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
        salted_df = df.withColumn("_salt", pmod(xxhash64("location_id"), lit(n_salts)))
        salted_lookup = (
            salted_df.select("city_id", "_salt")
            .distinct()
            .join(self._cities, "city_id")
        )
        return salted_df.join(salted_lookup, ["city_id", "_salt"], "left").drop("_salt")
