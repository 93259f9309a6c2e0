"""Feature standardisation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.errors import EPSILON


class Scaler(NamedTuple):
    """The mean and scale used to standardise each feature, in the model's feature order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def expressions(self, df: DataFrame) -> list[str]:
        """Return the SQL for each scaled feature. Features are matched by name; any missing from ``df`` count as 0."""
        columns = set(df.columns)
        return [
            f"({_finite_or_zero_sql(name) if name in columns else '0D'} - double('{mean}')) / double('{scale}')"
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            dict(zip(self.features, map(expr, self.expressions(df)), strict=True))
        )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit means and population standard deviations, treating missing values as 0. Constant features get scale 1.

    MLlib's scaler is not used because it takes the sample standard deviation and zeroes constant features.
    """
    features_df = df.selectExpr(
        *(f"{_finite_or_zero_sql(name)} AS {name}" for name in features)
    )
    means, stddevs = features_df.selectExpr(
        f"array({', '.join(f'avg({name})' for name in features)})",
        f"array({', '.join(f'stddev_pop({name})' for name in features)})",
    ).first()
    scales = (stddev if (stddev or 0.0) >= EPSILON else 1.0 for stddev in stddevs)
    return Scaler(tuple(features), tuple(mean or 0.0 for mean in means), tuple(scales))


def _finite_or_zero_sql(name: str) -> str:
    return f"if(abs({name}) < double('inf'), double({name}), 0D)"
