"""Prediction error metrics. Error is defined as the prediction minus the actual value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, sqrt, try_divide, when

from panelcast.functions import ColumnOrName, as_column

# Cost of under-prediction relative to over-prediction.
UNDERPREDICTION_WEIGHT = 1.5
# Errors below this threshold are penalised quadratically, larger ones linearly.
SMOOTHING_WIDTH = 5.0
# Magnitudes below this are treated as floating-point noise.
EPSILON = 1e-9


def asymmetric_absolute_error(
    error: ColumnOrName,
    under_weight: float = UNDERPREDICTION_WEIGHT,
    over_weight: float = 1.0,
) -> Column:
    return F.abs(error) * _asymmetric_weight(error, under_weight, over_weight)


def asymmetric_smooth_l1(
    error: ColumnOrName,
    under_weight: float = UNDERPREDICTION_WEIGHT,
    over_weight: float = 1.0,
    beta: float = SMOOTHING_WIDTH,
) -> Column:
    """Compute the per-row asymmetric smooth L1 loss used in training."""
    abs_error = F.abs(error)
    loss = when(abs_error < beta, abs_error * abs_error / (2 * beta)).otherwise(
        abs_error - beta / 2
    )
    return loss * _asymmetric_weight(error, under_weight, over_weight)


def error_metrics(
    error: ColumnOrName, under_weight: float = UNDERPREDICTION_WEIGHT
) -> list[Column]:
    """Return the aliased aggregate expressions for the error metrics shared by all reports."""
    error = as_column(error)
    return [
        count(error).alias("n_rows"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(asymmetric_absolute_error(error, under_weight)).alias("asymmetric_mae"),
        avg(error).alias("bias"),
        try_divide(count_if(error < 0) * 100.0, count(error)).alias("underpred_pct"),
        avg(asymmetric_smooth_l1(error, under_weight)).alias("smooth_l1"),
    ]


def _asymmetric_weight(
    error: ColumnOrName, under_weight: float, over_weight: float
) -> Column:
    return when(as_column(error) < 0, float(under_weight)).otherwise(float(over_weight))
