"""Forecast bands, error metrics and model tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numbers import has_multiple_values, round_to_units

# The fixed band of 18% around a prediction. It is a planning margin, not a confidence interval.
BAND_FACTORS = (0.82, 1.18)

# Model names in tie-break order.
MODEL_PRECEDENCE = ("random_forest", "boosted_trees", "linear")
BASELINE_MODEL = "linear"


def band_bounds(prediction: Column) -> tuple[Column, Column]:
    """Return the band's bounds rounded to whole units. Their order is reversed for a negative prediction."""
    lower, upper = (round_to_units(prediction * factor) for factor in BAND_FACTORS)
    return lower, upper


def compare_to_band(actual: Column, prediction: Column) -> Column:
    """Return -1, 0 or 1 if the actual value is below, within or above the band, or null if it is unknown."""
    bounds = band_bounds(prediction)
    return (actual > F.greatest(*bounds)).cast("int") - (
        actual < F.least(*bounds)
    ).cast("int")


def mae(error: Column) -> Column:
    """Aggregate: mean absolute error."""
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Aggregate: root mean squared error."""
    return F.sqrt(F.avg(error * error))


def r_squared(error: Column, actual: Column) -> Column:
    """Aggregate: coefficient of determination; null if the actual values are all equal."""
    return F.when(
        has_multiple_values(actual),
        1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
    )


def reported_metrics(error: Column, actual: Column) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``r2`` aggregates, rounded to their published precision."""
    return [
        F.round(mae(error), 3).alias("mae"),
        F.round(rmse(error), 3).alias("rmse"),
        F.round(r_squared(error, actual), 4).alias("r2"),
    ]


def model_precedence(model: Column) -> list[Column]:
    """Return tie-break sort keys: known models in precedence order, then any others by name."""
    position = F.array_position(F.lit(list(MODEL_PRECEDENCE)), model)
    return [position == 0, position, model]
