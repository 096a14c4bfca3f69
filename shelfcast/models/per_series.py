"""Fit a small ridge regression for each store and product.

The normal equations of a series are sums, and a system of five unknowns can be solved with column
expressions, so fitting millions of models takes one aggregation and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import zero_if_null
from shelfcast.models.encoding import to_finite_double
from shelfcast.schemas import SERIES

SERIES_INPUTS = ("is_weekend", "discount", "event_impact", "rain_mm")
RIDGE_PENALTY = 0.1


def _regression_terms(inputs: Sequence[str]) -> dict[str, Column]:
    """Map each coefficient's column name to the expression it multiplies."""
    return {
        "intercept": F.lit(1.0),
        **{f"{name}_weight": zero_if_null(to_finite_double(name)) for name in inputs},
    }


def _matrix_entry_name(row: int, column: int) -> str:
    return f"entry_{row}_{column}"


def fit_series_models(
    train_df: DataFrame,
    inputs: Sequence[str] = SERIES_INPUTS,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit one model per series, returning ``train_rows``, the unpenalised ``intercept`` and one weight per input."""
    if penalty <= 0:
        raise ValueError(
            "the penalty must be positive, or a constant input has no unique weight"
        )
    terms = _regression_terms(inputs)
    values = [*terms.values(), F.col("units_sold")]
    equations = [
        (
            F.sum(values[row] * values[column]) + (penalty if 0 < row == column else 0)
        ).alias(_matrix_entry_name(row, column))
        for row, column in combinations_with_replacement(range(len(values)), 2)
        if row < len(terms)
    ]
    systems = train_df.groupBy(*SERIES).agg(
        F.count("*").alias("train_rows"), *equations
    )
    return _solve_linear_systems(systems, list(terms)).select(
        *SERIES, "train_rows", *terms
    )


def _solve_linear_systems(systems: DataFrame, unknowns: list[str]) -> DataFrame:
    """Solve each row's positive definite system (upper triangle and right-hand side) by Gaussian elimination."""
    size = len(unknowns)

    def entry(row: int, column: int) -> Column:
        return F.col(_matrix_entry_name(row, column))

    for pivot in range(size - 1):
        multipliers = {
            row: F.try_divide(entry(pivot, row), entry(pivot, pivot))
            for row in range(pivot + 1, size)
        }
        systems = systems.withColumns(
            {
                _matrix_entry_name(row, column): entry(row, column)
                - multiplier * entry(pivot, column)
                for row, multiplier in multipliers.items()
                for column in range(row, size + 1)
            }
        )
    for row in reversed(range(size)):
        solved_sum = sum(
            entry(row, column) * F.col(unknowns[column])
            for column in range(row + 1, size)
        )
        systems = systems.withColumn(
            unknowns[row], F.try_divide(entry(row, size) - solved_sum, entry(row, row))
        )
    return systems


def predict_by_series(
    df: DataFrame, models: DataFrame, inputs: Sequence[str] = SERIES_INPUTS
) -> DataFrame:
    """Add ``train_rows`` and ``prediction`` from each series' model. The prediction is null if there is no model."""
    prediction = sum(
        F.col(coefficient) * value
        for coefficient, value in _regression_terms(inputs).items()
    )
    return df.join(models, SERIES, "left").select(
        *df.columns,
        zero_if_null("train_rows").alias("train_rows"),
        F.round(prediction, 6).alias("prediction"),
    )
