"""The three demand regressors and their default hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import regression

LABEL, VECTOR = "units_sold", "features"
SEED = 42


@dataclass(frozen=True)
class RandomForest:
    """Averaged regression trees, each grown on a bootstrap sample."""

    name: ClassVar = "random_forest"
    fitted_type: ClassVar = regression.RandomForestRegressionModel

    tree_count: int = 90
    max_depth: int = 9
    seed: int = SEED

    def estimator(self) -> regression.RandomForestRegressor:
        """Build the estimator. ``cacheNodeIds`` stays off, as it would store an ID per row and tree at every level."""
        return regression.RandomForestRegressor(
            labelCol=LABEL,
            numTrees=self.tree_count,
            maxDepth=self.max_depth,
            seed=self.seed,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted regression trees with squared-error loss."""

    name: ClassVar = "boosted_trees"
    fitted_type: ClassVar = regression.GBTRegressionModel

    iterations: int = 45
    max_depth: int = 6
    step: float = 0.1
    seed: int = SEED

    def estimator(self) -> regression.GBTRegressor:
        """Build the estimator. MLlib checkpoints the residuals to the shared directory every ten iterations."""
        return regression.GBTRegressor(
            labelCol=LABEL,
            maxIter=self.iterations,
            maxDepth=self.max_depth,
            stepSize=self.step,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Linear:
    """Ordinary least squares with an intercept, used as the baseline for the tree models."""

    name: ClassVar = "linear"
    fitted_type: ClassVar = regression.LinearRegressionModel

    def estimator(self) -> regression.LinearRegression:
        """Build the estimator. The normal equation solver needs only one pass over the data."""
        return regression.LinearRegression(labelCol=LABEL, solver="normal")


Regressor = RandomForest | BoostedTrees | Linear
STANDARD_REGRESSORS: tuple[Regressor, ...] = (RandomForest(), BoostedTrees(), Linear())
FOREST, BOOSTED, LINEAR = STANDARD_REGRESSORS
REGRESSOR_BY_NAME = {regressor.name: regressor for regressor in STANDARD_REGRESSORS}
