"""Train demand models on a time-based split and score data with them."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.binning import binned
from shelfcast.models.encoding import INPUTS, InputEncoder
from shelfcast.models.regressors import LABEL, VECTOR, Linear, Regressor
from shelfcast.models.tree_models import Fit, fit_trees
from shelfcast.operators.features import is_training_row
from shelfcast.schemas import SALE_KEY, SERIES
from shelfcast.scratch import checkpoint
from shelfcast.session import map_concurrently

# Tree training runs hundreds of short stages. Below the minimum size, task overhead dominates.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
BASE_TASKS = 8
# MLlib's tree trainers start faster, but use hundreds of bytes per row. Larger training sets are binned instead.
MAX_MLLIB_TREE_ROWS = 1_000_000
# Above this many binned rows per core, a single training run saturates the cluster.
MAX_SHARED_ROWS_PER_CORE = 4_000_000


def _assemble_features(encoded: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol=VECTOR).transform(encoded)


@dataclass(frozen=True)
class DemandModel:
    """A fitted regressor with the encoder and settings needed for scoring and retraining."""

    name: str
    fitted: Model
    encoder: InputEncoder
    inputs: tuple[str, ...]
    cutoff: date
    partitions: int
    batch_scorer: Callable[..., Column] | None = None

    def predict(self, features: DataFrame) -> DataFrame:
        """Encode feature rows and add their unrounded ``prediction``."""
        return self.predict_encoded(self.encoder.encode(features))

    def predict_encoded(
        self, encoded: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add a prediction column to already encoded rows, without a shuffle."""
        scored = self.fitted.transform(_assemble_features(encoded, self.inputs))
        return scored.drop(VECTOR).withColumnRenamed("prediction", output_col)


class TimeSplit:
    """A train/holdout split of a feature table at a cutoff date, with an encoder fitted on the training set.

    The table is scanned several times, so pass a materialized table rather than the query that builds it.
    """

    def __init__(self, features: DataFrame, cutoff: date) -> None:
        self.features = features
        self.cutoff = cutoff
        self.encoder = InputEncoder.fit(features, cutoff)
        self.train_rows = self.encoder.train_rows

    def training(self) -> DataFrame:
        """Return the encoded, labelled rows before the cutoff."""
        return self.encoder.encode(self.features.filter(is_training_row(self.cutoff)))

    def holdout(self) -> DataFrame:
        """Return the encoded rows on or after the cutoff, including unlabelled ones."""
        return self.encoder.encode(
            self.features.filter(F.col("sale_date") >= self.cutoff)
        )

    def fit(
        self,
        regressors: Sequence[Regressor],
        inputs: Sequence[str] = INPUTS,
        partitions: int | None = None,
    ) -> list[DemandModel]:
        """Train the regressors concurrently on a shared copy of the training vectors.

        MLlib's trees sample by partition and row position, so rows are hash-partitioned by key into ``partitions``
        partitions and sorted. The same rows and partition count give the same model on any cluster.
        Above ``MAX_MLLIB_TREE_ROWS``, trees train on binned rows and sample by key, so ``partitions`` has no effect.
        """
        if not self.train_rows:
            raise ValueError(
                f"there are no labelled sales before {self.cutoff} to train on"
            )
        train_df, partitions = self.training(), partitions or default_partitions(
            self.train_rows
        )

        def fit_all(vectors: DataFrame) -> list[Fit]:
            return map_concurrently(
                train_df.sparkSession,
                lambda reg: Fit(reg.estimator().fit(vectors)),
                regressors,
            )

        ensembles = [
            regressor for regressor in regressors if not isinstance(regressor, Linear)
        ]
        if not ensembles:
            # Skip caching: the vectors would be many times the size of the stored table, and are read only twice.
            results = fit_all(
                _assemble_features(train_df, inputs).select(LABEL, VECTOR)
            )
        elif self.train_rows > MAX_MLLIB_TREE_ROWS and all(
            regressor.max_depth for regressor in ensembles
        ):
            with binned(train_df, inputs, self.train_rows) as binned_rows:
                tree_results = dict(
                    zip(
                        ensembles,
                        fit_trees(train_df.sparkSession, binned_rows, ensembles),
                        strict=True,
                    )
                )
            vectors = _assemble_features(train_df, inputs).select(LABEL, VECTOR)
            results = [
                tree_results.get(regressor) or Fit(regressor.estimator().fit(vectors))
                for regressor in regressors
            ]
        else:
            partitioned_df = train_df.repartition(
                partitions, *SALE_KEY
            ).sortWithinPartitions(*SERIES, "sale_date")
            results = fit_all(
                checkpoint(
                    _assemble_features(partitioned_df, inputs).select(LABEL, VECTOR)
                )
            )
        return [
            DemandModel(
                regressor.name,
                model,
                self.encoder,
                tuple(inputs),
                self.cutoff,
                partitions,
                batch_scorer,
            )
            for regressor, (model, batch_scorer) in zip(
                regressors, results, strict=True
            )
        ]


def default_partitions(train_rows: int) -> int:
    """Return enough partitions to cap the rows per task, raised up to ``BASE_TASKS`` if tasks stay large enough."""
    return max(
        math.ceil(train_rows / MAX_ROWS_PER_TASK),
        min(BASE_TASKS, math.ceil(train_rows / MIN_ROWS_PER_TASK)),
    )


def can_train_concurrently(features: DataFrame, cutoffs: Sequence[date]) -> bool:
    """Return whether the cutoffs' training sets are all large enough to be binned, yet small enough to cache together.

    Boosting on binned rows runs hundreds of short jobs, so cores that are idle between jobs can train another cutoff.
    """
    row_counts = features.agg(
        *[F.count_if(is_training_row(cutoff)) for cutoff in cutoffs]
    ).first()
    num_cores = features.sparkSession.sparkContext.defaultParallelism
    return (
        min(row_counts) > MAX_MLLIB_TREE_ROWS
        and sum(row_counts) <= num_cores * MAX_SHARED_ROWS_PER_CORE
    )


def predict_all(
    encoded: DataFrame, models: Sequence[DemandModel], output_cols: Sequence[str]
) -> DataFrame:
    """Add one prediction column per model, in a single pass over the rows."""
    for model, output_col in zip(models, output_cols, strict=True):
        if model.batch_scorer:
            feature_cols = [F.col(name).cast("double") for name in model.inputs]
            encoded = encoded.withColumn(output_col, model.batch_scorer(*feature_cols))
        else:
            encoded = model.predict_encoded(encoded, output_col)
    return encoded


def holdout_scores(split: TimeSplit, regressors: Sequence[Regressor]) -> DataFrame:
    """Train the regressors and score the holdout set, returning one row per model and sale with the actual units."""
    names = [regressor.name for regressor in regressors]
    scored = predict_all(split.holdout(), split.fit(regressors), names)
    return scored.unpivot([*SALE_KEY, "category", LABEL], names, "model", "prediction")
