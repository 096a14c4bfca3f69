"""Save and load demand models as self-contained directories that other jobs can use for scoring."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import SparkSession

from shelfcast.models.encoding import InputEncoder
from shelfcast.models.regressors import REGRESSOR_BY_NAME
from shelfcast.models.training import DemandModel
from shelfcast.sources.store import TableStore

_LABELS = "labels"


def save_model(spark: SparkSession, model: DemandModel, model_dir: str) -> None:
    """Atomically save the regressor, label indexes, imputation values, inputs and cutoff."""
    with TableStore(spark, model_dir).update() as transaction:
        fitted_dir = f"fitted/{uuid4().hex}"
        model.fitted.save(f"{model_dir}/{fitted_dir}")
        transaction.replace(_LABELS, model.encoder.labels)
        transaction.notes.update(
            name=model.name,
            fitted_folder=fitted_dir,
            inputs=model.inputs,
            cutoff=model.cutoff.isoformat(),
            partitions=model.partitions,
            label_counts=model.encoder.label_counts,
            fill_values=model.encoder.fill_values,
            train_rows=model.encoder.train_rows,
        )


def has_model(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the directory contains a fully saved model."""
    return TableStore(spark, model_dir).latest().has(_LABELS)


def load_model(spark: SparkSession, model_dir: str) -> DemandModel:
    """Load the most recently saved model from the directory."""
    snapshot = TableStore(spark, model_dir).latest()
    labels = snapshot.read(_LABELS)
    metadata = snapshot.notes
    model_class = REGRESSOR_BY_NAME[metadata["name"]].fitted_type
    return DemandModel(
        name=metadata["name"],
        fitted=model_class.load(f"{model_dir}/{metadata['fitted_folder']}"),
        encoder=InputEncoder(
            labels,
            metadata["label_counts"],
            metadata["fill_values"],
            metadata["train_rows"],
        ),
        inputs=tuple(metadata["inputs"]),
        cutoff=date.fromisoformat(metadata["cutoff"]),
        partitions=metadata["partitions"],
    )
