"""Encode features as numeric model inputs, fitting on training rows only.

Products, stores and categories are encoded by frequency rank. Trees then need no bin per label,
so cardinality is unlimited, and an unseen label is treated like the rarest known ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import finite_or_null, zero_if_null
from shelfcast.operators.combine import join_lookup
from shelfcast.operators.features import is_training_row
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.scratch import stage
from shelfcast.session import is_broadcast_enabled, run_concurrently

# The model inputs, in feature vector order.
INPUTS = (
    "product_idx",
    "store_idx",
    "category_idx",
    "sale_year",
    "sale_month",
    "day_of_week",
    "is_weekend",
    "avg_temp",
    "rain_mm",
    "promo_active",
    "discount",
    "event_impact",
    "lag_7",
    "mean_7",
    "stock_on_hand",
)
INDEX_COLUMN_BY_FIELD = {
    "product_id": "product_idx",
    "store_id": "store_idx",
    "category": "category_idx",
}
MEAN_IMPUTED_COLUMNS = ("avg_temp", "stock_on_hand")
MAX_BROADCAST_LABELS = 1_000_000


def to_finite_double(name: str) -> Column:
    """Cast a numeric column to double, returning null for missing or non-finite values."""
    return finite_or_null(F.col(name).cast("double"))


def index_labels(sales: DataFrame, cutoff: date) -> tuple[DataFrame, dict[str, int]]:
    """Index products, stores and categories by training frequency, and also return each field's cardinality.

    Nulls and labels unseen in training share one extra index after the known labels. Unlike MLlib's
    ``StringIndexer``, which holds all labels in one process, this returns a DataFrame that can be of any size.
    """
    fields = list(INDEX_COLUMN_BY_FIELD)
    counts = (
        sales.groupBy(*fields)
        .agg(F.count_if(is_training_row(cutoff)).alias("train_rows"))
        .unpivot("train_rows", fields, "field_name", "label")
        .groupBy("field_name", "label")
        .agg(F.sum("train_rows").alias("train_rows"))
    )
    is_indexed = F.isnotnull("label") & (F.col("train_rows") > 0)
    order = [is_indexed.desc(), F.desc("train_rows"), "label"]
    ranked = stage(
        add_row_numbers(counts, order, "label_index", within=["field_name"], start=0)
    )
    count_exprs = [
        F.count_if(is_indexed & (F.col("field_name") == name)).alias(name)
        for name in fields
    ]
    label_counts = ranked.agg(*count_exprs).first().asDict()
    unseen_index = F.coalesce(
        *[
            F.when(F.col("field_name") == name, count)
            for name, count in label_counts.items()
        ]
    )
    return (
        ranked.withColumn("label_index", F.least("label_index", unseen_index)),
        label_counts,
    )


@dataclass(frozen=True)
class InputEncoder:
    """Label indexes and imputation values fitted on one training period."""

    labels: DataFrame
    label_counts: dict[str, int]
    fill_values: dict[str, float]
    train_rows: int

    @classmethod
    def fit(cls, features: DataFrame, cutoff: date) -> InputEncoder:
        """Fit the encoder on the labelled rows before the cutoff."""
        train_df = features.filter(is_training_row(cutoff))
        summary = train_df.agg(
            F.count("*"),
            *[
                zero_if_null(F.avg(to_finite_double(name)))
                for name in MEAN_IMPUTED_COLUMNS
            ],
        )
        (labels, label_counts), (train_rows, *means) = run_concurrently(
            features.sparkSession, lambda: index_labels(train_df, cutoff), summary.first
        )
        return cls(
            labels,
            label_counts,
            dict(zip(MEAN_IMPUTED_COLUMNS, means, strict=True)),
            train_rows,
        )

    def encode(self, features: DataFrame) -> DataFrame:
        """Add the three index columns and cast the available inputs to double, imputing null and non-finite values.

        Up to ``MAX_BROADCAST_LABELS``, the indexes are broadcast (if enabled) to avoid a shuffle. Otherwise
        they are looked up per series, so the rows need a single join on a key without skew. That path scans
        ``features`` twice, so pass a materialized table.
        """
        if (
            is_broadcast_enabled(features.sparkSession)
            and sum(self.label_counts.values()) <= MAX_BROADCAST_LABELS
        ):
            for field in INDEX_COLUMN_BY_FIELD:
                features = join_lookup(
                    features, F.broadcast(self._indexes(field)), [field]
                )
        else:
            features = self._with_indexes_by_series(features)
        fallbacks = self.fill_values | {
            index: self.label_counts[field]
            for field, index in INDEX_COLUMN_BY_FIELD.items()
        }
        inputs = [name for name in INPUTS if name in features.columns]
        return features.withColumns(
            {
                name: F.coalesce(to_finite_double(name), F.lit(fallbacks.get(name, 0)))
                for name in inputs
            }
        )

    def with_unseen_flags(self, encoded: DataFrame) -> DataFrame:
        """Flag encoded rows whose store or product was not seen in training."""
        return encoded.withColumns(
            {
                "unseen_store": F.col("store_idx") == self.label_counts["store_id"],
                "unseen_product": F.col("product_idx")
                == self.label_counts["product_id"],
            }
        )

    def _indexes(self, field: str) -> DataFrame:
        labels = self.labels.filter(F.col("field_name") == field)
        return labels.select(
            F.col("label").alias(field),
            F.col("label_index").alias(INDEX_COLUMN_BY_FIELD[field]),
        )

    def _with_indexes_by_series(self, features: DataFrame) -> DataFrame:
        lookup = features.select(*INDEX_COLUMN_BY_FIELD).distinct()
        for field in INDEX_COLUMN_BY_FIELD:
            lookup = join_lookup(lookup, self._indexes(field), [field])
        aliases = {field: f"member_{field}" for field in INDEX_COLUMN_BY_FIELD}
        join_conditions = [
            F.col(field).eqNullSafe(F.col(alias)) for field, alias in aliases.items()
        ]
        return features.join(
            lookup.withColumnsRenamed(aliases), join_conditions, "left"
        ).drop(*aliases.values())
