"""Build, store and incrementally refresh the model feature tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.encoding import INPUTS, InputEncoder, index_labels
from shelfcast.operators import features
from shelfcast.operators.combine import cluster_by_key, union_by_name
from shelfcast.operators.context import with_context
from shelfcast.operators.features import HOLDOUT_START, SALE_INPUTS
from shelfcast.operators.versions import (
    get_current_rows,
    current_sales,
    deduplicate_skewed_series,
)
from shelfcast.schemas import SALE_KEY, SALES, SERIES, SOURCE_FEEDS, Context
from shelfcast.scratch import stage
from shelfcast.session import cached, run_concurrently
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.store import TableStore
from shelfcast.sources.upserts import months_of, split_history, upsert
from shelfcast.sources.warehouse import Warehouse

FEATURES = "features"
LAGS = "lag_features"
LAG_CHANGES = "lag_changes"
SOURCE_STATE_KEY = "features_built_from"
LAST_REFRESH = datetime(2025, 12, 1)


def stage_features(
    warehouse: Warehouse, before: date | None = None, since: date | None = None
) -> DataFrame:
    """Materialize the features for a date range, so that encoding, training and scoring do not each recompute them.

    The output of ``feature_table_build`` is reused if it is stored alongside the sources and they have not changed.
    """
    is_before_end = F.col("sale_date") < before if before else F.lit(True)
    in_period = (
        is_before_end & (F.col("sale_date") >= since) if since else is_before_end
    )
    if warehouse.stored.has(FEATURES) and warehouse.stored.notes[
        SOURCE_STATE_KEY
    ] == _get_source_state(warehouse):
        return warehouse.stored.read(FEATURES).filter(in_period)
    # Lags depend only on earlier rows, so later sales can be filtered out at the scan.
    history = warehouse.table(SALES.table).filter(is_before_end)
    sales = current_sales(
        features.prune_lag_history(history, since, since) if since else history,
        *SALE_INPUTS,
    )
    context = Context(*(df.filter(in_period) for df in warehouse.context()))
    reports = warehouse.table(SALES.table).filter(in_period)
    return stage(features.feature_table(sales, context, reports).filter(in_period))


def _get_source_state(warehouse: Warehouse) -> str:
    return warehouse.state(feed.table for feed in SOURCE_FEEDS)


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each current sale with that day's weather, promotion and city event."""
    warehouse = Warehouse(spark, data_dir)
    sales = warehouse.sales(
        "city", "category", "units_sold", "revenue", "stock_on_hand"
    )
    return with_context(sales, warehouse.context(), warehouse.table(SALES.table))


def feature_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored feature table, aborting if the enrichment joins change the row count."""
    warehouse = Warehouse(spark, data_dir)
    observation = Observation()
    sales = stage(
        warehouse.sales(*SALE_INPUTS).observe(observation, F.count("*").alias("rows"))
    )
    feature_rows = features.feature_table(sales, warehouse.context())
    with Outputs(spark, output_dir).tables.update() as update:
        update.notes[SOURCE_STATE_KEY], table = run_concurrently(
            spark,
            lambda: _get_source_state(warehouse),
            lambda: update.replace(FEATURES, feature_rows),
        )
        # Observed metrics double-count re-executed tasks, so confirm a mismatch with a separate count.
        row_count = table.count()
        if (
            not (row_count and row_count == observation.get["rows"])
            and row_count != warehouse.sales().count()
        ):
            raise RuntimeError(
                f"enrichment turned {warehouse.sales().count()} sales into {row_count} rows"
            )
    lag_columns = ["lag_7", "mean_7"]
    return table.select(*table.drop("city", *lag_columns).columns, *lag_columns)


def dense_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag features on gap-filled daily series, so the lag and trailing mean span seven calendar days."""
    return features.with_lags(
        features.fill_missing_days(Warehouse(spark, data_dir).sales("units_sold"))
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Write the ``train`` and ``test`` tables and return a summary. Lags are computed before the split."""
    split_conditions = {
        "train": F.col("sale_date") < cutoff,
        "test": F.col("sale_date") >= cutoff,
    }
    lag_features = features.with_lags(Warehouse(spark, data_dir).sales("units_sold"))
    with Outputs(spark, output_dir).tables.update() as update, cached(lag_features):
        update.replace_all(
            {
                name: lag_features.filter(condition)
                for name, condition in split_conditions.items()
            }
        )
    return features.summarize_splits(
        union_by_name(
            update.read(name).withColumn("split_name", F.lit(name))
            for name in split_conditions
        )
    )


def label_indexes(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return the label encoding index of each product, store and category."""
    labels, _ = index_labels(
        Warehouse(spark, data_dir).sales("category", "units_sold"), cutoff
    )
    return labels


def model_input_vectors(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Build the 15-element feature vector for each sale, with no missing values."""
    feature_rows = stage_features(Warehouse(spark, data_dir))
    encoded = InputEncoder.fit(feature_rows, cutoff).encode(feature_rows)
    return encoded.select(*SALE_KEY, "units_sold", F.array(*INPUTS).alias("features"))


def build_lag_table(store: TableStore, reports: DataFrame) -> None:
    """Compute lag features for all reports and upsert them into the month-partitioned lag table."""
    versions = deduplicate_skewed_series(
        reports.select(*SALE_KEY, "record_id", "units_sold")
    )
    sales = current_sales(
        cluster_by_key(versions, SERIES), "record_id", "units_sold", by_series=True
    )
    with store.update() as update:
        upsert(update, LAGS, features.with_lags(sales), SALE_KEY)


def refresh_lag_table(store: TableStore, reports: DataFrame) -> DataFrame:
    """Merge new reports into the stored lag features and return the rows whose values changed."""
    new_sales = stage(current_sales(reports, "record_id", "units_sold"))
    with store.update() as update:
        first_month = min(months_of(new_sales) or update.months(LAGS)[-1:], default=0)
        recent_history, older_history = split_history(update, LAGS, first_month)
        # Both inputs are unique on the key, so no series is skewed.
        merged = get_current_rows(
            recent_history.select(*new_sales.columns).unionByName(new_sales),
            SALE_KEY,
            by_series=True,
        )
        recomputed_lags = features.recompute_lags(
            merged, older_history.select(*new_sales.columns), new_sales
        )
        # Lags depend only on earlier rows, so months before the earliest new sale are unchanged.
        stored_lags = update.read(
            LAGS, [month for month in update.months(LAGS) if month >= first_month]
        )
        changes = update.replace(
            LAG_CHANGES, features.get_changed_features(recomputed_lags, stored_lags)
        )
        upsert(update, LAGS, changes.drop("change_kind"), SALE_KEY)
    return changes.filter(F.isnotnull("change_kind")).drop("record_id")


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = LAST_REFRESH,
) -> DataFrame:
    """Refresh the lag table with reports received at or after ``since`` and return the changed rows.

    If the output directory has no lag table yet, it is first backfilled from the earlier reports.
    """
    reports = Warehouse(spark, data_dir).table(SALES.table)
    store = Outputs(spark, output_dir).tables
    is_new = F.isnull("received_at") | (
        F.col("received_at") >= F.lit(since.isoformat()).cast("timestamp_ntz")
    )
    if not store.latest().has(LAGS):
        build_lag_table(store, reports.filter(~is_new))
    return refresh_lag_table(store, reports.filter(is_new))
