"""Tests comparing trained models with exact least squares and with naive forecasts on the holdout set."""

from __future__ import annotations

from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models import recursive
from shelfcast.models.encoding import INPUTS
from shelfcast.models.persistence import has_model, load_model, save_model
from shelfcast.models.regressors import LINEAR, BoostedTrees, RandomForest
from shelfcast.models.training import TimeSplit
from shelfcast.operators.features import HOLDOUT_START, SALE_INPUTS
from shelfcast.plans import streams
from shelfcast.plans.features import stage_features
from shelfcast.plans.sql import get_plan_sql
from shelfcast.schemas import SALE_KEY, SERIES
from shelfcast.sources.warehouse import Warehouse
from tests.builders import day, make_report, write_tables
from tests.compare import assert_rows_equal, run_sql

SMALL_MODELS = (
    RandomForest(tree_count=4, max_depth=3),
    BoostedTrees(iterations=2, max_depth=3),
    LINEAR,
)


def build_model_inputs(data_dir):
    """Return a pandas DataFrame with each sale's key, label and features, computed without Spark."""
    pdf = run_sql(get_plan_sql("model_input_vectors"), data_dir).to_pandas()
    pdf[list(INPUTS)] = np.stack(pdf.pop("features"))
    return pdf.sort_values(SALE_KEY, ignore_index=True)


def split_at_cutoff(pdf, cutoff=HOLDOUT_START):
    return pdf[pdf.sale_date < cutoff].dropna(), pdf[pdf.sale_date >= cutoff]


def predict_least_squares(train, test, inputs=INPUTS, l2_penalty=0.0):
    """Fit least squares on ``train`` with an unpenalised intercept and return predictions for ``test``."""
    inputs = list(inputs)
    means = train.mean(numeric_only=True)
    design_matrix = np.vstack(
        [train[inputs] - means[inputs], np.sqrt(l2_penalty) * np.eye(len(inputs))]
    )
    labels = np.append(train.units_sold - means.units_sold, np.zeros(len(inputs)))
    return (
        means.units_sold
        + (test[inputs] - means[inputs]).to_numpy()
        @ np.linalg.lstsq(design_matrix, labels)[0]
    )


def rmse(pdf, predictions):
    return float(np.sqrt(((pdf.units_sold - predictions) ** 2).mean()))


def align_predictions(holdout, scored_df):
    """Return the scored rows in ``holdout`` order, asserting that the keys match one-to-one."""
    scored_pdf = scored_df.toArrow().to_pandas().sort_values(SALE_KEY)
    assert (
        scored_pdf[SALE_KEY].to_numpy().tolist()
        == holdout[SALE_KEY].to_numpy().tolist()
    )
    return scored_pdf.set_index(holdout.index)


@pytest.fixture(scope="module")
def odd_rows(odd_dir):
    return build_model_inputs(odd_dir)


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    return build_model_inputs(sample_dir)


@pytest.fixture(scope="module")
def odd_split(spark, odd_dir):
    return TimeSplit(stage_features(Warehouse(spark, odd_dir)), HOLDOUT_START)


@pytest.fixture(scope="module")
def small_models(odd_split):
    return odd_split.fit(SMALL_MODELS)


def test_training_is_independent_of_row_order_and_holdout(odd_split, small_models):
    shuffled_df = odd_split.features.where(
        F.col("sale_date") < HOLDOUT_START
    ).repartition(3)
    (forest,) = TimeSplit(shuffled_df, HOLDOUT_START).fit(SMALL_MODELS[:1])
    assert_rows_equal(
        forest.predict(odd_split.features), small_models[0].predict(odd_split.features)
    )


def test_random_forest_is_independent_of_cluster_size(
    spark, odd_split, configure, monkeypatch
):
    monkeypatch.setattr("shelfcast.models.training.MIN_ROWS_PER_TASK", 50)
    forests = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        configure({"spark.sql.shuffle.partitions": str(cores)})
        forests += odd_split.fit(SMALL_MODELS[:1])
    assert forests[0].partitions == forests[1].partitions > 4
    assert_rows_equal(*(forest.predict(odd_split.features) for forest in forests))


def test_save_and_load_preserves_model_predictions(
    spark, odd_split, small_models, tmp_path
):
    assert not has_model(spark, str(tmp_path))
    for model in small_models:
        save_model(spark, model, str(tmp_path))
        loaded = load_model(spark, str(tmp_path))
        assert (loaded.name, loaded.inputs, loaded.cutoff) == (
            model.name,
            INPUTS,
            HOLDOUT_START,
        )
        assert loaded.partitions == model.partitions
        assert_rows_equal(
            loaded.predict(odd_split.features), model.predict(odd_split.features)
        )


def test_models_handle_high_cardinality_and_all_null_features(spark, tmp_path):
    sales = [
        make_report(i, -i % 5 - 3, i, product_id=f"P{i}", store_id=f"S{i % 2}")
        for i in range(300)
    ]
    split = TimeSplit(
        stage_features(Warehouse(spark, write_tables(tmp_path, daily_sales=sales))),
        HOLDOUT_START,
    )
    for model in split.fit(SMALL_MODELS):
        assert np.isfinite(
            model.predict_encoded(split.holdout()).toArrow()["prediction"]
        ).all()


def test_training_requires_labelled_rows(odd_split):
    with pytest.raises(ValueError, match="no labelled sales"):
        TimeSplit(odd_split.features, date(2000, 1, 1)).fit([LINEAR])


def test_streaming_scores_match_batch_and_model_is_trained_once(
    spark, odd_dir, odd_rows, tmp_path, monkeypatch
):
    train, holdout = split_at_cutoff(odd_rows)
    streams.stream_model_scoring(spark, odd_dir, str(tmp_path))
    monkeypatch.delattr(TimeSplit, "fit")
    actual = align_predictions(
        holdout, streams.stream_model_scoring(spark, odd_dir, str(tmp_path))
    )
    np.testing.assert_allclose(
        actual.prediction, predict_least_squares(train, holdout), atol=1e-4
    )
    assert actual.outside_band.isna().equals(holdout.units_sold.isna())
    labelled = actual.dropna()
    lower, upper = np.sort(
        np.round(np.outer([0.82, 1.18], labelled.prediction)), axis=0
    )
    assert (
        labelled.outside_band.tolist()
        == (~labelled.units_sold.between(lower, upper)).tolist()
    )


def test_recursive_week_ahead_forecast_matches_reference_implementation(
    spark, odd_dir, odd_rows, odd_split
):
    (model,) = odd_split.fit([LINEAR], ["is_weekend", "lag_7", "mean_7"])
    expected = []
    for series_key, series_pdf in odd_rows[odd_rows.sale_date < HOLDOUT_START].groupby(
        SERIES
    ):
        units = [np.nan] * 7 + series_pdf.units_sold.tolist()
        for step in range(7):
            mean = fmean([value for value in units[-7:] if not np.isnan(value)] or [0])
            inputs = [day(step).weekday() >= 5, np.nan_to_num(units[-7]), mean]
            units.append(
                model.fitted.intercept + float(model.fitted.coefficients.dot(inputs))
            )
            expected.append((day(step), *series_key, step + 1, units[-1]))
    warehouse = Warehouse(spark, odd_dir)
    forecast_df = recursive.forecast_by_model(
        warehouse.sales(*SALE_INPUTS), warehouse.context(), model, HOLDOUT_START
    )
    assert_rows_equal(forecast_df.drop("category"), expected)
