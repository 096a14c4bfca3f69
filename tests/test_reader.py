"""Tests for ResultReader queries on published results and the dashboard built on them."""

from __future__ import annotations

import pytest

from shelfcast.operators.summaries import get_forecast_curve_points
from shelfcast.plans.ingest import load_result_folder
from shelfcast.plans.serving import metrics_listing
from shelfcast.reader import ResultReader
from shelfcast.schemas import FORECASTS, METRICS, REPLENISHMENT, RESULT_FEEDS
from shelfcast.session import create_empty_df
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.results import DASHBOARD_RULE
from tests.builders import create_df
from tests.compare import assert_rows_equal

FORECAST_ROWS = [
    ("2026-01-01", "S1", "007", "dairy", 1000.0, 820.0, 1180.0, "linear"),
    ("2026-01-01", "S2", "007", None, 30.0, None, None, None),
    ("2026-01-02", "S1", "P2", "dairy", 5.0, 4.0, 6.0, "linear"),
]
PLAN_ROWS = [
    ("S1", "007", "dairy", 1000.0, 0.0, 1200.0, 1200.0, "ALTA"),
    ("S1", "P2", "dairy", 5.0, 5.0, 6.0, 1.0, "MEDIA"),
]
METRIC_ROWS = [
    ("linear", 1.0, 2.0, 0.9, "2026-01-01T00:00:00"),
    ("boosted_trees", 1.5, 3.0, 0.8, None),
]


@pytest.fixture(scope="module")
def results(spark):
    return {
        FORECASTS: create_df(spark, FORECASTS.response.toDDL(), FORECAST_ROWS),
        METRICS: create_df(
            spark,
            "model string, mae double, rmse double, r2 double, trained_at string",
            METRIC_ROWS,
        ),
        REPLENISHMENT: create_df(spark, REPLENISHMENT.response.toDDL(), PLAN_ROWS),
    }


@pytest.fixture(scope="module", params=["primary", "files"])
def source(request):
    return request.param


@pytest.fixture(scope="module")
def folder(spark, results, source):
    outputs = Outputs(spark)
    for feed, df in results.items():
        (outputs.publish if source == "primary" else outputs.export_result)(feed, df)
    return outputs.folder


@pytest.fixture
def reader(spark, folder):
    return ResultReader(spark, folder)


def test_status_reports_source_of_each_feed(reader, source):
    assert_rows_equal(reader.status(), [(feed.name, source) for feed in RESULT_FEEDS])


def test_forecasts_apply_all_provided_filters(reader):
    assert reader.forecasts(limit=2).collect() == FORECAST_ROWS[::2]
    assert_rows_equal(
        reader.withheld(), [("forecasts", 1), ("metrics", 0), ("replenishment", 0)]
    )
    assert (
        reader.forecasts(store_id="S1", product_id="007", category="").collect()
        == FORECAST_ROWS[:1]
    )


def test_product_without_forecasts_raises_lookup_error(reader):
    assert reader.product_forecasts("P2").collect() == FORECAST_ROWS[2:]
    with pytest.raises(LookupError):
        reader.product_forecasts("7")


def test_replenishment_sorts_largest_first_and_filters_by_priority(reader):
    assert reader.replenishment().collect() == PLAN_ROWS
    assert reader.replenishment("MEDIA").collect() == PLAN_ROWS[1:]


def test_metrics_and_summary_match_response_schema(reader):
    assert reader.metrics().collect() == [(*row[:4], None) for row in METRIC_ROWS]
    assert reader.demand_summary().collect() == [
        (1, "dairy", 1005.0),
        (2, "Sin categoria", 30.0),
    ]


@pytest.mark.parametrize(
    ("read", "parameters"),
    [
        (ResultReader.forecasts, {"limit": 0}),
        (ResultReader.forecasts, {"limit": 1001}),
        (ResultReader.product_forecasts, {"product_id": ""}),
        (ResultReader.replenishment, {"limit": 501}),
        (ResultReader.replenishment, {"priority": "alta"}),
    ],
)
def test_invalid_parameters_raise_value_error(spark, tmp_path, read, parameters):
    with pytest.raises(ValueError):
        read(ResultReader(spark, str(tmp_path)), **parameters)


def test_only_dashboard_falls_back_to_files_when_table_is_empty(spark, results):
    outputs = Outputs(spark)
    outputs.publish(FORECASTS, create_empty_df(spark, FORECASTS.response))
    outputs.export_result(FORECASTS, results[FORECASTS])
    assert ResultReader(spark, outputs.folder).rows(FORECASTS).isEmpty()
    dashboard_df = ResultReader(spark, outputs.folder, DASHBOARD_RULE).figures(
        FORECASTS, "predicted_units"
    )
    assert_rows_equal(dashboard_df.drop("doc_id"), FORECAST_ROWS)


@pytest.mark.parametrize(
    ("stores", "products", "points"),
    [(["S1"], None, 2), (["S1"], ["P2"], 1), ([], None, 0)],
)
def test_forecast_curve_filters_by_store_and_product(results, stores, products, points):
    assert (
        get_forecast_curve_points(results[FORECASTS], stores, products).count()
        == points
    )
