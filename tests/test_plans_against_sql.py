"""Check every plan with an exact result against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.plans.catalog import discover_plans
from shelfcast.plans.sql import list_sql_plans, get_plan_sql
from tests.builders import write_tables
from tests.compare import assert_matches_sql

PLANS = discover_plans()
STREAMING_PLANS = [name for name in list_sql_plans() if name.startswith("stream_")]
BATCH_PLANS = [name for name in list_sql_plans() if name not in STREAMING_PLANS]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compare(spark, name, data_dir):
    assert_matches_sql(PLANS[name](spark, data_dir), get_plan_sql(name), data_dir)


@pytest.fixture(scope="module", autouse=True)
def comparisons(request, spark, data_dir):
    """Run the selected batch comparisons concurrently, since a small query uses only one core."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(compare, spark, name, data_dir)
            for name in BATCH_PLANS
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STREAMING_PLANS)
def test_streaming_plan_final_output_matches_reference_sql(spark, data_dir, name):
    compare(spark, name, data_dir)


@pytest.mark.parametrize("name", BATCH_PLANS)
def test_batch_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
