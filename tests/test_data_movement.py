"""Shuffle and broadcast behaviour: unbounded data is never broadcast, and sales are shuffled once, by series."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfcast.models.encoding import InputEncoder
from shelfcast.models.regressors import FOREST, LINEAR
from shelfcast.models.training import TimeSplit
from shelfcast.operators.context import with_context
from shelfcast.operators.features import recompute_lags, prune_lag_history
from shelfcast.plans.catalog import discover_plans
from shelfcast.plans.features import (
    LAG_CHANGES,
    LAGS,
    build_lag_table,
    refresh_lag_table,
    stage_features,
)
from shelfcast.schemas import SALES
from shelfcast.session import SHUFFLE_CLEANUP_SETTING, SPLIT_SETTING
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.store import Update
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.ingest import enrich_reports, keep_current_sales
from shelfcast.streaming.monitors import WEEKLY_TOTALS, keep_weekly_totals
from shelfcast.streaming.sink import run_available_now
from tests.builders import context, day, make_report, table, write_tables
from tests.compare import assert_rows_equal
from tests.test_scale import CLUSTER_LIKE_CONF, get_scan_ancestors
from tests.test_streaming import LandingDirectory


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_lookups_do_not_broadcast(spark, odd_dir):
    for name in ("forecast_lookup", "product_forecast_lookup"):
        assert "Broadcast" not in get_physical_plan(
            discover_plans()[name](spark, odd_dir)
        )


def test_random_forest_does_not_cache_node_ids(spark):
    estimator = FOREST.estimator()
    assert (
        estimator.getNumTrees(),
        estimator.getMaxDepth(),
        estimator.getCacheNodeIds(),
    ) == (90, 9, False)


def test_sales_with_string_columns_are_sorted_before_shuffle_by_series(spark, odd_dir):
    current_df = Warehouse(spark, odd_dir).current(SALES)
    (ancestors,) = get_scan_ancestors(current_df, "record_id")
    assert ancestors.count("Exchange") == 1 and ancestors.index(
        "Sort"
    ) < ancestors.index("Exchange")
    assert re.search(
        r"hashpartitioning\(store_id#\d+, product_id#\d+, \d+\)",
        get_physical_plan(current_df),
    )


def test_context_joins_shuffle_sales_once(spark, odd_dir, configure):
    configure(CLUSTER_LIKE_CONF)
    (ancestors,) = get_scan_ancestors(
        discover_plans()["enriched_sales"](spark, odd_dir), "units_sold"
    )
    assert ancestors.count("Exchange") == 1


def test_event_join_handles_city_and_month_changes_within_series(spark):
    day_cities = [(-1, "A"), (0, "A"), (1, "B"), (2, None), (3, "A"), (365, "A")]
    sales = table(
        spark, SALES.table, [make_report(i, i, city=city) for i, city in day_cities]
    )
    events = [
        dict(record_id=1, sale_date=day(i), city=c, event_name=f"{c}{i}")
        for i in range(-1, 3)
        for c in "AB"
    ]
    weather = [dict(record_id=1, sale_date=day(2), store_id="S", avg_temp=7.0)]
    enriched_df = with_context(sales, context(spark, events=events, weather=weather))
    assert_rows_equal(
        enriched_df.select("record_id", "event_name", "avg_temp"),
        [
            (-1, "A-1", None),
            (0, "A0", None),
            (1, "B1", None),
            (2, None, 7.0),
            (3, None, None),
            (365, None, None),
        ],
    )


def test_micro_batch_enrichment_does_not_broadcast_history_or_context(
    spark, odd_dir, tmp_path, monkeypatch
):
    plans = []
    original_append = Update.append
    landing = LandingDirectory(spark, tmp_path)

    def append_spy(update, name, rows, by_month):
        plans.append(get_physical_plan(rows))
        original_append(update, name, rows, by_month)

    monkeypatch.setattr(Update, "append", append_spy)
    for record_id in (1, 2):
        landing.land([make_report(record_id, 0, 5, city="A")])
        run_available_now(
            enrich_reports(
                landing.stream,
                Warehouse(spark, odd_dir).context(),
                Outputs(spark, str(tmp_path / "out")),
            )
        )
    assert "LeftAnti" in plans[1]
    assert not any("Broadcast" in plan for plan in plans)


def test_low_cardinality_encoding_avoids_shuffle_and_matches_non_broadcast_path(
    spark, odd_dir, configure, monkeypatch
):
    features_df = stage_features(Warehouse(spark, odd_dir))
    encoder = InputEncoder.fit(features_df, day(0))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    broadcast_df = encoder.encode(features_df)
    assert "Exchange" not in get_scan_ancestors(broadcast_df, "units_sold")[0]
    monkeypatch.setattr("shelfcast.models.encoding.MAX_BROADCAST_LABELS", 1)
    non_broadcast_df = encoder.encode(features_df)
    assert "Broadcast" not in get_physical_plan(non_broadcast_df)
    assert_rows_equal(broadcast_df, non_broadcast_df)


def test_rule_based_demand_joins_context_without_extra_shuffle(spark, odd_dir):
    (ancestors,) = get_scan_ancestors(
        discover_plans()["rule_based_demand"](spark, odd_dir), "units_sold"
    )
    assert (ancestors.count("Exchange"), ancestors.count("BroadcastHashJoin")) == (1, 2)


def test_gap_and_uplift_plans_join_feeds_by_month(spark, odd_dir, configure):
    configure(CLUSTER_LIKE_CONF)
    for name in ("lookup_gaps", "promo_weather_uplift"):
        joins = re.findall(
            "SortMergeJoin.*", get_physical_plan(discover_plans()[name](spark, odd_dir))
        )
        assert joins and not any("sale_date" in join for join in joins)


def test_trend_index_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfcast.plans.demand.KEYS_PER_TASK", 50)
    data_dir = write_tables(
        tmp_path, daily_sales=[make_report(i, i) for i in range(600)]
    )
    indexed_df = discover_plans()["sales_trend_index"](spark, data_dir)
    rows_per_file = (
        spark.read.parquet(*indexed_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert rows_per_file.agg(F.max("count")).first()[0] < 100
    assert_rows_equal(
        indexed_df.select("sale_date", "row_index"), [(day(i), i) for i in range(600)]
    )


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet, grouped by table name."""
    dfs_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        dfs_by_table.setdefault(path.rpartition("/")[2].rpartition("-")[0], []).append(
            writer._df
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return dfs_by_table


@pytest.mark.parametrize("sifting_keys", [0, 10])
def test_recompute_lags_deduplicates_history_for_affected_series(
    spark, tmp_path, monkeypatch, sifting_keys
):
    monkeypatch.setattr("shelfcast.operators.combine.MAX_SIFTING_KEYS", sifting_keys)
    history = [
        make_report(1, -90, 100),
        make_report(2, -90, 4),
        make_report(3, -90, 50, store_id="T"),
    ]
    older_df = Warehouse(spark, write_tables(tmp_path, daily_sales=history)).table(
        SALES.table
    )
    recent_df = table(spark, SALES.table, [make_report(4, 0, 9)])
    lagged_df = recompute_lags(recent_df, older_df, recent_df)
    (ancestors,) = get_scan_ancestors(lagged_df, "units_sold")
    assert ("BroadcastHashJoin" in ancestors[: ancestors.index("Exchange")]) == bool(
        sifting_keys
    )
    assert_rows_equal(lagged_df.select("record_id", "mean_7"), [(4, 4.0)])


def test_next_week_replenishment_reuses_deduplicated_sales_for_stock(
    spark, tmp_path, written
):
    sales = [
        make_report(i, i, i % 5, stock_on_hand=i, category="dairy") for i in range(20)
    ]
    replenishment_df = discover_plans()["next_week_replenishment"](
        spark, write_tables(tmp_path, daily_sales=sales)
    )
    assert not any(
        f"/{SALES.table}.parquet" in path
        for path in written["replenishment"][0].inputFiles()
    )
    assert_rows_equal(replenishment_df.select("stock_on_hand"), [(19,)])


def test_linear_regression_does_not_cache_training_vectors(spark, odd_dir, monkeypatch):
    split = TimeSplit(stage_features(Warehouse(spark, odd_dir)), day(0))
    monkeypatch.setattr(
        type(split.features),
        "persist",
        lambda *_: pytest.fail("the vectors were cached"),
    )
    (model,) = split.fit([LINEAR])
    assert model.fitted.summary.numInstances == split.train_rows


def test_initial_sales_load_shuffles_once(spark, odd_dir, written):
    discover_plans()["merge_delivery_into_sales"](spark, odd_dir)
    assert get_physical_plan(written[SALES.table][0]).count("Exchange") == 1


def test_weekly_totals_shuffle_sales_once_regardless_of_affected_weeks(
    spark, tmp_path, configure, written
):
    configure(CLUSTER_LIKE_CONF)
    landing = LandingDirectory(spark, tmp_path)
    outputs = Outputs(spark)
    for reports in (
        [make_report(1, 0, 5), make_report(2, 0, 6, store_id="T")],
        [make_report(3, 0, 7, category="fruit")],
    ):
        landing.land(reports)
        run_available_now(keep_weekly_totals(landing.stream, outputs))
    (ancestors,) = get_scan_ancestors(written[WEEKLY_TOTALS][-1], "stock_on_hand")
    assert ancestors[: ancestors.index("HashAggregate")].count("Exchange") == 1
    assert_rows_equal(
        outputs.tables.read(WEEKLY_TOTALS).select("category", "units_sold"),
        [(None, 6), ("fruit", 7)],
    )


def test_forecast_error_stream_shuffles_scores_and_sales_once(spark, odd_dir, written):
    discover_plans()["stream_forecast_error"](spark, odd_dir)
    for name in ("current_scores", "current_sales"):
        assert get_physical_plan(*written[name]).count("Exchange") == 1


def test_uplift_plan_shuffles_sales_once(spark, odd_dir, configure):
    configure(CLUSTER_LIKE_CONF)
    (ancestors,) = get_scan_ancestors(
        discover_plans()["promo_weather_uplift"](spark, odd_dir), "category"
    )
    assert ancestors.count("Exchange") == 1


def test_numeric_context_is_not_sorted_before_shuffle(spark, odd_dir, written):
    stage_features(Warehouse(spark, odd_dir))
    scans = get_scan_ancestors(written["stage"][-1], "avg_temp|discount|event_impact")
    assert len(scans) == 3
    assert not any(
        "Sort" in ancestors[: ancestors.index("Exchange")] for ancestors in scans
    )


def test_sales_split_size_is_capped_unless_set_in_session(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr("shelfcast.session.SPLIT_BYTES", 1000)
    data_dir = write_tables(
        tmp_path, daily_sales=[make_report(i, i) for i in range(600)]
    )
    configure({SPLIT_SETTING: "128MB"})
    assert Warehouse(spark, data_dir).table(SALES.table).rdd.getNumPartitions() == 1
    spark.conf.unset(SPLIT_SETTING)
    assert Warehouse(spark, data_dir).table(SALES.table).rdd.getNumPartitions() > 4


@pytest.fixture
def uneven_history(spark, tmp_path):
    """Build a warehouse with four series: one daily, two sparse with duplicated recent days, and one discontinued."""
    sparse_days = [*range(-200, -190), -22, *[-21, -5, -4, -3, -2, -1] * 3, 0, 1]
    days_by_store = {
        "daily": range(-60, 2),
        "sparse": sparse_days,
        None: sparse_days,
        "ended": range(-90, -80),
    }
    sales = [
        (store, day_offset)
        for store, day_offsets in days_by_store.items()
        for day_offset in day_offsets
    ]
    reports = [
        make_report(i, day_offset, i, store_id=store)
        for i, (store, day_offset) in enumerate(sales)
    ]
    return Warehouse(spark, write_tables(tmp_path, daily_sales=reports))


def test_pruning_keeps_old_history_only_when_needed_for_lags(uneven_history):
    pruned_df = prune_lag_history(uneven_history.table(SALES.table), day(0), day(0))
    min_dates_df = pruned_df.groupBy("store_id").agg(F.min("sale_date"))
    assert_rows_equal(
        min_dates_df, [("daily", day(-21)), ("sparse", day(-200)), (None, day(-200))]
    )


@pytest.mark.parametrize("sifting_keys", [0, 10])
def test_incremental_features_match_full_history_features(
    uneven_history, written, monkeypatch, sifting_keys
):
    monkeypatch.setattr("shelfcast.operators.combine.MAX_SIFTING_KEYS", sifting_keys)
    incremental_df = stage_features(uneven_history, since=day(0))
    assert ("LeftSemi" in get_physical_plan(written["stage"][-1])) == bool(sifting_keys)
    assert_rows_equal(
        incremental_df,
        stage_features(uneven_history).filter(F.col("sale_date") >= day(0)),
    )


def test_monthly_context_is_shuffled_without_dates_and_looked_up_by_day(spark):
    sales = table(spark, SALES.table, [make_report(i, i) for i in range(-1, 32)])
    readings = {30: 30.5, 0: 0.5, 17: None, 31: 31.5, 4: 4.5, -1: -1.5}
    weather = [
        dict(record_id=i, sale_date=day(i), store_id="S", avg_temp=value)
        for i, value in readings.items()
    ]
    enriched_df = with_context(sales, context(spark, weather=weather))
    assert "bit_count" in get_physical_plan(
        enriched_df
    ) and "_weather.sale_date" not in get_physical_plan(enriched_df)
    assert_rows_equal(
        enriched_df.select("record_id", "avg_temp"),
        [(i, readings.get(i)) for i in range(-1, 32)],
    )


def count_stream_input_rows(writer):
    """Process all available input and return the input row count, which counts a row each time it is scanned."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_enrichment_reads_context_once_and_each_batch_twice(
    spark, odd_dir, tmp_path, monkeypatch
):
    landing = LandingDirectory(spark, tmp_path)
    feeds = Warehouse(spark, odd_dir).context()
    input_files = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        input_files.extend(writer._df.inputFiles())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    writer = enrich_reports(landing.stream, feeds, Outputs(spark))
    rows_read = []
    for day_offset in (-40, 0, -10):
        landing.land([make_report(day_offset, day_offset, 5, city="A")])
        rows_read.append(count_stream_input_rows(writer))
    assert [input_files.count(feed_df.inputFiles()[0]) for feed_df in feeds] == [
        1,
        1,
        1,
    ]
    assert rows_read == [2, 2, 2]


def test_lag_table_deduplication_reuses_window_shuffle(
    spark, tmp_path, configure, written
):
    configure(CLUSTER_LIKE_CONF)
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path, daily_sales=[make_report(i, i, i) for i in range(-9, 9)]
        ),
    )
    store = Outputs(spark).tables
    build_lag_table(store, warehouse.table(SALES.table))
    (ancestors,) = get_scan_ancestors(written[LAGS][0], "units_sold")
    assert ancestors.count("Exchange") == 2
    refresh_lag_table(store, table(spark, SALES.table, [make_report(99, 8, 5)]))
    (changes_df,) = written[LAG_CHANGES]
    recent_ancestors, *_ = get_scan_ancestors(changes_df, "revision")
    assert (
        recent_ancestors[: recent_ancestors.index("SortMergeJoin")].count("Exchange")
        == 1
    )
    (stored_lags_scan,) = re.findall(
        "FileScan.*mean_7.*", get_physical_plan(changes_df)
    )
    assert "(1 paths)" in stored_lags_scan


def test_hot_keys_are_pre_aggregated_before_shuffle_by_series(
    spark, tmp_path, configure, written, monkeypatch
):
    configure(CLUSTER_LIKE_CONF)
    monkeypatch.setattr("shelfcast.operators.combine.MIN_CROWDED_ROWS", 50)
    uniform = [make_report(i, 0, 1, store_id=f"S{i}") for i in range(400)]
    skewed = [make_report(i, 0, i) for i in range(400, 500)]
    warehouse = Warehouse(
        spark,
        write_tables(tmp_path, daily_sales=[*uniform, *skewed, make_report(500, 1, 3)]),
    )
    store = Outputs(spark).tables
    build_lag_table(store, warehouse.table(SALES.table))
    _, skewed_ancestors = get_scan_ancestors(written[LAGS][0], "units_sold")
    assert skewed_ancestors.index("HashAggregate") < skewed_ancestors.index("Exchange")
    expected = [*((i, 0.0) for i in range(400)), (499, 0.0), (500, 499.0)]
    assert_rows_equal(store.read(LAGS).select("record_id", "mean_7"), expected)


def test_upsert_reads_batch_twice_and_splits_large_month_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.operators.versions.MIN_ROWS_PER_WRITER", 50)
    landing = LandingDirectory(spark, tmp_path)
    outputs = Outputs(spark)
    landing.land(
        [
            *(make_report(i, -(i % 10 == 0), i, store_id=f"S{i}") for i in range(400)),
            make_report(400, None),
        ]
    )
    assert (
        count_stream_input_rows(keep_current_sales(landing.stream, outputs)) == 2 * 401
    )
    snapshot = outputs.tables.latest()
    assert [
        len(snapshot.read(SALES.table, [month]).inputFiles())
        for month in (202509, 202510)
    ] == [1, 4]


def test_eager_shuffle_cleanup_is_enabled_only_in_streaming_session(
    spark, tmp_path, written
):
    landing = LandingDirectory(spark, tmp_path)
    landing.land([make_report(1, 0, 5)])
    run_available_now(keep_current_sales(landing.stream, Outputs(spark)))
    sessions = written[SALES.table][0].sparkSession, spark
    assert [session.conf.get(SHUFFLE_CLEANUP_SETTING) for session in sessions] == [
        "true",
        "false",
    ]
