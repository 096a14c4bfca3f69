"""Scalability tests for query plans: skew handling, scan pruning and the absence of Python UDFs."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast import scratch
from shelfcast.models.encoding import InputEncoder
from shelfcast.operators.context import with_readings
from shelfcast.operators.headers import with_layouts
from shelfcast.operators.lines import validate_lines
from shelfcast.operators.ranking import get_top_n_per_group, add_row_numbers
from shelfcast.plans.catalog import discover_plans
from shelfcast.plans.features import stage_features
from shelfcast.schemas import EVENTS, SOURCE_FEEDS
from shelfcast.sources.csv_files import read_feeds
from shelfcast.sources.warehouse import Warehouse
from tests.builders import day, write_lines
from tests.compare import assert_rows_equal

CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture
def plan_text(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which a third of the rows have a null group key."""
    configure(CLUSTER_LIKE_CONF)
    group_key = F.when(F.col("id") % 3 != 0, F.col("id") % 50)
    return spark.range(0, 3000, 1, 5).withColumns(
        {"shelf": group_key, "score": F.hash("id") % 20}
    )


@pytest.mark.parametrize("within", [[], ["shelf"]])
def test_add_row_numbers_matches_window_row_number(skewed, within):
    order_by = [F.desc("score"), "id"]
    expected_df = skewed.withColumn(
        "row_no", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_rows_equal(add_row_numbers(skewed, order_by, "row_no", within), expected_df)


def test_add_row_numbers_splits_skewed_group_across_tasks(spark, skewed):
    part_files = add_row_numbers(skewed, ["id"], "row_no", ["shelf"]).inputFiles()
    row_counts_df = (
        spark.read.parquet(*part_files).groupBy("_metadata.file_name").count()
    )
    assert row_counts_df.agg(F.max("count")).first()[0] < 500


def test_salted_top_n_matches_window_and_limits_before_shuffle(skewed, plan_text):
    top_n_df = get_top_n_per_group(skewed, ["shelf"], ["score", "id"], 25)
    ranked_df = skewed.withColumn(
        "row_no",
        F.row_number().over(Window.partitionBy("shelf").orderBy("score", "id")),
    )
    assert_rows_equal(top_n_df, ranked_df.where(F.col("row_no") <= 25))
    assert plan_text(top_n_df).count("row_number(), 25, Partial") >= 2


def test_skewed_join_key_is_split_across_tasks(spark, configure, plan_text):
    configure(CLUSTER_LIKE_CONF)
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
            "spark.sql.shuffle.partitions": "60",
        }
    )
    city_col = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    )
    sales_df = spark.range(0, 30_000, 1, 4).withColumns(
        {
            "sale_date": F.lit(day(0)),
            "city": city_col,
            "payload": F.sha2(F.col("id").cast("string"), 512),
        }
    )
    events_df = sales_df.withColumns(
        {"record_id": F.col("id"), "event_impact": F.lit(0.1)}
    )
    joined_df = with_readings(sales_df, EVENTS, events_df, "event_impact")
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in plan_text(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "baseline_replenishment",
        "campaign_calendar",
        "dense_panel_features",
        "event_impact_review",
        "forecast_lookup",
        "rule_based_demand",
        "safety_factor_backtest",
        "weekly_order_schedule",
    ],
)
def test_plans_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, sample_dir, configure, plan_text, name
):
    configure(CLUSTER_LIKE_CONF)
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas",
        plan_text(discover_plans()[name](spark, sample_dir)),
    )


def test_reorder_plan_prunes_sales_scan_to_five_columns(spark, sample_dir, plan_text):
    pruned_schema = "struct<record_id:bigint,sale_date:date,store_id:string,product_id:string,stock_on_hand:bigint>"
    assert pruned_schema in plan_text(
        discover_plans()["most_urgent_reorders"](spark, sample_dir)
    )


def test_model_metrics_push_down_scored_date_range_to_sales_scan(
    spark, sample_dir, plan_text
):
    plan = plan_text(discover_plans()["model_metrics_long"](spark, sample_dir))
    pushed_filters = re.search(r"daily_sales.parquet\]\nPushedFilters: (.*)", plan)[1]
    assert (
        "GreaterThanOrEqual(sale_date,2025-09-01)" in pushed_filters
        and "LessThanOrEqual(sale_date,2025-09-30)" in pushed_filters
    )


def get_scan_ancestors(df, pattern):
    """Return the plan node names from scan to root for each FileScan whose plan line matches the pattern."""
    ancestor_paths, stack = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        node = re.search(r"\w+", line)
        stack = [entry for entry in stack if entry[0] < node.start()] + [
            (node.start(), node[0])
        ]
        if node[0] == "FileScan" and re.search(pattern, line):
            ancestor_paths.append([name for _, name in reversed(stack)])
    return ancestor_paths


def test_forecast_lookup_applies_group_limit_before_first_shuffle(
    spark, sample_dir, configure
):
    configure(CLUSTER_LIKE_CONF)
    (nodes,) = get_scan_ancestors(
        discover_plans()["forecast_lookup"](spark, sample_dir),
        r"\[doc_id#\d+L,store_id",
    )
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_csv_line_numbering_uses_one_scan_and_no_shuffle(spark, tmp_path):
    write_lines(tmp_path / "events.csv", "header", "2025-10-01,A,fair,0.3")
    (nodes,) = get_scan_ancestors(
        read_feeds(spark, str(tmp_path), [EVENTS], multi_line=True), "line_text"
    )
    assert "Exchange" not in nodes


def test_label_indexing_shuffles_sales_once(spark, odd_dir, configure):
    features_df = stage_features(Warehouse(spark, odd_dir))
    encoder = InputEncoder.fit(features_df, day(0))
    configure(CLUSTER_LIKE_CONF)
    (nodes,) = get_scan_ancestors(encoder.encode(features_df), "units_sold")
    assert nodes.count("Exchange") == 1


@pytest.mark.parametrize("by_header", [False, True])
def test_line_validation_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, configure, capsys, by_header
):
    configure({"spark.sql.adaptive.enabled": "false"})
    lines_df = Warehouse(spark, sample_dir).table("landing_lines")
    validate_lines(
        with_layouts(lines_df, SOURCE_FEEDS) if by_header else lines_df,
        SOURCE_FEEDS,
        by_header,
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    staged_files = scratch.stage(spark.range(3)).inputFiles()
    assert staged_files
    assert all(
        checkpoint_dir in path
        for path in [*staged_files, spark.sparkContext.getCheckpointDir()]
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
