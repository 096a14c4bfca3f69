"""Tests that streaming jobs produce the same tables regardless of arrival order, failures and restarts."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast import cli
from shelfcast.plans.ingest import ingest_new_files
from shelfcast.plans.sql import get_plan_sql
from shelfcast.plans.streams import stream_sales_upsert
from shelfcast.schemas import SALES
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import ingest, monitors
from shelfcast.streaming.inbox import read_table_stream, read_parquet_stream
from shelfcast.streaming.sink import (
    commit_batch,
    run_available_now,
    create_batch_writer,
)
from tests.builders import context, day, make_report, table, write_lines, write_parquet
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.growing_tables import copy_tables_incrementally


class LandingDirectory:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, base_dir: Path, name: str = SALES.table) -> None:
        self.name, self.folder = name, base_dir / name
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), name)

    def land(self, records) -> None:
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.name,
            records,
        )


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "output"))


def split_shuffled_records(data_dir, name):
    records = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    Random(1).shuffle(records)
    return records[::2], records[1::2]


def fail_after_table_commit(writer, monkeypatch):
    """Run one micro-batch and fail after the table commit, before Spark checkpoints the batch as complete."""

    def commit_and_fail(*args):
        commit_batch(*args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr("shelfcast.streaming.sink.commit_batch", commit_and_fail)
        run_available_now(writer)


def run_with_failure_and_restart(writer, landing_dir, data_dir, monkeypatch):
    first_batch, second_batch = split_shuffled_records(data_dir, landing_dir.name)
    landing_dir.land(first_batch)
    fail_after_table_commit(writer, monkeypatch)
    landing_dir.land(second_batch)
    run_available_now(writer)


@pytest.mark.parametrize(
    ("job", "stored", "expected"),
    [
        (ingest.keep_current_sales, SALES.table, "stream_sales_upsert"),
        (
            monitors.keep_weekly_totals,
            monitors.WEEKLY_TOTALS,
            "stream_weekly_category_sales",
        ),
        (
            monitors.keep_series_features,
            monitors.SERIES_FEATURES,
            "stream_series_features",
        ),
    ],
)
def test_sales_streams_recover_after_failure(
    spark, odd_dir, tmp_path, outputs, monkeypatch, job, stored, expected
):
    landing_dir = LandingDirectory(spark, tmp_path)
    run_with_failure_and_restart(
        job(landing_dir.stream, outputs), landing_dir, odd_dir, monkeypatch
    )
    assert_matches_sql(outputs.tables.read(stored), get_plan_sql(expected), odd_dir)


def test_restart_does_not_duplicate_enriched_reports(
    spark, odd_dir, tmp_path, outputs, monkeypatch
):
    landing_dir = LandingDirectory(spark, tmp_path)
    writer = ingest.enrich_reports(
        landing_dir.stream, Warehouse(spark, odd_dir).context(), outputs
    )
    run_with_failure_and_restart(writer, landing_dir, odd_dir, monkeypatch)
    assert_matches_sql(
        outputs.tables.read(ingest.ENRICHED_REPORTS),
        get_plan_sql("stream_enriched_sales"),
        odd_dir,
    )


def test_enrichment_handles_late_duplicate_and_null_key_reports(
    spark, tmp_path, outputs
):
    weather = [
        dict(record_id=n, sale_date=day(n), store_id="S", avg_temp=float(n))
        for n in (-70, -1, 0, 40)
    ]
    promotion = dict(
        record_id=1, sale_date=day(-1), product_id="P", promo_active=1, discount=0.2
    )
    withdrawn_promotion_rows = [
        dict(promotion, record_id=2, sale_date=day(0)),
        dict(record_id=3, sale_date=day(0), product_id="P"),
    ]
    event = dict(record_id=1, sale_date=day(-70), city="A", event_name="fair")
    undated_weather = dict(record_id=99, store_id="S", avg_temp=99.0)
    feeds = context(
        spark,
        weather=[*weather, undated_weather],
        promotions=[promotion, *withdrawn_promotion_rows],
        events=[event, event],
    )
    landing_dir = LandingDirectory(spark, tmp_path)
    writer = ingest.enrich_reports(landing_dir.stream, feeds, outputs)
    batches = [
        [make_report(1, None)],
        [make_report(2, 0), make_report(2, 0)],
        [],
        [
            make_report(3, -1, store_id=None),
            make_report(4, -70, city="A"),
            make_report(2, 0, store_id="T"),
        ],
        [
            make_report(5, 40),
            make_report(6, -1, product_id=None),
            make_report(7, -70),
            make_report(8, -1),
        ],
    ]
    for reports in batches:
        landing_dir.land(reports)
        run_available_now(writer)
    assert_rows_equal(
        outputs.tables.read(ingest.ENRICHED_REPORTS).select(
            "record_id", "avg_temp", "discount", "event_name"
        ),
        [
            (2, 0.0, 0.0, None),
            (3, None, 0.0, None),
            (4, -70.0, 0.0, "fair"),
            (5, 40.0, 0.0, None),
            (6, None, 0.0, None),
            (7, -70.0, 0.0, None),
            (8, -1.0, 0.2, None),
        ],
    )


def test_new_csv_files_are_ingested_exactly_once(spark, tmp_path, outputs):
    write_lines(
        tmp_path / "events" / "b.csv",
        "header",
        "2025-10-01,A,fair,0.3",
        "never,A,fair,0.3",
    )
    ingest_new_files(spark, str(tmp_path), outputs.folder)
    write_lines(tmp_path / "events" / "a.csv", "header", "2025-10-02,A,none,0")
    write_lines(tmp_path / "weather" / "c.csv", "header", "")
    assert_rows_equal(
        ingest_new_files(spark, str(tmp_path), outputs.folder),
        [
            ("events", "a.csv", 1, 1, 0, day(1)),
            ("events", "b.csv", 1, 1, 1, day(0)),
            ("weather", "c.csv", 2, 0, 0, None),
        ],
    )
    assert_rows_equal(
        outputs.tables.read("events").select("line_id", "event_name"),
        [(2, "fair"), (5, "none")],
    )


def test_table_stream_replays_all_rows_in_bounded_batches(spark, tmp_path, outputs):
    paths = [tmp_path / "daily_sales.parquet" / f"{i}.parquet" for i in range(6)]
    for path in paths:
        write_parquet(path, SALES.table, [make_report(1, 0, 5)] * 90)
    batch_sizes = []
    reports_stream = read_table_stream(
        spark, str(tmp_path), SALES.table, batch_bytes=2 * paths[0].stat().st_size
    )
    run_available_now(
        create_batch_writer(
            reports_stream,
            outputs,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )
    )
    assert batch_sizes == [180] * 3


def test_backfill_ingests_files_added_to_source_table(
    spark, odd_dir, tmp_path, outputs
):
    for data_dir in copy_tables_incrementally(
        odd_dir, tmp_path / "tables", file_counts=(1, 2, 3, 4)
    ):
        current_sales_df = stream_sales_upsert(spark, data_dir, outputs.folder)
        assert_matches_sql(
            current_sales_df, get_plan_sql("stream_sales_upsert"), data_dir
        )


@pytest.mark.parametrize(
    ("job", "rows_written"),
    [
        (ingest.keep_current_sales, {SALES.table: 1}),
        (
            monitors.keep_weekly_totals,
            {monitors.CURRENT_SALES: 1, monitors.WEEKLY_TOTALS: 2},
        ),
        (
            monitors.keep_series_features,
            {monitors.LATEST_ROWS: 1, monitors.SERIES_FEATURES: 1},
        ),
    ],
)
def test_correction_appends_only_changed_rows_until_compaction(
    spark, tmp_path, outputs, job, rows_written
):
    landing_dir = LandingDirectory(spark, tmp_path)
    snapshots = []
    initial_reports = [
        make_report(i, i % 28, 5, store_id=f"S{i}", category="dairy")
        for i in range(200)
    ]
    for reports in (
        initial_reports,
        [make_report(999, 3, 7, store_id="S3", category="fruit")],
    ):
        landing_dir.land(reports)
        run_available_now(job(landing_dir.stream, outputs))
        snapshots.append(outputs.tables.latest())
    before, after = snapshots
    assert cli.main(["compact", outputs.folder]) == 0
    for name, count in rows_written.items():
        assert set(before.folders(name)) < set(after.folders(name))
        assert (
            after.versions(name).count(),
            outputs.tables.latest().versions(name).count(),
        ) == (200 + count, 200)
        assert_rows_equal(outputs.tables.read(name), after.read(name))


def test_error_metrics_handle_scores_and_sales_in_any_arrival_order(
    spark, odd_dir, tmp_path, outputs
):
    scores_dir = LandingDirectory(spark, tmp_path, "model_scores")
    sales_dir = LandingDirectory(spark, tmp_path)
    early_scores, late_scores = split_shuffled_records(odd_dir, scores_dir.name)
    early_sales, late_sales = split_shuffled_records(odd_dir, sales_dir.name)
    for landing_dir, records in [
        (scores_dir, early_scores),
        (sales_dir, early_sales),
        (sales_dir, late_sales),
        (scores_dir, late_scores),
    ]:
        landing_dir.land(records)
        run_available_now(
            monitors.maintain_daily_error_metrics(
                scores_dir.stream, sales_dir.stream, outputs
            )
        )
    assert_matches_sql(
        outputs.tables.read(monitors.DAILY_ERRORS),
        get_plan_sql("stream_forecast_error"),
        odd_dir,
    )


def test_stock_report_updates_only_affected_alert(spark, tmp_path, outputs):
    forecast = dict(sale_date=day(9), product_id="P", predicted_units=100.0)
    forecasts_df = table(
        spark,
        "published_forecasts",
        [dict(forecast, doc_id=n, store_id=f"S{n}") for n in range(50)],
    )
    landing_dir = LandingDirectory(spark, tmp_path)
    for stock_levels in ([10] * 50, [500, 20]):
        landing_dir.land(
            [
                make_report(1, max(stock_levels), store_id=f"S{n}", stock_on_hand=stock)
                for n, stock in enumerate(stock_levels)
            ]
        )
        run_available_now(
            monitors.maintain_reorder_alerts(landing_dir.stream, forecasts_df, outputs)
        )
    assert outputs.tables.latest().versions(monitors.OPEN_ALERTS).count() == 50 + 2
    assert_rows_equal(
        outputs.tables.read(monitors.OPEN_ALERTS).groupBy("reorder_units").count(),
        [(100.0, 1), (110.0, 48)],
    )


def test_alert_reflects_latest_stock_across_restarts(
    spark, tmp_path, outputs, monkeypatch
):
    forecast = dict(
        doc_id=1, sale_date=day(9), store_id="S", product_id="P", predicted_units=100.0
    )
    landing_dir = LandingDirectory(spark, tmp_path)
    writer = monitors.maintain_reorder_alerts(
        landing_dir.stream, table(spark, "published_forecasts", [forecast]), outputs
    )
    landing_dir.land([make_report(1, 2, stock_on_hand=20)])
    fail_after_table_commit(writer, monkeypatch)
    steps = [
        ([make_report(2, 1, stock_on_hand=500), make_report(3, 3)], [(100.0, "ALTA")]),
        ([make_report(4, 4, stock_on_hand=120)], []),
        ([make_report(5, 4, stock_on_hand=110)], [(10.0, "MEDIA")]),
    ]
    for reports, expected_alerts in steps:
        landing_dir.land(reports)
        run_available_now(writer)
        assert_rows_equal(
            outputs.tables.read(monitors.OPEN_ALERTS).select(
                "reorder_units", "priority"
            ),
            expected_alerts,
        )
