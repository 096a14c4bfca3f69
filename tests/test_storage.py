"""Tests for serving tables, CSV files and result loads: read consistency with pending, committed and failed writes."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.plans import ingest, replenishment
from shelfcast.sources import csv_files
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.store import TableStore
from tests.builders import day, create_df, table, write_lines
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.odd_tables import NAMES


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_readers_keep_snapshot_during_table_replace(spark, store):
    original_df = store.replace("numbers", spark.range(3))
    with store.update() as transaction:
        transaction.replace_all(
            {"numbers": spark.range(10, 12), "more": spark.range(1)}
        )
        assert store.read("numbers").count() == 3
        assert not store.latest().has("more")
    assert_rows_equal(store.read("numbers"), [(10,), (11,)])
    assert_rows_equal(original_df, [(0,), (1,), (2,)])


def test_failed_write_preserves_existing_table(spark, store):
    store.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.replace(
            "numbers", spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
        )
    assert store.read("numbers").count() == 3


def test_empty_input_writes_empty_table_with_schema(spark, store):
    store.replace("numbers", spark.range(3))
    empty_df = store.replace("numbers", spark.range(0))
    assert (empty_df.dtypes, empty_df.count()) == ([("id", "bigint")], 0)
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.update() as stale_transaction:
        stale_transaction.replace("numbers", spark.range(1))
        store.replace("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_unused_folders_excludes_folders_referenced_by_any_branch(spark, store):
    store.replace("numbers", spark.range(1))
    replaced_dirs = store.latest().folders("numbers")
    store.replace("numbers", spark.range(2))
    TableStore(spark, store.root, branch="unfinished").replace(
        "numbers", spark.range(3)
    )
    assert store.unused_folders() == replaced_dirs


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    texts = [*NAMES, '"', '""', " ", "lone\rreturn", "\ufeffmark", "🍎" * 3000]
    amounts = [None, 0.1 + 0.2, 1e-300, -math.inf, math.nan]
    df = create_df(
        spark,
        "text string, amount double, sale_date date",
        [(t, a, day(0)) for t in texts for a in amounts],
    )
    csv_files.export_csv(df, str(tmp_path))
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path), df.schema, multi_line=True), df
    )


def test_readers_use_previous_export_until_new_export_completes(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    df = spark.range(5)
    first_export_dir = outputs.export("ids", df)
    with pytest.raises(Exception, match="stopped for the test"):
        outputs.export(
            "ids",
            df.select(F.raise_error("stopped for the test").cast("long").alias("id")),
        )
    partial_export_dir = tmp_path / "csv" / "ids" / "export-000002"
    write_lines(partial_export_dir / "part-0.csv", "id", "9")
    assert (
        csv_files.find_feed_path(spark, outputs.csv_root, "ids") == first_export_dir
        and outputs.unused_folders() == []
    )
    assert outputs.export("ids", df.limit(1)) == csv_files.find_feed_path(
        spark, outputs.csv_root, "ids"
    )
    assert outputs.unused_folders() == [first_export_dir, str(partial_export_dir)]
    assert_rows_equal(csv_files.read_csv(spark, first_export_dir, df.schema), df)


def test_export_overwrites_only_previous_export(spark, tmp_path):
    csv_files.export_csv(spark.range(5), str(tmp_path))
    csv_files.export_csv(spark.range(1), str(tmp_path))
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path), spark.range(1).schema), [(0,)]
    )
    write_lines(tmp_path / "notes.txt", "keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        csv_files.export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    texts = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 151)]
    for name in ("b.csv", "a.csv"):
        write_lines(tmp_path / "sales" / name, *texts)
    numbered_lines = [
        ("sales", name, line_no, text)
        for name in ("a.csv", "b.csv")
        for line_no, text in enumerate(texts, start=1)
    ]
    expected = [
        (line_id, *line) for line_id, line in enumerate(numbered_lines, start=1)
    ]
    assert_rows_equal(
        csv_files.read_lines(spark, str(tmp_path), ["sales", "absent"]), expected
    )


def test_load_preserves_type_mismatched_cells_and_is_idempotent(spark, tmp_path):
    write_lines(
        tmp_path / "metrics.csv", "header", "linear,4,n/a,0.5", "1,2,3,4,5,surplus"
    )
    for _ in range(2):
        counts_df = ingest.load_result_folder(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(
        counts_df,
        [
            ("forecasts", *[0] * 6),
            ("metrics", 1, 1, 1, 1, 1, 2),
            ("replenishment", *[0] * 6),
        ],
    )
    metrics_df = Outputs(spark, str(tmp_path)).tables.read("metrics")
    cells_df = metrics_df.select(
        "mae", "cells.mae.cell_kind", "rmse", "cells.rmse.text_value"
    )
    assert_rows_equal(cells_df, [(4.0, "integer", None, "n/a")])


def test_load_raises_when_no_input_files_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.load_result_folder(spark, str(tmp_path / "mistyped"), str(tmp_path))


def test_exported_order_lists_are_sorted_by_store_and_line_number(
    spark, sample_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    orders_df = replenishment.store_order_lists(spark, sample_dir, str(tmp_path))
    part_files = sorted(
        Path(tmp_path, "csv", "store_orders").glob("export-000001/part-*")
    )
    csv_rows = [
        line.split(",")
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert [
        (store, int(line_no)) for line_no, store, *_ in csv_rows
    ] == collect_sorted_rows(orders_df.select("store_id", "line_no"))
