"""Tests for deduplication, context joins, lag features and the tables built from them."""

from __future__ import annotations

import pytest

from shelfcast.operators import features
from shelfcast.operators.context import with_context
from shelfcast.operators.versions import (
    append_corrections,
    get_current_rows,
    current_sales,
)
from shelfcast.plans import features as plans
from shelfcast.schemas import SALE_KEY, SALES
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.store import TableStore
from shelfcast.sources.warehouse import Warehouse
from tests.builders import context, day, make_report, table
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(
    "columns", [[], ["units_sold"], ["units_sold", "city", "category"]]
)
def test_deduplication_keeps_highest_record_id_even_with_null_values(spark, columns):
    original = make_report(1, 0, 5, city="A", category="dairy")
    correction = make_report(2, 0)
    reports = table(
        spark, SALES.table, [correction, original, correction, make_report(3, None, 9)]
    )
    assert_rows_equal(
        get_current_rows(reports, SALE_KEY, columns),
        [(day(0), "S", "P", *[None] * len(columns))],
    )


def test_corrections_supersede_every_stored_version(spark):
    stored_df = table(
        spark, SALES.table, [make_report(2**62, 0, 1), make_report(1, 1, 2)]
    )
    corrections_df = table(
        spark, SALES.table, [make_report(0, 0, 7), make_report(0, 2, 8)]
    ).select(*SALES.fields.names)
    sales = current_sales(append_corrections(stored_df, corrections_df), "units_sold")
    assert_rows_equal(
        sales.select("sale_date", "units_sold"), [(day(0), 7), (day(1), 2), (day(2), 8)]
    )


def test_context_joins_do_not_duplicate_or_drop_sales(spark):
    sales = current_sales(
        table(spark, SALES.table, [make_report(1, 0, city="A"), make_report(2, 1)]),
        "city",
    )
    event = dict(
        record_id=1, sale_date=day(0), city="A", event_name="fair", event_impact=0.3
    )
    feeds = context(
        spark,
        weather=[
            dict(
                record_id=1, sale_date=day(0), store_id="S", avg_temp=10.0, rain_mm=4.0
            ),
            dict(record_id=2, sale_date=day(0), store_id="S", avg_temp=11.0),
        ],
        promotions=[
            dict(
                record_id=1,
                sale_date=day(0),
                product_id="P",
                promo_active=1,
                discount=0.2,
            ),
            dict(
                record_id=2,
                sale_date=day(0),
                product_id="P",
                promo_active=0,
                discount=0.0,
            ),
            dict(record_id=3, sale_date=day(1), product_id="P", discount=0.1),
        ],
        events=[event, event],
    )
    assert_rows_equal(
        with_context(sales, feeds).drop("store_id", "product_id"),
        [
            (day(0), "A", 11.0, 0.0, 0, 0.0, "fair", 0.3),
            (day(1), None, None, 0.0, 0, 0.1, None, 0.0),
        ],
    )


def test_lags_are_row_based_and_skip_null_units(spark):
    units = [10, None, 20, 30, 40, 50, 60, 70, 80]
    reports = table(
        spark,
        SALES.table,
        [make_report(i, 3 * i, units_sold) for i, units_sold in enumerate(units)],
    )
    lagged_rows = (
        features.with_lags(current_sales(reports, "units_sold"))
        .orderBy("sale_date")
        .collect()
    )
    assert [row.lag_7 for row in lagged_rows] == [0] * 7 + [10, 0]
    assert [row.mean_7 for row in lagged_rows] == [0, 10, 10, 15, 20, 25, 30, 35, 45]


def test_fills_missing_days_within_each_series(spark):
    reports = table(
        spark,
        SALES.table,
        [make_report(1, 0, 5), make_report(2, 2), make_report(3, 9, 1, store_id="T")],
    )
    assert_rows_equal(
        features.fill_missing_days(current_sales(reports, "units_sold")).drop(
            "product_id"
        ),
        [
            (day(0), "S", False, 5),
            (day(1), "S", True, 0),
            (day(2), "S", False, 0),
            (day(9), "T", False, 1),
        ],
    )


def test_feature_table_with_extra_rows_is_not_published(
    spark, odd_dir, tmp_path, monkeypatch
):
    original = features.feature_table
    monkeypatch.setattr(
        features,
        "feature_table",
        lambda sales, feeds: original(sales.union(sales.limit(1)), feeds),
    )
    with pytest.raises(RuntimeError, match="enrichment turned"):
        plans.feature_table_build(spark, odd_dir, str(tmp_path))
    assert not Outputs(spark, str(tmp_path)).tables.latest().has(plans.FEATURES)


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    assert not plans.incremental_feature_refresh(
        spark, odd_dir, str(tmp_path)
    ).isEmpty()
    assert plans.incremental_feature_refresh(spark, odd_dir, str(tmp_path)).isEmpty()
    rebuilt_df = features.with_lags(
        Warehouse(spark, odd_dir).sales("record_id", "units_sold")
    )
    assert_rows_equal(
        Outputs(spark, str(tmp_path))
        .tables.read(plans.LAGS)
        .select(*rebuilt_df.columns),
        rebuilt_df,
    )


def test_correction_updates_next_seven_rows_without_rewriting_other_partitions(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    plans.build_lag_table(
        store, table(spark, SALES.table, [make_report(i, 20 * i, i) for i in range(20)])
    )
    first_month_dirs = store.latest().folders(plans.LAGS, [202510])
    changes_df = plans.refresh_lag_table(
        store, table(spark, SALES.table, [make_report(99, 200, 1000)])
    )
    expected_lags = [(day(20 * i), 1000 if i == 17 else i - 7) for i in range(10, 18)]
    assert_rows_equal(changes_df.select("sale_date", "lag_7"), expected_lags)
    assert store.latest().folders(plans.LAGS, [202510]) == first_month_dirs


def test_lag_tables_handle_null_keys_duplicate_ids_and_empty_input(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "odd"))
    empty_store = TableStore(spark, str(tmp_path / "empty"))
    plans.build_lag_table(empty_store, table(spark, SALES.table))
    assert plans.refresh_lag_table(empty_store, table(spark, SALES.table)).isEmpty()
    versions = [
        make_report(2, 0),
        make_report(1, 0, 5),
        make_report(3, 1, 6),
        make_report(3, 1, 6),
        make_report(None, 1, 9),
        make_report(4, None, 9),
    ]
    null_key_rows = [
        make_report(5, 0, 2, store_id=None),
        make_report(6, 1, 4, store_id=None),
        make_report(None, 0, 8, store_id="T"),
    ]
    plans.build_lag_table(store, table(spark, SALES.table, [*versions, *null_key_rows]))
    assert plans.refresh_lag_table(
        store, table(spark, SALES.table, [make_report(7, None, 1)])
    ).isEmpty()
    incoming_rows = [
        make_report(1, 0, 5),
        make_report(3, 1, 6),
        make_report(8, 2, 7),
        make_report(8, 2, 7),
        make_report(9, 2, 1, store_id=None),
    ]
    changes_df = plans.refresh_lag_table(
        store, table(spark, SALES.table, incoming_rows)
    )
    assert_rows_equal(changes_df, [(day(2), "S", "P", 7, 0, 6.0, "inserted")])
    assert_rows_equal(
        store.read(plans.LAGS).select("record_id", "units_sold", "mean_7"),
        [
            (2, None, 0.0),
            (3, 6, 0.0),
            (8, 7, 6.0),
            (5, 2, 0.0),
            (6, 4, 2.0),
            (None, None, 0.0),
        ],
    )
