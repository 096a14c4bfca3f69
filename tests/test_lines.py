"""Tests for CSV line parsing, type casting and validation. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions.cells import try_cast_cell, parse_typed_cell, split_line
from shelfcast.operators import lines
from shelfcast.schemas import BIGINT, DATE, DOUBLE, FORECASTS, INT, PROMOTIONS
from tests.builders import evaluate, make_file_lines, table
from tests.compare import assert_rows_equal


def as_line(cells):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(st.lists(st.text(' ,"\\\t\r\naé🍎'), min_size=1), min_size=10))
def test_csv_round_trip_returns_trimmed_cells(spark, rows):
    actual = evaluate(
        spark, split_line(F.col("line")), "line string", map(as_line, rows)
    )
    assert actual == [[cell.strip(" ") or None for cell in cells] for cells in rows]


def test_split_line_returns_null_for_malformed_quoting(spark):
    malformed = ['a,"open', 'a,b"c', '"a"b,c', '"""', None]
    assert evaluate(spark, split_line(F.col("line")), "line string", malformed) == [
        None
    ] * len(malformed)


def test_split_line_handles_very_long_lines(spark):
    cells = ['x",' * 100_000, *["y"] * 20_000]
    assert evaluate(
        spark, split_line(F.col("line")), "line string", [as_line(cells)]
    ) == [cells]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            BIGINT,
            {"+0": 0, "-007": -7, "9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "1.0", "٣", "1\n"],
        ),
        (INT, {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            DOUBLE,
            {".5": 0.5, "0.": 0.0, "3e2": 300.0},
            ["nan", "Infinity", "1e999", "12,5", "1d", ".", "0x1p3"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2026-1-5", "2026-01-05T00", "0000-01-01"],
        ),
    ],
)
def test_cell_casting_is_strict(spark, kind, readable, unreadable):
    actual = evaluate(
        spark,
        try_cast_cell(F.col("cell"), kind),
        "cell string",
        [*readable, *unreadable],
    )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_infers_cell_type_from_text(spark):
    cases = {
        None: ("empty", None, None, None),
        "+012": ("integer", 12, None, None),
        "-2.5e-1": ("float", None, -0.25, None),
        **{
            text: ("text", None, None, text)
            for text in ("3e2", "nan", "1_000", "2.4.1")
        },
    }
    assert evaluate(
        spark, parse_typed_cell(F.col("cell")), "cell string", cases
    ) == list(cases.values())


def test_rejects_lines_on_first_error_and_reconciles_line_counts(spark):
    reasons_by_line = {
        "never,,x,0.1": "bad_shape",
        "never,,x,0.1,none": "bad_date",
        "2026-01-09,,x,0.1,none": "missing_key",
        "2026-01-09,P,x,0.1,none": "bad_number",
    }
    raw_lines = [" 2026-01-02 , P ,,,", "  ", None, *reasons_by_line]
    validated_df = lines.validate_lines(
        table(spark, "landing_lines", make_file_lines("promotions", raw_lines)),
        [PROMOTIONS],
    )
    assert_rows_equal(
        lines.get_accepted_rows(validated_df, PROMOTIONS),
        [(2, date(2026, 1, 2), "P", None, None, None)],
    )
    assert_rows_equal(
        lines.get_rejected_lines(validated_df).select("line_text", "reason"),
        reasons_by_line.items(),
    )
    assert_rows_equal(
        lines.build_file_ledger(validated_df).drop("feed", "file_name"),
        [(3, 1, 4, date(2026, 1, 2))],
    )


def test_conform_to_schema_reports_missing_required_and_invalid_optional_fields(spark):
    cases = {
        "any day,S,P,dairy,3e2": None,
        "d,S,P,dairy,1,1,1,linear,surplus": None,
        "d,S,P,,n/a,,many": "category,predicted_units,upper_units",
    }
    split_df = lines.split_lines(
        table(spark, "result_lines", make_file_lines("forecasts", [*cases, '"open']))
    )
    assert_rows_equal(
        lines.conform_to_schema(split_df, FORECASTS).select("line_text", "violations"),
        cases.items(),
    )
