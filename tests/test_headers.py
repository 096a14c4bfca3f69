"""Tests for mapping CSV columns using each file's header. The malformed lines are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfcast.operators.lines import (
    validate_lines,
    get_rejected_lines,
    get_versioned_rows,
)
from shelfcast.operators.versions import get_current_rows
from shelfcast.plans.ingest import ingest_by_header, ingest_quarantine, ingest_sales_csv
from shelfcast.schemas import EVENTS, SALES, WEATHER
from shelfcast.sources.csv_files import read_feeds
from tests.builders import make_file_lines, write_lines, write_tables
from tests.compare import assert_rows_equal


def test_rejects_file_without_header(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, landing_lines=make_file_lines("events", ["2025-10-01,A,fair,0.3"])[1:]
    )
    assert_rows_equal(
        ingest_by_header(spark, data_dir).select("line_id", "status"),
        [(2, "bad_header")],
    )


def test_ingest_by_header_matches_positional_ingest_for_standard_headers(
    spark, sample_dir
):
    validated_df = ingest_by_header(spark, sample_dir)
    is_valid = F.col("status").isin("current", "superseded")
    assert_rows_equal(
        validated_df.filter(is_valid & (F.col("feed") == SALES.name)).select(
            "line_id", *SALES.fields.names
        ),
        ingest_sales_csv(spark, sample_dir),
    )
    rejected_df = ingest_quarantine(spark, sample_dir)
    assert_rows_equal(
        validated_df.filter(~is_valid).select("line_id", "status"),
        rejected_df.select("line_id", "reason"),
    )


def test_supports_header_aliases_positional_fallback_and_record_ids(spark, tmp_path):
    write_lines(
        tmp_path / "weather" / "1.csv",
        "a,b,c,d,e",
        "2025-10-01,S,A,1,0",
        "2025-10-01, T ,A,2,0",
    )
    write_lines(
        tmp_path / "weather" / "2.csv",
        "temperatura_media,tienda_id,fecha",
        "3,S,2025-10-01",
    )
    lines_with_ids = ["9,2025-10-01,U,4", "8,2025-10-01,U,5", "7,2025-10-01,T,6"]
    write_lines(
        tmp_path / "weather" / "3.csv",
        "record_id,sale_date,store_id,avg_temp",
        *lines_with_ids,
    )
    df = get_versioned_rows(
        validate_lines(read_feeds(spark, str(tmp_path), [WEATHER]), [WEATHER]), WEATHER
    )
    assert_rows_equal(
        get_current_rows(df, WEATHER.key).select("store_id", "avg_temp"),
        [("S", 3), ("T", 2), ("U", 4)],
    )


def test_multiline_parsing_handles_file_splits_and_unbalanced_quotes(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    names = [
        "two\nlines",
        "cr\r\nlf",
        "\n",
        '"\n\n"',
        " padded ",
        "",
        'a "b",\nc\n',
        "\n,",
    ] * 3
    lines = [
        '2025-10-01,{},"{}",0'.format(i, name.replace('"', '""'))
        for i, name in enumerate(names)
    ]
    lines[4:4] = ['2025-10-01,A,stray"quote,0', '2025-10-01,A,"never closed,0']
    (tmp_path / "events.csv").write_bytes(
        "\r\n".join([",".join(EVENTS.file_fields), *lines, ""]).encode()
    )
    validated_df = validate_lines(
        read_feeds(spark, str(tmp_path), [EVENTS], multi_line=True),
        [EVENTS],
        exact_quotes=True,
    )
    assert_rows_equal(
        get_versioned_rows(validated_df, EVENTS).select(
            F.col("city").cast("int"), "event_name"
        ),
        enumerate(names),
    )
    assert_rows_equal(
        get_rejected_lines(validated_df).select("line_no", "reason"),
        [(11, "bad_shape"), (12, "bad_shape")],
    )
