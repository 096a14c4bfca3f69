"""Resolve field positions from CSV headers and merge multiline records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.cells import closes_quote, opens_quote, split_line
from shelfcast.operators.combine import join_lookup
from shelfcast.schemas import FILE_KEY, HEADER_ALIASES, LINES_SCHEMA, Feed
from shelfcast.scratch import stage

LAYOUT, WIDTH = "layout", "width"
# Quotes that span more lines than this are treated as unmatched.
MAX_RECORD_LINES = 1_000


def with_layouts(
    lines: DataFrame, feeds: Sequence[Feed], strict: bool = False
) -> DataFrame:
    """Add each file's ``layout`` to its lines: the position of every field and the header ``width``.

    Unknown columns are ignored, and absent fields have a null position. The layout is null if the header
    is missing, has malformed quoting, duplicates a field or lacks a required one. Unless ``strict``,
    ``HEADER_ALIASES`` and a feed's extra fields are accepted, and a header with no recognized
    names falls back to the default column order.
    """

    def fields_for_feed(field_lists: Sequence[Sequence[str]]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("feed") == feed.name, F.lit(list(fields)))
                for feed, fields in zip(feeds, field_lists)
            ]
        )

    allowed_fields = [
        (*feed.file_fields, *(() if strict else feed.extra_fields)) for feed in feeds
    ]
    header_names = split_line(F.col("header"))
    if not strict:
        aliases = F.map_from_arrays(
            F.lit(list(HEADER_ALIASES)), F.lit(list(HEADER_ALIASES.values()))
        )
        header_names = F.transform(
            header_names, lambda name: F.coalesce(aliases[name], name, F.lit(""))
        )
        default_names = fields_for_feed([feed.file_fields for feed in feeds])
        header_names = F.when(
            ~F.arrays_overlap(header_names, fields_for_feed(allowed_fields)),
            default_names,
        ).otherwise(header_names)

    known_fields = F.filter(
        "names", lambda name: F.array_contains(fields_for_feed(allowed_fields), name)
    )
    missing_fields = F.array_except(
        fields_for_feed([feed.required for feed in feeds]), known_fields
    )
    is_valid = (F.size(known_fields) == F.size(F.array_distinct(known_fields))) & (
        F.size(missing_fields) == 0
    )
    positions = [
        F.when(
            F.array_contains(known_fields, name), F.array_position("names", name) - 1
        )
        .cast("int")
        .alias(name)
        for name in dict.fromkeys(name for fields in allowed_fields for name in fields)
    ]
    layout = F.when(is_valid, F.struct(F.size("names").alias(WIDTH), *positions))
    first_lines = lines.filter(F.col("line_no") == 1)
    headers = first_lines.groupBy(*FILE_KEY).agg(
        F.min_by("line_text", "line_id").alias("header")
    )
    return join_lookup(
        lines,
        stage(
            headers.withColumn("names", header_names).select(
                *FILE_KEY, layout.alias(LAYOUT)
            )
        ),
        FILE_KEY,
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record with quoted line breaks into one row. The input must have been split on LF only.

    A multiline record runs from a line with an odd number of quotes to the next such line. Only those
    rare lines are sorted, so a large file is still distributed across many tasks.
    """
    text = F.col("line_text")
    file_window = Window.partitionBy(*FILE_KEY).orderBy("line_no")
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    unbalanced_lines = lines.filter(
        text.contains('"') & (F.regexp_count(text, F.lit('"')) % 2 == 1)
    ).select(
        *FILE_KEY,
        "line_id",
        "line_no",
        opens_quote(text).alias("is_start"),
        closes_quote(text_without_cr).alias("is_end"),
    )
    end_line_no = F.lead("line_no").over(file_window)
    is_within_limit = end_line_no - F.col("line_no") < MAX_RECORD_LINES
    is_candidate_start = (
        F.col("is_start") & F.lead("is_end").over(file_window) & is_within_limit
    )
    candidates = unbalanced_lines.withColumns(
        {
            "last_no": end_line_no,
            "may_open": F.coalesce(is_candidate_start, F.lit(False)),
            "place": F.row_number().over(file_window),
        }
    )
    # In a run of consecutive candidate starts, every second line closes the preceding record.
    run_start = F.coalesce(
        F.max(F.when(~F.col("may_open"), F.col("place"))).over(file_window), F.lit(0)
    )
    records = candidates.withColumn(
        "opens", (F.col("place") - run_start) % 2 == 1
    ).filter("opens")
    line_numbers = F.explode(F.sequence("line_no", "last_no")).alias("line_no")
    line_to_record = stage(
        records.select(*FILE_KEY, F.col("line_id").alias("record"), line_numbers)
    )
    if line_to_record.isEmpty():
        return lines.withColumn("line_text", text_without_cr).select(
            *LINES_SCHEMA.names
        )

    tagged_lines = lines.join(line_to_record, [*FILE_KEY, "line_no"], "left")
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    first_line_aggs = [F.min(name).alias(name) for name in ("line_id", "line_no")]
    record_groups = tagged_lines.filter(F.isnotnull("record")).groupBy(
        *FILE_KEY, "record"
    )
    merged = record_groups.agg(
        *first_line_aggs, F.array_join(sorted_texts, "\n").alias("line_text")
    )
    return (
        tagged_lines.filter(F.isnull("record"))
        .unionByName(merged)
        .withColumn("line_text", text_without_cr)
        .select(*LINES_SCHEMA.names)
    )
