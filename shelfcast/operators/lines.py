"""Parse and validate raw CSV lines, given as one row per line. Malformed lines never fail a job.

Lines are parsed independently and never grouped by file, so a large file is distributed across all tasks.
Lines processed by ``with_layouts`` are parsed using their file's header; others use the default column order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from shelfcast.functions.cells import (
    CELL_TYPES,
    VALUE_TYPES,
    try_cast_cell,
    parse_typed_cell,
    split_line,
    infer_value_type,
)
from shelfcast.functions.conditions import any_null, any_of
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.combine import union_by_name
from shelfcast.operators.headers import LAYOUT, WIDTH
from shelfcast.operators.versions import get_current_rows
from shelfcast.schemas import (
    BIGINT,
    FILE_KEY,
    LINES_SCHEMA,
    Feed,
    ResultFeed,
    SourceFeed,
)

OUTCOMES = ("skipped", "accepted", "rejected")
SKIPPED, ACCEPTED, REJECTED = OUTCOMES
BAD_HEADER = "bad_header"
BAD_DATE = "bad_date"
CURRENT = "current"
_ID_UPPER_BOUND = 2**62


def _is_data_line() -> Column:
    """Return whether a line is neither a header nor blank."""
    return (
        (F.col("line_no") != 1)
        & F.col("line_text").isNotNull()
        & (F.trim("line_text") != "")
    )


def _with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a one-row generator so later filters cannot inline and re-evaluate it."""
    return df.withColumn(name, F.array(expr)).withColumn(name, F.explode_outer(name))


def _cell(lines: DataFrame, feeds: Sequence[Feed], name: str) -> Column:
    """Return the element of ``cells`` for the named field, or null if the file has no such field."""
    if LAYOUT in lines.columns and name in lines.schema[LAYOUT].dataType.names:
        return F.get("cells", F.col(LAYOUT)[name])
    matching_feeds = [feed for feed in feeds if name in feed.file_fields]
    positions = [
        F.when(F.col("feed") == feed.name, feed.file_fields.index(name))
        for feed in matching_feeds
    ]
    return F.get("cells", F.coalesce(*positions, F.lit(None).cast("int")))


def expected_cell_count(lines: DataFrame, feeds: Sequence[Feed]) -> Column:
    """Return the expected number of cells in a line, or null if the header is invalid."""
    if LAYOUT in lines.columns:
        return F.col(LAYOUT)[WIDTH]
    return F.coalesce(
        *[F.when(F.col("feed") == feed.name, len(feed.file_fields)) for feed in feeds]
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines with a ``cells`` array, which is null if the quoting is malformed."""
    return _with_non_inlined_column(
        lines.filter(_is_data_line()), "cells", split_line(F.col("line_text"))
    )


def explode_cells(lines: DataFrame) -> DataFrame:
    """Explode each correctly quoted data line into one row per ``cell``, with a 1-based ``field_no``."""
    cells = F.posexplode(split_line(F.col("line_text"))).alias("field_no", "cell")
    return (
        lines.filter(_is_data_line())
        .select("*", cells)
        .withColumn("field_no", F.col("field_no") + 1)
    )


def validate_lines(
    lines: DataFrame, feeds: Sequence[SourceFeed], exact_quotes: bool = False
) -> DataFrame:
    """Validate the feeds' lines, adding typed fields, an ``outcome`` and, if rejected, a ``reason``.

    All feeds are processed in one pass; fields absent from a line's feed are null. Only rejected lines
    keep their raw text. ``exact_quotes`` disables trimming of quoted text.
    """
    expected_width = expected_cell_count(lines, feeds)
    is_data_line = _is_data_line()
    field_types = {
        field.name: field.dataType for feed in feeds for field in feed.fields
    } | {"record_id": BIGINT}
    cells = {name: _cell(lines, feeds, name) for name in field_types}
    if exact_quotes:
        non_string_fields = [
            name
            for name, dtype in field_types.items()
            if not isinstance(dtype, StringType)
        ]
        cells |= {name: F.trim(cells[name]) for name in non_string_fields}
    numeric_fields = [
        name for name, dtype in field_types.items() if isinstance(dtype, NumericType)
    ]
    reason = (
        F.when(~is_data_line, None)
        .when(F.isnull(expected_width), BAD_HEADER)
        .when(~F.array_size("cells").eqNullSafe(expected_width), "bad_shape")
        .when(F.isnull("sale_date"), BAD_DATE)
        .when(
            any_of(
                (F.col("feed") == feed.name) & any_null(feed.members) for feed in feeds
            ),
            "missing_key",
        )
        .when(F.col("has_bad_number"), "bad_number")
    )
    is_rejected = F.isnotnull("reason")
    df = lines.filter(F.col("feed").isin([feed.name for feed in feeds]))
    df = (
        _with_non_inlined_column(
            df,
            "cells",
            F.when(is_data_line, split_line(F.col("line_text"), exact_quotes)),
        )
        .withColumns({f"{name}_cell": cell for name, cell in cells.items()})
        .withColumns(
            {
                name: try_cast_cell(F.col(f"{name}_cell"), dtype)
                for name, dtype in field_types.items()
            }
        )
    )
    # The second generator also splits the generated code, which as one method is too large for the JVM to compile.
    return (
        _with_non_inlined_column(
            df,
            "has_bad_number",
            any_of(
                (F.col(f"{name}_cell") != "") & F.isnull(name)
                for name in numeric_fields
            ),
        )
        .withColumn("reason", reason)
        .withColumn(
            "outcome",
            F.when(is_rejected, REJECTED)
            .when(is_data_line, ACCEPTED)
            .otherwise(SKIPPED),
        )
        .withColumn("line_text", F.when(is_rejected, F.col("line_text")))
        .drop("cells", "has_bad_number", LAYOUT, *[f"{name}_cell" for name in cells])
    )


def get_accepted_rows(validated_lines: DataFrame, feed: SourceFeed) -> DataFrame:
    """Return ``line_id`` and the typed fields of the feed's accepted lines."""
    accepted = validated_lines.filter(
        (F.col("feed") == feed.name) & (F.col("outcome") == ACCEPTED)
    )
    return accepted.select("line_id", *feed.fields.names)


def get_versioned_rows(validated_lines: DataFrame, feed: SourceFeed) -> DataFrame:
    """Return the feed's accepted lines with a ``record_id``, plus lines without a valid date so they can be counted.

    A line without a source ID supersedes all lines that have one, as well as all earlier lines.
    """
    is_included = (F.col("outcome") == ACCEPTED) | (F.col("reason") == BAD_DATE)
    version = F.coalesce("record_id", F.col("line_id") + _ID_UPPER_BOUND).alias(
        "record_id"
    )
    return validated_lines.filter((F.col("feed") == feed.name) & is_included).select(
        *feed.fields.names, version
    )


def get_latest_accepted_rows(validated_lines: DataFrame, feed: SourceFeed) -> DataFrame:
    """Return the feed's fields from the latest accepted line for each key."""
    versions = get_accepted_rows(validated_lines, feed).withColumnRenamed(
        "line_id", "record_id"
    )
    return get_current_rows(versions, feed.key).select(*feed.fields.names)


def with_line_status(
    validated_lines: DataFrame, feeds: Sequence[SourceFeed]
) -> DataFrame:
    """Return the data lines with a ``status``: the rejection reason, ``superseded`` or ``current``."""
    key_values = F.coalesce(
        *[F.when(F.col("feed") == feed.name, F.array(*feed.members)) for feed in feeds]
    )
    accepted = validated_lines.filter(F.col("outcome") == ACCEPTED)
    latest_ids = accepted.groupBy("feed", "sale_date", key_values).agg(
        F.max("line_id").alias("line_id")
    )
    current_lines = latest_ids.select("line_id", F.lit(CURRENT).alias("status"))
    tagged_lines = validated_lines.filter(F.col("outcome") != SKIPPED).join(
        current_lines, "line_id", "left"
    )
    return tagged_lines.withColumn(
        "status", F.coalesce("reason", "status", F.lit("superseded"))
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines for quarantine, with their raw text, file, line number and reason."""
    return validated_lines.filter(F.col("reason").isNotNull()).select(
        *LINES_SCHEMA.names, "reason"
    )


def build_file_ledger(validated_lines: DataFrame) -> DataFrame:
    """Compute line counts by outcome and the latest accepted date per file. Every line has exactly one outcome."""
    return validated_lines.groupBy(*FILE_KEY).agg(
        *[
            F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_lines")
            for outcome in OUTCOMES
        ],
        F.max(F.when(F.col("outcome") == ACCEPTED, F.col("sale_date"))).alias(
            "last_sale_date"
        ),
    )


def merge_ledgers(existing_ledger: DataFrame, new_ledger: DataFrame) -> DataFrame:
    """Merge two ledgers, summing the line counts and keeping the latest date per file."""
    return (
        existing_ledger.unionByName(new_ledger)
        .groupBy(*FILE_KEY)
        .agg(
            *[
                F.sum(f"{outcome}_lines").alias(f"{outcome}_lines")
                for outcome in OUTCOMES
            ],
            F.max("last_sale_date").alias("last_sale_date"),
        )
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile each feed's fields: cell counts by type, the narrowest compatible type and the most common type."""
    type_counts = (
        explode_cells(lines)
        .groupBy("feed", "field_no", infer_value_type(F.col("cell")).alias("kind"))
        .count()
    )
    field_counts = type_counts.groupBy("feed", "field_no").agg(
        *[
            sum_or_zero(
                F.when(F.col("kind").eqNullSafe(value_type), F.col("count"))
            ).alias(f"{value_type or 'null'}_cells")
            for value_type in (None, *VALUE_TYPES)
        ]
    )
    count_cols = {
        value_type: F.col(f"{value_type}_cells") for value_type in VALUE_TYPES
    }
    non_null_count = sum(count_cols.values())
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(count_cols["integer"] == non_null_count, "bigint")
        .when(count_cols["integer"] + count_cols["double"] == non_null_count, "double")
        .when(count_cols["date"] == non_null_count, "date")
        .otherwise("string")
    )
    max_count = F.greatest(*count_cols.values(), F.lit(1))
    most_common_type = F.coalesce(
        *[
            F.when(count == max_count, value_type)
            for value_type, count in count_cols.items()
        ]
    )
    return field_counts.withColumns(
        {"inferred_type": inferred_type, "main_kind": most_common_type}
    )


def conform_to_schema(parsed_lines: DataFrame, feed: ResultFeed) -> DataFrame:
    """Cast correctly quoted rows from ``split_lines`` to the feed's response schema and record violations.

    Extra cells are dropped and missing ones are null. ``violations`` lists required fields that
    end up null and optional ones that are present but cannot be parsed; it is null for a valid line.
    """
    cells = {name: _cell(parsed_lines, [feed], name) for name in feed.response.names}
    df = parsed_lines.filter(
        (F.col("feed") == feed.name) & F.col("cells").isNotNull()
    ).withColumns(
        {
            field.name: try_cast_cell(cells[field.name], field.dataType)
            for field in feed.response
        }
    )
    violations = [
        F.when(
            F.col(name).isNull()
            & (cell.isNotNull() | F.lit(name not in feed.optional)),
            name,
        )
        for name, cell in cells.items()
    ]
    df = df.withColumn("violations", F.nullif(F.concat_ws(",", *violations), F.lit("")))
    return df.withColumn("is_valid", F.col("violations").isNull())


def _is_within_expected_width(
    parsed_lines: DataFrame, feeds: Sequence[ResultFeed]
) -> Column:
    return F.coalesce(
        F.array_size("cells") <= expected_cell_count(parsed_lines, feeds), F.lit(False)
    )


def get_loadable_rows(parsed_lines: DataFrame, feed: ResultFeed) -> DataFrame:
    """Build serving rows from the output of ``split_lines``, excluding lines with extra cells.

    Consumers use the response fields of rows where ``is_valid`` is true. ``cells`` also stores every cell
    by field name with its own inferred type, so values that do not match their column type are preserved.
    """
    typed_cells = [
        parse_typed_cell(_cell(parsed_lines, [feed], name)).alias(name)
        for name in feed.file_fields
    ]
    conformed = conform_to_schema(
        parsed_lines.filter(_is_within_expected_width(parsed_lines, [feed])), feed
    )
    return conformed.select(
        "line_id",
        *feed.response.names,
        "is_valid",
        F.struct(*typed_cells).alias("cells"),
    )


def get_unloadable_lines(
    parsed_lines: DataFrame, feeds: Sequence[ResultFeed]
) -> DataFrame:
    """Return the feeds' rows from ``split_lines`` that ``get_loadable_rows`` excludes, with the reason."""
    rejected = parsed_lines.filter(
        F.col("feed").isin([feed.name for feed in feeds])
        & ~_is_within_expected_width(parsed_lines, feeds)
    )
    reason = F.when(
        F.isnull(expected_cell_count(parsed_lines, feeds)), BAD_HEADER
    ).when(F.isnull("cells"), "broken_quoting")
    return rejected.select(
        *LINES_SCHEMA.names, reason.otherwise("surplus_fields").alias("reason")
    )


def compute_load_counts(
    loaded: DataFrame, rejected: DataFrame, feed: ResultFeed
) -> DataFrame:
    """Return one row with a feed's loaded and rejected line counts and its loaded cell counts by type."""

    def count_cells(cell_type: str) -> Column:
        count_per_row = sum(
            (F.col(f"cells.{name}.cell_kind") == cell_type).cast("int")
            for name in feed.file_fields
        )
        return count_per_row.alias(
            "null_cells" if cell_type == "empty" else f"{cell_type}_cells"
        )

    feed_rejects = rejected.filter(F.col("feed") == feed.name)
    counts = union_by_name(
        [
            feed_rejects.select(
                F.lit(0).alias("loaded_rows"), F.lit(1).alias("rejected_rows")
            ),
            loaded.select(F.lit(1).alias("loaded_rows"), *map(count_cells, CELL_TYPES)),
        ]
    )
    return counts.agg(
        F.lit(feed.name).alias("feed"),
        *[sum_or_zero(name).alias(name) for name in counts.columns],
    )
