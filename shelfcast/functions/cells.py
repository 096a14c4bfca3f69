"""Strict parsing of CSV lines into cells, and of cells into numbers and dates.

Spark's own CSV parser and casts are lenient: they repair stray quotes and accept ``nan``, ``1d``
or ``2026-1-5``. Input validation must be strict, so each step is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
)

from shelfcast.functions.conditions import any_of
from shelfcast.functions.numbers import finite_or_null

# RFC 4180 fields. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

CELL_TYPES = ("empty", "integer", "float", "text")
VALUE_TYPES = ("integer", "double", "date", "text")


def split_line(line: Column, preserve_quoted: bool = False) -> Column:
    """Split a line into unquoted, trimmed cells, with null for empty cells. Return null if quoting is malformed.

    With ``preserve_quoted``, quoted values are kept as is, even if padded or empty.
    """

    def clean_field(field: Column) -> Column:
        is_quoted = field.startswith('"')
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        text = F.trim(F.when(is_quoted, unquoted).otherwise(field))
        return F.when(is_quoted & F.lit(preserve_quoted), unquoted).when(
            text != "", text
        )

    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")),
    )
    # Fast path: most lines have no quoted, padded or empty cells and skip cleaning, which has no codegen support.
    delimited_line = F.concat(F.lit(","), line, F.lit(","))
    needs_cleaning = any_of(
        delimited_line.contains(marker) for marker in ('"', ", ", " ,", ",,")
    )
    return F.when(needs_cleaning, F.transform(fields, clean_field)).otherwise(
        F.split(line, ",")
    )


def opens_quote(line: Column) -> Column:
    """Check whether the line is well-formed up to an unterminated quoted cell."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED}\z')


def closes_quote(line: Column) -> Column:
    """Check whether the line can terminate an open quoted cell, with any remaining cells well-formed."""
    return line.rlike(rf'\A{_QUOTED}"(?:,{_FIELD})*+\z')


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast the cell to ``data_type``, returning null if its text is not valid for that type."""
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, IntegralType):
        return F.when(cell.rlike(_INTEGER), cell.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return F.when(cell.rlike(_DECIMAL), finite_or_null(cell.try_cast(data_type)))
    if isinstance(data_type, DateType):
        return F.when(cell.rlike(_ISO_DATE), cell.try_cast(data_type))
    raise TypeError(f"CSV cells cannot be read as {data_type.simpleString()}")


def parse_typed_cell(cell: Column) -> Column:
    """Infer a cell's type from its text and return a struct of ``cell_kind`` and the matching typed value.

    Digits that fit 64 bits are an integer, a number with a decimal point is a float, and
    anything else stays text.
    """
    integer_value = try_cast_cell(cell, LongType())
    float_value = F.when(
        cell.contains(".") & cell.rlike(_DECIMAL), cell.try_cast("double")
    )
    cell_type = (
        F.when(cell.isNull(), "empty")
        .when(integer_value.isNotNull(), "integer")
        .when(float_value.isNotNull(), "float")
        .otherwise("text")
    )
    return F.struct(
        cell_type.alias("cell_kind"),
        integer_value.alias("integer_value"),
        float_value.alias("float_value"),
        F.when(integer_value.isNull() & float_value.isNull(), cell).alias("text_value"),
    )


def infer_value_type(cell: Column) -> Column:
    """Return the first of ``VALUE_TYPES`` that the cell parses as, or null for an empty cell."""
    return (
        F.when(try_cast_cell(cell, LongType()).isNotNull(), "integer")
        .when(try_cast_cell(cell, DoubleType()).isNotNull(), "double")
        .when(try_cast_cell(cell, DateType()).isNotNull(), "date")
        .when(cell.isNotNull(), "text")
    )
