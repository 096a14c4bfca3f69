"""Calendar fields and periods derived from a date column."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY, FRIDAY, SATURDAY = 1, 6, 7
DAYS_PER_WEEK = 7


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return F.dayofweek(day).isin(SATURDAY, SUNDAY).cast("int")


def calendar_fields(day: Column | str) -> dict[str, Column]:
    """Return the year, month, weekday (1 is Sunday) and weekend flag, keyed by column name."""
    return {
        "sale_year": F.year(day),
        "sale_month": F.month(day),
        "day_of_week": F.dayofweek(day),
        "is_weekend": is_weekend(day),
    }


def month_start(day: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(day, "month")


def month_key(day: Column | str) -> Column:
    """Return the month as a sortable YYYYMM integer, such as 202512."""
    return F.year(day) * 100 + F.month(day)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))


def week_number(day: Column | str, start_date: Column) -> Column:
    """Return the date's 1-based week number, counting seven-day periods from ``start_date``."""
    return (F.floor(F.datediff(day, start_date) / DAYS_PER_WEEK) + 1).cast("int")


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Explode an inclusive date range into one row per day, or no rows if either bound is null."""
    return F.explode(F.sequence(start_date, end_date))


def in_month_range(day: Column, month_keys: list[int]) -> Column:
    """Check whether the date is in the inclusive range spanned by ``month_keys``. Supports predicate pushdown."""
    if not month_keys:
        return F.lit(False)
    return day.between(
        first_day_of(min(month_keys)), F.last_day(first_day_of(max(month_keys)))
    )


def first_day_of(month: int) -> Column:
    """Return the first day of a YYYYMM month."""
    return F.make_date(*map(F.lit, (*divmod(month, 100), 1)))


def month_key_from_date(day: date) -> int:
    """Return the ``month_key`` of a Python date."""
    return day.year * 100 + day.month


def next_month(day: date) -> date:
    """Return the first day of the month following a Python date."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def utc_now_iso() -> str:
    """Return the current UTC time as an ISO 8601 string with second precision."""
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S")
