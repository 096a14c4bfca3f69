"""Helpers for combining boolean column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def any_null(column_names: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return any_of(map(F.isnull, column_names))
