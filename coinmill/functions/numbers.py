"""Numeric validation helpers. Spark orders NaN above infinity, so one comparison excludes both."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether the value is neither NaN nor infinite."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check whether the value is finite and positive. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def is_non_negative(value: Column | str) -> Column:
    """Check whether the value is finite and non-negative."""
    value = as_column(value)
    return (value >= 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value as a double if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def positive_or_null(value: Column | str) -> Column:
    """Return the value as a double if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), as_column(value).cast("double"))


def nan_to_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN with null so it does not compare or sort as the largest value."""
    return F.when(~F.isnan(value), as_column(value).cast("double"))


def sum_positive(value: Column | str) -> Column:
    """Aggregate: sum the finite positive values, returning 0 if there are none."""
    return F.coalesce(F.sum(positive_or_null(value)), F.lit(0.0))


def varies(value: Column | str) -> Column:
    """Aggregate: check whether the values differ. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``."""
    return F.try_divide(new, old) - 1
