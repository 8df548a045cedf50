"""Integer division, finiteness checks and basic vector arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
    zip_with,
)


def _to_column(value: Column | str | int) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def div(dividend: Column | str | int, divisor: Column | str | int) -> Column:
    """Return the integer quotient truncated towards zero, as bigint."""
    return call_function("div", _to_column(dividend), _to_column(divisor))


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Return the integer quotient rounded down, including for negative dividends."""
    dividend = _to_column(dividend)
    return div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def ceil_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient rounded up. The dividend must be non-negative."""
    return div(_to_column(dividend) + (divisor - 1), divisor)


def length(items: Column | str) -> Column:
    """Return the array length as bigint, or 0 for a null array."""
    return coalesce(array_size(items), lit(0)).cast("long")


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def all_finite(values: Column | str) -> Column:
    """Check that an array is non-null and contains only finite numbers."""
    non_finite_values = expr(
        "array(double('NaN'), double('Infinity'), double('-Infinity'))"
    )
    return arrays_overlap(values, non_finite_values).eqNullSafe(False)


def zeros(dims: int) -> Column:
    return array_repeat(lit(0.0), dims)


def n_elements(shape: Column | str) -> Column:
    """Return the element count for a tensor shape, as a double to avoid integer overflow."""
    return aggregate(shape, lit(1.0), lambda acc, size: acc * size)


def mean_squared_error(predicted: Column | str, actual: Column | str) -> Column:
    """Return the squared difference of two vectors, averaged over their dimensions."""
    errors = zip_with(predicted, actual, lambda left, right: left - right)
    return aggregate(errors, lit(0.0), lambda acc, error: acc + error * error) / F.size(
        actual
    )


def finite_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate the finite values into a weighted mean, or null if there are none."""
    masked_weight = when(is_finite(value_col), col(weight_col))
    return try_divide(F.sum(masked_weight * col(value_col)), F.sum(masked_weight))
