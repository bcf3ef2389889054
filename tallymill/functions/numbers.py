"""Numeric functions that return null for missing or undefined values instead of NaN or an error."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    greatest,
    isnan,
    isnotnull,
    lit,
    log,
    log10,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallymill.columns import ColumnOrName, as_column


def is_finite(column: ColumnOrName) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(column) < math.inf


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), as_column(column))


def nan_to_null(column: ColumnOrName) -> Column:
    return when(~isnan(column), as_column(column))


def positive_or_null(column: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(column)
    return when((value > 0) & (value < math.inf), value)


def null_if_out_of_range(column: ColumnOrName, low: float, high: float) -> Column:
    """Return the value if it is between ``low`` and ``high`` inclusive, otherwise null."""
    value = as_column(column)
    return when(value.between(low, high), value)


def clip_values(column: ColumnOrName, limit: float) -> Column:
    """Clip values to ``[-limit, limit]``, preserving nulls."""
    return when(F.abs(column) > limit, signum(column) * limit).otherwise(
        as_column(column)
    )


def any_abs_exceeds(columns: Sequence[ColumnOrName], threshold: float) -> Column:
    """Check whether any column's absolute value exceeds ``threshold``; never returns null."""
    return coalesce(
        reduce(operator.or_, (F.abs(column) > threshold for column in columns)),
        lit(False),
    )


def pairwise_max(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the larger of two values, or null if either is null (``greatest`` alone skips nulls)."""
    return when(isnotnull(first) & isnotnull(second), greatest(first, second))


def modf(column: ColumnOrName) -> tuple[Column, Column]:
    """Return the fractional and integer parts, both with the sign of the value."""
    value = as_column(column)
    return value % 1, value - value % 1


def integer_divide(column: ColumnOrName, divisor: int) -> Column:
    """Divide integers, truncating towards zero, without the precision loss of floating-point division."""
    return call_function("div", as_column(column), lit(divisor).cast("long"))


def square_root(column: ColumnOrName) -> Column:
    """Return the square root, or null for a negative value."""
    return when(as_column(column) >= 0, sqrt(column))


def math_columns(column: ColumnOrName) -> dict[str, Column]:
    """Return elementary functions of a value keyed by name, each null where it is undefined or overflows."""
    value = finite_or_null(as_column(column).cast("double"))
    fractional_part, integer_part = modf(value)
    return {
        "sqrt": square_root(value),
        "square": finite_or_null(value * value),
        "exp": finite_or_null(exp(value)),
        "log": log(value),
        "log10": log10(value),
        "abs": F.abs(value),
        "sign": signum(value),
        "ceil": integer_part + (fractional_part > 0).cast("double"),
    }


def row_non_null_count(columns: Sequence[ColumnOrName]) -> Column:
    """Count the non-null values across columns in each row."""
    return reduce(operator.add, (isnotnull(column).cast("int") for column in columns))


def row_sum(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise sum, ignoring nulls, or null if all values are null."""
    return when(
        row_non_null_count(columns) > 0, reduce(operator.add, map(zeroifnull, columns))
    )


def row_mean(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean, ignoring nulls."""
    return try_divide(row_sum(columns), row_non_null_count(columns))
