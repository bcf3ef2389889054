"""Aggregate expressions. Each uses a bounded buffer and supports partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    covar_pop,
    isnotnull,
    isnull,
    min_by,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    var_pop,
    var_samp,
    when,
    xxhash64,
)

from tallymill.columns import ColumnOrName, as_column

# A distinct-count sketch keeps up to 2 ** 14 hashes: exact below that, about 0.8% standard error above.
SKETCH_SIZE_BITS = 14


def _mask_incomplete_pair(
    first: ColumnOrName, second: ColumnOrName
) -> tuple[Column, Column]:
    return when(isnotnull(second), as_column(first)), when(
        isnotnull(first), as_column(second)
    )


def weighted_mean(column: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean over rows with a non-null value and weight, or null if the weights sum to zero."""
    value, weight = _mask_incomplete_pair(column, weight)
    return try_divide(F.sum(value * weight), F.sum(weight))


def value_range(column: ColumnOrName) -> Column:
    """Return the maximum minus the minimum."""
    return F.max(column) - F.min(column)


def variance(column: ColumnOrName, *, sample: bool) -> Column:
    """Return the sample or population variance, exactly zero for constant input.

    Merging partial aggregates can introduce floating-point error, which matters when dividing by the variance.
    """
    estimate = var_samp(column) if sample else var_pop(column)
    return estimate * (F.max(column) > F.min(column)).cast("double")


def deviation(column: ColumnOrName, *, sample: bool) -> Column:
    """Return the sample or population standard deviation, exactly zero for constant input."""
    return sqrt(variance(column, sample=sample))


def correlation(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the Pearson correlation over complete pairs, or null (not an error) if either column is constant."""
    x, y = _mask_incomplete_pair(first, second)
    return try_divide(
        covar_pop(x, y), deviation(x, sample=False) * deviation(y, sample=False)
    )


def arg_max(
    result: ColumnOrName, column: ColumnOrName, tiebreaker: ColumnOrName
) -> Column:
    """Return ``result`` from the row with the maximum numeric value, breaking ties by lowest ``tiebreaker``."""
    return arg_min(result, -as_column(column), tiebreaker)


def arg_min(
    result: ColumnOrName, column: ColumnOrName, tiebreaker: ColumnOrName
) -> Column:
    """Return ``result`` from the row with the minimum value, breaking ties by lowest ``tiebreaker``."""
    return min_by(result, when(isnotnull(column), struct(column, tiebreaker)))


def estimate_distinct_count(
    column: ColumnOrName, *, count_null: bool = False
) -> Column:
    """Return an approximate distinct count that is deterministic for a given set of values.

    A theta sketch grows with its group up to a fixed size, so millions of small groups stay cheap.
    """
    hashed = when(isnotnull(column), xxhash64(column))
    estimate = theta_sketch_estimate(theta_sketch_agg(hashed, SKETCH_SIZE_BITS))
    return (
        estimate + (count_if(isnull(column)) > 0).cast("long")
        if count_null
        else estimate
    )
