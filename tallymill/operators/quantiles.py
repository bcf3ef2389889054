"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task. This module pre-aggregates
value counts before the shuffle and accumulates them across range partitions, so no group has to fit in memory.
"""

from collections.abc import Mapping
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when, zeroifnull

from tallymill.columns import ColumnOrName, ColumnNames, as_column, as_list
from tallymill.functions.numbers import integer_divide
from tallymill.operators.ordering import add_cumulative_columns

QuantileMethod = Literal["linear", "lower", "rank"]


def quantiles(
    df: DataFrame,
    by: ColumnNames,
    column: ColumnOrName,
    probabilities: Mapping[str, float | Fraction],
    *,
    method: QuantileMethod = "linear",
    count: str = "n",
) -> DataFrame:
    """Return one row per group with its non-null ``count`` and a named quantile column for each probability.

    For n values sorted in ascending order and indexed from 0, ``method`` defines the quantile at probability q:

    * ``linear``: the value at index q * (n - 1), interpolated between adjacent values, as a double;
    * ``lower``: the value at index floor(q * (n - 1)), in the column's original type;
    * ``rank``: the value at index floor(q * n), capped at the last index, in the column's original type.

    Groups with only null values get null quantiles.
    """
    if method not in ("linear", "lower", "rank"):
        raise ValueError(f"method must be linear, lower or rank, not {method!r}")
    if not all(0 <= probability <= 1 for probability in probabilities.values()):
        raise ValueError("shares lie from 0 to 1")
    keys, value = as_list(by), as_column(column)
    counts_df = df.groupBy(*keys, value.alias("_value")).agg(
        F.count(value).alias("_copies")
    )
    cumulative_df = add_cumulative_columns(
        counts_df, keys, "_value", {"_through": ("sum", "_copies")}, {"_n": "_through"}
    )
    return cumulative_df.groupBy(*keys).agg(
        zeroifnull(F.max("_n")).alias(count),
        *[
            _quantile(Fraction(probability).limit_denominator(10**5), method).alias(
                name
            )
            for name, probability in probabilities.items()
        ],
    )


def _value_at(index: Column) -> Column:
    return F.min(when(col("_through") > least(index, col("_n") - 1), col("_value")))


def _quantile(probability: Fraction, method: QuantileMethod) -> Column:
    """Build the quantile aggregate. Integer arithmetic avoids rounding errors, so 0.7 * 10 is exactly index 7."""
    scaled_index = (
        col("_n") if method == "rank" else col("_n") - 1
    ) * probability.numerator
    index = integer_divide(scaled_index, probability.denominator)
    if method != "linear":
        return _value_at(index)
    low = _value_at(index).cast("double")
    high = _value_at(index + 1).cast("double")
    fraction = F.max(scaled_index % probability.denominator) / probability.denominator
    return when((fraction > 0) & (high > low), low + (high - low) * fraction).otherwise(
        low
    )
