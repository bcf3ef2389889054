"""Imputation, scaling and schema enforcement. Statistics use only a column's finite values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, try_divide
from pyspark.sql.types import StructType

from tallymill.columns import ColumnNames
from tallymill.functions.aggregates import deviation
from tallymill.functions.numbers import finite_or_null
from tallymill.operators.joins import attach_group_stats


@dataclass(frozen=True)
class Scaler:
    """Fitted statistics for one column, with methods that build scaling expressions.

    A scaler fitted on one DataFrame can be applied to another. Non-finite values scale to null,
    as does every value if the divisor is zero or undefined.
    """

    column: str
    low: float | None
    high: float | None
    mean: float | None
    std: float | None

    def minmax(self) -> Column:
        """Apply min-max scaling: ``(x - min) / (max - min)``."""
        return self._scaled(
            self.low, None if self.low is None else self.high - self.low
        )

    def zscore(self) -> Column:
        """Compute the z-score: ``(x - mean) / sample standard deviation``."""
        return self._scaled(self.mean, self.std)

    def decimal(self) -> Column:
        """Apply decimal scaling: divide by the smallest power of ten that is at least the maximum absolute value."""
        if not self.low and not self.high:
            return self._scaled(0.0, None)
        max_abs = Decimal(repr(max(abs(self.low), abs(self.high))))
        return self._scaled(
            0.0, float(10 ** max_abs.log10().to_integral_value(ROUND_CEILING))
        )

    def _scaled(self, offset: float | None, scale: float | None) -> Column:
        return (
            (finite_or_null(self.column) - offset) / scale
            if scale
            else lit(None).cast("double")
        )


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> list[Scaler]:
    """Fit a scaler for each column in a single pass."""
    values = [finite_or_null(col(name).cast("double")) for name in columns]
    stats_df = df.agg(
        *[array(F.min(x), F.max(x), avg(x), deviation(x, sample=True)) for x in values]
    )
    return [
        Scaler(name, *statistics) for name, statistics in zip(columns, stats_df.first())
    ]


def fill_mean(
    df: DataFrame, column: str, by: ColumnNames = (), name: str | None = None
) -> DataFrame:
    """Impute a column's nulls with the group or global mean, replacing the column or writing to ``name``."""
    with_mean = attach_group_stats(df, by, {"_mean": avg(finite_or_null(column))})
    return with_mean.withColumn(name or column, coalesce(column, "_mean")).drop("_mean")


def demean(df: DataFrame, by: ColumnNames, column: str) -> DataFrame:
    """Add each group's ``group_count`` and ``group_mean``, and the value minus that mean as ``demeaned``.

    Division is done last, so a decimal value equal to the mean gives exactly zero.
    """
    with_stats = attach_group_stats(
        df, by, {"group_count": F.count(column), "_total": F.sum(column)}
    )
    count = col("group_count")
    total = col("_total")
    output_columns = {
        "group_mean": try_divide(total.cast("double"), count),
        "demeaned": try_divide((col(column) * count - total).cast("double"), count),
    }
    return with_stats.withColumns(output_columns).drop("_total")


def conform_to_schema(
    df: DataFrame,
    schema: str,
    column_mapping: Mapping[str, Column] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Select and cast columns to match ``schema``, dropping rows where a ``required`` column is null or empty.

    Each column comes from ``column_mapping``, falling back to the input column of the same name, then to null.
    """
    source_columns = {name: col(name) for name in df.columns} | dict(
        column_mapping or {}
    )
    conformed_df = df.select(
        *[
            source_columns.get(field.name, lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )
    for name in required:
        conformed_df = conformed_df.filter(col(name).cast("string") != "")
    return conformed_df
