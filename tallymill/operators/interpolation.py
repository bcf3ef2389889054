"""Polynomial interpolation of missing values in time series."""

import math
from collections import deque
from collections.abc import Iterator
from decimal import Decimal, localcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    isnan,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from tallymill.functions.numbers import nan_to_null
from tallymill.operators.series import Series
from tallymill.scratch import materialize
from tallymill.session import get_shuffle_partitions

# Consecutive gaps are extrapolated from previously filled values, which amplifies rounding errors.
_DECIMAL_PRECISION = 50


def interpolate_lagrange(
    df: DataFrame, series: Series, column: str, radius: int = 5
) -> DataFrame:
    """Fill nulls in a double column using Lagrange interpolation and add a ``was_gap`` flag.

    Each gap is filled by evaluating the lowest-degree polynomial through the non-null values within
    ``radius`` rows on either side. Gaps are filled in order, so earlier results are used for later gaps.
    A gap with no non-null neighbours stays null.

    A gap whose neighbours are all non-null is a fixed weighted sum of them. Only the remaining gaps and their
    neighbours are sent from the JVM to Python, where each task streams them in order and keeps only the last
    ``radius`` filled values as state. The input is evaluated once.
    """

    def build_neighbour_arrays(window: WindowSpec) -> dict[str, Column]:
        # In the preceding values, NaN marks another gap and null marks an offset before the start of the series.
        value_or_nan = coalesce(column, lit(math.nan))
        preceding = array(
            *[lag(value_or_nan, offset).over(window) for offset in range(1, radius + 1)]
        )
        following = array(
            *[lead(column, offset).over(window) for offset in range(1, radius + 1)]
        )
        return {
            "_before": when(col("was_gap"), preceding),
            "_after": when(col("was_gap"), following),
        }

    def interpolate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        recent_fills: deque[Decimal | None] = deque(maxlen=radius)
        for batch in batches:
            values = []
            with localcontext() as context:
                context.prec = _DECIMAL_PRECISION
                for preceding, following in zip(
                    batch["_before"].to_pylist(), batch["_after"].to_pylist()
                ):
                    recent_fills.appendleft(
                        _interpolate_gap(preceding, following, iter(recent_fills))
                    )
                    values.append(
                        None if recent_fills[0] is None else float(recent_fills[0])
                    )
            yield batch.select(output_cols).set_column(
                output_cols.index(column), column, pa.array(values, pa.float64())
            )

    flagged_df = df.withColumn("was_gap", isnull(column))
    output_cols = flagged_df.columns
    neighbours_df = series.framed(
        flagged_df, build_neighbour_arrays, before=radius, after=radius
    )
    materialized_df = materialize(
        neighbours_df.withColumn(
            column, coalesce(column, _interpolate_isolated_gap(radius))
        )
    )
    gaps_df = materialized_df.filter(isnull(column))
    # Gaps within `radius` rows of each other form a chain that must be filled in order; chains are independent.
    is_chain_start = ~exists("_before", isnan)
    chains_df = series.accumulated(
        gaps_df, {"_chain": ("sum", is_chain_start.cast("int"))}
    )
    partitioned_df = chains_df.repartition(
        get_shuffle_partitions(df.sparkSession), *series.by, "_chain"
    )
    filled_df = partitioned_df.sortWithinPartitions(
        *series.by, *series.order
    ).mapInArrow(interpolate_partition, flagged_df.schema)
    return (
        materialized_df.filter(isnotnull(column))
        .select(*output_cols)
        .unionByName(filled_df)
    )


def _interpolate_isolated_gap(radius: int) -> Column:
    """Interpolate from ``radius`` values on each side using binomial Lagrange weights; null if any is missing."""
    weighted_sum = sum(
        (-1) ** i
        * math.comb(2 * radius, radius - i - 1)
        * (col("_before")[i] + col("_after")[i])
        for i in range(radius)
    )
    return nan_to_null(lit(weighted_sum) / math.comb(2 * radius, radius))


def _interpolate_gap(
    preceding: list, following: list, recent_fills: Iterator[Decimal | None]
) -> Decimal | None:
    """Evaluate the Lagrange polynomial at offset 0. Both lists and ``recent_fills`` are ordered nearest first."""
    points = dict(enumerate(following, 1))
    for distance, value in enumerate(preceding, 1):
        points[-distance] = (
            next(recent_fills) if value is not None and math.isnan(value) else value
        )
    known_points = {
        offset: Decimal(value) for offset, value in points.items() if value is not None
    }
    if not known_points:
        return None
    total = Decimal(0)
    for offset, value in known_points.items():
        other_offsets = [other for other in known_points if other != offset]
        total += (
            value
            * math.prod(other_offsets)
            / math.prod(other - offset for other in other_offsets)
        )
    return total
