"""Binning with data-derived edges, and per-bin statistics. Bins are right-closed."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallymill.columns import alias_columns
from tallymill.functions.numbers import finite_or_null
from tallymill.functions.recode import case_when, cut
from tallymill.operators.joins import reindex
from tallymill.operators.quantiles import quantiles

# Lower the first equal-width edge by this fraction of the range so that the minimum falls inside a bin.
LOWEST_EDGE_MARGIN = 0.001


def compute_equal_width_edges(df: DataFrame, column: str, bins: int) -> list[float]:
    """Return equal-width bin edges over the finite values, or an empty list if their range is zero or undefined."""
    value = finite_or_null(col(column).cast("double"))
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low == high:
        return []
    width = (high - low) / bins
    return [
        low - (high - low) * LOWEST_EDGE_MARGIN,
        *(low + i * width for i in range(1, bins)),
        high,
    ]


def qcut(
    df: DataFrame, column: str, bins: int | Sequence[float], name: str = "bin"
) -> DataFrame:
    """Add each value's zero-based quantile bin. ``bins`` is a count of equal-frequency bins or a list of quantiles.

    Equal values share a bin, so a frequent value can leave bins empty. No value lies strictly between
    two neighbours in sorted order, so using the lower neighbour as the edge gives the same bins as using
    the interpolated quantile, with no rounding error.
    """
    probabilities = (
        [Fraction(k, bins) for k in range(bins + 1)]
        if isinstance(bins, int)
        else sorted(bins)
    )
    edge_probabilities = {
        f"edge_{index}": probability for index, probability in enumerate(probabilities)
    }
    lowest_edge, *upper_edges = (
        quantiles(df, [], column, edge_probabilities, method="lower")
        .select(*edge_probabilities)
        .first()
    )
    value = col(column)
    is_below_range = (
        value < lowest_edge if probabilities[0] == 0 else value <= lowest_edge
    )
    branches = [
        (is_below_range, None),
        *[(value <= edge, index) for index, edge in enumerate(upper_edges)],
    ]
    return df.withColumn(name, case_when(branches))


def build_bin_table(
    spark: SparkSession, edges: Sequence[Any], edge_type: str = "double"
) -> DataFrame:
    """Return one row per bin with its index ``bin`` and its edges ``bin_low`` and ``bin_high``."""
    bounds = lit(list(edges)).cast(f"array<{edge_type}>")
    bin_index = col("id").cast("int")
    return spark.range(0, max(len(edges) - 1, 0), numPartitions=1).select(
        bin_index.alias("bin"),
        bounds[bin_index].alias("bin_low"),
        bounds[bin_index + 1].alias("bin_high"),
    )


def compute_bin_stats(
    df: DataFrame, column: str, edges: Sequence[float], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row per bin of ``column`` with its edges, ``n_rows`` and the aggregates (null for empty bins)."""
    bin_index = cut(column, edges) if edges else lit(None).cast("int")
    stats = df.groupBy(bin_index.alias("bin")).agg(
        count("*").alias("n_rows"), *alias_columns(aggregates)
    )
    return reindex(stats, build_bin_table(df.sparkSession, edges), "bin").fillna(
        0, ["n_rows"]
    )
