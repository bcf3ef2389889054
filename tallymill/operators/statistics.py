"""Summary statistics for tables and groups. Null is a valid group key; filter first to exclude it."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType

from tallymill.columns import ColumnNames, Ordering, alias_columns, as_list, quoted
from tallymill.functions.aggregates import correlation, deviation, value_range, variance
from tallymill.operators.joins import equi_join
from tallymill.operators.ordering import add_row_numbers, top_n
from tallymill.operators.quantiles import quantiles

Statistic = str | tuple[str, Callable[[Column], Column]]

STATISTICS: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "sum": F.sum,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "range": value_range,
    "std": partial(deviation, sample=True),
    "var": partial(variance, sample=True),
    "std_pop": partial(deviation, sample=False),
    "var_pop": partial(variance, sample=False),
    "n_true": count_if,
    "any": bool_or,
    "all": bool_and,
}


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def aggregate_many(
    df: DataFrame,
    by: Ordering,
    stats_by_column: Mapping[str, Sequence[Statistic]],
    size: str | None = None,
) -> DataFrame:
    """Compute the requested statistics for each column in one pass, named ``<column>_<statistic>``.

    A statistic is a key of ``STATISTICS`` or a (name, aggregate function) pair. Group keys may be
    expressions, such as a year or a length. ``size`` names an output column for each group's row count.
    """
    aggregates = {size: F.count("*")} if size else {}
    for column, statistics in stats_by_column.items():
        for statistic in statistics:
            name, agg_func = (
                (statistic, STATISTICS[statistic])
                if isinstance(statistic, str)
                else statistic
            )
            aggregates[f"{column}_{name}"] = agg_func(col(column))
    return df.groupBy(*as_list(by)).agg(*alias_columns(aggregates))


def aggregate_numeric(
    df: DataFrame, by: ColumnNames, statistics: Sequence[Statistic]
) -> DataFrame:
    """Compute the same statistics for every numeric column, ignoring non-numeric columns."""
    columns = [name for name in numeric_columns(df) if name not in as_list(by)]
    return aggregate_many(df, by, dict.fromkeys(columns, statistics))


def correlate_with(
    df: DataFrame, by: Ordering, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute each column's correlation with ``target`` per group."""
    return df.groupBy(*as_list(by)).agg(
        *[correlation(name, target).alias(name) for name in columns]
    )


def value_counts(
    df: DataFrame, column: str, n: int | None = None, count: str = "count"
) -> DataFrame:
    """Count all non-null values, or the top ``n``, ranked from 1 by descending frequency and then by value."""
    counts = df.filter(isnotnull(column)).groupBy(column).agg(F.count("*").alias(count))
    order = [desc(count), column]
    if n is not None:
        return top_n(counts, order, n).select("rank", column, count)
    return add_row_numbers(counts, order, name="rank").select(
        (col("rank") + 1).alias("rank"), column, count
    )


def describe(df: DataFrame, by: ColumnNames, column: str) -> DataFrame:
    """Compute a column's count, mean, sample standard deviation, min, max and exact quartiles, overall or per group."""
    keys = as_list(by) or ["_whole"]
    values = df.withColumn("_whole", lit(True)).select(*keys, column)
    double_value = col(column).cast("double")
    moments = values.groupBy(*keys).agg(
        try_divide(F.sum(column).cast("double"), F.count(column)).alias("mean"),
        deviation(double_value, sample=True).alias("std"),
    )
    probabilities = {"min": 0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max": 1}
    summary_df = equi_join(
        moments,
        quantiles(values, keys, column, probabilities),
        keys,
        "inner",
        null_safe=True,
    )
    return summary_df.select(*as_list(by), "n", "mean", "std", *probabilities)


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and exact non-null, null and distinct counts."""
    columns = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            F.count(quoted(field.name)).alias("n_filled"),
            (F.count("*") - F.count(quoted(field.name))).alias("n_null"),
            count_distinct(quoted(field.name)).alias("n_distinct"),
        )
        for position, field in enumerate(df.schema)
    ]
    return df.agg(array(*columns).alias("columns")).select(inline("columns"))
