"""One-hot and multi-hot encoding for categorical columns and tag arrays."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, lit, transform

from tallymill.columns import ColumnOrName, as_column
from tallymill.functions.recode import indicator


def collect_categories(
    df: DataFrame, column: ColumnOrName, limit: int | None = None
) -> list:
    """Collect the sorted distinct non-null values, for use as encoding categories or pivot labels.

    Each category widens every encoded row. Exceeding ``limit`` raises ``ValueError`` rather than truncating.
    """
    distinct_df = df.select(as_column(column).alias("value")).dropna().distinct()
    values = sorted(
        row.value
        for row in (
            distinct_df if limit is None else distinct_df.limit(limit + 1)
        ).collect()
    )
    if limit is not None and len(values) > limit:
        raise ValueError(
            f"more than {limit} distinct values: keep them in long form, or raise the limit"
        )
    return values


def multi_hot_array(tags: ColumnOrName, values: Sequence[Any]) -> Column:
    """Return an array with one 0/1 indicator per value, set when the array ``tags`` contains it."""
    if not values:
        return array().cast("array<int>")
    return transform(
        lit(list(values)), lambda value: indicator(array_contains(tags, value))
    )


def multi_hot(tags: ColumnOrName, values: Sequence[Any], prefix: str) -> list[Column]:
    """Return one indicator column ``<prefix><value>`` per value, set when the array ``tags`` contains it."""
    names = column_names(values, prefix)
    return [
        indicator(array_contains(tags, value)).alias(name)
        for value, name in zip(values, names)
    ]


def one_hot(column: ColumnOrName, values: Sequence[Any], prefix: str) -> list[Column]:
    """Return one indicator column ``<prefix><value>`` per value, set when ``column`` equals it."""
    names = column_names(values, prefix)
    return [
        indicator(as_column(column) == value).alias(name)
        for value, name in zip(values, names)
    ]


def column_names(values: Sequence[Any], prefix: str = "") -> list[str]:
    """Build unique column names. Spark and most catalogs ignore case, so 'drama' after 'Drama' becomes 'drama_2'."""
    names, used_names = [], set()
    for value in values:
        name, suffix = f"{prefix}{value}", 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{prefix}{value}_{suffix}"
        names.append(name)
        used_names.add(name.casefold())
    return names
