"""Unions, intersections and deduplication by key."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallymill.columns import ColumnNames, Ordering, alias_columns, as_list
from tallymill.operators.joins import attach_group_stats


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_tagged(tables: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union tables by column name, recording each row's source in the ``tag`` column."""
    return union_all(
        table.select(lit(name).alias(tag), "*") for name, table in tables.items()
    )


def intersect_keys(
    df: DataFrame, keys: ColumnNames, conditions: Iterable[Column]
) -> DataFrame:
    """Return the distinct keys that have at least one matching row for each condition.

    This intersects several subsets of a table in one scan and one shuffle with partial aggregation.
    """
    flags = {f"_seen_{i}": bool_or(condition) for i, condition in enumerate(conditions)}
    return (
        df.groupBy(*as_list(keys))
        .agg(*alias_columns(flags))
        .filter(" AND ".join(flags))
        .drop(*flags)
    )


def dedupe_by_key(
    df: DataFrame,
    keys: ColumnNames,
    order: Ordering,
    keep: Literal["first", "last"] = "last",
) -> DataFrame:
    """Keep the first or last row per key by ``order``, which must be non-null if it is a single column.

    Partial aggregation keeps one row per key in each task, so heavily duplicated keys add no shuffle cost.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    keys, order = as_list(keys), as_list(order)
    value_columns = [name for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    agg_func = max_by if keep == "last" else min_by
    if len(order) == 1:
        # Aggregating each column separately lets numeric tables use a hash aggregation instead of a sort.
        deduped_df = df.groupBy(*keys).agg(
            *[agg_func(name, order[0]).alias(name) for name in value_columns]
        )
    else:
        row_struct = agg_func(struct(*value_columns), struct(*order))
        deduped_df = (
            df.groupBy(*keys).agg(row_struct.alias("_row")).select(*keys, "_row.*")
        )
    return deduped_df.select(*df.columns)


def get_latest_non_null(
    df: DataFrame, keys: ColumnNames, order: str, count: str = "n_rows"
) -> DataFrame:
    """Return one row per key with a row count and each column's latest non-null value by ``order``."""
    keys = as_list(keys)
    value_columns = [name for name in df.columns if name not in (*keys, order)]
    latest = {
        name: max_by(name, when(isnotnull(name), col(order))) for name in value_columns
    }
    return df.groupBy(*keys).agg(F.count("*").alias(count), *alias_columns(latest))


def flag_duplicates(df: DataFrame, keys: ColumnNames, row_id: str) -> DataFrame:
    """Flag rows with duplicate ``keys``, using null-safe equality.

    Adds ``first_id`` (the group's lowest ID), ``copies`` (its row count), ``is_duplicate`` (true for all
    but its first row) and ``is_last`` (true for its last row).
    """
    current_id = col(row_id)
    stats = {
        "first_id": F.min(current_id),
        "copies": F.count("*"),
        "_last_id": F.max(current_id),
    }
    # Most keys are unique, and excluding them keeps the lookup table small.
    with_stats_df = attach_group_stats(df, keys, stats, min_rows=2)
    return with_stats_df.withColumns(
        {
            "first_id": coalesce("first_id", current_id),
            "copies": coalesce("copies", lit(1)),
            "is_duplicate": current_id != coalesce("first_id", current_id),
            "is_last": current_id == coalesce("_last_id", current_id),
        }
    ).drop("_last_id")
