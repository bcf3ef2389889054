"""Joins and alignment by key.

As in SQL, null keys never match unless ``null_safe`` is set. Join key columns appear once in every result.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tallymill.columns import (
    ColumnNames,
    alias_columns,
    as_list,
    quoted,
    rename_columns,
)
from tallymill.operators.skew import (
    NUM_SALTS,
    find_hot_keys,
    compute_salt,
    tag_hot_rows,
)
from tallymill.scratch import materialize
from tallymill.session import get_shuffle_partitions

JoinKind = Literal["inner", "left", "right", "full"]

# Session config key for the broadcast threshold: the maximum measured size of a lookup table, in bytes.
BROADCAST_BYTES_SETTING = "spark.tallymill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20


def join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames | None = None,
    how: JoinKind = "inner",
    *,
    right_on: ColumnNames | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two large tables, salting hot keys to balance the *output* rows across tasks.

    ``on`` defaults to the common columns; ``right_on`` names the right join keys if they differ. Non-key
    columns present on both sides get ``suffixes``.

    One pre-aggregated pass over the join keys detects hot keys. For each, the larger side is salted and the
    smaller side is replicated for every salt value. Adaptive query execution (AQE) alone is not enough:
    it detects skew from input bytes, and it cannot split a full outer join.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"how must be inner, left, right or full, not {how!r}")
    keys = (
        [name for name in left.columns if name in right.columns]
        if on is None
        else as_list(on)
    )
    right_keys = keys if right_on is None else as_list(right_on)
    if not keys or len(keys) != len(right_keys):
        raise ValueError("both sides need the same number of keys, and at least one")
    overlapping_cols = [
        name
        for name in right.columns
        if name in left.columns and name not in right_keys
    ]
    left = rename_columns(
        left,
        {name: name + suffixes[0] for name in overlapping_cols if name not in keys},
    )
    right = rename_columns(
        right,
        {name: name + suffixes[1] for name in overlapping_cols}
        | dict(zip(right_keys, keys)),
    )
    hot_keys = _find_hot_join_keys(left, right, keys, null_safe)
    if hot_keys is None:
        return equi_join(left, right, keys, how, null_safe)
    return _salted_join(left, right, keys, how, null_safe, hot_keys)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    how: Literal["left", "inner"] = "left",
    *,
    null_safe: bool = False,
    one_pass: bool = False,
) -> DataFrame:
    """Enrich ``df`` with the columns of a lookup table; see :class:`LookupTable`."""
    return LookupTable(table, on, null_safe=null_safe).attach(
        df, how, one_pass=one_pass
    )


class LookupTable:
    """A table with one or a few rows per key, materialized and measured once for reuse across joins.

    Tables within the broadcast threshold are broadcast to avoid shuffling the other side. Larger tables
    use a sort-merge join with hot keys salted.
    """

    def __init__(self, table: DataFrame, on: ColumnNames, *, null_safe: bool = False):
        self.keys = as_list(on)
        self.null_safe = null_safe
        self.rows = materialize(table)
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self.is_small = _estimate_size_bytes(self.rows) <= broadcast_threshold

    def attach(
        self,
        df: DataFrame,
        how: Literal["left", "inner"] = "left",
        *,
        one_pass: bool = False,
    ) -> DataFrame:
        """Join the lookup table to ``df``.

        Set ``one_pass`` to skip hot key detection when ``df`` is expensive to compute; streams always skip it.
        AQE then splits skewed partitions by size, which is sufficient because the join does not fan out.
        """
        if self.is_small:
            return equi_join(df, broadcast(self.rows), self.keys, how, self.null_safe)
        hot_keys = (
            None
            if one_pass or df.isStreaming
            else _find_hot_join_keys(df, self.rows, self.keys, self.null_safe)
        )
        return _salted_join(df, self.rows, self.keys, how, self.null_safe, hot_keys)

    def matching(self, df: DataFrame, on: ColumnNames | None = None) -> DataFrame:
        """Semi-join ``df`` to the lookup table on its join keys, or on the subset given in ``on``."""
        keys = self.keys if on is None else as_list(on)
        lookup_keys_df = self.rows.select(*keys).hint(
            "broadcast" if self.is_small else "merge"
        )
        return equi_join(df, lookup_keys_df, keys, "semi", self.null_safe).select(
            *map(quoted, df.columns)
        )


def attach_group_stats(
    df: DataFrame, by: ColumnNames, aggregates: Mapping[str, Column], min_rows: int = 1
) -> DataFrame:
    """Add group-level aggregates to every row, treating null as a regular grouping key.

    Groups are pre-aggregated before the shuffle and joined back, because a window would move each entire
    group to one task. Groups with fewer than ``min_rows`` rows are excluded from the lookup and get nulls.
    """
    keys = as_list(by)
    if not keys:
        global_stats = df.agg(
            when(count("*") >= min_rows, struct(*alias_columns(aggregates)))
        ).scalar()
        return (
            df.withColumn("_overall", global_stats)
            .select("*", "_overall.*")
            .drop("_overall")
        )
    group_stats_df = df.groupBy(*keys).agg(
        *alias_columns(aggregates), count("*").alias("_work")
    )
    stats_lookup = LookupTable(
        group_stats_df.filter(col("_work") >= min_rows), keys, null_safe=True
    )
    if stats_lookup.is_small:
        return stats_lookup.attach(df).drop("_work")
    hot_keys = find_hot_keys(
        stats_lookup.rows.select(*keys, "_work", lit("right").alias("_copied_side")),
        "_work",
    )
    return _salted_join(
        df, stats_lookup.rows.drop("_work"), keys, "left", null_safe=True, hot=hot_keys
    )


def flag_key_membership(
    df: DataFrame, other: DataFrame, on: ColumnNames, name: str = "is_member"
) -> DataFrame:
    """Flag the rows of ``df`` whose key occurs in ``other``; the flag is never null."""
    member_keys_df = other.select(*as_list(on)).distinct().withColumn(name, lit(True))
    return lookup_join(df, member_keys_df, on).fillna(False, [name])


def join_many(
    tables: Mapping[str, DataFrame], on: ColumnNames, how: JoinKind = "full"
) -> DataFrame:
    """Join tables that have one row per key, prefixing non-key columns with their table's name."""
    keys = as_list(on)
    prefixed_dfs = [
        rename_columns(
            table,
            {name: f"{prefix}_{name}" for name in table.columns if name not in keys},
        )
        for prefix, table in tables.items()
    ]
    return reduce(lambda acc, table: acc.join(table, keys, how), prefixed_dfs)


def cogroup_metrics(
    inputs: Sequence[tuple[DataFrame, Mapping[str, Column]]], on: ColumnNames
) -> DataFrame:
    """Sum each input's metrics into one row per key, using 0 where an input lacks the key.

    Equivalent to a full outer join of the aggregates, but needs only one aggregation and one shuffle.
    """
    keys = as_list(on)
    union_df = reduce(
        lambda acc, metrics_df: acc.unionByName(metrics_df, allowMissingColumns=True),
        [df.select(*keys, *alias_columns(metrics)) for df, metrics in inputs],
    )
    metric_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in metric_cols]
    )


def reindex(df: DataFrame, index: DataFrame, on: ColumnNames) -> DataFrame:
    """Conform a table with one row per key to ``index``: new keys get nulls and unlisted keys are dropped."""
    return index.join(df, as_list(on), "left")


def aligned_add(
    left: DataFrame, right: DataFrame, on: ColumnNames, fill: Any = None
) -> DataFrame:
    """Add two tables element-wise, aligned by key. Each must have one row per key.

    A value present on only one side yields null, unless ``fill`` provides a default for the missing side.
    """

    def add(left_value: Column, right_value: Column) -> Column:
        total = coalesce(left_value, lit(fill)) + coalesce(right_value, lit(fill))
        return when(left_value.isNotNull() | right_value.isNotNull(), total)

    return _combine_cells(left, right, as_list(on), add)


def combine_first(left: DataFrame, right: DataFrame, on: ColumnNames) -> DataFrame:
    """Fill nulls in ``left`` with values from ``right``, keeping the union of their keys and columns."""
    return _combine_cells(left, right, as_list(on), coalesce)


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on identically named columns without skew handling, for inputs known to have no hot keys."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def _combine_cells(
    left: DataFrame, right: DataFrame, keys: list[str], combine: Callable
) -> DataFrame:
    def get_column_or_null(df: DataFrame, alias: str, name: str) -> Column:
        return col(f"{alias}.{quoted(name)}") if name in df.columns else lit(None)

    value_cols = [
        name for name in dict.fromkeys(left.columns + right.columns) if name not in keys
    ]
    combined_cols = {
        name: combine(
            get_column_or_null(left, "l", name), get_column_or_null(right, "r", name)
        )
        for name in value_cols
    }
    return (
        left.alias("l")
        .join(right.alias("r"), keys, "full")
        .select(*keys, *alias_columns(combined_cols))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate uncompressed size as eight bytes per field and per row, plus string, binary and nested data."""
    row_size = lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += zeroifnull(octet_length(quoted(field.name)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            row_size += zeroifnull(octet_length(to_json(quoted(field.name))))
    return df.agg(F.sum(row_size)).first()[0] or 0


def _find_hot_join_keys(
    left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool
) -> DataFrame | None:
    """Find hot join keys by input or output row count, along with the side to replicate for each."""
    counts_df = cogroup_metrics(
        [(left, {"_left": lit(1.0)}), (right, {"_right": lit(1.0)})], keys
    )
    left_count = col("_left")
    right_count = col("_right")
    can_match = lit(True) if null_safe else reduce(operator.and_, map(isnotnull, keys))
    smaller_side = when(left_count < right_count, "left").otherwise("right")
    join_cost_df = counts_df.select(
        *keys,
        greatest(
            when(can_match, left_count * right_count), left_count + right_count
        ).alias("_work"),
        when(can_match, smaller_side).alias("_copied_side"),
    )
    return find_hot_keys(join_cost_df, "_work")


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: JoinKind,
    null_safe: bool,
    hot: DataFrame | None,
) -> DataFrame:
    """Sort-merge join with hot keys salted. Neither side is broadcast, regardless of its compressed file size."""
    if hot is None:
        return equi_join(left, right.hint("merge"), keys, how, null_safe)

    def add_salt(df: DataFrame, side: str) -> DataFrame:
        is_replicated = col("_copied_side").eqNullSafe(side)
        salts = when(is_replicated, sequence(lit(0), col(NUM_SALTS) - 1)).otherwise(
            array(compute_salt(df))
        )
        salted_df = (
            tag_hot_rows(df, hot, keys)
            .withColumns({"_piece": salts, f"_{side}_is_copy": is_replicated})
            .withColumn("_piece", explode("_piece"))
            .drop(NUM_SALTS, "_copied_side")
        )
        # The join reuses this shuffle. An explicit partition count stops AQE from coalescing small inputs with
        # large outputs into too few tasks. Null-safe joins skip it because they shuffle on different expressions.
        return (
            salted_df
            if null_safe
            else salted_df.repartition(
                get_shuffle_partitions(df.sparkSession), *keys, "_piece"
            )
        )

    salted_dfs = add_salt(left, "left"), add_salt(right, "right").hint("merge")
    joined_df = equi_join(*salted_dfs, [*keys, "_piece"], how, null_safe)
    # Drop replicas with no match for their salt: they match under another salt, so they are not truly unmatched.
    has_original_row = ~col("_left_is_copy") | ~col("_right_is_copy")
    return joined_df.filter(has_original_row).drop(
        "_piece", "_left_is_copy", "_right_is_copy"
    )
