"""Sorting, row numbering, cumulative aggregates and top-N without moving a large group to a single task.

``order`` must be a total order: end it with a unique tiebreaker so that results do not depend on partitioning.
"""

import operator
from collections.abc import Callable, Mapping
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    monotonically_increasing_id,
    product,
    sort_array,
    spark_partition_id,
    struct,
)

from tallymill.columns import ColumnOrName, ColumnNames, Ordering, as_column, as_list
from tallymill.operators.joins import equi_join
from tallymill.operators.skew import (
    NUM_SALTS,
    SLICE,
    find_hot_keys,
    slice_by_range,
    tag_hot_rows,
)
from tallymill.scratch import materialize
from tallymill.session import get_shuffle_partitions

CumulativeSpec = tuple[Literal["sum", "product", "min", "max"], ColumnOrName]
Step = Callable[[DataFrame], DataFrame]

# Maps each cumulative operation to its aggregate function and a function that combines two partial results.
ACCUMULATORS: dict[str, tuple[Callable, Callable]] = {
    "sum": (F.sum, operator.add),
    "product": (product, operator.mul),
    "min": (F.min, least),
    "max": (F.max, greatest),
}

# Maximum number of rows that a single task merges for a global top-N.
MAX_MERGED_ROWS = 2_000_000

# monotonically_increasing_id stores the row number within the partition in its lower 33 bits.
_ROW_IN_PARTITION = 2**33 - 1


def add_cumulative_columns(
    df: DataFrame,
    by: ColumnNames,
    order: Ordering,
    aggregates: Mapping[str, CumulativeSpec],
    final_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative sums, products, minimums or maximums per group, including the current row and ignoring nulls.

    ``final_cols`` adds columns that repeat a cumulative column's final value on every row of the group.

    Groups that fit in a task use one shuffle and a regular window. Larger groups are range-partitioned into
    slices that are aggregated in parallel; each row is then combined with the results of its group's earlier slices.
    """
    keys, order, final_cols = as_list(by), as_list(order), final_cols or {}

    def add_window_aggregates(rows: DataFrame, group: WindowSpec) -> DataFrame:
        cumulative_window = group.rowsBetween(Window.unboundedPreceding, 0)
        agg_exprs = {
            name: ACCUMULATORS[agg_type][0](value)
            for name, (agg_type, value) in aggregates.items()
        }
        return rows.withColumns(
            {name: value.over(cumulative_window) for name, value in agg_exprs.items()}
            | {
                name: agg_exprs[source].over(_whole(group))
                for name, source in final_cols.items()
            }
        )

    def accumulate_by_slice(rows: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy(SLICE, *keys).orderBy(*order)
        sliced_df = slice_by_range(rows, [*keys, *order]).withColumn(
            "_ends_piece", lead(SLICE).over(slice_window).isNull()
        )
        materialized_df = materialize(add_window_aggregates(sliced_df, slice_window))
        slice_totals_df = materialized_df.filter("_ends_piece").select(
            SLICE, *keys, *aggregates
        )
        agg_types = {name: agg_type for name, (agg_type, _) in aggregates.items()}
        return _merge_slice_results(
            materialized_df.drop("_ends_piece"),
            slice_totals_df,
            keys,
            agg_types,
            final_cols,
        )

    def accumulate_by_window(rows: DataFrame) -> DataFrame:
        return add_window_aggregates(rows, Window.partitionBy(*keys).orderBy(*order))

    return _dispatch_by_group_size(df, keys, accumulate_by_window, accumulate_by_slice)


def add_row_numbers(
    df: DataFrame,
    order: Ordering,
    by: ColumnNames = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers, globally or per group. Each row is shuffled once.

    ``size`` names an optional column for the row count of the table or group.
    """
    keys, order = as_list(by), as_list(order)

    def add_output_columns(
        rows: DataFrame, row_number: Column, row_count: Column
    ) -> DataFrame:
        return rows.withColumns(
            {name: row_number} | ({size: row_count} if size else {})
        )

    def number_by_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        return add_output_columns(
            rows,
            F.row_number().over(window).cast("long") - 1,
            count("*").over(_whole(window)),
        )

    def number_by_slice(rows: DataFrame) -> DataFrame:
        """Number each sorted slice and add offsets. The broadcast has at most one row per slice and per hot group."""
        sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        indexed_df = materialize(
            sorted_df.withColumns(
                {SLICE: spark_partition_id(), name: monotonically_increasing_id()}
            )
        )
        slice_stats_df = indexed_df.groupBy(SLICE, *keys).agg(
            F.min(name).alias("_first"), count("*").alias("_rows")
        )
        offset = (
            F.sum("_rows").over(_cross_slice_window(keys))
            - col("_rows")
            - col("_first")
        )
        row_count = F.sum("_rows").over(_whole(_cross_slice_window(keys)))
        offsets_df = slice_stats_df.select(
            SLICE, *keys, offset.alias("_shift"), row_count.alias("_group_rows")
        )
        joined_df = equi_join(
            indexed_df, broadcast(offsets_df), [SLICE, *keys], "left", null_safe=True
        )
        numbered_df = add_output_columns(
            joined_df, col(name) + col("_shift"), col("_group_rows")
        )
        return numbered_df.drop(SLICE, "_shift", "_group_rows")

    return _dispatch_by_group_size(df, keys, number_by_window, number_by_slice)


class SortedRows:
    """A table that is sorted and numbered once, so that any row range can be selected by ``position``.

    Unlike ``offset`` and ``limit``, this sends neither skipped nor selected rows through a single task.
    """

    def __init__(self, df: DataFrame, order: Ordering):
        self.rows = add_row_numbers(df, order)

    def slice(self, offset: int, length: int) -> DataFrame:
        return self.rows.filter(col("position").between(offset, offset + length - 1))

    def head(self, n: int) -> DataFrame:
        return self.slice(0, n)

    def tail(self, n: int) -> DataFrame:
        return self.slice(self.size - n, n)

    @cached_property
    def size(self) -> int:
        return self.rows.count()


def top_n(
    df: DataFrame, order: Ordering, n: int, by: ColumnNames = (), rank: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows, globally or per group, ranked from 1.

    For a small ``n``, each task keeps only ``n`` rows per group before the shuffle, which mitigates skew.
    Without groups, an intermediate stage prunes the candidates again, so the final merge does not grow
    with the number of input splits. For a large ``n``, all rows are numbered with :func:`add_row_numbers` instead.
    """
    spark = df.sparkSession
    keys = as_list(by)
    order = as_list(order)
    if keys:
        is_small_n = n <= int(
            spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
        )
    else:
        is_small_n = n * get_shuffle_partitions(spark) <= MAX_MERGED_ROWS
    if not is_small_n:
        top_df = add_row_numbers(df, order, keys, rank).filter(col(rank) < n)
        return top_df.withColumn(rank, (col(rank) + 1).cast("int"))
    if not keys:
        candidates_df = _top_n_per_partition(
            _top_n_per_partition(df, order, n).repartition(
                get_shuffle_partitions(spark)
            ),
            order,
            n,
        )
        df = candidates_df.orderBy(*order).limit(n)
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank) <= n)


def top_n_by_total(
    df: DataFrame,
    by: ColumnNames,
    key: str,
    amount: ColumnOrName,
    n: int,
    *,
    largest: bool = True,
) -> DataFrame:
    """Return the ``n`` values of ``key`` with the largest (or smallest) ``total`` per group, with their ``rank``."""
    totals_df = (
        df.filter(isnotnull(key))
        .groupBy(*as_list(by), key)
        .agg(F.sum(amount).alias("total"))
    )
    sort_order = desc_nulls_last("total") if largest else asc_nulls_last("total")
    return top_n(totals_df, [sort_order, key], n, by)


def collect_top_n(
    df: DataFrame,
    by: ColumnNames,
    order: Ordering,
    n: int,
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Collect ``value`` from the first ``n`` rows of each group into one ordered array."""
    entries = collect_list(struct("_rank", as_column(value).alias("value")))
    top_df = top_n(df, order, n, by, "_rank")
    return top_df.groupBy(*as_list(by)).agg(sort_array(entries)["value"].alias(name))


def collect_pages(
    df: DataFrame, by: ColumnNames, order: ColumnNames, value: ColumnOrName, name: str
) -> DataFrame:
    """Collect each group's values in ascending ``order`` into one or more arrays with increasing ``page`` numbers.

    Each page is limited to one range partition, so this supports groups of any size.
    """
    keys, order = as_list(by), as_list(order)
    entries = collect_list(struct(*order, as_column(value).alias("_value")))
    # Break ties by source partition ID so that duplicate rows can be split across slices.
    sliced_df = slice_by_range(
        df.withColumn("_origin", spark_partition_id()), [*keys, *order, "_origin"]
    )
    return sliced_df.groupBy(*keys, col(SLICE).alias("page")).agg(
        sort_array(entries)["_value"].alias(name)
    )


def collect_by_key(
    df: DataFrame, by: ColumnNames, order: ColumnNames, value: ColumnOrName, name: str
) -> DataFrame:
    """Collect each group's values into a single array in ascending ``order``.

    The array must fit in one row; use :func:`collect_pages` if it might not. Each task builds partial
    arrays before a single shuffle.
    """
    entries = collect_list(struct(*as_list(order), as_column(value).alias("_value")))
    return df.groupBy(*as_list(by)).agg(sort_array(entries)["_value"].alias(name))


def _dispatch_by_group_size(
    df: DataFrame, keys: list[str], window_fn: Step, slice_fn: Step
) -> DataFrame:
    """Apply ``window_fn`` to groups that fit in a task, and ``slice_fn`` to hot groups or an ungrouped table."""
    if not keys:
        return slice_fn(df)
    df = materialize(df)
    hot_keys = find_hot_keys(df.groupBy(*keys).agg(count("*").alias("_rows")), "_rows")
    if hot_keys is None:
        return window_fn(df)
    tagged_df = tag_hot_rows(df, hot_keys, keys)
    regular_df, hot_df = (
        tagged_df.filter(isnotnull(NUM_SALTS) == is_hot).drop(NUM_SALTS)
        for is_hot in (False, True)
    )
    return window_fn(regular_df).unionByName(slice_fn(hot_df))


def _whole(group: WindowSpec) -> WindowSpec:
    return group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cross_slice_window(keys: list[str]) -> WindowSpec:
    # A dummy key avoids Spark's unpartitioned window warning; in that case there is only one row per slice.
    return Window.partitionBy(keys or [isnotnull(SLICE)]).orderBy(SLICE)


def _top_n_per_partition(df: DataFrame, order: list[ColumnOrName], n: int) -> DataFrame:
    return df.sortWithinPartitions(*order).filter(
        monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION) < n
    )


def _merge_slice_results(
    rows: DataFrame,
    slice_totals_df: DataFrame,
    keys: list[str],
    agg_types: Mapping[str, str],
    final_cols: Mapping[str, str],
) -> DataFrame:
    """Merge the per-slice results in ``rows`` with partial aggregates from the same group's other slices.

    ``slice_totals_df`` has one row per slice and group. Only the first and last group of a slice can cross
    a slice boundary, so at most two rows per slice are shuffled and broadcast.
    """
    entry = struct(*keys, *agg_types)
    boundary_df = slice_totals_df.groupBy(SLICE).agg(
        inline(array_distinct(array(F.min(entry), F.max(entry))))
    )
    preceding_window = _cross_slice_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = _whole(_cross_slice_window(keys))
    carry_cols, merged_cols = {}, {}
    for name, agg_type in agg_types.items():
        aggregate, combine = ACCUMULATORS[agg_type]
        carry_cols[f"_carried_{name}"] = aggregate(name).over(preceding_window)
        merged_cols[name] = coalesce(
            combine(col(f"_carried_{name}"), col(name)), name, f"_carried_{name}"
        )
    for name, source in final_cols.items():
        carry_cols[f"_carried_{name}"] = ACCUMULATORS[agg_types[source]][0](
            source
        ).over(full_window)
        merged_cols[name] = coalesce(f"_carried_{name}", name)
    cross_slice_df = (
        boundary_df.withColumns(
            carry_cols | {"_spans": count("*").over(full_window) > 1}
        )
        .filter("_spans")
        .select(SLICE, *keys, *carry_cols)
    )
    joined_df = equi_join(
        rows, broadcast(cross_slice_df), [SLICE, *keys], "left", null_safe=True
    )
    return joined_df.withColumns(merged_cols).drop(SLICE, *carry_cols)
