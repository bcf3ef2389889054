"""Reshaping between long and wide tables.

A wide table's columns are part of its schema, so the pivot values are passed in as ``labels``, a mapping from
value to column label. Each pivot then needs a single shuffle with partial aggregation. If ``labels`` is None, they
are inferred from the data by :func:`infer_pivot_labels`, which costs an extra pass.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    grouping_id,
    inline,
    inline_outer,
    isnotnull,
    lit,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from tallymill.columns import (
    ColumnOrName,
    ColumnNames,
    alias_columns,
    as_column,
    as_list,
    quoted,
)
from tallymill.functions.numbers import row_sum
from tallymill.operators.encoding import collect_categories, column_names

Labels = Mapping[Any, str] | None
Measure = tuple[Callable[[Column], Column], ColumnOrName]

MARGIN_LABEL = "All"


def infer_pivot_labels(df: DataFrame, column: ColumnOrName) -> dict[Any, str]:
    """Map each distinct non-null value, in ascending order, to a string label. A label is numbered if it
    collides case-insensitively with an earlier label, the margin label or a column of ``df``.
    """
    values = collect_categories(df, column)
    reserved = [MARGIN_LABEL, *df.columns]
    return dict(zip(values, column_names([*reserved, *values])[len(reserved) :]))


def stack(
    df: DataFrame,
    ids: ColumnNames,
    columns: Sequence[ColumnOrName],
    *,
    name: str = "item",
    value: str = "value",
    drop_nulls: bool = True,
) -> DataFrame:
    """Unpivot wide to long: one row per input row and column, holding the column's ``name`` and ``value``."""
    long_df = df.unpivot(as_list(ids), list(columns), name, value)
    return long_df.filter(isnotnull(value)) if drop_nulls else long_df


def unstack(
    df: DataFrame,
    index: ColumnNames,
    column: str,
    labels: Labels,
    values: ColumnNames,
    clashes: str | None = None,
) -> DataFrame:
    """Pivot long to wide without aggregating. Columns are named by label, or ``<value>_<label>`` for multiple values.

    Duplicate entries for an index and label are never deduplicated or averaged. They fail the job, unless
    ``clashes`` names a column in which to list the conflicting labels; the affected cells are then null.
    """
    keys, values, conditions = (
        as_list(index),
        as_list(values),
        _build_label_conditions(df, column, labels),
    )
    is_dup = {label: count_if(condition) > 1 for label, condition in conditions.items()}
    cells = {
        label if len(values) == 1 else f"{value}_{label}": when(
            ~is_dup[label], F.max(when(cond, col(value)))
        )
        for value in values
        for label, cond in conditions.items()
    }
    dup_labels = array_compact(
        array(*[when(condition, label) for label, condition in is_dup.items()])
    )
    wide_df = df.groupBy(*keys).agg(
        *alias_columns(cells), dup_labels.alias(clashes or "_clashes")
    )
    if clashes:
        return wide_df
    error_message = concat(lit("a cell comes twice in row "), to_json(struct(*keys)))
    return wide_df.filter(
        assert_true(size("_clashes") == 0, error_message).isNull()
    ).drop("_clashes")


def pivot_table(
    df: DataFrame,
    index: ColumnNames,
    column: ColumnOrName,
    labels: Labels,
    measures: Mapping[str, Measure],
    *,
    names: str = "{measure}_{label}",
    fill: Any = None,
    margins: bool = False,
) -> DataFrame:
    """Aggregate each measure, an (aggregate function, column) pair, by index and label.

    ``margins`` adds an ``all`` label across the columns and a grand total row, both computed from the
    input rows rather than from aggregated cells. In the grand total row the index is 'All' and
    ``is_margin`` is true, which distinguishes it from an actual 'All' value.
    """
    keys, conditions = as_list(index), _build_label_conditions(df, column, labels)
    if margins:
        # Grouping sets return no rows for empty input, so add a dummy row that is excluded from every measure.
        dummy_df = df.sparkSession.range(0, 1, numPartitions=1).select(
            lit(False).alias("_counts")
        )
        df = df.withColumn("_counts", lit(True)).unionByName(
            dummy_df, allowMissingColumns=True
        )
        conditions = {
            label: condition & col("_counts") for label, condition in conditions.items()
        }
        conditions[MARGIN_LABEL.lower()] = col("_counts")
    cells = _build_pivot_aggregates(conditions, measures, names)
    if fill is not None:
        cells = {name: coalesce(cell, lit(fill)) for name, cell in cells.items()}
    if not margins:
        return df.groupBy(*keys).agg(*alias_columns(cells))
    flags = {"is_margin": grouping_id() > 0, "_occurs": bool_or("_counts")}
    wide_df = (
        df.groupingSets([keys, []], *keys)
        .agg(*alias_columns(flags | cells))
        .filter("is_margin OR _occurs")
    )
    margin_label = when(col("is_margin"), MARGIN_LABEL)
    index_columns = {
        key: margin_label.otherwise(col(key).cast("string")) for key in keys
    }
    return wide_df.select(
        "is_margin", *alias_columns(index_columns), *map(quoted, cells)
    )


def crosstab(
    df: DataFrame,
    index: ColumnNames,
    column: ColumnOrName,
    labels: Labels = None,
    *,
    margins: bool = False,
) -> DataFrame:
    """Count rows by index and label, in columns named ``n_<label>``; empty cells are 0."""
    return pivot_table(
        df, index, column, labels, {"n": (count, lit(1))}, margins=margins
    )


def add_row_shares(
    df: DataFrame, shares: Mapping[str, str], above: float | None = None
) -> DataFrame:
    """Add each source column's share of the row total as a new column; null where the total is 0.

    If ``above`` is set, keep only rows whose total exceeds it.
    """
    total = row_sum(list(shares.values()))
    if above is not None:
        df = df.filter(total > above)
    denominator = total.cast("double")
    return df.withColumns(
        {
            name: try_divide(col(src).cast("double"), denominator)
            for name, src in shares.items()
        }
    )


def flatten_records(
    df: DataFrame,
    records: ColumnOrName,
    parent_columns: ColumnNames,
    *,
    outer: bool = False,
) -> DataFrame:
    """Explode an array of structs into one row per element, retaining ``parent_columns``.

    With ``outer``, an empty or null array produces one row with null struct fields.
    """
    return df.select(
        *as_list(parent_columns), inline_outer(records) if outer else inline(records)
    )


def _build_label_conditions(
    df: DataFrame, column: ColumnOrName, labels: Labels
) -> dict[str, Column]:
    labels = infer_pivot_labels(df, column) if labels is None else labels
    return {
        label: as_column(column).eqNullSafe(value) for value, label in labels.items()
    }


def _build_pivot_aggregates(
    conditions: Mapping[str, Column], measures: Mapping[str, Measure], names: str
) -> dict[str, Column]:
    return {
        names.format(measure=measure, label=label): agg_func(
            when(condition, as_column(value))
        )
        for measure, (agg_func, value) in measures.items()
        for label, condition in conditions.items()
    }
