"""Functions for recoding values using conditions, small mappings and bin edges."""

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, raise_error, when

from tallymill.columns import ColumnOrName, as_column


def case_when(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching branch, or ``default``; null conditions are treated as false."""
    if not branches:
        return lit(default)
    result = when(*branches[0])
    for condition, value in branches[1:]:
        result = result.when(condition, value)
    return result.otherwise(default)


def map_values(
    column: ColumnOrName,
    mapping: Mapping[Any, Any],
    on_miss: Literal["null", "keep", "error"] = "null",
) -> Column:
    """Recode values using a small mapping whose keys and values may be None.

    ``on_miss`` controls whether unmapped values become null, are kept, or raise an error. For a lookup
    table, use :func:`tallymill.operators.joins.lookup_join`.
    """
    value = as_column(column)
    if on_miss == "null":
        default = None
    elif on_miss == "keep":
        default = value
    elif on_miss == "error":
        default = raise_error(
            format_string("no mapping for '%s'", value.cast("string"))
        )
    else:
        raise ValueError(f"on_miss must be 'null', 'keep' or 'error', not {on_miss!r}")
    return case_when(
        [(value.eqNullSafe(old), new) for old, new in mapping.items()], default
    )


def replace_values(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Apply all replacements simultaneously, leaving unmapped values unchanged."""
    return map_values(column, mapping, on_miss="keep")


def fill_constant(
    column: ColumnOrName, value: Any, by: ColumnOrName | None = None
) -> Column:
    """Fill nulls with a constant. If ``by`` is given, ``value`` maps each group to its fill value."""
    return coalesce(column, lit(value) if by is None else map_values(by, value))


def cut(
    column: ColumnOrName,
    edges: Sequence[Any],
    *,
    right: bool = True,
    labels: Sequence[Any] | None = None,
) -> Column:
    """Return the zero-based index or label of the value's bin, or null if it falls outside all bins.

    Bins are ``(a, b]``, or ``[a, b)`` with ``right=False``. Duplicate edges produce an empty bin.
    """
    if len(edges) < 2 or any(low > high for low, high in zip(edges, edges[1:])):
        raise ValueError("give at least two edges, in ascending order")
    labels = range(len(edges) - 1) if labels is None else labels
    if len(labels) != len(edges) - 1:
        raise ValueError("give one label per bin")
    value = as_column(column)
    edge_conditions = [value <= edge if right else value < edge for edge in edges]
    return case_when(list(zip(edge_conditions, [None, *labels])))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
