"""Functions for numeric arrays such as matrix rows and class scores. Arithmetic uses double precision."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    call_function,
    coalesce,
    exp,
    forall,
    get,
    greatest,
    lit,
    log,
    log2,
    sequence,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallymill.columns import ColumnOrName, as_column, bind
from tallymill.functions.numbers import is_finite


def is_valid_vector(vector: ColumnOrName, size: int) -> Column:
    """Check whether the array has exactly ``size`` elements, all non-null and finite."""
    return coalesce((F.size(vector) == size) & forall(vector, is_finite), lit(False))


def vector_sum(vector: ColumnOrName) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def vector_mean(vector: ColumnOrName) -> Column:
    return try_divide(vector_sum(vector), F.size(vector))


def dot(vector: ColumnOrName, other: ColumnOrName | Sequence[float]) -> Column:
    """Return the dot product with another array or constant weights, or null if the lengths differ."""
    weights = as_column(other) if isinstance(other, (str, Column)) else lit(list(other))
    return vector_sum(
        zip_with(vector, weights, lambda value, weight: value.cast("double") * weight)
    )


def cumulative_sum(vector: ColumnOrName) -> Column:
    """Return the inclusive cumulative sum, preserving the element type."""
    return _prefix_scan(as_column(vector), operator.add)


def running_product(vector: ColumnOrName) -> Column:
    """Return the inclusive cumulative product."""
    return _prefix_scan(as_column(vector).cast("array<double>"), operator.mul)


def _prefix_scan(vector: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive Hillis-Steele scan. The stride doubles each pass, so n elements take log n passes."""

    def scan_step(values: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            values,
            lambda x, i: when(i < stride, x).otherwise(combine(values[i - stride], x)),
        )

    def scan(values: Column) -> Column:
        max_level = log2(greatest(F.size(values) - 1, lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_level), values, scan_step)

    return bind(vector, scan)


def vector_argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return array_position(scores, array_max(scores)) - 1


def _shifted_exp(scores: ColumnOrName) -> Column:
    """Compute ``exp(score - max_score)`` for each score; subtracting the maximum prevents overflow."""
    return bind(
        array_max(scores),
        lambda max_score: transform(scores, lambda score: exp(score - max_score)),
    )


def softmax(scores: ColumnOrName) -> Column:
    """Convert class scores to class probabilities."""

    def normalise(weights: Column) -> Column:
        return bind(
            vector_sum(weights),
            lambda total: transform(weights, lambda weight: weight / total),
        )

    return bind(_shifted_exp(scores), normalise)


def cross_entropy(scores: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the negative log of the softmax probability of class ``label``."""
    max_minus_label_score = array_max(scores) - get(
        scores, as_column(label).cast("int")
    )
    return log(vector_sum(_shifted_exp(scores))) + max_minus_label_score
