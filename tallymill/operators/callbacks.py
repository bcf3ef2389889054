"""Running a user's own Python code over a table. Rows travel to and from it in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tallymill.columns import ColumnOrName, ColumnNames, as_list
from tallymill.session import get_shuffle_partitions

Combiner = Callable[[pd.DataFrame], pd.DataFrame]
Summaries = Mapping[str, tuple[Callable[[pd.DataFrame], Any], str]]

_OUTPUT_BATCH_ROWS = 10_000


def map_value(
    column: ColumnOrName, function: Callable[[Any], Any], result_type: str
) -> Column:
    """Map each filled value of a plain column through ``function``; null stays null.

    Equal values in a batch share one call, so the function must depend on nothing but its argument.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def mapped(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return pa.array(map(function, encoded.dictionary.to_pylist()), arrow_type).take(
            encoded.indices
        )

    return mapped(column)


def flat_map_rows(
    df: DataFrame,
    function: Callable[..., Iterable[Mapping[str, Any]]],
    schema: str,
    *,
    setup: Callable[[], Any] | None = None,
    cleanup: Callable[[Any], Iterable[Mapping[str, Any]] | None] | None = None,
) -> DataFrame:
    """Call ``function`` on each row, given as a dict; it yields any number of dicts that fit ``schema``.

    ``setup`` runs once per task, and what it returns is passed to ``function`` as a second argument.
    ``cleanup`` gets that value when the task ends, also after an error, and may return some last rows.
    A task can be run more than once, so none of the three should have lasting side effects.
    """
    row_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(row_type)

    def mapped_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping[str, Any]]:
        state = setup() if setup else None
        try:
            for batch in batches:
                for row in _iter_row_dicts(batch):
                    yield from function(row, state) if setup else function(row)
        finally:
            last_rows = list(cleanup(state) or ()) if cleanup else []
        yield from last_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = mapped_rows(batches)
        while chunk := list(islice(rows, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(run, row_type)


def apply_groups(
    df: DataFrame,
    by: ColumnNames,
    function: Callable[..., pd.DataFrame],
    schema: str,
    *args: Any,
    summaries: Summaries | None = None,
    **kwargs: Any,
) -> DataFrame:
    """Call ``function(group, *args, **kwargs)`` on each group as a pandas frame and stack the results.

    ``summaries`` names further columns, each a pair of a function from the group to one value and that
    value's type, to be repeated on the group's result rows. All functions share one shuffle.

    The functions see the whole group at every size, so it must fit in a worker's memory. Code that does not
    need all its rows can be given :func:`condense_groups` of the table.
    """
    summaries = summaries or {}

    def run(group: pd.DataFrame) -> pd.DataFrame:
        values = {name: summarise(group) for name, (summarise, _) in summaries.items()}
        return function(group, *args, **kwargs).assign(**values)

    columns = [
        schema,
        *(f"{name} {data_type}" for name, (_, data_type) in summaries.items()),
    ]
    # The cost is per group rather than per byte, so state the width instead of letting small shuffles merge.
    dealt = df.repartition(get_shuffle_partitions(df.sparkSession), *as_list(by))
    return dealt.groupBy(*as_list(by)).applyInPandas(run, ", ".join(columns))


def aggregate_groups(df: DataFrame, by: ColumnNames, summaries: Summaries) -> DataFrame:
    """One row per group with its keys and ``summaries``, as in :func:`apply_groups`."""
    keys = as_list(by)
    return apply_groups(
        df,
        keys,
        lambda group: group[keys][:1],
        df.select(*keys).schema.toDDL(),
        summaries=summaries,
    )


def combine_groups(df: DataFrame, by: ColumnNames, condense: Combiner) -> DataFrame:
    """A combiner, for per-group code that can work from partial results and so from groups of any size.

    Before any shuffle, ``condense`` gets each batch's piece of every group, large or small, and returns a few
    rows with the same columns that stand for that piece.
    """
    keys = as_list(by)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat(
                condense(piece)
                for _, piece in batch.groupby(keys, dropna=False, sort=False)
            )

    return df.mapInPandas(run, df.schema.toNullable())


def _iter_row_dicts(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    """The rows of a batch. Text goes by way of NumPy, which is many times faster than ``to_pylist``."""
    columns = [
        (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_string(column.type)
            else column.to_pylist()
        )
        for column in batch.columns
    ]
    names = batch.schema.names
    return (dict(zip(names, values)) for values in zip(*columns))
