"""The four window operations used to build indicators over multiple ordered series in one table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
)

from tallymill.functions.numbers import integer_divide
from tallymill.operators.joins import attach_group_stats
from tallymill.operators.ordering import (
    ACCUMULATORS,
    CumulativeSpec,
    add_cumulative_columns,
    add_row_numbers,
)

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class Series:
    """Series of any length, keyed by the ``by`` columns and totally ordered by the ``order`` columns.

    A standard window processes an entire series in one task. This class splits long series into blocks
    of ``block_rows`` rows that are processed in parallel.
    """

    by: Sequence[str]
    order: Sequence[str]
    block_rows: int = 10_000

    def numbered(
        self, df: DataFrame, position: str, length: str | None = None
    ) -> DataFrame:
        """Add each row's zero-based ``position`` in its series, and optionally the series ``length``."""
        return add_row_numbers(df, self.order, self.by, position, length)

    def accumulated(
        self, df: DataFrame, specs: Mapping[str, CumulativeSpec]
    ) -> DataFrame:
        """Add cumulative sums, products, minimums or maximums, including the current row."""
        return add_cumulative_columns(df, self.by, self.order, specs)

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add series-level aggregates to every row of the series."""
        return attach_group_stats(df, self.by, aggregates)

    def framed(
        self,
        df: DataFrame,
        build_columns: WindowColumns,
        before: int,
        after: int = 0,
        position: str | None = None,
    ) -> DataFrame:
        """Add window columns whose frames span at most ``before`` preceding and ``after`` following rows.

        Rows near a block boundary are replicated to the neighbouring blocks whose frames include them. Pass an
        existing per-series row number column as ``position`` to avoid another sort.
        """

        def block_id(offset: int) -> Column:
            return integer_divide(
                greatest(col("_place") + offset, lit(0)), self.block_rows
            )

        indexed_df = (
            df.withColumn("_place", col(position))
            if position
            else self.numbered(df, "_place")
        )
        replicated_df = indexed_df.withColumn(
            "_block", explode(sequence(block_id(-after), block_id(before)))
        )
        window = Window.partitionBy(*self.by, "_block").orderBy("_place")
        result_df = replicated_df.withColumns(dict(build_columns(window))).filter(
            col("_block") == block_id(0)
        )
        return result_df.drop("_place", "_block")


@dataclass(frozen=True)
class DailySeries(Series):
    """Series with at most one row per calendar day.

    Series length is bounded by the date range (36,525 days per century) regardless of table size, so
    standard windows are safe and chained operations share a single shuffle.
    """

    def numbered(
        self, df: DataFrame, position: str, length: str | None = None
    ) -> DataFrame:
        df = df.withColumn(position, row_number().over(self._window()).cast("long") - 1)
        return self.with_totals(df, {length: count("*")}) if length else df

    def accumulated(
        self, df: DataFrame, specs: Mapping[str, CumulativeSpec]
    ) -> DataFrame:
        cumulative_window = self._window().rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns(
            {
                name: ACCUMULATORS[kind][0](value).over(cumulative_window)
                for name, (kind, value) in specs.items()
            }
        )

    def with_totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        series_window = Window.partitionBy(*self.by)
        return df.withColumns(
            {
                name: aggregate.over(series_window)
                for name, aggregate in aggregates.items()
            }
        )

    def framed(
        self,
        df: DataFrame,
        build_columns: WindowColumns,
        before: int,
        after: int = 0,
        position: str | None = None,
    ) -> DataFrame:
        return df.withColumns(dict(build_columns(self._window())))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(*self.order)
