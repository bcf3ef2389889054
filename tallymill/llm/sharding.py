"""Shards of near-equal bytes that keep documents with similar metadata together, by k-d tree partitioning.

Each cell of the tree is cut along the dimension in which it is widest, at the byte-weighted median (for an odd
number of shards, the nearest weighted quantile). Medians are exact. They are found for all cells of a level at
once, by histograms that zoom in on them, so rows are never sorted or gathered. Everything here is a built-in
expression, and the application holds only the tree: a few numbers per shard.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    call_function,
    col,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tallymill.columns import (
    ColumnOrName,
    alias_columns,
    as_column,
    bind,
    quoted,
    with_column_evaluated_once,
)
from tallymill.functions.numbers import finite_or_null
from tallymill.operators.ordering import add_row_numbers
from tallymill.scratch import materialize

RECORD_OVERHEAD_BYTES = 8

# A row's key in a dimension is its coordinate followed by a hash of its identity, so that a value which a third of
# all rows share can be cut like any other stretch.
_COORDINATE_BITS = 20
_TIEBREAK_BITS = 42
_KEY_BITS = _COORDINATE_BITS + _TIEBREAK_BITS

# Histogram bins per pass, as powers of two: over all cells together, and at least and at most for one cell.
_ALL_BIN_BITS = 18
_LEAST_BIN_BITS = 4
_MOST_BIN_BITS = 12


def record_size(text: ColumnOrName = "text") -> Column:
    """The bytes that a document takes in a shard: its UTF-8 text, none if null, and a length field."""
    return zeroifnull(octet_length(text)).cast("long") + RECORD_OVERHEAD_BYTES


class Split(NamedTuple):
    """Rows whose key in ``dimension`` is above ``cut`` move on to the cell that begins at shard ``upper``."""

    dimension: int
    cut: int
    upper: int


@dataclass
class ShardTree:
    """A cell is known by its first shard. Each level maps the cells that it divides to their splits."""

    n_shards: int
    coordinates: list[Column]
    tie: Column
    levels: list[dict[int, Split]] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dimensions: Sequence[str],
        size: ColumnOrName,
        identity: Sequence[ColumnOrName] = ("doc_id",),
        *,
        target_bytes: int | None = None,
        n_shards: int | None = None,
    ) -> "ShardTree":
        """Cut until the leaves hold about ``target_bytes`` each, or a share of one in ``n_shards``.

        ``docs`` is read once. Numbers, dates and times are scaled to their range, with nulls and values that are
        not finite lowest; other dimensions are placed by a hash, which keeps equal values together. Of equally
        wide dimensions the first is cut.

        Every cut misses its aim by at most half a row. Rows that agree in ``identity`` and all dimensions cannot
        be told apart and stay together. With fewer rows than shards, or none, some shards are empty.
        """
        if (
            (target_bytes is None) == (n_shards is None)
            or (target_bytes or n_shards or 0) < 1
            or not dimensions
        ):
            raise ValueError(
                "give at least one dimension, and either a positive target_bytes or a positive n_shards"
            )
        values = [_as_number(docs, name) for name in dimensions]
        tie = pmod(xxhash64(*identity), 2**_TIEBREAK_BITS)
        weight = zeroifnull(as_column(size)).cast("long").alias("bytes")
        names = [f"value_{index}" for index in range(len(values))]
        points = materialize(
            docs.select(
                weight, tie.alias("tie"), *alias_columns(dict(zip(names, values)))
            )
        )
        ranges = [array(F.min(name), F.max(name)) for name in names]
        total, *ranges = points.agg(zeroifnull(F.sum("bytes")), *ranges).first()
        n_shards = n_shards or max(1, -(-total // target_bytes))

        tree = cls(
            n_shards,
            [
                _quantise_coordinate(col(name), *ends)
                for name, ends in zip(names, ranges)
            ],
            col("tie"),
        )
        cells = {0: n_shards}
        while cells := {first: count for first, count in cells.items() if count > 1}:
            splits = tree._splits(
                with_column_evaluated_once(points, "cell", tree.shard()), cells
            )
            tree.levels.append(splits)
            lower = {first: split.upper - first for first, split in splits.items()}
            cells = lower | {
                split.upper: cells[first] - lower[first]
                for first, split in splits.items()
            }
        return cls(
            n_shards,
            [_quantise_coordinate(value, *ends) for value, ends in zip(values, ranges)],
            tie,
            tree.levels,
        )

    def shard(self) -> Column:
        """Each row's shard, found by walking down the tree. This needs no shuffle."""

        def descend(keys: Column, cell: Column, level: Column) -> Column:
            dimension, cut, upper = (get(get(level, cell), index) for index in range(3))
            return when(get(keys, dimension) > cut, upper.cast("int")).otherwise(cell)

        levels = _array_literal(
            [self._by_cell(splits) for splits in self.levels],
            "array<array<array<long>>>",
        )
        return bind(
            self._keys(), lambda keys: aggregate(levels, lit(0), partial(descend, keys))
        )

    def manifest(
        self, docs: DataFrame, order: Sequence[ColumnOrName] = ("doc_id",)
    ) -> DataFrame:
        """``docs`` with ``shard`` and ``slot``, which replace columns of those names.

        The slot is the place in the shard by ascending ``order``, from 0 and without gaps, also among rows that tie.
        """
        row = struct(*map(quoted, docs.drop("shard", "slot").columns))
        packed = docs.select(
            *alias_columns({"row": row, "order": struct(*order), "shard": self.shard()})
        )
        return add_row_numbers(packed, "order", "shard", "slot").select(
            "row.*", "shard", "slot"
        )

    def write(
        self, docs: DataFrame, path: str, order: Sequence[ColumnOrName] = ("doc_id",)
    ) -> None:
        """Write one Parquet file per shard, in ``order``, to the new folder ``path``. Texts are shuffled once."""
        placed = docs.withColumn("shard", self.shard()).repartitionById(
            self.n_shards, "shard"
        )
        placed.sortWithinPartitions("shard", *order).write.partitionBy("shard").parquet(
            path
        )

    def _keys(self) -> Column:
        return array(
            *[
                shiftleft(coordinate, _TIEBREAK_BITS) + self.tie
                for coordinate in self.coordinates
            ]
        )

    def _by_cell(self, entries: dict[int, Sequence[int]]) -> list[Sequence[int] | None]:
        return [entries.get(first) for first in range(self.n_shards)]

    def _splits(self, points: DataFrame, cells: dict[int, int]) -> dict[int, Split]:
        """The split of each of the ``cells`` that has rows, given the number of shards that it is to fill."""
        widths = array(
            *[F.max(coordinate) - F.min(coordinate) for coordinate in self.coordinates]
        )
        measured = points.groupBy("cell").agg(
            F.sum("bytes"), array_position(widths, array_max(widths)) - 1
        )
        searches = {
            cell: [
                dimension,
                0,
                2**_KEY_BITS - 1,
                n_bytes * (cells[cell] // 2) // cells[cell],
            ]
            for cell, n_bytes, dimension in measured.collect()
            if cell in cells
        }
        splits = {}
        while searches:
            for cell, low, high, n_bytes, wanted in self._bins_at_medians(
                points, searches
            ).collect():
                dimension = searches.pop(cell)[0]
                if low < high:
                    searches[cell] = [dimension, low, high, wanted]
                else:
                    splits[cell] = Split(
                        dimension,
                        low if 2 * wanted >= n_bytes else low - 1,
                        cell + cells[cell] // 2,
                    )
        return splits

    def _bins_at_medians(
        self, points: DataFrame, searches: dict[int, list[int]]
    ) -> DataFrame:
        """One step of each cell's search, which is a dimension, a range of keys and the bytes wanted of that range.

        Returns the bin in which those bytes are reached: its range, its bytes, and the bytes still wanted of it.
        """
        bin_bits = min(
            max(_ALL_BIN_BITS - len(searches).bit_length(), _LEAST_BIN_BITS),
            _MOST_BIN_BITS,
        )
        search = get(
            _array_literal(self._by_cell(searches), "array<array<long>>"), col("cell")
        )
        dimension, low, high, wanted = (get(search, index) for index in range(4))
        bin_number = call_function(
            "div", col("key") - low, shiftright(high - low, bin_bits) + 1
        )
        bins = (
            with_column_evaluated_once(points, "key", get(self._keys(), dimension))
            .filter(col("key").between(low, high))
            .groupBy("cell", bin_number.alias("bin"))
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.sum("bytes").alias("bytes"),
            )
        )
        earlier = (
            Window.partitionBy("cell")
            .orderBy("bin")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        reached = bins.withColumn(
            "wanted", wanted - zeroifnull(F.sum("bytes").over(earlier))
        ).filter("wanted >= 0")
        last = F.max(struct("low", "high", "bytes", "wanted")).alias("last")
        return reached.groupBy("cell").agg(last).select("cell", "last.*")


def _array_literal(value: list, kind: str) -> Column:
    """Nested lists as one literal, which keeps plans small however many shards there are."""
    return from_json(lit(json.dumps(value)), kind)


def _as_number(docs: DataFrame, name: str) -> Column:
    column = col(quoted(name))
    kind = docs.schema[name].dataType
    if isinstance(kind, (DateType, TimestampNTZType, TimestampType)):
        return column.cast("timestamp").cast("double")
    return (
        finite_or_null(column.cast("double"))
        if isinstance(kind, NumericType)
        else F.hash(column).cast("double")
    )


def _quantise_coordinate(
    value: Column, low: float | None, high: float | None
) -> Column:
    """``value`` as a whole number that spans ``_COORDINATE_BITS`` over the range seen in fitting."""
    if low == high:
        return lit(0).cast("long")
    share = (least(greatest(value, lit(low)), lit(high)) - low) / (high - low)
    return floor(share * (2**_COORDINATE_BITS - 1))
