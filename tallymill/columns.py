"""Helpers for working with columns and column names."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, transform
from pyspark.sql.types import StructType

ColumnOrName = Column | str
ColumnNames = str | Sequence[str]
Ordering = ColumnOrName | Sequence[ColumnOrName]
Schema = StructType | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_list(columns: Ordering) -> list:
    """Normalise a single column or a sequence of columns to a list."""
    return [columns] if isinstance(columns, (str, Column)) else list(columns)


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously (``withColumnsRenamed`` is sequential, so it can rename a column twice)."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def require_columns(df: DataFrame, names: Iterable[str], dataset_name: str) -> None:
    """Fail fast with a descriptive ``ValueError`` if ``df`` is missing a required column."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{dataset_name} lacks the column(s) {', '.join(missing)}")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters on it do not re-evaluate it.

    Predicate pushdown through a projection inlines the projected expression into the filter once
    per reference. Spark does not push down filters on the output of a generator such as ``explode``.
    """
    return df.withColumn(name, explode(array(value)))
