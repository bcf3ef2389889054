"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sha2,
    substring,
    unhex,
)

from tallymill.columns import ColumnOrName, as_column


def expand_struct(struct: Column) -> Column:
    """Expand a struct into one column per field in a ``select``, evaluating the struct only once."""
    return inline(array(struct))


def text_digest(text: ColumnOrName) -> Column:
    """Return a 16-byte hash of the text for use as a join key. Null text is treated as an empty string."""
    return unhex(substring(sha2(coalesce(as_column(text), lit("")), 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, for joining back to data that may be skewed on that key.

    The key is returned as an aggregate of itself, which forces the join to reshuffle this side. Adaptive query
    execution (AQE) only splits a skewed join if both sides come directly from a shuffle.
    """
    return (
        df.groupBy(col(key).alias("_key"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("_key")
    )
