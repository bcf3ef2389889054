"""Salting and repartitioning helpers for mitigating data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    greatest,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from tallymill.columns import ColumnOrName, quoted
from tallymill.session import get_shuffle_partitions

NUM_SALTS = "_pieces"
SLICE = "_slice"

# Session config: a key with fewer rows than this is never salted, regardless of its share of the data.
MIN_HOT_ROWS_SETTING = "spark.tallymill.minHotRows"
DEFAULT_MIN_HOT_ROWS = 10_000

# Salt buckets are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_SPLIT_FACTOR = 4


def find_hot_keys(key_counts: DataFrame, count_column: str) -> DataFrame | None:
    """Return the keys that are too large for one task, with their salt bucket counts in ``NUM_SALTS``.

    ``key_counts`` has one row per key. A key is hot if it exceeds half the average partition size, so there
    are always fewer hot keys than twice the number of shuffle partitions; that bound makes them safe to
    broadcast. Returns None if no key is hot.
    """
    spark = key_counts.sparkSession
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    skew_threshold = key_counts.agg(F.sum(count_column)).scalar() / (
        2 * get_shuffle_partitions(spark)
    )
    num_salts = ceil(
        col(count_column) / greatest(skew_threshold, lit(min_hot_rows)) * _SPLIT_FACTOR
    ).cast("int")
    hot_keys = (
        key_counts.withColumn(NUM_SALTS, num_salts)
        .filter(col(NUM_SALTS) > _SPLIT_FACTOR)
        .drop(count_column)
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def tag_hot_rows(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the non-key columns of ``hot_keys`` onto ``df``. The join is null-safe, as null keys can be hot."""
    aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(
        broadcast(hot_keys.withColumnsRenamed(aliases)), join_condition, "left"
    ).drop(*aliases.values())


def compute_salt(df: DataFrame) -> Column:
    """Return the zero-based salt for a row tagged by :func:`tag_hot_rows`; 0 unless its key is hot.

    Hashing the input partition ID along with the row spreads out even exact duplicates. Neither changes
    when a task is retried, so every row gets the same salt as before.
    """
    atomic_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *atomic_columns), col(NUM_SALTS)).cast(
        "int"
    )
    return when(isnotnull(NUM_SALTS), salt).otherwise(0)


def slice_by_range(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the table into roughly equal slices and add a ``SLICE`` ID that increases with ``order``.

    A large group then spans several slices, which can be processed in parallel and merged.
    Windows and aggregations that include ``SLICE`` in their keys get exactly one slice per task. Range
    boundaries are resampled each time the plan runs, so materialize the result before reusing it.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sliced_df = df.repartitionByRange(num_partitions, *order).withColumn(
        SLICE, spark_partition_id()
    )
    return sliced_df.repartitionById(num_partitions, SLICE)


def repartition_small_scan(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition a small scan to use every core before expensive per-row work.

    A scan with more partitions than cores is returned unchanged, so large tables are never shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() <= cores else df
