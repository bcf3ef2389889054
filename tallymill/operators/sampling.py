"""Deterministic random ordering and exact-size sampling.

``row_id`` names the columns that uniquely identify a row. The same seed and rows give the same result,
regardless of row order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tallymill.columns import ColumnNames, as_list
from tallymill.functions.randomness import random_bits, random_integer
from tallymill.operators.ordering import add_row_numbers, top_n


def _random_order(row_id: ColumnNames, seed: int, stream: str) -> list:
    return [random_bits(row_id, seed, stream), *as_list(row_id)]


def shuffle_rows(df: DataFrame, row_id: ColumnNames, seed: int) -> DataFrame:
    """Assign each row a zero-based ``position`` in a uniformly random order."""
    return add_row_numbers(df, _random_order(row_id, seed, "shuffle"))


def sample_n(
    df: DataFrame, row_id: ColumnNames, n: int, seed: int, by: ColumnNames = ()
) -> DataFrame:
    """Sample ``n`` rows (all if fewer) without replacement, overall or per group, with a zero-based ``draw``."""
    sampled_df = top_n(df, _random_order(row_id, seed, "sample"), n, by, rank="draw")
    return sampled_df.withColumn("draw", col("draw") - 1)


def sample_with_replacement(
    df: DataFrame, row_id: ColumnNames, seed: int, n: int | None = None
) -> DataFrame:
    """Sample exactly ``n`` rows (default: the input row count) with replacement, with a zero-based ``draw``."""
    indexed_df = add_row_numbers(df, row_id, name="_place")
    row_count = indexed_df.count()
    row_index = random_integer("id", seed, 0, max(row_count, 1), "draw")
    draws = df.sparkSession.range(row_count if n is None else n)
    return (
        draws.select(col("id").alias("draw"), row_index.alias("_place"))
        .join(indexed_df, "_place")
        .drop("_place")
    )


def holdout_split(
    df: DataFrame, order: ColumnNames, n: int, among: Column | None = None
) -> DataFrame:
    """Flag the first ``n`` rows in ascending ``order`` as ``held_out``; ``among`` restricts which rows are eligible.

    Only the cutoff key is computed, so the full table is neither sorted nor shuffled.
    """
    keys = as_list(order)
    eligible = lit(True) if among is None else among
    cutoff_key = (
        top_n(df.filter(eligible).select(*keys), keys, n)
        .agg(F.max(struct(*keys)))
        .scalar()
    )
    return df.withColumn(
        "held_out", coalesce(eligible & (struct(*keys) <= cutoff_key), lit(False))
    )
