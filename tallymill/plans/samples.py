"""Shuffles, samples and random columns. Results are deterministic for a seed and input, regardless of partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallymill.functions.randomness import random_integer, random_normal, random_uniform
from tallymill.operators.sampling import sample_n, sample_with_replacement, shuffle_rows
from tallymill.sources.tables import load_table

DEFAULT_SEED = 12345


def _load_contributions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_table(spark, data_dir, "contributions").select(
        "contribution_id", *columns
    )


def contribution_shuffle(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each contribution a position in a uniformly random permutation."""
    return shuffle_rows(_load_contributions(spark, data_dir), "contribution_id", seed)


def fixed_size_sample(
    spark: SparkSession, data_dir: str, n: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` contributions uniformly without replacement."""
    contributions = _load_contributions(spark, data_dir, "cand_nm", "contb_receipt_amt")
    return sample_n(contributions, "contribution_id", n, seed).select(
        col("draw").cast("long"), *contributions.columns
    )


def stratified_sample(
    spark: SparkSession, data_dir: str, n: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` reports per outlet, including the stratum size for weighting estimates."""
    reports = load_table(spark, data_dir, "outlet_days")
    stratum_sizes = reports.groupBy("outlet_id").agg(count("*").alias("group_rows"))
    sampled = sample_n(reports, "report_id", n, seed, by="outlet_id").join(
        stratum_sizes, "outlet_id"
    )
    return sampled.select("outlet_id", "draw", "group_rows", "report_id", "report_date")


def bootstrap_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The gifts resampled with replacement to exactly their own number."""
    return sample_with_replacement(
        _load_contributions(spark, data_dir, "contb_receipt_amt"),
        "contribution_id",
        seed,
    )


def random_columns(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw independent values per contribution: standard normal, uniform in [0, 1) and an integer from 0 to 4."""
    key = "contribution_id"
    return _load_contributions(spark, data_dir).withColumns(
        {
            "normal_value": random_normal(key, seed),
            "uniform_value": random_uniform(key, seed),
            "integer_value": random_integer(key, seed, 0, 5).cast("int"),
        }
    )
