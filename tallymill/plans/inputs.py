"""Input loaders shared across report domains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.sources.tables import load_table
from tallymill.sources.text import parse_mapping


def load_feed_lines(spark: SparkSession, data_dir: str, *feed_names: str) -> DataFrame:
    """Load the imported lines for the given feeds."""
    return load_table(spark, data_dir, "import_lines").filter(
        col("feed").isin(*feed_names)
    )


def load_feed_mapping(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    """Load a feed of key-value lines as a lookup table."""
    return parse_mapping(load_feed_lines(spark, data_dir, feed_name), "line_id")
