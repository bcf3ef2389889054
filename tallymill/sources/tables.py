"""Path-based Parquet tables stored in a data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.columns import quoted


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_identifier(data_dir: str, name: str) -> str:
    """Return an identifier that SQL and ``spark.table`` can use to query the files without a catalog entry."""
    return f"parquet.{quoted(table_path(data_dir, name))}"


def save_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back. Fails if the table already exists."""
    path = table_path(data_dir, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
