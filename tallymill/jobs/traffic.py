"""Per-host web traffic metrics from an access log partitioned by day (``dt``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallymill.columns import Ordering, as_list, require_columns
from tallymill.sources import catalog

COUNTS_SCHEMA = "name string, count bigint"
TRAFFIC_SCHEMA = "name string, pv bigint, citycount int"
TRAFFIC_TABLES = ("hostcount1", "hostcount2")


def host_name() -> Column:
    """Return the host exactly as logged, or an empty string if it is null."""
    return coalesce("host", lit("")).alias("name")


def city_views(access_log: DataFrame, group_by: Ordering = ()) -> DataFrame:
    """Count page views per host and city. Unlike distinct counts, these are additive across batches."""
    require_columns(access_log, ["host", "city"], "the access log")
    return access_log.groupBy(*as_list(group_by), host_name(), "city").agg(
        count("*").alias("pv")
    )


def aggregate_city_views(views: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    return views.groupBy(*group_by, "name").agg(
        F.sum("pv").alias("pv"), count("*").cast("int").alias("citycount")
    )


def compute_host_traffic(
    access_log: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute page views (``pv``) and the exact distinct ``citycount`` per host; null counts as one city.

    Map-side partial aggregation reduces a high-traffic host to one row per city in each task before the shuffle.
    """
    return aggregate_city_views(city_views(access_log, group_by), group_by)


def write_host_counts(
    spark: SparkSession,
    input_table: str,
    first_dt: str,
    last_dt: str,
    output_table: str,
    output_dt: str,
) -> None:
    """Count requests per host over a date range and overwrite the ``output_dt`` partition with the result."""
    access_log = catalog.scan_partitions(spark, input_table, dt=(first_dt, last_dt))
    require_columns(access_log, ["host"], input_table)
    catalog.create_table(spark, output_table, COUNTS_SCHEMA, ["dt"])
    catalog.write_static_partition(
        access_log.groupBy(host_name()).count(), output_table, {"dt": output_dt}
    )


def write_host_traffic(
    spark: SparkSession,
    input_table: str,
    dt: str,
    output_tables: Sequence[str] = TRAFFIC_TABLES,
) -> None:
    """Write one day's traffic to that day's partition of every output table.

    The write is not atomic across tables, but a rerun after a failure overwrites the partition in all of them.
    """
    traffic = compute_host_traffic(catalog.scan_partitions(spark, input_table, dt=dt))
    for table in output_tables:
        catalog.create_table(spark, table, TRAFFIC_SCHEMA, ["dt"])
        require_columns(spark.table(table), [*traffic.columns, "dt"], table)
    catalog.write_fanout(traffic, output_tables, {"dt": dt})


def backfill_host_traffic(
    spark: SparkSession,
    input_table: str,
    output_table: str,
    first_dt: str | None = None,
) -> None:
    """Backfill traffic for all days, or from ``first_dt`` onward, in one pass. Other partitions are preserved."""
    access_log = spark.table(input_table)
    if first_dt is not None:
        access_log = access_log.filter(col("dt") >= first_dt)
    catalog.create_table(spark, output_table, TRAFFIC_SCHEMA, ["dt"])
    catalog.write_dynamic_partitions(
        compute_host_traffic(access_log, ["dt"]), output_table, ["dt"]
    )
