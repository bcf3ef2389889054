"""Web access log reports. Duplicate rows are counted, and a null host's name is the empty string."""

import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    hour,
    isnotnull,
    length,
    lit,
    percentile_approx,
    split,
)

from tallymill.functions.aggregates import estimate_distinct_count
from tallymill.functions.dates import to_utc_wall_time
from tallymill.functions.patterns import regex_search
from tallymill.functions.recode import cut, fill_constant, map_values
from tallymill.functions.text import join_strings
from tallymill.jobs import traffic
from tallymill.jobs.traffic import host_name
from tallymill.operators.callbacks import flat_map_rows, map_value
from tallymill.operators.indicators import sma
from tallymill.operators.joins import join_many
from tallymill.operators.parsing import extract_regex_fields
from tallymill.operators.reshape import crosstab
from tallymill.operators.series import Series
from tallymill.operators.sets import intersect_keys, union_tagged
from tallymill.operators.skew import repartition_small_scan
from tallymill.operators.statistics import aggregate_many, value_counts
from tallymill.sources.catalog import create_scratch_database
from tallymill.sources.tables import load_table, table_identifier

# Outcome labels for common HTTP status codes, and default sizes for responses without a body.
OUTCOMES = {
    200: "served",
    301: "redirected",
    302: "redirected",
    304: "cached",
    404: "missing",
}
BODILESS_SIZES = {"redirected": 0, "cached": 0}

_ASCII_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _load_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "access_log")


def host_counts(
    spark: SparkSession,
    data_dir: str,
    first_dt: str = "2013-06-20",
    last_dt: str = "2013-06-27",
    database: str | None = None,
) -> DataFrame:
    """Count requests per host over a date range and write the result to the ``last_dt`` partition."""
    table = f"{database or create_scratch_database(spark)}.host_counts"
    traffic.write_host_counts(
        spark,
        table_identifier(data_dir, "access_log"),
        first_dt,
        last_dt,
        table,
        last_dt,
    )
    return spark.table(table).filter(col("dt") == last_dt)


def host_traffic(
    spark: SparkSession,
    data_dir: str,
    dt: str = "2013-06-25",
    database: str | None = None,
) -> DataFrame:
    """Write one day's page views and distinct city counts per host to two tables and return their union."""
    database = database or create_scratch_database(spark)
    tables = {name: f"{database}.{name}" for name in traffic.TRAFFIC_TABLES}
    traffic.write_host_traffic(
        spark, table_identifier(data_dir, "access_log"), dt, list(tables.values())
    )
    combined = union_tagged(
        {name: spark.table(table) for name, table in tables.items()}, "table_name"
    )
    return combined.filter(col("dt") == dt)


def host_traffic_backfill(
    spark: SparkSession, data_dir: str, open_days: int = 2, database: str | None = None
) -> DataFrame:
    """Backfill daily traffic per host, then refresh the latest ``open_days`` partitions for late-arriving data."""
    source = table_identifier(data_dir, "access_log")
    table = f"{database or create_scratch_database(spark)}.{traffic.TRAFFIC_TABLES[0]}"
    traffic.backfill_host_traffic(spark, source, table)
    latest_partitions = (
        spark.table(table).select("dt").distinct().orderBy(desc("dt")).take(open_days)
    )
    if latest_partitions:
        traffic.backfill_host_traffic(
            spark, source, table, first_dt=latest_partitions[-1].dt
        )
    # An empty-string partition value is read back as null.
    return spark.table(table).fillna("", ["dt"]).select("dt", "name", "pv", "citycount")


def approx_host_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact page views and approximate distinct visitor and city counts per host in one shuffle."""
    return (
        _load_access_log(spark, data_dir)
        .groupBy(host_name())
        .agg(
            count("*").alias("pv"),
            estimate_distinct_count("ip").alias("visitors"),
            estimate_distinct_count("city", count_null=True).alias("cities"),
        )
    )


def approx_size_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 response size per host, with a relative rank error of at most 1/``accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("bytes_sent", list(quantiles.values()), accuracy)
    return (
        _load_access_log(spark, data_dir)
        .filter(isnotnull("bytes_sent"))
        .groupBy(host_name())
        .agg(
            count("*").alias("n"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def top_urls(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most requested URLs across all hosts and days."""
    return value_counts(_load_access_log(spark, data_dir), "url", n, count="hits")


def status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate requests per day and host by HTTP status class, with row and column totals."""
    classes = ("2xx", "3xx", "4xx", "5xx")
    status = cut("http_status", (200, 300, 400, 500, 600), right=False, labels=classes)
    requests = _load_access_log(spark, data_dir).select(
        "dt", host_name(), status.alias("status")
    )
    labels = {name: name for name in classes} | {None: "other"}
    return crosstab(requests, ["dt", "name"], "status", labels, margins=True)


def host_error_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests per host and UTC hour of day, and flag whether any or all failed."""
    failed = col("http_status") >= 400
    return (
        _load_access_log(spark, data_dir)
        .filter(isnotnull("ts") & isnotnull("http_status"))
        .groupBy(host_name(), hour(to_utc_wall_time("ts")).alias("hour"))
        .agg(
            count("*").alias("n_requests"),
            count_if(failed).alias("n_failed"),
            bool_or(failed).alias("any_failed"),
            bool_and(failed).alias("all_failed"),
        )
    )


def returning_visitors(
    spark: SparkSession, data_dir: str, since_dt: str = "2013-06-25"
) -> DataFrame:
    """Return the visitor IPs that each host saw both before ``since_dt`` and on or after it."""
    visits = (
        _load_access_log(spark, data_dir)
        .filter(isnotnull("ip"))
        .select(host_name(), "ip", "dt")
    )
    return intersect_keys(
        visits, ["name", "ip"], [col("dt") < since_dt, col("dt") >= since_dt]
    )


def host_period_comparison(
    spark: SparkSession, data_dir: str, since_dt: str = "2013-06-25"
) -> DataFrame:
    """Compare page views and city counts per host before and since ``since_dt``; periods with no traffic are null."""
    log = _load_access_log(spark, data_dir)
    periods = {
        "before": log.filter(col("dt") < since_dt),
        "since": log.filter(col("dt") >= since_dt),
    }
    return join_many(
        {label: traffic.compute_host_traffic(df) for label, df in periods.items()},
        "name",
    )


def host_load_trend(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Compute bytes sent per host and timestamp, with a running total, running maximum and moving average.

    A busy host's time series can be arbitrarily long, so it is processed in blocks.
    """
    by_host = Series(by=["name"], order=["ts"])
    requests = _load_access_log(spark, data_dir).dropna(subset=["ts", "bytes_sent"])
    host_bytes = requests.groupBy(host_name(), "ts").agg(
        F.sum("bytes_sent").alias("bytes")
    )
    running_aggs = {
        "total_bytes": ("sum", "bytes"),
        "peak_bytes": ("max", "bytes"),
        "nth": ("sum", lit(1)),
    }
    cumulative = by_host.accumulated(host_bytes, running_aggs)
    trend = by_host.framed(
        cumulative,
        lambda window: {"recent_mean": sma("bytes", window, n)},
        n - 1,
        position="nth",
    )
    return trend.drop("nth")


def traffic_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bytes per day and outcome. Null sizes default to 0 for responses without a body."""
    outcome = fill_constant(map_values("http_status", OUTCOMES), "other")
    size = fill_constant("bytes_sent", BODILESS_SIZES, by=outcome)
    requests = _load_access_log(spark, data_dir).select(
        "dt", outcome.alias("outcome"), size.alias("bytes")
    )
    return aggregate_many(
        requests,
        ["dt", "outcome"],
        {"bytes": ["count", "sum", "mean"]},
        size="n_requests",
    )


def url_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all URLs by request count, including the long tail."""
    return value_counts(_load_access_log(spark, data_dir), "url", count="hits")


def url_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, failures and response sizes by URL length to help detect probing and abuse."""
    requests = (
        _load_access_log(spark, data_dir)
        .filter(isnotnull("url"))
        .withColumn("failed", col("http_status") >= 400)
    )
    aggs = {"failed": ["n_true", "all"], "bytes_sent": ["mean", "max"]}
    return aggregate_many(
        requests, length("url").alias("url_length"), aggs, size="n_requests"
    )


def page_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse URLs of the form /section/page.extension into their components, with request counts."""
    pages = (
        _load_access_log(spark, data_dir)
        .groupBy("host", "url")
        .agg(count("*").alias("hits"))
    )
    fields = ["section", "page", "extension"]
    number_match = regex_search("url", "[0-9]+")
    return extract_regex_fields(
        pages, "url", r"^/([^/?]+)/([^?]+)\.([a-z]+)(?:\?|\z)", fields
    ).select(
        "host",
        "url",
        join_strings(["host", "url"], "").alias("address"),
        *fields,
        number_match["text"].alias("first_number"),
        number_match["start"].alias("number_at"),
        array_remove(split("url", "[^A-Za-z0-9]+"), "").alias("terms"),
        "hits",
    )


def custom_row_mappers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request into one row per query parameter, using Python value and row mappers."""
    site = map_value("host", _normalize_host, "string").alias("site")
    requests = repartition_small_scan(
        _load_access_log(spark, data_dir).select("dt", "host", "url")
    ).select("dt", site, "url")
    schema = "dt string, site string, position int, param string, value string"
    return flat_map_rows(requests, _query_parameters, schema)


def _normalize_host(host: str) -> str:
    return host.strip(" ").translate(_ASCII_LOWER_CASE)


def _query_parameters(request: dict) -> Iterator[dict]:
    pairs = filter(None, (request["url"] or "").partition("?")[2].split("&"))
    for position, pair in enumerate(pairs):
        param, separator, value = pair.partition("=")
        yield request | {
            "position": position,
            "param": param,
            "value": value if separator else None,
        }
