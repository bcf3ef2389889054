"""CLI commands for ``python -m tallymill.llm``. Each job reads Parquet tables by path and writes to a new directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import reports
from tallymill.llm.decontamination import BenchmarkIndex
from tallymill.llm.jaccard import JaccardJoin
from tallymill.llm.sharding import ShardTree, record_size
from tallymill.llm.url_filter import UrlBlocklist
from tallymill.sources.text import scan_text


def filter_urls(spark: SparkSession, pages: str, blocklist: str, output: str) -> None:
    """Write the pages whose URL is not in the blocklist, which is read from text files with one URL per line."""
    flagged = UrlBlocklist(scan_text(spark, blocklist), "line_text").mark(
        spark.read.parquet(pages), name="_listed"
    )
    flagged.filter("NOT _listed").drop("_listed").write.parquet(output)


def deduplicate(spark: SparkSession, documents: str, output: str) -> None:
    """Write one document from each group of exact and near duplicates."""
    JaccardJoin(spark.read.parquet(documents)).deduplicated().write.parquet(output)


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Write the documents that do not overlap any benchmark item."""
    BenchmarkIndex(spark.read.parquet(benchmark)).remove_from(
        spark.read.parquet(documents)
    ).write.parquet(output)


def write_shards(
    spark: SparkSession,
    documents: str,
    output: str,
    target_bytes: str,
    dimensions: str = "lang,source,n_chars",
) -> None:
    """Write the documents as shards of about ``target_bytes``, partitioned by the comma-separated metadata columns."""
    docs = spark.read.parquet(documents)
    ShardTree.fit(
        docs, dimensions.split(","), record_size(), target_bytes=int(target_bytes)
    ).write(docs, output)


JOBS: dict[str, Callable[..., None]] = {
    "filter-urls": filter_urls,
    "deduplicate": deduplicate,
    "decontaminate": decontaminate,
    "write-shards": write_shards,
}

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for name, function in inspect.getmembers(reports, inspect.isfunction)
    if function.__module__ == reports.__name__ and not name.startswith("_")
}
