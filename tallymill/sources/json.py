"""Readers for JSON Lines and multiline JSON files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallymill.operators.parsing import decode_json
from tallymill.sources.text import Paths, normalize_paths, scan_text

log = logging.getLogger(__name__)


def read_json_lines(
    spark: SparkSession,
    paths: Paths,
    schema: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read JSON Lines files, dropping lines that are not JSON objects matching the schema.

    If ``schema`` is omitted, it is inferred at the cost of an extra pass over the files. The schema is logged.
    """
    if schema is None:
        schema = spark.read.json(
            normalize_paths(paths), mode="DROPMALFORMED"
        ).schema.toDDL()
    parsed_df = decode_json(
        scan_text(spark, paths, line_end=line_end),
        "line_text",
        f"struct<{schema}>",
        "record",
    )
    valid_df = parsed_df.filter(isnotnull("record")).select("record.*")
    log.info("Reading JSON lines as\n%s", valid_df.schema.treeString())
    return valid_df


def read_json_documents(
    spark: SparkSession, paths: Paths, schema: str | None = None
) -> DataFrame:
    """Read multiline JSON files that each contain a single object or an array of objects.

    Files are not splittable. If ``schema`` is omitted, it is inferred from all records: mixed-type fields become
    strings and invalid JSON raises an error. Values that do not match the schema become null. The schema is logged.
    """
    resolved_schema = (
        schema
        or spark.read.json(
            normalize_paths(paths), multiLine=True, mode="FAILFAST"
        ).schema
    )
    df = spark.read.json(normalize_paths(paths), resolved_schema, multiLine=True)
    log.info("Reading JSON documents as\n%s", df.schema.treeString())
    return df
