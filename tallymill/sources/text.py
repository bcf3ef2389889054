"""Read text files into DataFrames with one row per line, in the ``line_text`` column.

LF, CRLF and CR line endings are all recognized, even mixed in one file. If ``line_end`` is set, only it ends a line.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rtrim,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from tallymill.columns import ColumnOrName, ColumnNames, as_list, require_columns
from tallymill.functions.text import is_blank
from tallymill.operators.joins import lookup_join
from tallymill.operators.parsing import expand_fields
from tallymill.session import session_setting

Paths = str | Sequence[str]


def normalize_paths(paths: Paths) -> list[str]:
    """Convert a sequence or comma-separated string of paths to a list. Raise if it is empty or any path is blank."""
    path_list = (
        paths.split(",") if isinstance(paths, str) else [str(path) for path in paths]
    )
    if not path_list or not all(path.strip() for path in path_list):
        raise ValueError(f"a path is blank: {paths!r}")
    return path_list


def scan_text(
    spark: SparkSession,
    paths: Paths,
    *,
    keep_blank: bool = False,
    folder_keys: Sequence[str] = (),
    line_end: str | None = None,
) -> DataFrame:
    """Read the lines of all files under ``paths``; a missing path raises an error.

    ``folder_keys`` names partition columns from directories like ``hh=05``, whose values are kept as strings.
    """
    with session_setting(
        spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"
    ):
        raw_df = spark.read.text(normalize_paths(paths), lineSep=line_end)
    if not set(folder_keys) <= set(raw_df.columns) and raw_df.isEmpty():
        raw_df = raw_df.withColumns(dict.fromkeys(folder_keys, lit("")))
    require_columns(raw_df, folder_keys, f"the folder tree at {paths}")
    lines = raw_df.select(col("value").alias("line_text"), *folder_keys)
    return lines if keep_blank else lines.filter(~is_blank("line_text"))


def read_numbered_lines(
    spark: SparkSession,
    paths: Paths,
    *,
    folder_keys: Sequence[str] = (),
    line_end: str | None = None,
) -> DataFrame:
    """Read all lines, including blank ones, with their ``file_path`` and zero-based physical ``line_no``.

    Large files are still read in parallel. Each task numbers the lines within its own blocks, and a count-only pass
    computes the block offsets, so the lines are never copied, sorted or shuffled by file.
    """
    lines = scan_text(
        spark, paths, keep_blank=True, folder_keys=folder_keys, line_end=line_end
    )
    block_lines = lines.select(
        "*", "_metadata.file_path", col("_metadata.file_block_start").alias("_block")
    )
    window = (
        Window.partitionBy("file_path")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        block_lines.groupBy("file_path", "_block")
        .agg(F.sum(count("*")).over(window).alias("_offset"))
        .dropna()
    )
    hashed_df = block_lines.withColumn("line_no", xxhash64("file_path", "_block"))
    numbered_df = hashed_df.mapInArrow(_number_runs, hashed_df.schema.toDDL())
    joined_df = lookup_join(
        numbered_df, offsets, ["file_path", "_block"], one_pass=True
    )
    return joined_df.select(
        *lines.columns,
        "file_path",
        (col("line_no") + zeroifnull("_offset")).alias("line_no"),
    )


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column with each row's zero-based index within its run of consecutive equal values."""
    prev_key, run_length = None, 0
    for batch in filter(len, batches):
        key_index = batch.num_columns - 1
        positions = np.arange(len(batch))
        keys = batch[key_index].to_numpy()
        run_start = -run_length if keys[0] == prev_key else 0
        row_numbers = positions - np.maximum.accumulate(
            np.where(np.r_[False, keys[1:] != keys[:-1]], positions, run_start)
        )
        prev_key = keys[-1]
        run_length = row_numbers[-1] + 1
        yield batch.set_column(
            key_index, batch.schema.field(key_index), pa.array(row_numbers)
        )


def group_files_by_header(spark: SparkSession, paths: Paths) -> dict[str, list[str]]:
    """Group file paths by their first line, including any trailing CR. Collects only one row per file to the driver."""
    lines = spark.read.text(
        normalize_paths(paths), lineSep="\n", recursiveFileLookup=True
    )
    first_block_df = lines.filter("_metadata.file_block_start = 0").select(
        "_metadata.file_path", "value"
    )
    numbered_df = first_block_df.withColumn("serial", monotonically_increasing_id())
    files_by_header = defaultdict(list)
    for path, header in sorted(
        numbered_df.groupBy("file_path").agg(min_by("value", "serial")).collect()
    ):
        files_by_header[header].append(path)
    return files_by_header


def parse_mapping(
    lines: DataFrame, order_by: ColumnOrName, by: ColumnNames = ()
) -> DataFrame:
    """Parse tab-separated key-value lines into a lookup table, keeping the last value per key by ``order_by``.

    Trailing tabs are stripped, then lines without exactly two fields are dropped. Returns
    ``lookup_key``, ``lookup_value`` and ``n_lines``, the number of valid lines for the key.
    """
    fields = split(rtrim("line_text", lit("\t")), "\t")
    entries = expand_fields(lines, fields, ["lookup_key", "lookup_value"])
    return entries.groupBy(*as_list(by), "lookup_key").agg(
        max_by("lookup_value", order_by).alias("lookup_value"),
        count("*").alias("n_lines"),
    )


def read_mapping(
    spark: SparkSession, paths: Paths, line_end: str | None = None
) -> DataFrame:
    """Read mapping files in path order into a lookup table. The files may be empty but must exist."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = scan_text(spark, paths, keep_blank=True, line_end=line_end)
    return parse_mapping(lines.withColumn("_place", sort_key), "_place")
