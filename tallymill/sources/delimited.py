"""Delimited text: standard CSV, manually maintained files with comment lines and null markers, and Hive exports."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, element_at, get, regexp_replace, split, struct
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallymill.columns import Schema, as_struct, quoted, with_column_evaluated_once
from tallymill.functions.dates import parse_date
from tallymill.functions.text import split_literal
from tallymill.operators.parsing import convert_fields, parse_csv_line, expand_fields
from tallymill.sources.text import (
    Paths,
    group_files_by_header,
    normalize_paths,
    read_numbered_lines,
    scan_text,
)

# Hive's default text format: Ctrl-A as the field delimiter and \N for null.
WAREHOUSE_SEPARATOR = "\x01"
WAREHOUSE_NULL = r"\N"

# RFC 4180 quoting with no trimming. By default, Spark escapes with backslashes and trims whitespace on write.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    *,
    separator: str = ",",
    null: str = "",
    header: bool = True,
    columns: Sequence[str] | None = None,
    line_end: str = "\n",
) -> None:
    """Write UTF-8 CSV files to a new directory, quoting only where needed and doubling embedded quotes."""
    writer = df.select(*(columns or df.columns)).write.options(**_LOSSLESS_CSV_OPTIONS)
    writer.csv(path, sep=separator, nullValue=null, header=header, lineSep=line_end)


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: Schema,
    *,
    separator: str = ",",
    null: str = "",
    header: bool = True,
    positions: Sequence[int] | None = None,
    date_layout: str = "yyyy-MM-dd",
    multiline: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files with the given schema, dropping malformed records.

    If zero-based ``positions`` are given, only those fields are used. Otherwise, columns are matched by name against
    the ``header``, or mapped to all fields in order if there is none. Files with mismatched headers raise an error;
    use :func:`tallymill.sources.inferred.read_inferred_csv` for those.

    Any line ending is accepted unless ``line_end`` is set. Enable ``multiline`` only if quoted fields may contain
    line breaks, because it makes files unsplittable; also set ``line_end`` to preserve those line breaks exactly.
    """
    target_schema = as_struct(schema)
    files = normalize_paths(paths)
    reader = csv_reader(spark, separator, multiline, line_end).options(
        nullValue=null, header=header
    )
    if positions is not None:
        source_columns, indices = [
            f"_{index}" for index in range(max(positions) + 1)
        ], positions
    else:
        source_columns = (
            reader.csv(files).columns if header else None
        ) or target_schema.names
        if missing := [
            name for name in target_schema.names if name not in source_columns
        ]:
            raise ValueError(
                f"the header of {paths} lacks the column(s) {', '.join(missing)}"
            )
        indices = [source_columns.index(name) for name in target_schema.names]
        # Spark can validate each file's header on read, but only if every column is named.
        if all(name != f"_c{index}" for index, name in enumerate(source_columns)):
            reader = reader.option("enforceSchema", False)
        elif (
            len(
                {
                    line.removesuffix("\r")
                    for line in group_files_by_header(spark, paths)
                }
            )
            > 1
        ):
            raise ValueError(f"the headers of {paths} differ")

    # Prevent column pruning: Spark only detects a wrong field count when it parses every column.
    raw_df = reader.csv(
        files,
        text_schema([*source_columns, "_misfit"]),
        columnNameOfCorruptRecord="_misfit",
    )
    records = with_column_evaluated_once(
        raw_df, "_fields", array(*map(quoted, raw_df.columns))
    ).select("_fields")
    if positions is None:
        records = records.filter(element_at("_fields", -1).isNull())
    raw_cols = [F.col("_fields")[index] for index in indices]
    typed_cols = [
        cast_field(col, target, date_layout)
        for col, target in zip(raw_cols, target_schema, strict=True)
    ]
    cast_checks = [
        col.isNull() | F.col("_values")[name].isNotNull()
        for col, name in zip(raw_cols, target_schema.names)
    ]
    typed_df = with_column_evaluated_once(records, "_values", struct(*typed_cols))
    return typed_df.filter(reduce(operator.and_, cast_checks)).select("_values.*")


def cast_field(col: Column, target: StructField, date_layout: str) -> Column:
    """Cast and alias a string column to match ``target``; invalid values become null."""
    is_date = target.dataType == DateType()
    return (
        parse_date(col, date_layout) if is_date else col.try_cast(target.dataType)
    ).alias(target.name)


def csv_reader(
    spark: SparkSession, separator: str, multiline: bool, line_end: str | None
) -> DataFrameReader:
    """Return a reader configured for RFC 4180 quoting and no whitespace trimming."""
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, sep=separator, multiLine=multiline
    )
    return reader.option("lineSep", line_end) if line_end else reader


def text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


@dataclass(frozen=True)
class TextLayout:
    """Format options for parsing delimited text files into typed rows.

    Fields are split on the literal ``separator`` or, with ``is_pattern``, on a regular expression whose
    leading and trailing matches are ignored. Quotes are ordinary characters unless ``quoted`` is set.
    Lines with the wrong field count or malformed quoting are dropped; null markers and values that fail
    to cast become null. ``skip_lines`` are zero-based physical line numbers within each file,
    and the ``header`` is the first line that is not skipped.
    """

    schema: Schema
    separator: str = ","
    is_pattern: bool = False
    quoted: bool = False
    header: bool = False
    skip_lines: Sequence[int] = ()
    null_markers: Sequence[str] = ()
    column_null_markers: Mapping[str, Sequence[str]] = field(default_factory=dict)
    date_layout: str = "yyyy-MM-dd"
    line_end: str | None = None

    @property
    def ignored_lines(self) -> list[int]:
        """Line numbers of the skipped lines and the header."""
        header_line_no = min(
            set(range(len(self.skip_lines) + 1)) - set(self.skip_lines)
        )
        return sorted(
            [*self.skip_lines, header_line_no] if self.header else self.skip_lines
        )

    def read(
        self, spark: SparkSession, paths: Paths, folder_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Read and parse all files under ``paths``, with the partition columns ``folder_keys`` first."""
        if self.ignored_lines:
            lines = read_numbered_lines(
                spark, paths, folder_keys=folder_keys, line_end=self.line_end
            )
        else:
            lines = scan_text(
                spark,
                paths,
                keep_blank=True,
                folder_keys=folder_keys,
                line_end=self.line_end,
            )
        return self.parse(lines, keep=folder_keys)

    def parse(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse the ``line_text`` column into typed rows. Requires ``line_no`` if any lines are ignored."""
        schema = as_struct(self.schema)
        if self.ignored_lines:
            lines = lines.filter(~F.col("line_no").isin(self.ignored_lines))
        typed_df = convert_fields(
            expand_fields(lines, self._fields(), schema.names),
            schema,
            null_markers=self.null_markers,
            column_null_markers=self.column_null_markers,
            date_layout=self.date_layout,
        )
        return typed_df.select(*keep, *schema.names)

    def _fields(self) -> Column:
        if self.quoted:
            return parse_csv_line("line_text", self.separator)
        if self.is_pattern:
            trimmed_line = regexp_replace(
                "line_text", rf"^(?:{self.separator})|(?:{self.separator})\z", ""
            )
            return split(trimmed_line, self.separator)
        return split_literal("line_text", self.separator)


def read_warehouse_text(
    spark: SparkSession, paths: Paths, schema: StructType, line_end: str | None = None
) -> DataFrame:
    """Read Hive's default text format with Hive semantics: missing fields are null and extra fields are ignored."""
    lines = scan_text(spark, paths, keep_blank=True, line_end=line_end).filter(
        F.col("line_text") != ""
    )
    fields = split("line_text", WAREHOUSE_SEPARATOR)
    raw_df = lines.select(
        *[get(fields, index).alias(name) for index, name in enumerate(schema.names)]
    )
    return convert_fields(raw_df, schema, null_markers=[WAREHOUSE_NULL])
