"""CSV schema inference: column names come from the headers and types are inferred from the values."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField

from tallymill.columns import quoted, require_columns
from tallymill.operators.sets import union_all
from tallymill.operators.statistics import profile
from tallymill.sources.delimited import csv_reader, text_schema, cast_field
from tallymill.sources.text import Paths, group_files_by_header, normalize_paths

# Field values that are read as null.
NULL_MARKERS = ("", "NA", "NULL", "NaN")

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = (
    r"(?i)^[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)\z"
)

# Narrowest to widest: each type accepts all values of the preceding types.
_TYPE_WIDENING_ORDER = (LongType(), DoubleType(), StringType())


def read_inferred_csv(
    spark: SparkSession,
    paths: Paths,
    date_columns: Sequence[str] = (),
    *,
    separator: str = ",",
    date_layout: str = "yyyy-MM-dd",
    null_markers: Sequence[str] = NULL_MARKERS,
    multiline: bool = True,
) -> DataFrame:
    """Read all files under ``paths`` with an inferred schema. Columns, column order and line endings may vary by file.

    A column is bigint if all its values are 64-bit integers, double if all are numeric, and string otherwise or if
    all are null. ``date_columns`` are parsed as dates, with invalid values set to null. Whitespace is not trimmed.

    Header discovery and type inference take one pass each, and neither shuffles records. Disable ``multiline`` if no
    field contains a line break, so that large files can be split.
    """
    dfs = []
    for header, files in group_files_by_header(spark, paths).items():
        column_names = next(
            csv.reader([header.removesuffix("\r")], delimiter=separator)
        )
        reader = csv_reader(
            spark, separator, multiline, "\r\n" if header.endswith("\r") else "\n"
        )
        records = reader.csv(
            normalize_paths(paths),
            text_schema(column_names),
            header=True,
            recursiveFileLookup=True,
        )
        dfs.append(records.filter(F.col("_metadata.file_path").isin(files)))
    if not dfs:
        raise ValueError(f"no file under {paths} has a header")
    records = union_all(dfs)
    require_columns(records, date_columns, f"the header of {paths}")
    cols = {
        name: when(~F.col(quoted(name)).isin(*null_markers), F.col(quoted(name)))
        for name in records.columns
    }
    type_indices = records.agg(
        *[F.max(_narrowest_type_index(col)) for col in cols.values()]
    ).first()
    inferred_types = {
        name: _TYPE_WIDENING_ORDER[-1 if i is None else i]
        for name, i in zip(cols, type_indices)
    }
    types = inferred_types | dict.fromkeys(date_columns, DateType())
    return records.select(
        *[
            cast_field(cols[name], StructField(name, types[name]), date_layout)
            for name in cols
        ]
    )


def load_inferred_csv(
    spark: SparkSession, paths: Paths, table: str, date_columns: Sequence[str] = ()
) -> DataFrame:
    """Load the files into a new catalog table and return a profile with each column's type and counts."""
    read_inferred_csv(spark, paths, date_columns).write.saveAsTable(table, "parquet")
    n_rows = (F.col("n_filled") + F.col("n_null")).alias("n_rows")
    return profile(spark.table(table)).select(
        "column_name", "data_type", n_rows, "n_filled", "n_distinct"
    )


def _narrowest_type_index(col: Column) -> Column:
    """Return the ``_TYPE_WIDENING_ORDER`` index of the narrowest type that fits the value, or null for null input."""
    is_integer = col.rlike(_INTEGER) & col.try_cast("bigint").isNotNull()
    return when(is_integer, 0).when(col.rlike(_NUMBER), 1).when(col.isNotNull(), 2)
