"""Parse text lines into typed fields. Malformed lines are dropped or flagged and never fail the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DateType, FractionalType, IntegralType, StructType

from tallymill.columns import ColumnOrName, as_column, with_column_evaluated_once
from tallymill.functions.dates import parse_date
from tallymill.functions.json import parse_json
from tallymill.functions.patterns import regex_groups
from tallymill.functions.text import (
    parse_integer,
    parse_number,
    replace_text,
    slice_text,
)


def parse_csv_line(line: ColumnOrName, separator: str = ",") -> Column:
    """Parse an RFC 4180 CSV line into an array of fields, or null if its quoting is malformed.

    Spark's CSV reader tolerates malformed quoting instead, which can shift values into the wrong column.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError("the separator must be one character other than a quote")
    separator_pattern = rf"\x{{{ord(separator):x}}}"
    field_pattern = rf'("(?:[^"]++|"")*+"|[^"{separator_pattern}]*+){separator_pattern}'
    terminated_line = concat(line, lit(separator))

    def unquote(text: Column) -> Column:
        return when(
            text.startswith('"'), replace_text(slice_text(text, 1, -1), '""', '"')
        ).otherwise(text)

    return when(~as_column(line).contains('"'), split(line, separator_pattern)).when(
        terminated_line.rlike(rf"^(?:{field_pattern})++\z"),
        transform(regexp_extract_all(terminated_line, lit(field_pattern), 1), unquote),
    )


def expand_fields(
    df: DataFrame, fields: Column, names: Sequence[str], *, keep_all: bool = False
) -> DataFrame:
    """Expand an array of fields into named string columns.

    Rows with the wrong number of fields are dropped or, with ``keep_all``, get null in every new column.
    """
    fields_df = with_column_evaluated_once(df, "_fields", fields)
    has_expected_size = size("_fields") == len(names)
    columns = {
        name: when(has_expected_size, get("_fields", index))
        for index, name in enumerate(names)
    }
    return (
        (fields_df if keep_all else fields_df.filter(has_expected_size))
        .withColumns(columns)
        .drop("_fields")
    )


def extract_regex_fields(
    df: DataFrame, line: ColumnOrName, pattern: str, names: Sequence[str]
) -> DataFrame:
    """Extract regex capture groups into named string columns, dropping rows that do not match."""
    extracted_df = with_column_evaluated_once(
        df, "_groups", regex_groups(line, pattern, names)
    )
    return (
        extracted_df.filter(isnotnull("_groups"))
        .select("*", "_groups.*")
        .drop("_groups")
    )


def decode_json(
    df: DataFrame, text: ColumnOrName, data_type: str, name: str
) -> DataFrame:
    """Parse JSON text into column ``name``, which is null where the text does not match ``data_type``."""
    return with_column_evaluated_once(df, name, parse_json(text, data_type))


def convert_fields(
    df: DataFrame,
    schema: StructType,
    *,
    null_markers: Sequence[str] = (),
    column_null_markers: Mapping[str, Sequence[str]] | None = None,
    date_layout: str = "yyyy-MM-dd",
) -> DataFrame:
    """Cast string columns to the types in ``schema``. Null markers and unparseable values become null."""
    columns = {}
    for field in schema:
        text = col(field.name)
        if markers := [*null_markers, *(column_null_markers or {}).get(field.name, ())]:
            text = when(~text.isin(markers), text)
        if isinstance(field.dataType, IntegralType):
            columns[field.name] = parse_integer(text, field.dataType.simpleString())
        elif isinstance(field.dataType, FractionalType):
            columns[field.name] = parse_number(text, field.dataType.simpleString())
        elif isinstance(field.dataType, DateType):
            columns[field.name] = parse_date(text, date_layout)
        else:
            columns[field.name] = text.try_cast(field.dataType)
    return df.withColumns(columns)
