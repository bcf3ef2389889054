"""String functions. Offsets are zero-based code points; whitespace means the six ASCII whitespace characters."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat,
    format_number,
    greatest,
    instr,
    left,
    lit,
    lower,
    raise_error,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    upper,
    when,
)

from tallymill.columns import ColumnOrName, as_column

_REGEX_METACHARACTERS = frozenset("\\.[]{}()*+?^$|")


def escape_regex(text: str) -> str:
    """Escape regex metacharacters so that ``text`` is matched literally."""
    return "".join(
        "\\" + char if char in _REGEX_METACHARACTERS else char for char in text
    )


def is_blank(column: ColumnOrName) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return ~as_column(column).rlike(r"\S")


def strip(column: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace (``trim`` alone leaves tabs and line breaks)."""
    return btrim(column, lit(" \t\n\x0b\f\r"))


def words(column: ColumnOrName) -> Column:
    """Split the string into whitespace-delimited tokens."""
    return regexp_extract_all(column, lit(r"\S+"), 0)


def split_literal(
    column: ColumnOrName,
    separator: str,
    *,
    trim: bool = False,
    drop_empty: bool = False,
) -> Column:
    """Split on a literal separator, optionally trimming tokens and dropping empty ones."""
    tokens = split(column, escape_regex(separator))
    if trim:
        tokens = transform(tokens, strip)
    return array_remove(tokens, "") if drop_empty else tokens


def join_strings(columns: Sequence[ColumnOrName], separator: str) -> Column:
    """Concatenate columns with a separator; return null if any is null (``concat_ws`` skips nulls)."""
    return concat(
        *[part for column in columns for part in (lit(separator), column)][1:]
    )


def find_substring(
    column: ColumnOrName, substring: str, *, required: bool = False
) -> Column:
    """Return the offset of the first occurrence. If not found, return -1, or raise an error if ``required``."""
    offset = instr(column, substring) - 1
    if not required:
        return offset
    return when(offset < 0, raise_error(f"{substring!r} not found")).otherwise(offset)


def count_substring(column: ColumnOrName, substring: str) -> Column:
    """Count non-overlapping occurrences of ``substring``."""
    return regexp_count(column, lit(escape_regex(substring)))


def replace_text(column: ColumnOrName, old: str, new: str = "") -> Column:
    """Replace every literal occurrence of ``old`` with ``new``, or remove it if ``new`` is omitted."""
    return replace(column, lit(old), lit(new))


def slice_text(column: ColumnOrName, start: int = 0, stop: int | None = None) -> Column:
    """Return ``text[start:stop]`` with Python slice semantics; negative offsets count from the end."""
    length = F.length(column)

    def resolve_offset(offset: int) -> Column:
        return lit(offset) if offset >= 0 else greatest(length + offset, lit(0))

    end = length if stop is None else resolve_offset(stop)
    return F.substring(column, resolve_offset(start) + 1, end - resolve_offset(start))


def title_case(column: ColumnOrName) -> Column:
    """Capitalise every sequence of Unicode letters (``initcap`` treats only spaces as word boundaries)."""

    def capitalise_token(token: Column) -> Column:
        capitalised = concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))
        return when(token.rlike(r"^\p{L}"), capitalised).otherwise(token)

    return array_join(
        transform(
            regexp_extract_all(column, lit(r"\p{L}+|\P{L}+"), 0), capitalise_token
        ),
        "",
    )


def parse_integer(column: ColumnOrName, data_type: str = "int") -> Column:
    """Parse digits with an optional minus sign as an integer; return null for other input or on overflow."""
    text = as_column(column)
    return when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(data_type))


def parse_number(column: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a decimal with an optional minus sign; null for padding, exponents, 'NaN' and non-numeric text."""
    text = as_column(column)
    return when(
        text.rlike(r"^-?([0-9]++\.?[0-9]*|\.[0-9]+)\z"), text.try_cast(data_type)
    )


def format_money(cents: ColumnOrName, *, grouping: bool = False) -> Column:
    """Format cents as exact currency units with two decimal places; ``grouping`` adds thousands separators."""
    amount = (as_column(cents).cast("decimal(19,0)") / 100).cast("decimal(19,2)")
    return format_number(amount, 2) if grouping else amount.cast("string")
