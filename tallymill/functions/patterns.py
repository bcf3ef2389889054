"""Regex search functions that return match offsets and named groups. Patterns use Java regex syntax."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallymill.columns import ColumnOrName, as_column, bind
from tallymill.functions.vectors import cumulative_sum

# Matches an email address, capturing the username, domain and suffix.
EMAIL_PATTERN = r"([A-Za-z0-9._%+-]+)@([A-Za-z0-9.-]+)\.([A-Za-z]{2,4})"
EMAIL_GROUPS = ("username", "domain", "suffix")

# A leftmost match starts at the end of the previous match or at the start of a run of username characters.
# Anchoring to those positions stops the regex engine from retrying at every character of a long run.
_EMAIL_SEARCH_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))" + EMAIL_PATTERN


def regex_find_all(
    column: ColumnOrName, pattern: str, groups: Sequence[str] = ()
) -> Column:
    """Return all matches as structs with the ``start`` offset in code points, ``text`` and the named groups."""
    gaps_and_matches = struct(
        split(column, pattern).alias("gaps"),
        arrays_zip(
            *[
                regexp_extract_all(column, lit(pattern), index).alias(name)
                for index, name in enumerate(["text", *groups])
            ]
        ).alias("matches"),
    )

    def add_start_offsets(parts: Column) -> Column:
        segment_lengths = transform(
            parts.matches, lambda match, i: length(parts.gaps[i]) + length(match.text)
        )
        return zip_with(
            parts.matches,
            cumulative_sum(segment_lengths),
            lambda match, end: match.withField("start", end - length(match.text)),
        )

    return bind(gaps_and_matches, add_start_offsets)


def regex_search(
    column: ColumnOrName, pattern: str, *, anchored: bool = False
) -> Column:
    """Return the first match as a struct of ``start``, ``end`` and ``text``, or null if there is no match.

    If ``anchored`` is set, match only at the start of the string.
    """
    if anchored:
        pattern = rf"\A(?:{pattern})"
    text = regexp_extract(column, pattern, 0)
    start = length(split(column, pattern, 2)[0])
    span = struct(
        start.alias("start"), (start + length(text)).alias("end"), text.alias("text")
    )
    return when(as_column(column).rlike(pattern), span)


def regex_groups(column: ColumnOrName, pattern: str, groups: Sequence[str]) -> Column:
    """Return the first match's capture groups as a struct; null if no match (``regexp_extract`` returns '')."""
    fields = [
        regexp_extract(column, pattern, index).alias(name)
        for index, name in enumerate(groups, 1)
    ]
    return when(as_column(column).rlike(pattern), struct(*fields))


def has_email(column: ColumnOrName) -> Column:
    text = as_column(column)
    return text.contains("@") & text.rlike(_EMAIL_SEARCH_PATTERN)


def find_emails(column: ColumnOrName) -> Column:
    """Extract every email address with its offset, username, domain and suffix."""
    return regex_find_all(column, _EMAIL_SEARCH_PATTERN, EMAIL_GROUPS)


def replace_emails(column: ColumnOrName, replacement: str) -> Column:
    """Replace every email address; ``$1``, ``$2`` and ``$3`` reference the username, domain and suffix."""
    text = as_column(column)
    return when(
        text.contains("@"), regexp_replace(text, _EMAIL_SEARCH_PATTERN, replacement)
    ).otherwise(text)
