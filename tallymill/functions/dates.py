"""Date, time and five-minute slot functions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_sub,
    expr,
    last_day,
    lit,
    lpad,
    make_date,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    weekday,
    when,
)

from tallymill.columns import ColumnOrName, as_column

SLOT_MINUTES = 5

_WALL_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def parse_date(column: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a date in a fixed-width format of ``yyyy``, ``MM`` and ``dd``; null if malformed or invalid."""
    if any(fmt.count(field) != 1 for field in ("yyyy", "MM", "dd")):
        raise ValueError(f"the layout needs yyyy, MM and dd once each: {fmt!r}")
    text = as_column(column)
    pattern = "".join("[0-9]" if char in "yMd" else rf"\Q{char}\E" for char in fmt)
    year, month, day = (
        text.substr(fmt.index(field) + 1, len(field)) for field in ("yyyy", "MM", "dd")
    )
    date = concat_ws("-", year, month, day).try_cast("date")
    return when(text.rlike(rf"^{pattern}\z") & (year != "0000"), date)


def parse_wall_time(column: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; null if malformed or invalid."""
    text = as_column(column)
    return when(text.rlike(_WALL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_utc_wall_time(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to UTC wall-clock time (``timestamp_ntz``), for use with ``hour`` or a date cast."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def from_utc_wall_time(wall_time: ColumnOrName) -> Column:
    """Convert UTC wall-clock time (``timestamp_ntz``) to a timestamp."""
    micros = timestamp_diff(
        "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), wall_time
    )
    return timestamp_micros(micros)


def from_epoch_millis(column: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null instead of raising on overflow."""
    millis = as_column(column)
    return when(
        millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )


def quarter_end(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Return the last day of a quarter, or null if the year or quarter is out of range."""
    year = as_column(year)
    quarter = as_column(quarter)
    is_valid = year.between(1, 9999) & quarter.between(1, 4)
    return when(is_valid, last_day(make_date(year, quarter * 3, lit(1))))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the week containing the date."""
    return date_sub(date, weekday(date))


def time_slot_columns(timestamp_str: ColumnOrName) -> dict[str, Column]:
    """Return the partition keys ``ds``, ``hh`` and ``mi`` and the ``slot`` label for a time's five-minute slot."""
    text = as_column(timestamp_str)
    minute = text.substr(15, 2).try_cast("int")
    start_minute = lpad((minute - minute % SLOT_MINUTES).cast("string"), 2, "0")
    return {
        "ds": text.substr(1, 10),
        "hh": text.substr(12, 2),
        "mi": start_minute,
        "slot": concat(text.substr(1, 14), start_minute, lit(":00")),
    }
