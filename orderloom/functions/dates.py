"""Parsing for dates stored as strings.

A *valid* date string is an existing calendar date in exactly `YYYY-MM-DD` format, either alone (midnight) or
followed by a space or `T` and `HH:MM[:SS[.ffffff]]`. Anything else parses to null without raising an error.
Timestamps have no time zone, so results are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import as_column

# Sentinel that some systems use for an unknown date. It parses as valid, but models derive no timing from it.
PLACEHOLDER_DATE = date(1970, 1, 1)

# Spark's cast alone would also accept padded strings, `2023-5-1`, `2023-05` and time zone offsets.
_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?\z"
)
_DATE_LENGTH = len("YYYY-MM-DD")


def _null_if_malformed(text: Column | str) -> Column:
    """Replace malformed date strings with null. The subsequent cast checks that the date and time exist."""
    text = as_column(text)
    # Fast path: nearly all values are date-only, and a few cheap checks make the cast unambiguous for them.
    has_date_only_format = (
        (F.octet_length(text) == _DATE_LENGTH)
        & (text >= "1")
        & (F.instr(text, "-") == 5)
        & (F.substring(text, 8, 1) == "-")
        & F.substring(text, 10, 1).between("0", "9")
    )
    return F.when(has_date_only_format | text.rlike(_DATETIME_PATTERN), text)


def parse_time(text: Column | str) -> Column:
    """Parse a date string to `timestamp_ntz`, or null if invalid."""
    return _null_if_malformed(text).try_cast("timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    """Parse a date string to `date`, or null if invalid."""
    return parse_time(text).cast("date")


def parse_month(text: Column | str) -> Column:
    """Extract `YYYY-MM` from a date string, or null if invalid."""
    return F.when(parse_time(text).isNotNull(), F.substring(text, 1, len("YYYY-MM")))


def is_plain_day(text: Column | str) -> Column:
    """Check whether the string is a valid date with no time component. Never returns null."""
    return parse_time(text).isNotNull() & (F.octet_length(text) == _DATE_LENGTH)


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(month_index: Column) -> Column:
    """Format a `month_number` value as `YYYY-MM`."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a `timestamp_ntz` to epoch microseconds. Spark's `unix_micros` would apply the session time zone."""
    since_epoch = as_column(timestamp) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(20, 6)") * 1_000_000).cast("bigint")
