"""Extract dates from strings and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    trim,
    try_to_date,
    unix_seconds,
)

from flatwise.functions.columns import column

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: str | Column, pattern: str | None = None) -> Column:
    """Parse `text` as a date, returning null for malformed input and invalid dates.

    The format is YYYY-MM-DD unless a Spark datetime `pattern` such as 'dd/MM/yyyy' is given.
    """
    text = trim(column(text))
    if pattern is not None:
        return try_to_date(text, pattern)
    return regexp_extract(text, _ISO_DATE, 0).try_cast("date")


def utc_day(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(column(timestamp)) / 86400).cast("int")
    )
