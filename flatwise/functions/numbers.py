"""Parse areas, room counts and plain numbers from free text."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, regexp_extract, replace

from flatwise.functions.columns import column, finite_or_null
from flatwise.functions.text import label_by_first_keyword, strip
from flatwise.vocabulary import ROOM_PHRASES

# Listings use a decimal comma or point. Signs and thousands separators are not parsed.
NUMBER = "[0-9]+(?:[.,][0-9]+)?"
WHOLE_NUMBER = "[0-9]+"

_PLAIN_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def null_on_overflow(amount: Column) -> Column:
    """Return a non-negative `amount` unchanged, or null if it overflows a double."""
    return nullif(amount, lit(math.inf))


def extract_first_number(text: str | Column, pattern: str = NUMBER) -> Column:
    """Extract the first number in `text` as a double: '68,5 m2' gives 68.5 and '-40' gives 40."""
    digits = regexp_extract(column(text), pattern, 0)
    return null_on_overflow(replace(digits, lit(","), lit(".")).try_cast("double"))


def parse_area(text: str | Column, positive_only: bool = False) -> Column:
    """Parse the floor area in square metres. With `positive_only`, an area of 0 becomes null."""
    area = extract_first_number(text)
    return nullif(area, lit(0.0)) if positive_only else area


def parse_rooms(
    text: str | Column, phrases: Mapping[str, float] = ROOM_PHRASES
) -> Column:
    """Parse a room count from the first matching entry in `phrases`, else the first integer."""
    rooms_from_phrase = label_by_first_keyword(lower(column(text)), phrases)
    return coalesce(rooms_from_phrase, extract_first_number(text, WHOLE_NUMBER))


def to_number(text: str | Column) -> Column:
    """Parse a string containing only a decimal number, returning null for anything else.

    This is stricter than a cast, which also accepts '12d', '5f', hexadecimal, 'NaN' and 'inf'.
    """
    matched = regexp_extract(
        strip(column(text).cast("string"), " \t\r\n"), _PLAIN_NUMBER, 0
    )
    return finite_or_null(matched.try_cast("double"))
