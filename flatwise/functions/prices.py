"""Parse asking prices from free text. One tỷ is 1,000 triệu, and one triệu is a million đồng."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_extract, replace, when

from flatwise.functions.columns import column
from flatwise.functions.numbers import NUMBER, extract_first_number, null_on_overflow
from flatwise.functions.text import OPTIONAL_SPACE, label_by_first_keyword
from flatwise.vocabulary import UNIT_FACTORS

TY = "tỷ"
TRIEU = "triệu"
TRIEU_PER_TY = 1000.0

# The area that some sellers append to the price, as in '5.5 Tỷ - 80m2'.
_AREA_FRAGMENT = f"-{OPTIONAL_SPACE}{NUMBER}{OPTIONAL_SPACE}[mM]2"


def parse_price(
    text: str | Column,
    unit: str = TRIEU,
    unit_factors: Mapping[str, float] = UNIT_FACTORS,
    bare_ty_up_to: float = 300.0,
) -> Column:
    """Parse the first number in `text` as a price and convert it to `unit`.

    The longest currency word anywhere in the text determines the source unit, so
    '2 tỷ 500 triệu' parses as 2 triệu. A number without a unit is treated as tỷ up to
    `bare_ty_up_to` and as triệu above it.
    """
    factors = {word.lower(): float(factor) for word, factor in unit_factors.items()}
    missing_units = {unit.lower(), TY, TRIEU} - factors.keys()
    if missing_units:
        raise ValueError(
            f"No factor is given for the currency units {sorted(missing_units)}"
        )
    longest_first = sorted(factors, key=lambda word: -len(word))
    rates = {word: factors[word] / factors[unit.lower()] for word in longest_first}

    amount = extract_first_number(text)
    explicit_rate = label_by_first_keyword(lower(column(text)), rates)
    inferred_rate = when(amount <= bare_ty_up_to, rates[TY]).otherwise(rates[TRIEU])
    return null_on_overflow(amount * coalesce(explicit_rate, inferred_rate))


def parse_simple_price(text: str | Column, bare_ty_up_to: float = 100.0) -> Column:
    """Parse the first number as a price in tỷ, recognising only tỷ (checked first) and triệu."""
    amount = extract_first_number(text)
    explicit_divisor = label_by_first_keyword(
        lower(column(text)), {TY: 1.0, TRIEU: TRIEU_PER_TY}
    )
    inferred_divisor = when(amount <= bare_ty_up_to, 1.0).otherwise(TRIEU_PER_TY)
    return amount / coalesce(explicit_divisor, inferred_divisor)


def parse_unit_price(text: str | Column) -> Column:
    """Parse the listed price per square metre in triệu.

    Multiply by 1,000 if the text contains 'tỷ'; otherwise divide by 1,000 if it contains 'đ'.
    """
    amount = extract_first_number(text)
    lower_text = lower(column(text))
    return null_on_overflow(
        when(lower_text.contains(TY), amount * 1000.0)
        .when(lower_text.contains("đ"), amount / 1000.0)
        .otherwise(amount)
    )


def embedded_area(text: str | Column) -> Column:
    """Extract the area that follows a dash in a price string, or null if there is none."""
    return extract_first_number(regexp_extract(column(text), _AREA_FRAGMENT, 0))


def strip_embedded_area(text: str | Column) -> Column:
    """Lower-case the price string and remove all occurrences of its first area fragment."""
    lower_text = lower(column(text))
    return replace(lower_text, regexp_extract(lower_text, _AREA_FRAGMENT, 0))
