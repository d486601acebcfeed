"""Canonical labels and ordinal codes for the categorical fields of a listing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from flatwise import vocabulary
from flatwise.functions.columns import column
from flatwise.functions.text import label_by_first_keyword, map_values, presence_flag


def property_class(text: str | Column) -> Column:
    """Classify a property by keyword as luxury, office, apartment, collective housing or other."""
    label = label_by_first_keyword(lower(column(text)), vocabulary.PROPERTY_CLASSES)
    return coalesce(label, lit(vocabulary.OTHER_PROPERTY_CLASS))


def property_code(text: str | Column) -> Column:
    """Encode the property type by keyword on a scale from 0 (other) to 3 (luxury)."""
    return coalesce(
        label_by_first_keyword(lower(column(text)), vocabulary.PROPERTY_CODES), lit(0)
    )


def furnishing_label(text: str | Column) -> Column:
    """Return the short label for a furnishing level, or null if it is unknown."""
    return map_values(text, vocabulary.FURNISHING_LABELS)


def corner_flag(note: str | Column) -> Column:
    """Return 'Phải' (yes) if the listing has a corner-unit note, else 'KXĐ' (undetermined)."""
    return presence_flag(note, vocabulary.CORNER, vocabulary.UNDETERMINED)


def direction_side(direction: str | Column) -> Column:
    """Classify a compass direction as facing the cool side, the sunny side or neither."""
    return map_values(direction, vocabulary.DIRECTION_SIDES, vocabulary.OTHER_SIDE)


def direction_code(direction: str | Column) -> Column:
    """Encode a compass direction as a number from 0 to 8, or 9 for any other value."""
    return map_values(
        direction, vocabulary.DIRECTION_CODES, vocabulary.OTHER_DIRECTION_CODE
    )


def ordinal_rank(text: str | Column, scale: Mapping[str, int]) -> Column:
    """Map a label to its ordinal rank. Null ranks lowest; unknown labels map to null."""
    return when(column(text).isNull(), min(scale.values())).otherwise(
        map_values(text, scale)
    )
