"""Measures derived from a listing's price, area and room counts. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from flatwise.functions.columns import column, finite_or_null
from flatwise.vocabulary import LUXURY_SEGMENT, MASS_MARKET

LUXURY_FROM_TY = 10.0


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide two columns, returning null instead of an error or infinity when undefined."""
    return finite_or_null(try_divide(column(numerator), column(denominator)))


def room_interaction_features(
    area: str | Column = "dientich_m2",
    bedrooms: str | Column = "phongngu",
    bathrooms: str | Column = "phongtam",
) -> dict[str, Column]:
    """Build total rooms, area per room and bedrooms per bathroom features for `withColumns`."""
    area = column(area)
    bedrooms = column(bedrooms)
    bathrooms = column(bathrooms)
    return {
        "tongphong": bedrooms + bathrooms,
        "dientich_per_phong": try_divide(area, bedrooms + 1),
        "tyle_ngu_tam": try_divide(bedrooms, bathrooms + 1),
    }


def area_per_bedroom(area: str | Column, bedrooms: str | Column) -> Column:
    """Return square metres per bedroom, or 0 for a flat with a non-zero area and no bedrooms."""
    area, bedrooms = column(area), column(bedrooms)
    return when((bedrooms == 0) & (area != 0), 0.0).otherwise(
        try_divide(area, bedrooms)
    )


def clip_upper(number: str | Column, cap: float) -> Column:
    """Clip `number` to at most `cap`. Unlike `least`, this preserves nulls."""
    number = column(number)
    return when(number > cap, cap).otherwise(number)


def price_segment(
    price_ty: str | Column, luxury_threshold: float = LUXURY_FROM_TY
) -> Column:
    """Return the market segment for a price in tỷ."""
    is_luxury = column(price_ty) >= luxury_threshold
    return when(is_luxury, LUXURY_SEGMENT).when(~is_luxury, MASS_MARKET)
