"""DuckDB SQL equivalents of the `preprocessing` queries."""

from flatwise.queries import sql_fragments as sql
from flatwise.queries.sql_fragments import (
    LABEL_CODE,
    MIN_MAX_SCALED,
    STANDARDIZED,
    TYPED_CTE,
    for_each_column,
)
from flatwise.schema import CATEGORIES, INDICATOR_CATEGORIES, MEASURES, ROOM_COLUMNS

_PRICE_AREA_COLUMNS = ("gia", "gia_m2", "dientich_m2")
_TEXT_COLUMNS = (*CATEGORIES, "ngaydang")
_MEAN_FILL_EXPR = "coalesce(@, avg(@) OVER ()) AS @"
_MODE_FILL_EXPR = f"{sql.fill_with_mode('@', 'typed')} AS @"
_FORWARD_FILL_EXPR = "last_value(@ IGNORE NULLS) OVER (ORDER BY row_id) AS @"

FILLED_WITH_MEANS = f"WITH {TYPED_CTE} SELECT row_id, {for_each_column(_MEAN_FILL_EXPR, MEASURES)} FROM typed"

FILLED_WITH_MEDIANS = f"""
WITH {TYPED_CTE}
SELECT row_id, {for_each_column("coalesce(@, (SELECT median(@) FROM typed)) AS @", MEASURES)} FROM typed
"""

FILLED_WITH_MODES = f"""
WITH {TYPED_CTE} SELECT row_id, {for_each_column(_MODE_FILL_EXPR, (*ROOM_COLUMNS, *CATEGORIES))} FROM typed
"""

FORWARD_FILLED = f"""
WITH {TYPED_CTE} SELECT row_id, {for_each_column(_FORWARD_FILL_EXPR, ("gia", "phongtam", "huongbancong"))} FROM typed
"""

FILLED_WITH_CONSTANTS = """
SELECT row_id, coalesce(giayto, ' Giấy tờ khác') AS giayto,
    coalesce(tinhtrangnoithat, 'Bàn giao thô') AS tinhtrangnoithat,
    coalesce(huongcuachinh, 'Khác') AS huongcuachinh, coalesce(huongbancong, 'Khác') AS huongbancong
FROM typed_listings
"""

FILLED_BY_STRATEGY = f"""
WITH {TYPED_CTE},
priced AS (FROM typed WHERE gia IS NOT NULL),
located AS (FROM priced WHERE quan IS NOT NULL)
SELECT row_id, gia,
    coalesce(gia_m2, (SELECT median(gia_m2) FROM typed)) AS gia_m2,
    coalesce(dientich_m2, (SELECT avg(dientich_m2) FROM priced)) AS dientich_m2,
    {sql.fill_with_mode("phongtam", "located")} AS phongtam,
    quan, {for_each_column(_FORWARD_FILL_EXPR, ["huongbancong"])}, coalesce(giayto, 'Giấy tờ khác') AS giayto
FROM located
"""

IQR_FILTERED = f"""
WITH {TYPED_CTE}, {sql.outlier_filter_ctes("typed", ("gia_m2", "dientich_m2", "gia"))}
SELECT row_id, gia, gia_m2, dientich_m2 FROM screened
"""

ZSCORE_FILTERED = f"""
WITH {TYPED_CTE}, {sql.outlier_filter_ctes("typed", ("gia_m2", "dientich_m2", "gia"), sql.far_from_mean)}
SELECT row_id, gia, gia_m2, dientich_m2 FROM screened
"""

OUTLIERS_NULLIFIED = f"""
WITH {TYPED_CTE}
SELECT row_id,
    {for_each_column(f"if({sql.beyond_fences('@', 'typed')}, NULL, @) AS @_iqr", _PRICE_AREA_COLUMNS)},
    {for_each_column(f"if({sql.far_from_mean('@', 'typed')}, NULL, @) AS @_z", _PRICE_AREA_COLUMNS)}
FROM typed
"""

STANDARDIZED_MEASURES = f"""
WITH {TYPED_CTE} SELECT row_id, {for_each_column(f"{STANDARDIZED} AS @", MEASURES)} FROM typed
"""

MIN_MAX_SCALED_MEASURES = f"""
WITH {TYPED_CTE} SELECT row_id, {for_each_column(f"{MIN_MAX_SCALED} AS @", MEASURES)} FROM typed
"""

LABEL_CODES = f"""
SELECT listing_id, {for_each_column(f"{LABEL_CODE} AS @", ("giayto", "huongcuachinh", "diachi"))}
FROM raw_listings
"""

_LEVELS_EXPR = (
    "(SELECT list_sort(list_distinct(list(@)))[2:] FROM typed_listings) AS levels_of_@"
)
_ONE_HOT_EXPR = "list_transform(levels_of_@, lambda level: if(level = @, '1', '0'))"

ONE_HOT_STRINGS = f"""
SELECT row_id, array_to_string(flatten([{for_each_column(_ONE_HOT_EXPR, INDICATOR_CATEGORIES)}]), '') AS indicators,
    length(indicators)::INT AS n_indicators
FROM (SELECT *, {for_each_column(_LEVELS_EXPR, INDICATOR_CATEGORIES)} FROM typed_listings)
"""

PREPROCESSED_BY_TYPE = f"""
WITH {TYPED_CTE},
filled AS MATERIALIZED (
    SELECT row_id, {for_each_column(_MEAN_FILL_EXPR, MEASURES)}, {for_each_column(_MODE_FILL_EXPR, _TEXT_COLUMNS)} FROM typed
), {sql.outlier_filter_ctes("filled", MEASURES)}
SELECT row_id, {for_each_column(f"{STANDARDIZED} AS @", MEASURES)}, {for_each_column(f"{LABEL_CODE}::INT AS @", _TEXT_COLUMNS)}
FROM screened
"""
