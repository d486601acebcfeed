"""DuckDB SQL equivalents of the queries in `rows`."""

from flatwise.queries import sql_fragments as sql
from flatwise.queries.sql_fragments import RAW_COLUMN_LIST, SALES_CTES, TYPED_CTE
from flatwise.schema import CATEGORIES, MEASURES

WITHOUT_SPARSE_COLUMNS = (
    "SELECT * EXCLUDE (sotang, macanho, tenphankhu) FROM raw_listings"
)

MEASURES_IN_ENGLISH = """
SELECT row_id, gia AS price_ty, gia_m2 AS unit_price_ty, dientich_m2 AS area_m2,
    phongngu AS bedrooms, phongtam AS bathrooms
FROM typed_listings
"""

TEXT_COLUMNS = f"SELECT * EXCLUDE ({', '.join(MEASURES)}) FROM typed_listings"

FINITE_MEASURES = f"WITH {TYPED_CTE} SELECT row_id, {', '.join(MEASURES)} FROM typed"

STRIPPED_CATEGORIES = f"""
SELECT row_id, {sql.for_each_column(f"coalesce({sql.strip('@')}, 'nan') AS @", CATEGORIES)}
FROM typed_listings
"""

PLAUSIBLE_AREAS = """
SELECT row_id, dientich_m2 FROM typed_listings WHERE dientich_m2 BETWEEN 30 AND 110
"""

ABOVE_PRICE_FLOORS = f"WITH {SALES_CTES} SELECT row_id, gia, gia_m2 FROM sales"

WITH_CORNER_FLAG_AND_DISTRICT = """
SELECT row_id, quan, cangoc FROM typed_listings
WHERE cangoc IN ('Phải', 'KXĐ') AND quan IS DISTINCT FROM 'Khác'
"""

WITH_PRICE_AND_AREA = """
SELECT row_id, gia, dientich_m2 FROM typed_listings WHERE isfinite(gia) AND isfinite(dientich_m2)
"""

EXTREME_AREAS = """
SELECT row_id, dientich_m2, dientich_m2 < 30 OR dientich_m2 > 110 AS out_of_range,
    dientich_m2 = min(dientich_m2) OVER () AS is_min,
    dientich_m2 = max(dientich_m2) OVER () AS is_max
FROM typed_listings WHERE isfinite(dientich_m2) QUALIFY out_of_range OR is_min OR is_max
"""

MOST_EXPENSIVE_LISTINGS = """
SELECT row_id, quan, gia FROM typed_listings WHERE isfinite(gia) ORDER BY gia DESC, row_id LIMIT 20
"""

DEDUPLICATED_LISTINGS = f"""
FROM raw_listings QUALIFY row_number() OVER (PARTITION BY {RAW_COLUMN_LIST} ORDER BY listing_id) = 1
"""

REPOSTS = f"""
SELECT listing_id, min(listing_id) OVER (PARTITION BY {RAW_COLUMN_LIST}) AS first_listing_id,
    row_number() OVER (PARTITION BY {RAW_COLUMN_LIST} ORDER BY listing_id) AS copy_no,
    count(*) OVER (PARTITION BY {RAW_COLUMN_LIST}) AS group_size
FROM raw_listings QUALIFY copy_no > 1
"""

PRICE_PER_AREA = f"""
WITH {TYPED_CTE}, quotients AS (SELECT row_id, gia / nullif(dientich_m2, 0) AS gia_m2 FROM typed)
SELECT *, gia_m2 * 1000 AS gia_m2_trieu FROM quotients
"""

ROOM_INTERACTIONS = f"""
WITH {TYPED_CTE}
SELECT row_id, phongngu + phongtam AS tongphong,
    dientich_m2 / nullif(phongngu + 1, 0) AS dientich_per_phong,
    phongngu / nullif(phongtam + 1, 0) AS tyle_ngu_tam
FROM typed
"""

AREA_PER_BEDROOM = f"""
WITH {TYPED_CTE}
SELECT row_id,
    if(phongngu = 0 AND dientich_m2 <> 0, 0, dientich_m2 / nullif(phongngu, 0)) AS dt_per_pn
FROM typed
"""

LOG_PRICES = f"""
WITH {TYPED_CTE}, prices AS (SELECT row_id, if(gia > -1, gia, NULL) AS gia FROM typed)
SELECT row_id, ln(1 + gia) AS log_gia, gia FROM prices
"""

CLIPPED_ROOMS = f"""
WITH {TYPED_CTE}
SELECT row_id, if(phongngu > 4, 4, phongngu) AS phongngu_clipped,
    if(phongtam > 3, 3, phongtam) AS phongtam_clipped
FROM typed
"""

PRICE_SEGMENTS = f"""
WITH {TYPED_CTE}
SELECT row_id,
    CASE WHEN gia >= 10 THEN 'Luxury_Segment' WHEN gia < 10 THEN 'Mass_Market' END AS phan_khuc
FROM typed
"""
