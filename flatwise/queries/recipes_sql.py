"""DuckDB SQL equivalents of the `recipes` queries."""

from flatwise import vocabulary
from flatwise.plans.reconciled import MATRIX_CATEGORIES, MATRIX_NUMBERS
from flatwise.plans.sparse_matrix import (
    SPARSE_CATEGORICAL_COLUMNS,
    SPARSE_NUMERIC_COLUMNS,
)
from flatwise.queries import parsing_sql
from flatwise.queries import sql_fragments as sql
from flatwise.queries.sql_fragments import (
    LABEL_CODE,
    MIN_MAX_SCALED,
    STANDARDIZED,
    for_each_column,
)
from flatwise.schema import (
    CATEGORIES,
    CODED_CATEGORIES,
    INDICATOR_CATEGORIES,
    MEASURES,
    NUMERIC_FEATURES,
    ROOM_COLUMNS,
)

_MODE_IMPUTED_COLUMNS = (*ROOM_COLUMNS, "tinhtrangbds", "loai")


def _parse_listings_sql(source: str) -> str:
    return f"""
    SELECT * REPLACE (
            {sql.price("gia")} AS gia,
            {sql.parse_rooms("phongngu")} AS phongngu,
            {sql.parse_rooms("phongtam")} AS phongtam
        ),
        [r.gia, r.dientich, r.gia_m2, r.sotang] AS stated,
        {sql.parse_number("dientich")} AS dientich_m2,
        {sql.parse_district("diachi")} AS quan,
        if(dacdiem IS NULL, 'KXĐ', 'Phải') AS cangoc
    FROM {source} r"""


def _complete_listings_sql(source: str) -> str:
    """Build SQL that imputes `source` and derives features, using modes from the `parsed` CTE."""
    return f"""
    SELECT * REPLACE (
            {sql.lookup_label("tinhtrangnoithat", vocabulary.FURNISHING_LABELS)} AS tinhtrangnoithat,
            {sql.match_keyword("loai", vocabulary.PROPERTY_CLASSES, "Loại Khác")} AS loai,
            gia / nullif(dientich_m2, 0) AS gia_m2
        ),
        phongngu + phongtam AS tongphong,
        dientich_m2 / (phongngu + 1) AS dientich_per_phong,
        phongngu / (phongtam + 1) AS tyle_ngu_tam
    FROM (
        SELECT * REPLACE (
            {for_each_column(f"{sql.fill_with_mode('@', 'parsed')} AS @", _MODE_IMPUTED_COLUMNS)},
            coalesce(giayto, ' Giấy tờ khác') AS giayto,
            coalesce(tinhtrangnoithat, 'Bàn giao thô') AS tinhtrangnoithat,
            coalesce(huongcuachinh, 'Khác') AS huongcuachinh,
            coalesce(huongbancong, 'Khác') AS huongbancong
        ) FROM {source}
    )"""


_COMPLETED_CTES = f"""
parsed AS MATERIALIZED ({_parse_listings_sql("raw_listings")}),
completed AS MATERIALIZED ({_complete_listings_sql("parsed")})"""

_CLEAN_CTES = f"""{_COMPLETED_CTES},
plausible AS (FROM completed WHERE dientich_m2 BETWEEN 30 AND 110),
{sql.outlier_filter_ctes("plausible", ["gia_m2"])},
clean AS (
    SELECT listing_id, {for_each_column("@", (*CATEGORIES, *MEASURES))}, tongphong, dientich_per_phong,
        tyle_ngu_tam, ln(1 + gia) AS log_gia
    FROM screened WHERE gia IS NOT NULL
)"""

CLEAN_LISTINGS = f"WITH {_CLEAN_CTES} FROM clean"

_MODE_FILL_COUNT = (
    "SELECT 'filled_@', if(count(@) > 0, count(*) - count(@), 0) FROM parsed"
)
_CONSTANT_FILL_COUNT = "SELECT 'filled_@', count(*) - count(@) FROM parsed"

CLEANING_COUNTS = f"""
WITH {_CLEAN_CTES}
SELECT 'read' AS measure, count(*) AS n_rows FROM parsed
UNION ALL SELECT 'price_parsed', count(gia) FROM parsed
UNION ALL SELECT 'area_parsed', count(dientich_m2) FROM parsed
UNION ALL SELECT 'district_unresolved', count(*) FROM parsed WHERE quan = 'Khác'
UNION ALL {sql.union_over_columns(_MODE_FILL_COUNT, _MODE_IMPUTED_COLUMNS)}
UNION ALL {sql.union_over_columns(_CONSTANT_FILL_COUNT, vocabulary.IMPUTATION_DEFAULTS)}
UNION ALL SELECT 'furnishing_unmapped', count(*) FROM completed WHERE tinhtrangnoithat IS NULL
UNION ALL SELECT 'removed_area', count(*) FROM parsed ANTI JOIN plausible USING (listing_id)
UNION ALL SELECT 'removed_outlier', count(*) FROM plausible ANTI JOIN screened USING (listing_id)
UNION ALL SELECT 'removed_no_price', count(*) FROM screened ANTI JOIN clean USING (listing_id)
UNION ALL SELECT 'kept', count(*) FROM clean
"""

DISTRICT_MEDIANS = f"""
WITH {_CLEAN_CTES}
SELECT quan, count(*) AS n_listings, median(gia_m2 * 1000) AS median_gia_m2_trieu,
    median(gia) AS median_gia, median(dientich_m2) AS median_area
FROM clean GROUP BY quan
"""

SCALED_LISTINGS = f"""
WITH {_COMPLETED_CTES},
located AS (
    SELECT completed.* REPLACE (districts.quan AS quan)
    FROM completed JOIN ({parsing_sql.DISTRICTS_BY_WATERFALL}) districts USING (listing_id)
), first_copies AS MATERIALIZED (
    FROM located WHERE dientich_m2 BETWEEN 30 AND 120
    QUALIFY listing_id = min(listing_id)
        OVER (PARTITION BY stated, {for_each_column("@", (*ROOM_COLUMNS, *CATEGORIES))})
), {sql.outlier_filter_ctes("first_copies", ["gia_m2"])}
SELECT listing_id, {for_each_column(f"{MIN_MAX_SCALED} AS @", MEASURES)},
    {for_each_column(f"{LABEL_CODE}::INT AS @", CATEGORIES)}
FROM screened
"""

RECONCILED_LISTINGS = f"""
WITH plausible AS MATERIALIZED (
    SELECT listing_id, quan, codes.* EXCLUDE (listing_id), figures.gia, figures.gia_m2, dientich_m2,
        phongngu, phongtam
    FROM raw_listings
    JOIN ({parsing_sql.DISTRICTS_BY_NUMBER}) USING (listing_id)
    JOIN ({parsing_sql.ORDINAL_CODES}) codes USING (listing_id)
    JOIN ({parsing_sql.IMPUTED_PRICES_AND_AREAS}) figures USING (listing_id)
    WHERE dientich_m2 BETWEEN 30 AND 110
), comparable AS (
    SELECT * REPLACE ({sql.fill_with_mode("phongtam", "plausible")} AS phongtam) FROM plausible
), first_copies AS (
    SELECT min(listing_id) AS listing_id, * EXCLUDE (listing_id) FROM comparable GROUP BY ALL
), counted AS MATERIALIZED (
    SELECT * REPLACE ({for_each_column(f"{sql.parse_number('@', '[0-9]+')} AS @", ROOM_COLUMNS)}) FROM first_copies
)
SELECT * REPLACE ({for_each_column(f"{sql.fill_with_mode('@', 'counted')} AS @", ROOM_COLUMNS)}) FROM counted
"""

RECONCILED_MATRIX = f"""
WITH reconciled AS MATERIALIZED ({RECONCILED_LISTINGS})
SELECT listing_id, {for_each_column(f"{STANDARDIZED} AS num__@", MATRIX_NUMBERS)},
    {for_each_column("'cat__@_' || @ AS @_hot", MATRIX_CATEGORIES)},
    (SELECT 8 + {for_each_column("count(DISTINCT @)", MATRIX_CATEGORIES, " + ")} FROM reconciled)::INT
        AS n_features,
    gia
FROM reconciled
"""

_CATEGORY_LEVEL = f"coalesce({sql.strip('@')}, 'nan')"
_SORTED_LEVELS = for_each_column(
    f"(SELECT list_sort(list(DISTINCT {_CATEGORY_LEVEL})) FROM clean) AS levels_of_@",
    CATEGORIES,
)
_LEVEL_POSITION = f"list_position(levels_of_@, {_CATEGORY_LEVEL})"
_FEATURES = f"""
    {for_each_column("@", NUMERIC_FEATURES)},
    {for_each_column(f"{_LEVEL_POSITION} - 1 AS @", CODED_CATEGORIES)},
    {for_each_column(f"if({_LEVEL_POSITION} > 1, '@_' || {_CATEGORY_LEVEL}, NULL) AS @_hot", INDICATOR_CATEGORIES)}"""

MODEL_TABLE = f"""
WITH {_CLEAN_CTES} SELECT listing_id, log_gia AS gia, {_FEATURES} FROM (SELECT *, {_SORTED_LEVELS} FROM clean)
"""

CRAWL_FEATURES = f"""
WITH {_CLEAN_CTES},
parsed_crawls AS ({_parse_listings_sql("(SELECT DISTINCT * FROM listing_feed)")}),
crawls AS ({_complete_listings_sql("parsed_crawls")})
SELECT crawl_id, listing_id, {_FEATURES} FROM (SELECT *, {_SORTED_LEVELS} FROM crawls)
"""

_SCALED_BY_TRAIN_STATS = """(@ - (SELECT avg(@) FROM learned))
    / (SELECT if(min(@) < max(@), stddev_pop(@), 1) FROM learned) AS @"""
_POSITION_LOOKUP = (
    "(SELECT position FROM positions WHERE name = '@' AND level IS NOT DISTINCT FROM @)"
)
SPARSE_MATRIX = f"""
WITH sized AS (
    SELECT *, {sql.parse_number("dientich")} AS num__dientich_m2,
        {sql.parse_rooms("phongngu")} AS num__phongngu, {sql.parse_rooms("phongtam")} AS num__phongtam
    FROM (
        SELECT 'listings' AS source, listing_id AS source_id, {sql.RAW_COLUMN_LIST} FROM raw_listings
        UNION ALL SELECT DISTINCT 'feed', crawl_id, {sql.RAW_COLUMN_LIST} FROM listing_feed
    )
), learned AS (FROM sized WHERE source = 'listings'),
positions AS (
    SELECT *, 2 + row_number() OVER (
        ORDER BY list_position({list(SPARSE_CATEGORICAL_COLUMNS)}, name), level NULLS LAST
    ) AS position
    FROM ({sql.union_over_columns("SELECT DISTINCT '@' AS name, @ AS level FROM learned", SPARSE_CATEGORICAL_COLUMNS)})
)
SELECT source, source_id, {for_each_column(_SCALED_BY_TRAIN_STATS, SPARSE_NUMERIC_COLUMNS)},
    [p FOR p IN found IF p IS NOT NULL] AS hot_positions,
    3 + (SELECT count(*) FROM positions) AS n_features
FROM (SELECT *, [{for_each_column(_POSITION_LOOKUP, SPARSE_CATEGORICAL_COLUMNS)}] AS found FROM sized)
"""
