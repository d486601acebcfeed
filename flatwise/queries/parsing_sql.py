"""DuckDB SQL equivalents of the `parsing` queries."""

from flatwise import vocabulary
from flatwise.queries import sql_fragments as sql
from flatwise.vocabulary import DISTRICT_ALIASES

AREAS = f"""
SELECT listing_id, {sql.parse_number("dientich")} AS dientich_m2,
    nullif(dientich_m2, 0) AS dientich_positive
FROM raw_listings
"""

PRICES = f"""
SELECT listing_id, {sql.price("gia", 1)} AS gia_trieu,
    if(gia_trieu IS NULL, NULL, {sql.price("gia")}) AS gia_ty
FROM raw_listings
"""

UNIT_PRICES = f"""
SELECT listing_id, {sql.parse_unit_price("gia_m2")} AS gia_m2_trieu, gia_m2_trieu / 1000 AS gia_m2_ty
FROM raw_listings
"""

PRICES_AND_EMBEDDED_AREAS = f"""
WITH texts AS (
    SELECT listing_id, gia, {sql.extract_area_text("gia")} AS fragment,
        if(fragment = '', gia, replace(lower(gia), fragment, '')) AS rest
    FROM raw_listings
)
SELECT listing_id, {sql.price("rest")} AS gia_ty, {sql.parse_simple_price("gia")} AS gia_simple,
    {sql.parse_number("fragment")} AS embedded_area
FROM texts
"""

ROOM_COUNTS = f"""
SELECT listing_id, {sql.parse_rooms("phongngu")} AS phongngu, {sql.parse_rooms("phongtam")} AS phongtam
FROM raw_listings
"""

LISTING_FIELDS = f"""
SELECT listing_id, {sql.parse_number("dientich")} AS dientich_m2, {sql.price("gia", 1)} AS gia_trieu,
    {sql.parse_district("diachi")} AS quan
FROM raw_listings
"""

DISTRICTS_BY_DICTIONARY = (
    f"SELECT listing_id, {sql.parse_district('diachi')} AS quan FROM raw_listings"
)


def _numbered_district_sql(text_expr: str, pattern: str) -> str:
    district_number = (
        f"TRY_CAST(regexp_extract(lower({text_expr}), '{pattern}', 1) AS INT)"
    )
    return f"CASE WHEN {district_number} BETWEEN 1 AND 12 THEN 'Quận ' || {district_number} END"


_LOOSE_DISTRICT_PATTERN = rf"(?:quận|q\.|q){sql.WHITESPACE_PATTERN}*([0-9][0-9]?)"
_STRICT_DISTRICT_PATTERN = (
    rf"(?:quận|quan|q\.|q){sql.WHITESPACE_PATTERN}*([0-9][0-9]?)(?:[^\pL\pN_]|$)"
)
_DISTRICT_ADDRESS_PART = """list_filter(
    string_split(diachi, ','),
    lambda part: regexp_matches(part, 'Quận|Huyện|Thành phố') AND NOT contains(part, 'Hồ Chí Minh')
)[-1]"""

DISTRICTS_BY_NUMBER = f"""
SELECT listing_id, coalesce(
    {sql.match_keyword("diachi", DISTRICT_ALIASES)},
    {_numbered_district_sql("diachi", _LOOSE_DISTRICT_PATTERN)},
    {sql.strip(_DISTRICT_ADDRESS_PART)},
    'Khác'
) AS quan
FROM raw_listings
"""


def _waterfall_sql(extra_aliases_sql: str) -> str:
    """Build SQL that selects each listing's candidate district with the lowest (step, rank)."""
    default_alias_rows = ", ".join(
        f"(0, {rank}, '{alias}', '{district}')"
        for rank, (alias, district) in enumerate(DISTRICT_ALIASES.items())
    )
    prefix_condition = sql.for_each_column(
        "contains(address, '@ ' || phrase)", vocabulary.DISTRICT_PREFIXES, " OR "
    )
    unprefixed_aliases = list(vocabulary.UNPREFIXED_DISTRICT_ALIASES)
    return f"""
    WITH entries(origin, place, phrase, district) AS (VALUES {default_alias_rows} {extra_aliases_sql}),
    aliases AS (
        SELECT phrase, arg_max(district, (origin, place)) AS district,
            row_number() OVER (ORDER BY min((origin, place))) AS rank
        FROM entries GROUP BY phrase
    ), addresses AS (SELECT listing_id, lower(diachi) AS address FROM raw_listings),
    parts AS (
        SELECT listing_id, unnest([{", ".join(sql.split_address_tail("address"))}]) AS part,
            unnest([10, 20, 30]) AS step
        FROM addresses
    ), answers(listing_id, step, rank, quan) AS (
        SELECT listing_id, step, rank, district FROM parts JOIN aliases ON contains(part, phrase)
        UNION ALL SELECT listing_id, step + 1, 0, {_numbered_district_sql("part", _STRICT_DISTRICT_PATTERN)} FROM parts
        UNION ALL SELECT listing_id, 40, 0, {_numbered_district_sql("address", _STRICT_DISTRICT_PATTERN)} FROM addresses
        UNION ALL SELECT listing_id, 50, rank, district
            FROM addresses JOIN aliases ON contains(address, phrase) WHERE {prefix_condition}
        UNION ALL SELECT listing_id, 60, list_position({unprefixed_aliases}, phrase), district
            FROM addresses JOIN aliases ON contains(address, phrase) WHERE phrase IN {unprefixed_aliases}
        UNION ALL SELECT listing_id, 70, 0, 'Khác' FROM addresses
    )
    SELECT listing_id, arg_min(quan, (step, rank)) AS quan
    FROM answers WHERE quan IS NOT NULL GROUP BY listing_id
    """


DISTRICTS_BY_WATERFALL = _waterfall_sql("")

_CUSTOM_ALIASES = (
    "UNION ALL SELECT 1, phrase_no, phrase, district FROM district_aliases"
)

DISTRICTS_WITH_CUSTOM_ALIASES = f"""
SELECT listing_id, extended.quan, extended.quan <> plain.quan AS changed
FROM ({_waterfall_sql(_CUSTOM_ALIASES)}) extended
JOIN ({DISTRICTS_BY_WATERFALL}) plain USING (listing_id)
"""

DISTRICT_RULE_AGREEMENT = f"""
SELECT a.quan AS by_dictionary, b.quan AS by_numbered, c.quan AS by_waterfall,
    count(*) AS n_listings, count(DISTINCT diachi) AS n_addresses,
    a.quan = b.quan AND b.quan = c.quan AS agree
FROM raw_listings
JOIN ({DISTRICTS_BY_DICTIONARY}) a USING (listing_id)
JOIN ({DISTRICTS_BY_NUMBER}) b USING (listing_id)
JOIN ({DISTRICTS_BY_WATERFALL}) c USING (listing_id)
GROUP BY ALL
"""

PROPERTY_CLASSES = f"""
SELECT listing_id, {sql.match_keyword("r.loai", vocabulary.PROPERTY_CLASSES, "Loại Khác")} AS loai,
    {sql.match_keyword("r.loai", vocabulary.PROPERTY_CODES, 0)} AS loai_code
FROM raw_listings r
"""

_FURNISHING = sql.lookup_label("r.tinhtrangnoithat", vocabulary.FURNISHING_LABELS)

STANDARD_CATEGORIES = f"""
SELECT listing_id, {_FURNISHING} AS tinhtrangnoithat,
    r.tinhtrangnoithat IS NOT NULL AND {_FURNISHING} IS NULL AS unmapped,
    if(dacdiem IS NULL, 'KXĐ', 'Phải') AS cangoc,
    {sql.lookup_label("huongbancong", vocabulary.DIRECTION_SIDES, "Other")} AS huong_group
FROM raw_listings r
"""

POSTING_DATES = """
WITH texts AS (SELECT row_id, trim(ngaydang, ' ') AS posted FROM typed_listings),
dates AS (
    SELECT row_id,
        CASE WHEN regexp_full_match(posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND posted >= '0001'
             THEN TRY_CAST(posted AS DATE) END AS ngaydang
    FROM texts
)
SELECT *, year(ngaydang)::INT AS ngaydang_year, month(ngaydang)::INT AS ngaydang_month,
    day(ngaydang)::INT AS ngaydang_day
FROM dates
"""

FLOOR_NUMBERS = rf"""
WITH texts AS (
    SELECT listing_id, regexp_extract(
        sotang, '^[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*$', 1
    ) AS digits
    FROM raw_listings
)
SELECT listing_id, {sql.finite_or_null("TRY_CAST(digits AS DOUBLE)")} AS sotang FROM texts
"""

AREAS_REPAIRED_BY_UNIT_PRICE = f"""
WITH figures AS (
    SELECT listing_id, dientich_m2 AS stated_area,
        {sql.finite_or_null("gia_ty / nullif(gia_m2_ty, 0)")} AS implied_area,
        coalesce(implied_area > 0 AND stated_area / implied_area >= 5, false) AS repaired
    FROM ({AREAS}) JOIN ({PRICES}) USING (listing_id) JOIN ({UNIT_PRICES}) USING (listing_id)
)
SELECT listing_id, stated_area, implied_area,
    if(repaired, implied_area, stated_area) AS dientich_m2, repaired
FROM figures
"""

AREAS_REPAIRED_BY_PRICE_TEXT = f"""
WITH figures AS (
    SELECT listing_id, dientich_positive AS stated_area, embedded_area,
        coalesce(embedded_area > 0 AND stated_area / embedded_area >= 10, false) AS repaired
    FROM ({AREAS}) JOIN ({PRICES_AND_EMBEDDED_AREAS}) USING (listing_id)
)
SELECT listing_id, stated_area, embedded_area,
    if(repaired, embedded_area, stated_area) AS dientich_m2, repaired
FROM figures
"""

IMPUTED_PRICES_AND_AREAS = f"""
WITH stated AS (
    SELECT listing_id, gia_simple, gia_m2_ty, dientich_m2 AS area,
        coalesce(gia_m2_ty, {sql.finite_or_null("gia_simple / nullif(p.embedded_area, 0)")}) AS per_m2,
        {sql.finite_or_null("gia_simple / nullif(per_m2, 0)")} AS implied_area
    FROM ({PRICES_AND_EMBEDDED_AREAS}) p
    JOIN ({UNIT_PRICES}) USING (listing_id)
    JOIN ({AREAS_REPAIRED_BY_PRICE_TEXT}) USING (listing_id)
)
SELECT listing_id, gia_simple AS gia, per_m2 AS gia_m2, coalesce(area, implied_area) AS dientich_m2,
    gia_m2_ty IS NULL AS unit_price_filled,
    area IS NULL AND implied_area IS NOT NULL AS area_filled
FROM stated WHERE gia_simple IS NOT NULL AND per_m2 IS NOT NULL
"""

ORDINAL_CODES = f"""
WITH filled AS (
    SELECT * REPLACE (
        {sql.fill_with_mode("tinhtrangbds", "raw_listings")} AS tinhtrangbds,
        {sql.fill_with_mode("loai", "raw_listings")} AS loai,
        coalesce(tinhtrangnoithat, 'Thô') AS tinhtrangnoithat,
        coalesce(giayto, 'Giấy tờ khác') AS giayto
    ) FROM raw_listings
)
SELECT listing_id,
    {sql.lookup_label("tinhtrangbds", vocabulary.HANDOVER_CODES)} AS tinhtrangbds,
    {sql.lookup_label("tinhtrangnoithat", vocabulary.FURNISHING_CODES)} AS tinhtrangnoithat,
    {sql.match_keyword("loai", vocabulary.PROPERTY_CODES, 0)} AS loai,
    {sql.lookup_label("giayto", vocabulary.LEGAL_STATUS_CODES)} AS giayto,
    {sql.lookup_label("huongcuachinh", vocabulary.DIRECTION_CODES, 9)} AS huongcuachinh,
    {sql.lookup_label("huongbancong", vocabulary.DIRECTION_CODES, 9)} AS huongbancong,
    (dacdiem IS NOT NULL)::INT AS cangoc
FROM filled
"""
