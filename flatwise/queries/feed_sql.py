"""DuckDB reference queries for the `feed` jobs, computed in a single batch."""

from flatwise.queries import sql_fragments as sql

_DISTINCT_CRAWLS = "(SELECT DISTINCT * FROM listing_feed)"

PARSED_CRAWLS = f"""
SELECT crawl_id, listing_id, crawled_at, {sql.parse_number("dientich")} AS dientich_m2,
    {sql.price("gia", 1)} AS gia_trieu, {sql.parse_district("diachi")} AS quan
FROM {_DISTINCT_CRAWLS}
"""

DISTINCT_TEXTS = f"SELECT DISTINCT {sql.RAW_COLUMN_LIST} FROM listing_feed"

DAILY_DISTRICT_PRICES = f"""
WITH offers AS (
    SELECT make_timestamp(epoch_us(crawled_at))::DATE AS crawl_day,
        {sql.parse_district("diachi")} AS quan, {sql.price("gia")} AS price,
        {sql.parse_number("dientich")} AS area, price / area * 1000 AS unit_price
    FROM {_DISTINCT_CRAWLS} WHERE crawled_at IS NOT NULL
)
SELECT crawl_day, quan, count(*) AS n_crawls, avg(unit_price) AS mean_unit_price,
    min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM offers WHERE area BETWEEN 30 AND 110 AND price >= 0.8 AND unit_price >= 10
GROUP BY crawl_day, quan
"""

CURRENT_LISTINGS = f"""
SELECT listing_id, crawl_id, crawled_at, {sql.price("gia")} AS gia_ty,
    {sql.parse_number("dientich")} AS dientich_m2, {sql.parse_district("diachi")} AS quan
FROM (FROM listing_feed UNION ALL BY NAME FROM raw_listings)
QUALIFY row_number() OVER (
    PARTITION BY listing_id ORDER BY crawled_at DESC NULLS LAST, crawl_id DESC NULLS LAST
) = 1
"""
