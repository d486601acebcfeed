"""DuckDB reference queries for the `files` jobs. Loaders are tested against plain Python."""

from flatwise.queries import sql_fragments as sql
from flatwise.queries.parsing_sql import DISTRICTS_BY_NUMBER
from flatwise.schema import RAW_COLUMNS

LISTINGS_AFTER_CSV = f"""
SELECT listing_id, {sql.for_each_column("nullif(@, '') AS @", RAW_COLUMNS)} FROM raw_listings
"""

UNRESOLVED_ADDRESSES = f"""
SELECT listing_id, diachi
FROM raw_listings JOIN ({DISTRICTS_BY_NUMBER}) USING (listing_id) WHERE quan = 'Khác'
"""
