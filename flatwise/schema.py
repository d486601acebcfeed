"""Column names and schemas of the listing tables. See the README for a glossary."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LISTING_ID = "listing_id"

# The text fields of a crawled listing.
RAW_COLUMNS = (
    "gia",
    "dientich",
    "gia_m2",
    "diachi",
    "phongngu",
    "phongtam",
    "tinhtrangbds",
    "loai",
    "giayto",
    "tinhtrangnoithat",
    "huongcuachinh",
    "huongbancong",
    "dacdiem",
    "sotang",
    "macanho",
    "tenphankhu",
)

FEED_SCHEMA = StructType(
    [
        StructField("crawl_id", LongType()),
        StructField(LISTING_ID, LongType()),
        StructField("crawled_at", TimestampType()),
        *(StructField(name, StringType()) for name in RAW_COLUMNS),
    ]
)

# The columns of a parsed listing.
ROOM_COLUMNS = ("phongngu", "phongtam")
MEASURES = ("gia", "gia_m2", "dientich_m2", *ROOM_COLUMNS)
INDICATOR_CATEGORIES = ("quan", "loai", "giayto", "cangoc")
CODED_CATEGORIES = ("tinhtrangbds", "tinhtrangnoithat", "huongcuachinh", "huongbancong")
CATEGORIES = (*INDICATOR_CATEGORIES, *CODED_CATEGORIES)

# The columns of the model table.
LABEL = "gia"
ROOM_INTERACTIONS = ("tongphong", "dientich_per_phong", "tyle_ngu_tam")
NUMERIC_FEATURES = ("dientich_m2", *ROOM_COLUMNS, *ROOM_INTERACTIONS)
