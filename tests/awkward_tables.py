"""Small edge-case tables. All listings, including the corrupted text, are synthetic."""

import math
import random
import unicodedata
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flatwise.schema import CATEGORIES, MEASURES, RAW_COLUMNS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

# In UTF-16 the emoji would sort before the letter; by code point it sorts after.
HIGH_CODE_POINT_CHARS = ["\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{HOUSE BUILDING}"]

DIRTY_VALUES = [
    None,
    None,
    "",
    " ",
    "nan",
    "N/A",
    'a "b", c\\',
    "x\r\ny\rz\n",
    "007",
    *HIGH_CODE_POINT_CHARS,
]

DIRECTIONS = [
    "Đông",
    "Nam",
    f"{NO_BREAK_SPACE}Tây\t",
    "Bắc",
    "Đông Bắc",
    "tây nam",
    "KXĐ",
    "Khác",
]
ROOMS = [
    "2 phòng",
    "2PN",
    "3",
    "Nhiều hơn 6",
    "NHIỀU HƠN 10",
    "nhiều  hơn 6",
    "2,5",
    "0",
    "Studio",
]
FLOORS = [
    "12",
    "12.",
    ".5",
    "+3",
    "-1E-2",
    "\t7\n",
    f"7{NO_BREAK_SPACE}",
    "12d",
    "0x1p3",
    "1e999",
    ".",
]

RAW_TEXTS = {
    "gia": [
        "2,35 tỷ",
        "3.1 TỶ",
        "850 triệu",
        "2 tỷ 500 triệu",
        "2.500.000.000 đ",
        "2500000 nghìn",
        "100",
        "101",
        "300",
        "301",
        "0 tỷ",
        "2,7 tỷ- 68 m2",
        f"5.5 Tỷ -{NO_BREAK_SPACE}80M2",
        "- 65 m2 3 tỷ - 65 m2",
        "3 tỷ - 65 m²",
        "2 tỷ - 0 m2",
        "4 ty",
        "Thỏa thuận",
        "9" * 400,
        "٣ tỷ",
    ],
    "dientich": [
        "68,5 m2",
        "68m2",
        "30",
        "110",
        "110.1",
        "120",
        "680",
        "0",
        "-40",
        "1.200",
        "75",
    ],
    "gia_m2": [
        "34,56 triệu/m2",
        "40",
        "1,2 TỶ/m2",
        "500 đ/m2",
        "25000 nghìn",
        "0",
        "9" * 400,
    ],
    "diachi": [
        "Đường A, Quận 9, Tp Hồ Chí Minh",
        "Phường Tân Phú, Quận 7, Tp Hồ Chí Minh",
        "Đường Nhà Bè, QUẬN GÒ VẤP, HCM",
        "Nhà Bè, a, b, c",
        "tp tân bình, a, b, c",
        "Bình Tân Phú Nhuận",
        "chung cu go vap",
        "Q.07, HCM",
        f"q{IDEOGRAPHIC_SPACE}3",
        "quan 5x, q13, q4",
        "Quận 123 Quận 4",
        "q1_, q2², q0",
        "Tân Bình,,,",
        "Khu B, Huyện Mới.Lạ` \t, Thành phố Hồ Chí Minh",
        "Khu B, Huyện mới.lạ`",
        "Sao Mai (cũ, Quận 2",
        "tháp sao mai",
        unicodedata.normalize("NFD", "Quận Gò Vấp, Hồ Chí Minh"),
        "bán gấp! " * 3000 + ", Củ Chi",
    ],
    "phongngu": ROOMS,
    "phongtam": ROOMS,
    "tinhtrangbds": ["Đã bàn giao", " Đã bàn giao", "Chưa bàn giao\n", "đã bàn giao"],
    "loai": [
        "Chung cư",
        "Căn hộ dịch vụ",
        "Căn hộ DUPLEX",
        "Tập thể, cư xá",
        "Chung cư mini",
    ],
    "giayto": ["Đã có sổ", "đã có sổ", "ĐÃ CÓ SỔ", "Giấy tờ khác", " Sổ hồng", "a.b`c"],
    "tinhtrangnoithat": [
        "Nội thất đầy đủ",
        f"Bàn giao thô{NO_BREAK_SPACE}",
        "Cao cấp",
        "Nhà trống",
    ],
    "huongcuachinh": DIRECTIONS,
    "huongbancong": DIRECTIONS,
    "dacdiem": ["Căn góc", None],
    "sotang": FLOORS,
    "macanho": ["A-01", None],
    "tenphankhu": ["Block A", None],
}

TYPED_TEXTS = {
    **{name: ["a", "A", " a", "b.c", "Khác"] for name in CATEGORIES},
    "cangoc": ["Phải", "KXĐ", " Phải"],
    "huongbancong": DIRECTIONS,
    "ngaydang": [
        "2023-02-28",
        " 2024-02-29 ",
        "2023-02-30",
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
        "2023-03",
        "15/03/2023",
        "2023-01-01\n",
        "2023-1-1",
    ],
}

_TABLE_SCHEMAS = {
    "raw_listings": {
        "listing_id": pa.int64(),
        **dict.fromkeys(RAW_COLUMNS, pa.string()),
    },
    "listing_feed": {
        "crawl_id": pa.int64(),
        "listing_id": pa.int64(),
        "crawled_at": pa.timestamp("us", "UTC"),
        **dict.fromkeys(RAW_COLUMNS, pa.string()),
    },
    "typed_listings": {
        "row_id": pa.int64(),
        **dict.fromkeys(MEASURES, pa.float64()),
        **dict.fromkeys((*CATEGORIES, "ngaydang"), pa.string()),
    },
    "model_rows": {
        "sample_id": pa.int64(),
        "gia": pa.float64(),
        "dientich_m2": pa.float64(),
        "tinhtrangbds": pa.int32(),
        "cangoc_phai": pa.bool_(),
    },
    "past_predictions": {
        "case_id": pa.int64(),
        "model_name": pa.string(),
        "split": pa.string(),
        "actual": pa.float64(),
        "predicted": pa.float64(),
    },
    "past_models": {"model_name": pa.string(), "params": pa.string()},
    "district_aliases": {
        "phrase_no": pa.int64(),
        "phrase": pa.string(),
        "district": pa.string(),
    },
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the named table's schema. Missing fields are null."""
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(_TABLE_SCHEMAS[table_name])), path
    )


def generate_edge_case_rows(n_rows: int = 600, seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table. A third of the listings are identical; IDs span 64 bits."""
    rng = random.Random(seed)

    def assign_ids_and_shuffle(id_col: str, rows: list[dict]) -> list[dict]:
        ids = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**62), 2**62) for _ in rows)]
        return rng.sample(
            [{id_col: id_, **row} for id_, row in zip(ids, rows)], len(rows)
        )

    def sample_text_fields(pools: dict) -> dict:
        return {
            name: rng.choice(DIRTY_VALUES if rng.random() < 0.2 else pools[name])
            for name in pools
        }

    def maybe_corrupt(value: float) -> float | None:
        edge_values = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, value * 10]
        return rng.choice(edge_values) if rng.random() < 0.15 else value

    def generate_typed_row() -> dict:
        area = round(rng.uniform(25, 120), 1)
        unit_price = rng.lognormvariate(-3.2, 0.4)
        measures = (
            area * unit_price,
            unit_price,
            area,
            float(rng.randrange(6)),
            float(rng.randrange(1, 5)),
        )
        return {
            **dict(zip(MEASURES, map(maybe_corrupt, measures))),
            **sample_text_fields(TYPED_TEXTS),
        }

    duplicate_listing = {name: pool[0] for name, pool in RAW_TEXTS.items()}
    raw_listings = assign_ids_and_shuffle(
        "listing_id",
        [
            sample_text_fields(RAW_TEXTS) if i % 3 else duplicate_listing
            for i in range(n_rows)
        ],
    )
    midnight = datetime(2024, 1, 2, tzinfo=UTC)
    timestamps = [
        None,
        *(
            midnight + timedelta(microseconds=offset)
            for offset in (-1, 0, 1, 7 * 10**10)
        ),
    ]
    listing_ids = [*(row["listing_id"] for row in raw_listings[:30]), *range(30)]
    crawls = [
        {
            "listing_id": rng.choice(listing_ids),
            "crawled_at": rng.choice(timestamps),
            **sample_text_fields(RAW_TEXTS),
        }
        for _ in range(n_rows // 2)
    ]
    crawls = assign_ids_and_shuffle("crawl_id", crawls)
    predictions = [
        {
            "model_name": rng.choice(["forest", "Forest", 'cây, "sâu"']),
            "split": rng.choice(["train", "test", "Test"]),
            "actual": maybe_corrupt(rng.uniform(0.5, 2)),
            "predicted": maybe_corrupt(rng.uniform(0.5, 2)),
        }
        for _ in range(n_rows)
    ]
    edge_cases = [
        ("flat", "test"),
        ("flat", "test"),
        ("once", "test"),
        ("untested", "train"),
    ]
    predictions += [
        {"model_name": model, "split": split, "actual": 1.1, "predicted": 1.6}
        for model, split in edge_cases
    ]
    predictions = assign_ids_and_shuffle("case_id", predictions)
    samples = [
        {
            "gia": rng.choice([1.0, 2.0, math.nan]),
            "dientich_m2": rng.choice([0.0, 70.0, math.inf]),
            "tinhtrangbds": rng.randrange(2),
            "cangoc_phai": rng.random() < 0.5,
        }
        for _ in range(n_rows // 10)
    ]
    phrases = [
        "sao mai (cũ",
        "mai",
        "sao mai",
        "Khu B",
        "quận 2",
        "củ chi",
        "q.0",
        "a, b",
        "\\e",
    ]
    return {
        "raw_listings": raw_listings,
        "listing_feed": crawls + crawls[:1] * (n_rows // 4) + crawls[::7],
        "typed_listings": assign_ids_and_shuffle(
            "row_id", [generate_typed_row() for _ in range(n_rows)]
        ),
        "model_rows": assign_ids_and_shuffle("sample_id", samples),
        "past_predictions": predictions + predictions[:40],
        "past_models": [
            {"model_name": "forest", "params": '{"note": "cây \\"rất\\" sâu, thử"}'},
            {"model_name": "flat"},
            {"model_name": "unused", "params": "{}"},
        ],
        "district_aliases": [
            {"phrase_no": index, "phrase": phrase, "district": f"Khu {index}"}
            for index, phrase in reversed(list(enumerate(phrases)))
        ],
    }
