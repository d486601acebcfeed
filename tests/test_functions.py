"""Tests for column expressions on hand-picked text and numeric inputs."""

import math
import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from flatwise.functions import categories, districts, measures, prices, text
from flatwise.functions.columns import (
    column,
    row_hash,
    literal_array,
    deterministic_uniform,
)
from flatwise.functions.dates import parse_date
from flatwise.functions.numbers import parse_area, parse_rooms, to_number
from flatwise.vocabulary import DISTRICT_ALIASES, UNIT_FACTORS
from tests.awkward_tables import NO_BREAK_SPACE
from tests.support import evaluate

OVERFLOWING_NUMBER = "9" * 400

CASES = {
    "area": (
        parse_area,
        {
            "68,5 m2": 68.5,
            "-40": 40,
            "1.200 m2": 1.2,
            "0 m2": 0,
            "": None,
            OVERFLOWING_NUMBER: None,
        },
    ),
    "positive area": (
        lambda c: parse_area(c, positive_only=True),
        {"0 m2": None, "80m2": 80},
    ),
    "price in tỷ": (
        lambda c: prices.parse_price(c, prices.TY),
        {
            "2,5 TỶ": 2.5,
            "850 triệu": 0.85,
            "300": 300,
            "301": 0.301,
            "2 tỷ 500 triệu": 0.002,
            "2.500.000.000 đ": 2.5e-9,
            "Thỏa thuận": None,
            OVERFLOWING_NUMBER: None,
            None: None,
        },
    ),
    "price in triệu": (
        prices.parse_price,
        {
            "50,5 tr/m2": 50.5,
            "2 tỷ/m2": 2000,
            "25000 nghìn/m2": 25,
            f"{'9' * 307} tỷ": None,
        },
    ),
    "price in a unit of the user's": (
        lambda c: prices.parse_price(c, "USD", {**UNIT_FACTORS, "USD": 0.025}),
        {"1 tỷ": 40_000, "900 usd": 900},
    ),
    "simple price": (
        prices.parse_simple_price,
        {"2 tỷ 500 triệu": 2, "850 Triệu": 0.85, "100": 100, "101": 0.101, "4 ty": 4},
    ),
    "unit price": (
        prices.parse_unit_price,
        {
            "27,69 triệu/m2": 27.69,
            "1,2 tỷ/m2": 1200,
            "500 Đ/m2": 0.5,
            "9 nghìn": 9,
            "0": 0,
        },
    ),
    "embedded area": (
        prices.embedded_area,
        {
            "5.5 Tỷ - 80m2": 80,
            f"2 tỷ-{NO_BREAK_SPACE}68,5 M2": 68.5,
            "3 tỷ - 65 m²": None,
        },
    ),
    "price beside an area": (
        lambda c: prices.parse_price(prices.strip_embedded_area(c), prices.TY),
        {"- 65 m2 3 tỷ": 3, "- 65 m2": None, "3 tỷ": 3},
    ),
    "rooms": (
        parse_rooms,
        {
            "2 phòng": 2,
            "Nhiều hơn 10 phòng": 11,
            "nhiều hơn 6": 7,
            "2,5": 2,
            "studio": None,
        },
    ),
    "rooms without phrases": (lambda c: parse_rooms(c, {}), {"nhiều hơn 6": 6}),
    "plain number": (
        to_number,
        {"12.": 12, ".5": 0.5, "\t-1E2\n": -100}
        | dict.fromkeys(
            [
                "3,5",
                "12d",
                "5f",
                "0x1p3",
                "NaN",
                "inf",
                "1e999",
                f"7{NO_BREAK_SPACE}",
                "",
            ]
        ),
    ),
    "date": (
        parse_date,
        {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
        | dict.fromkeys(
            ["2023-02-30", "2023-03", "2023-1-1", "0000-01-01", "2023-01-01\n"]
        ),
    ),
    "date by pattern": (
        lambda c: parse_date(c, "dd/MM/yyyy"),
        {"15/03/2023": date(2023, 3, 15), "30/02/2023": None, "hôm qua": None},
    ),
    "property class": (
        categories.property_class,
        {
            "Căn hộ dịch vụ": "Loại Văn Phòng",
            "Căn hộ Duplex": "Loại Hạng Sang",
            "Tập thể, cư xá": "Loại Tập Thể",
            unicodedata.normalize("NFD", "Chung cư"): "Loại Khác",
            None: "Loại Khác",
        },
    ),
    "property code": (
        categories.property_code,
        {"Penthouse": 3, "Chung cư": 2, "Chung cư mini": 1, "Căn hộ": 0, None: 0},
    ),
    "furnishing": (
        categories.furnishing_label,
        {
            f"\tNội thất đầy đủ{NO_BREAK_SPACE}": "Đầy đủ",
            "Đầy đủ": None,
            "Nhà trống": None,
        },
    ),
    "corner": (categories.corner_flag, {"": "Phải", None: "KXĐ"}),
    "side": (
        categories.direction_side,
        {
            "Nam": "DongNam_Premium",
            " Bắc": "TayBac_Baseline",
            "Đông Bắc": "Other",
            None: "Other",
        },
    ),
    "direction code": (
        categories.direction_code,
        {"KXĐ": 0, "Tây Bắc ": 8, "tây": 9, None: 9},
    ),
}


def approx_if_float(value):
    return pytest.approx(value, rel=1e-12, abs=0) if isinstance(value, float) else value


@pytest.mark.parametrize("case", CASES)
def test_parses_text(spark, case):
    expression, expected = CASES[case]
    actual = evaluate(spark, expression, expected)
    assert dict(zip(expected, actual)) == {
        raw: approx_if_float(value) for raw, value in expected.items()
    }


THU_DUC = "Thành phố Thủ Đức"

# Expected district for each address under the dictionary, number and waterfall rules.
ADDRESSES = {
    "Đường A, Quận 9, Tp Hồ Chí Minh": (THU_DUC, THU_DUC, THU_DUC),
    "Đường A, Quận 7, Tp Hồ Chí Minh": ("Khác", "Quận 7", "Quận 7"),
    "Phường Tân Phú, Quận 7, Tp Hồ Chí Minh": (
        "Quận Tân Phú",
        "Quận Tân Phú",
        "Quận 7",
    ),
    "Đường Nhà Bè, Quận Gò Vấp, HCM": ("Quận Gò Vấp", "Huyện Nhà Bè", "Quận Gò Vấp"),
    "Đường A, Khu B, Quận Mới Lạ, HCM": ("Khác", "Quận Mới Lạ", "Khác"),
    "chung cu go vap": ("Quận Gò Vấp", "Quận Gò Vấp", "Khác"),
    "gần cần giờ và thủ đức": ("Huyện Cần Giờ", "Huyện Cần Giờ", THU_DUC),
    "Q.07": ("Khác", "Quận 7", "Quận 7"),
    "q123 q4": ("Khác", "Quận 12", "Quận 4"),
    "q13 q4": ("Khác", "Khác", "Khác"),
    None: ("Khác", "Khác", "Khác"),
}


@pytest.mark.parametrize(("place", "rule"), list(enumerate(districts.DISTRICT_RULES)))
def test_district_rules_differ_as_documented(spark, place, rule):
    actual = evaluate(spark, lambda c: districts.find_district(c, rule), ADDRESSES)
    assert actual == [expected[place] for expected in ADDRESSES.values()]


def test_alias_override_applies_to_every_waterfall_step(spark):
    aliases = {**DISTRICT_ALIASES, "củ chi": "Ngoại thành", "sao mai": "Quận 1"}
    addresses = ["a, củ chi", "huyện củ chi", "gần củ chi", "Sao Mai, HCM", "Sao Mai"]
    actual = evaluate(
        spark, lambda c: districts.district_by_waterfall(c, aliases), addresses
    )
    assert actual == ["Ngoại thành"] * 3 + ["Quận 1", "Khác"]


@pytest.mark.parametrize("most_stems", [0, 1000], ids=["by sweep", "by stem"])
def test_phrase_search_matches_brute_force(spark, monkeypatch, most_stems):
    monkeypatch.setattr(text, "MOST_STEMS", most_stems)
    rng = random.Random(1)

    def generate_strings(count: int, max_length: int) -> list[str]:
        alphabet = "ađ .(\\&\N{HOUSE BUILDING}"
        return [
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        ]

    phrases = list(dict.fromkeys(generate_strings(400, 5)))
    texts = generate_strings(200, 40)
    actual = evaluate(spark, lambda c: text.find_phrases(column(c), phrases), texts)
    assert actual == [
        [phrase for phrase in phrases if phrase in value] for value in texts
    ]


def test_strip_removes_exactly_unicode_whitespace(spark):
    separators = [
        c for c in map(chr, range(0x3001)) if unicodedata.category(c).startswith("Z")
    ]
    padding = "".join([*separators, *"\t\n\x0b\x0c\r\x85"])
    content = "\N{ZERO WIDTH SPACE}a b\x1f"
    assert evaluate(spark, text.strip, [padding + content + padding, padding]) == [
        content,
        "",
    ]


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="euro"):
        prices.parse_price("gia", "euro")
    with pytest.raises(ValueError, match="guess"):
        districts.find_district("diachi", "guess")
    with pytest.raises(TypeError):
        literal_array(["a", 1])


def test_derived_measures_propagate_nulls_and_avoid_division_by_zero(spark):
    rows = [(60.0, 0.0), (0.0, 0.0), (60.0, None), (66.0, 11.0)]
    derived = spark.createDataFrame(rows, "area double, beds double").select(
        measures.area_per_bedroom("area", "beds"),
        measures.ratio("area", "beds"),
        measures.clip_upper("beds", 4),
        measures.price_segment("beds"),
    )
    assert derived.collect() == [
        (0, None, 0, "Mass_Market"),
        (None, None, 0, "Mass_Market"),
        (None, None, None, None),
        (6, 6, 4, "Luxury_Segment"),
    ]


def test_row_hash_avoids_concatenation_collisions(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ('a","1":"b', None),
        ("a", "b"),
    ]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    assert df.select(row_hash(["x", "y"])).distinct().count() == len(rows)


def test_deterministic_samples_are_uniform_and_independent_across_salts(spark):
    a, b = (deterministic_uniform("id", salt, 42) for salt in "ab")
    ids = spark.range(100_000)
    low, high, mean, corr = ids.agg(F.min(a), F.max(a), avg(a), F.corr(a, b)).first()
    assert 0 <= low < high < 1
    assert (mean, corr) == pytest.approx((0.5, 0), abs=0.015)
