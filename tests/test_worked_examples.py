"""Test recipes and statistics on a few synthetic listings against hand-computed values."""

import math
from pathlib import Path

import pandas as pd
import pytest

from flatwise.operators.aliases import add_district_with_aliases
from flatwise.plans.cleaning import clean_listings
from flatwise.plans.exploration import write_report
from flatwise.plans.scaled import auto_preprocess
from flatwise.queries import evaluation, files, parsing, recipes, rows, statistics
from flatwise.queries.tables import OUTPUT_DIR_CONF_KEY, read
from flatwise.runtime import storage
from flatwise.runtime.session import session_settings
from tests.awkward_tables import write_table
from tests.support import assert_rows_equal

RAW_FIELDS = "listing_id gia dientich gia_m2 diachi phongngu tinhtrangbds tinhtrangnoithat giayto"
GO_VAP = "Quận Gò Vấp"
TAN_PHU = "Quận Tân Phú"
READY = "Đã bàn giao"
LATER = "Chưa bàn giao"
RAW_ROWS = [
    (
        1,
        "2 tỷ",
        "50 m2",
        "40 triệu/m2",
        GO_VAP,
        "2",
        READY,
        "Nội thất cao cấp",
        "Sổ hồng",
    ),
    (
        2,
        "3 tỷ- 60 m2",
        "600",
        None,
        "Quận 7",
        "3",
        LATER,
        "Nội thất đầy đủ",
        "Đang chờ sổ",
    ),
    (
        3,
        "4,8 tỷ",
        None,
        "60 triệu/m2",
        "nơi khác",
        None,
        None,
        "Hoàn thiện cơ bản",
        "Giấy tay",
    ),
    (
        4,
        "2 tỷ",
        "50 m2",
        "40 triệu/m2",
        GO_VAP,
        "2",
        READY,
        "Nội thất cao cấp",
        "Sổ hồng",
    ),
    (5, "4,5 tỷ", "100", None, TAN_PHU, "4", LATER, None, None),
    (6, "40 tỷ", "40", "1 tỷ/m2", TAN_PHU, "1", READY, "Bàn giao thô", "Sổ đỏ"),
    (7, "3,5 tỷ", "70", None, GO_VAP, None, None, "Nội thất đầy đủ", "Sổ hồng"),
]
TYPED_FIELDS = "row_id gia dientich_m2 phongngu phongtam quan"
TYPED_ROWS = [
    (1, 1.0, 20.0, 1.0, 1.0, " a"),
    (2, 2.0, 60.0, 2.0, 1.0, "b"),
    (3, 3.0, 80.0, 3.0, 2.0, "b"),
    (4, 10.0, 80.0, 0.0, None, "b"),
    (5, math.nan, None, None, None, None),
]
PREDICTION_ROWS = [
    ("test", 1.0, 2.0),
    ("test", 3.0, 2.0),
    ("test", 5.0, 8.0),
    ("train", 1.0, 1.0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked")
    tables = {
        "raw_listings": (RAW_FIELDS, RAW_ROWS, {"loai": "Chung cư", "phongtam": "1"}),
        "typed_listings": (TYPED_FIELDS, TYPED_ROWS, {"gia_m2": 0.05}),
        "past_predictions": (
            "split actual predicted",
            PREDICTION_ROWS,
            {"model_name": "m"},
        ),
    }
    for name, (fields, values, constants) in tables.items():
        records = [
            dict(zip(fields.split(), row), case_id=i, **constants)
            for i, row in enumerate(values)
        ]
        write_table(path / f"{name}.parquet", name, records)
    return str(path)


@pytest.fixture
def output(spark, tmp_path):
    with session_settings(spark, {OUTPUT_DIR_CONF_KEY: str(tmp_path)}):
        yield tmp_path


def read_output_table(path: Path) -> pd.DataFrame:
    pdf = pd.concat(map(pd.read_csv, path.glob("*.csv")))
    return pdf.set_index(pdf.columns[0]).sort_index()


PRICE_FILTER = "column_name = 'gia'"
# The prices 1, 2, 3 and 10 deviate from their mean by -3, -2, -1 and 6.
STD = math.sqrt(50 / 3)
SKEWNESS = 45 / 12.5**1.5
KURTOSIS = 348.5 / 12.5**2 - 3
EXAMPLES = {
    rows.select_by_type: ("row_id = 2", "size(array(* EXCEPT (row_id)))", [(9,)]),
    rows.strip_strings: ("row_id IN (1, 5)", "quan", [("a",), ("nan",)]),
    rows.inspect_extremes: (
        "true",
        "row_id, out_of_range, is_min, is_max",
        [(1, True, True, False), (3, False, False, True), (4, False, False, True)],
    ),
    rows.top_k: ("true", "row_id, gia", [(4, 10.0), (3, 3.0), (2, 2.0), (1, 1.0)]),
    rows.room_interactions: (
        "row_id IN (3, 4)",
        "tongphong, dientich_per_phong, tyle_ngu_tam",
        [(5.0, 20.0, 1.0), (None, 80.0, None)],
    ),
    rows.log_transform: ("row_id = 3", "log_gia, gia", [(math.log(4), 3.0)]),
    statistics.profile_columns: (
        "column_name = 'dientich'",
        "n_missing, n_distinct",
        [(1, 5)],
    ),
    statistics.describe_all: (
        PRICE_FILTER,
        "mean, std, q1, median, q3",
        [(4.0, STD, 1.75, 2.5, 4.75)],
    ),
    statistics.value_frequencies: (
        "column_name = 'quan' AND place = 1",
        "category, n_rows, cardinality",
        [("b", 3, 2)],
    ),
    statistics.profile_numeric: (
        PRICE_FILTER,
        "mode, skewness, kurtosis, skew_side",
        [(1.0, SKEWNESS, KURTOSIS, "right")],
    ),
    statistics.box_summary: (
        PRICE_FILTER,
        "whisker_low, whisker_high, n_above",
        [(1.0, 4.75, 1)],
    ),
    statistics.box_by_group: (
        "column_name = 'quan'",
        "place, category, median",
        [(1, " a", math.log(2)), (2, "b", math.log(4))],
    ),
    statistics.log_shape_report: (
        "measure = 'gia' AND n_rows > 0",
        "bin_no, skewness",
        [(0, SKEWNESS), (5, SKEWNESS), (11, SKEWNESS), (49, SKEWNESS)],
    ),
    evaluation.regression_metrics: (
        "true",
        "mae_test, mse_test, r2_test, rmse_train",
        [(5 / 3, 11 / 3, 1 - 11 / 8, 0.0)],
    ),
    evaluation.residuals_by_prediction: (
        "true",
        "bin_no, mean_residual, std_residual",
        [(0, 0.0, math.sqrt(2)), (29, -3.0, None)],
    ),
    parsing.repair_area_embedded: ("repaired", "listing_id, dientich_m2", [(2, 60.0)]),
    parsing.impute_from_identity: (
        "listing_id IN (2, 3, 5)",
        "gia_m2, dientich_m2",
        [(0.05, 60.0), (0.06, 80.0)],
    ),
}


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_values(spark, folder, query):
    condition, columns, expected = EXAMPLES[query]
    assert_rows_equal(
        query(spark, folder).where(condition).selectExpr(*columns.split(", ")), expected
    )


def test_rerun_overwrites_clean_table_at_fixed_path(spark, folder, output):
    # Listings 2 and 3 have no plausible area; listing 6's unit price exceeds the IQR fence of 0.065.
    for _ in range(2):
        recipes.clean_listings(spark, folder)
    clean_pdf = read_output_table(output / "clean_listings/clean.csv")
    assert list(clean_pdf.gia.items()) == [(1, 2), (4, 2), (5, 4.5), (7, 3.5)]


def test_scaled_recipe_writes_scaled_clean_and_audit_tables(spark, folder, output):
    # After deduplication the upper quartile is 0.2875, and listing 6 still exceeds the IQR fence.
    recipes.clean_listings_scaled(spark, folder)
    scaled_pdf = read_output_table(output / "clean_listings_scaled/scaled.csv")
    assert scaled_pdf.gia.to_dict() == pytest.approx({1: 0, 5: 1, 7: 0.6})
    assert scaled_pdf.dientich_m2.tolist() == pytest.approx([0, 1, 0.4])
    assert scaled_pdf.quan.tolist() == [0, 1, 0]
    assert read_output_table(
        output / "clean_listings_scaled/clean.csv"
    ).gia.tolist() == [2, 4.5, 3.5]
    assert (
        read_output_table(output / "clean_listings_scaled/audit.csv").n_rows[
            "removed_repost"
        ]
        == 1
    )


def test_unresolved_addresses_are_exported(spark, folder, output):
    files.export_unresolved_addresses(spark, folder)
    exported_pdf = read_output_table(
        output / "export_unresolved_addresses/addresses.csv"
    )
    assert exported_pdf.diachi.to_dict() == {3: "nơi khác"}


def test_auto_preprocess_transforms_columns_by_data_type(spark):
    input_rows = [(1.0, "b"), (1.0, None), (3.0, "b"), (3.0, "a"), (99.0, "c")]
    actual_df = auto_preprocess(
        spark.createDataFrame(input_rows, "x double, kind string")
    )
    assert_rows_equal(actual_df, [(-1.0, 1), (-1.0, 1), (1.0, 1), (1.0, 0)])


@pytest.mark.parametrize(
    "local_rows", [storage.LOCAL_ROWS, 0], ids=["in the plan", "by join"]
)
def test_duplicate_custom_aliases_resolve_to_lowest_phrase_no(
    spark, monkeypatch, local_rows
):
    monkeypatch.setattr(storage, "LOCAL_ROWS", local_rows)
    custom_aliases = [
        (9, "sky tower", "Later"),
        (2, "sky tower", "Earlier"),
        (5, "gò vấp", "Replaced"),
    ]
    aliases_df = spark.createDataFrame(
        custom_aliases, "phrase_no long, phrase string, district string"
    )
    addresses_df = spark.createDataFrame(
        [("1 A, Sky Tower",), ("2 B, Gò Vấp",)], "diachi string"
    )
    actual_df = add_district_with_aliases(addresses_df, aliases_df).select("quan")
    assert_rows_equal(actual_df, [("Earlier",), ("Replaced",)])


def test_report_reads_input_once(spark, folder, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    listings_df = read(spark, folder, "typed_listings")
    write_report(listings_df.mapInArrow(count_rows, listings_df.schema), str(tmp_path))
    assert rows_read.value == len(TYPED_ROWS)
