"""Tests for table operators, imputation, outliers, scalers and encoders on small DataFrames."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import lit

from flatwise.models.store import load_model, save_model
from flatwise.operators import extract, isolation_forest, outliers, table
from flatwise.operators.impute import Imputer, impute
from flatwise.operators.scale import Scaler
from flatwise.queries import preprocessing
from flatwise.schema import MEASURES
from tests.awkward_tables import HIGH_CODE_POINT_CHARS
from tests.support import assert_rows_equal, run_duckdb, to_tuples


def create_numeric_df(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "id long, x double")


def create_string_df(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "id long, x string")


def collect_column_by_id(df, name="x"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row["id"])]


def test_raw_numeric_strings_are_parsed_then_imputed(spark):
    raw_rows = [
        (0, "80m2", "50 triệu"),
        (1, "100.5 m2", "50,5 tr/m2"),
        (2, "60,5", "2 tỷ/m2"),
        (3, "", "25000 nghìn/m2"),
        (4, "N/A", None),
    ]
    parsed = extract.extract_listing_fields(
        spark.createDataFrame(raw_rows, ["id", "dientich", "gia"])
    )
    imputed = impute(parsed, {"dientich_m2": "mean", "gia_trieu": "mean"})
    assert collect_column_by_id(imputed, "dientich_m2") == pytest.approx(
        [80, 100.5, 60.5, 241 / 3, 241 / 3]
    )
    assert collect_column_by_id(imputed, "gia_trieu") == [50, 50.5, 2000, 25, 531.375]


def test_table_operators_handle_special_characters_in_column_names(spark):
    df = spark.createDataFrame([(1.0, "a"), (math.nan, None)], [" a.b ", "c`d"])
    renamed = table.rename_columns(df, {"c`d": "e f", "absent": "g"})
    assert renamed.columns == ["a.b", "e f"]
    assert table.drop_columns(renamed, ["a.b", "absent"]).columns == ["e f"]
    assert table.filter_range(renamed, "a.b", low=0).count() == 1
    assert table.drop_missing(renamed, ["a.b", "absent"]).count() == 1
    assert table.filter_values(renamed, "e f", ["a"], exclude=True).count() == 1


def test_extraction_skips_fields_without_source_column(spark):
    area_df = spark.createDataFrame([("80m2",)], "dientich string")
    assert extract.extract_listing_fields(area_df).collect() == [("80m2", 80.0)]


@pytest.mark.parametrize(
    ("strategy", "filled"),
    [
        ("mean", 4.0),
        ("median", 2.5),
        ("mode", 1.0),
        ("ffill", 10.0),
        ("constant", -1.0),
    ],
)
def test_imputes_null_nan_and_infinite_values(spark, strategy, filled):
    df = create_numeric_df(spark, 3.0, 2.0, 1.0, 10.0, None, math.nan, -math.inf)
    result = impute(df, {"x": strategy}, fill_value=-1, order_by="id")
    assert collect_column_by_id(result) == [3, 2, 1, 10, filled, filled, filled]


@pytest.mark.parametrize("strategy", ["mean", "median", "mode", "ffill", "constant"])
def test_impute_returns_null_when_no_fill_value_is_available(spark, strategy):
    result = impute(
        create_numeric_df(spark, None, math.nan), {"x": strategy}, order_by="id"
    )
    assert collect_column_by_id(result) == [None, None]


def test_string_mode_breaks_ties_by_lowest_code_point(spark):
    letter, emoji = HIGH_CODE_POINT_CHARS
    assert (
        collect_column_by_id(
            impute(create_string_df(spark, None, None, emoji, letter), {"x": "mode"})
        )[0]
        == letter
    )


def test_saved_imputer_preserves_dates_timestamps_and_decimals(spark, tmp_path):
    ts_literal = "'2024-02-29 23:30:00.000001'"
    values = (
        f"timestamp{ts_literal}",
        f"timestamp_ntz{ts_literal}",
        "date'2024-02-29'",
        "0.10bd",
        "true",
    )
    df = spark.range(2).selectExpr(
        *(f"if(id=0, {v}, NULL) c{n}" for n, v in enumerate(values))
    )
    imputer = Imputer(strategies=dict.fromkeys(df.columns, "mode")).fit(df)
    save_model(spark, imputer, str(tmp_path), "modes")
    imputed = load_model(spark, str(tmp_path), "modes").transform(df)
    assert imputed.dtypes == df.dtypes and imputed.distinct().count() == 1


def test_min_long_value_does_not_overflow(spark):
    df = spark.createDataFrame(
        list(enumerate([-(2**63), 0, 0, 0, 0])), "id long, x long"
    )
    assert collect_column_by_id(outliers.nullify_outliers(df, ["x"])) == [
        None,
        0,
        0,
        0,
        0,
    ]
    scaler = Scaler(columns=["x"], method="minmax").fit(df)
    assert collect_column_by_id(scaler.transform(df)) == [0, 1, 1, 1, 1]


def test_drop_affects_only_subsequent_strategies(spark):
    rows = [(1, None, 9.0), (2, "a", None), (3, "a", 1.0)]
    df = spark.createDataFrame(rows, "id long, key string, x double")
    assert collect_column_by_id(impute(df, {"x": "mean", "key": "drop"})) == [5, 1]
    assert collect_column_by_id(impute(df, {"key": "drop", "x": "mean"})) == [1, 1]
    assert collect_column_by_id(
        impute(df, {"x": "ffill", "key": "drop"}, order_by="id")
    ) == [9, 1]
    assert collect_column_by_id(
        impute(df, {"key": "drop", "x": "ffill"}, order_by="id")
    ) == [None, 1]


@pytest.mark.parametrize(
    "mistake",
    [
        lambda df: impute(df, {"x": "guess"}),
        lambda df: impute(df, {"x": "ffill"}),
        lambda df: outliers.nullify_outliers(df, ["x"], "isolation_forest"),
        lambda df: Scaler(columns=["x"], method="robust").fit(df),
    ],
)
def test_invalid_settings_raise_value_error(spark, mistake):
    with pytest.raises(ValueError):
        mistake(create_numeric_df(spark, 1.0, 2.0))


def test_iqr_filter_removes_outliers_and_keeps_missing_values(spark):
    result = outliers.remove_outliers(
        create_numeric_df(spark, 1.0, 2.0, 3.0, 10.0, None, math.inf), ["x"]
    )
    assert collect_column_by_id(result.kept) == [1, 2, 3, None, None]
    assert result.report.collect() == [("x", 1)]


def test_iqr_bounds_are_inclusive(spark):
    df = create_numeric_df(spark, 1.0, 2.0, 3.0, 4.0, 7.0)
    assert outliers.remove_outliers(df, ["x"]).kept.count() == 5


def test_z_scores_use_sample_standard_deviation(spark):
    df = create_numeric_df(spark, 1.0, 2.0, 3.0, 10.0)
    assert collect_column_by_id(outliers.nullify_outliers(df, ["x"], "z-score")) == [
        1,
        2,
        3,
        10,
    ]
    assert collect_column_by_id(
        outliers.nullify_outliers(df, ["x"], "z-score", 1.4)
    ) == [1, 2, 3, None]


def test_approximate_iqr_bounds_are_within_rank_error(spark, tables):
    for row in preprocessing.outliers_iqr_approx(spark, tables).collect():
        sql = f"SELECT {row.column_name} x FROM typed_listings WHERE isfinite(x)"
        values = run_duckdb(tables, sql)["x"].to_numpy()
        assert row.n_present == len(values)
        for p, estimate in ((0.25, row.q1), (0.75, row.q3)):
            assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1
        assert row.fence_high == row.q3 + 1.5 * (row.q3 - row.q1)
        assert (
            row.n_outliers
            == ((values < row.fence_low) | (values > row.fence_high)).sum()
        )


def test_vectorized_path_lengths_match_per_row_traversal():
    rng = np.random.default_rng(5)
    points = np.column_stack(
        [rng.normal(size=64), rng.integers(3, size=64), np.ones(64)]
    )
    tree = isolation_forest.grow_tree(points, 6, rng)

    def reference_path_length(point: np.ndarray) -> float:
        node, depth, node_points = 0, 0, points
        while depth < 6 and math.isfinite(tree["cut"][node]):
            feature = tree["feature"][node]
            threshold = tree["cut"][node]
            node_points = node_points[
                (node_points[:, feature] > threshold) == (point[feature] > threshold)
            ]
            node = 2 * node + 1 + int(point[feature] > threshold)
            depth = depth + 1
        return depth + isolation_forest.expected_path_length(len(node_points))

    assert isolation_forest.mean_path_length([tree], points).tolist() == list(
        map(reference_path_length, points)
    )


def test_isolation_forest_detects_multivariate_outliers(spark):
    rng = np.random.default_rng(6)
    centres = rng.choice([0.0, 10.0], 1000)
    rows = [
        (n, c + rng.normal(), c + rng.normal()) for n, c in enumerate(centres.tolist())
    ]
    rows += [(-1, -1.5, 11.5), (-2, 11.5, -1.5), (-3, None, math.nan)]
    df = spark.createDataFrame(rows, "id long, a double, b double")

    result = isolation_forest.detect_outliers(df, ["a", "b"], "id")
    outlier_ids = {row["id"] for row in result.scored.where("is_outlier").collect()}
    assert {-1, -2} <= outlier_ids and len(outlier_ids) == 51
    assert_rows_equal(result.kept, [row for row in rows if row[0] not in outlier_ids])
    repartitioned_result = isolation_forest.detect_outliers(
        df.repartition(3), ["a", "b"], "id"
    )
    assert_rows_equal(
        repartitioned_result.scored, to_tuples(result.scored), tolerance=0
    )


def test_isolation_forest_flags_extreme_listings(spark, medium_tables):
    scored = preprocessing.outliers_isolation_forest(spark, medium_tables).toPandas()
    listings = (
        run_duckdb(medium_tables, "FROM typed_listings")
        .to_pandas()
        .merge(scored, on="row_id")
    )
    values = listings[list(MEASURES)].replace([np.inf, -np.inf], np.nan)
    is_extreme = ((values - values.mean()).abs() > 6 * values.std()).sum(axis=1) >= 2
    assert is_extreme.any() and listings.is_outlier[is_extreme].mean() >= 0.9
    assert 0 < listings.score.min() < listings.score.median() < 0.5
    assert listings.is_outlier.equals(listings.score > listings.score.quantile(0.95))


@pytest.mark.parametrize("method", ["standard", "minmax"])
def test_scaling_is_invertible_and_maps_constant_columns_to_zero(spark, method):
    df = create_numeric_df(spark, 1.0, 2.0, 10.0, math.nan).withColumn("same", lit(0.1))
    scaler = Scaler(columns=["x", "same", "absent"], method=method).fit(df)
    scaled = scaler.transform(df)
    assert collect_column_by_id(scaled, "same") == [0, 0, 0, 0]
    assert collect_column_by_id(scaler.inverse_transform(scaled)) == pytest.approx(
        [1, 2, 10, None]
    )


def test_unseen_values_are_scaled_with_fitted_range(spark):
    scaler = Scaler(columns=["x"], method="minmax")
    unseen_df = create_numeric_df(spark, 15.0)
    assert collect_column_by_id(
        scaler.fit(create_numeric_df(spark, 0.0, 10.0)).transform(unseen_df)
    ) == [1.5]
    assert collect_column_by_id(
        scaler.fit(create_numeric_df(spark, 10.0, 10.0)).transform(unseen_df)
    ) == [5.0]


def test_pipelines_are_saved_in_native_spark_ml_format(spark, tmp_path):
    df = create_numeric_df(spark, 1.0, None, 4.0)
    stages = [
        Imputer(strategies={"x": "median"}),
        Scaler(columns=["x"], method="minmax"),
    ]
    fitted = Pipeline(stages=stages).fit(df)
    fitted.save(f"{tmp_path}/by_spark")
    save_model(spark, fitted, str(tmp_path), "by_store")
    loaded_by_store = load_model(spark, str(tmp_path), "by_spark")
    for model in (loaded_by_store, PipelineModel.load(f"{tmp_path}/by_store")):
        assert collect_column_by_id(model.transform(df)) == [0, 0.5, 1]
