"""Test statistics that have no SQL reference against brute-force NumPy implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from flatwise.operators.table import melt_numeric
from flatwise.plans import exploration
from flatwise.queries import statistics
from flatwise.queries.sql_fragments import SALES_CTES
from flatwise.stats import shape
from tests.support import assert_rows_equal, run_duckdb


@pytest.fixture(scope="module")
def sales(tables) -> pd.DataFrame:
    return run_duckdb(tables, f"WITH {SALES_CTES} FROM sales").to_pandas()


def beta_cdf(x: float, a: float, b: float) -> float:
    """Evaluate the beta CDF by summing its power series."""
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_cdf(1 - x, b, a)
    steps = np.arange(200_000)
    series = 1 + np.cumprod(x * (a + b + steps) / (a + 1 + steps)).sum()
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a * series


def welch_t_test(a: pd.Series, b: pd.Series) -> tuple[float, float, float]:
    se_sq_a = a.var() / len(a)
    se_sq_b = b.var() / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(se_sq_a + se_sq_b)
    dof = (se_sq_a + se_sq_b) ** 2 / (
        se_sq_a**2 / (len(a) - 1) + se_sq_b**2 / (len(b) - 1)
    )
    tail = beta_cdf(dof / (dof + t * t), dof / 2, 0.5) / 2
    return t, dof, tail if t > 0 else 1 - tail


def test_anova(spark, tables, sales):
    expected = []
    for name in exploration.GROUPINGS:
        valid_sales = sales.dropna(subset=name)
        means = valid_sales.groupby(name).log_gia.transform("mean")
        k = valid_sales[name].nunique()
        n = len(valid_sales)
        ss_between = ((means - means.mean()) ** 2).sum()
        ss_within = ((valid_sales.log_gia - means) ** 2).sum()
        p = beta_cdf(ss_within / (ss_within + ss_between), (n - k) / 2, (k - 1) / 2)
        significance = "strong" if p < 0.001 else "weak" if p < 0.05 else "none"
        expected.append(
            (name, k, n, ss_between / (k - 1) / (ss_within / (n - k)), p, significance)
        )
    assert_rows_equal(statistics.anova_oneway(spark, tables), expected, tolerance=1e-7)


def test_corner_premium(spark, tables, sales):
    corner_flag = sales.cangoc.fillna("KXĐ")
    corner = sales.log_gia[corner_flag == "Phải"]
    unknown = sales.log_gia[corner_flag == "KXĐ"]
    premium_pct = 100 * (math.expm1(corner.median()) / math.expm1(unknown.median()) - 1)
    t, dof, p = welch_t_test(corner, unknown)
    unknown_pct = 100 * len(unknown) / len(sales)
    expected = (
        len(corner),
        len(unknown),
        unknown_pct,
        premium_pct,
        t,
        dof,
        p,
        bool(p < 0.05 and premium_pct > 0),
    )
    assert_rows_equal(
        statistics.corner_premium_test(spark, tables), [expected], tolerance=1e-7
    )


def test_direction_premium(spark, tables, sales):
    direction = sales.huongbancong.str.strip()
    cool = sales.log_gia[direction.isin(["Đông", "Nam", "Đông Nam"])]
    sunny = sales.log_gia[direction.isin(["Tây", "Bắc", "Tây Bắc", "Tây Nam"])]
    t, dof, p = welch_t_test(cool, sunny)
    expected = (
        len(cool),
        len(sunny),
        cool.mean(),
        sunny.mean(),
        t,
        dof,
        p,
        bool(p < 0.05),
    )
    assert_rows_equal(
        statistics.direction_premium_test(spark, tables), [expected], tolerance=1e-7
    )


def compute_vif_by_regression(features: pd.DataFrame) -> list[tuple]:
    rows = []
    for name, y in features.astype(float).items():
        predictors = (
            features.drop(columns=name).astype(float).assign(intercept=1.0).to_numpy()
        )
        if y.nunique() < 2:
            rows.append((name, None, "constant"))
            continue
        unexplained_ratio = (
            y - predictors @ np.linalg.lstsq(predictors, y)[0]
        ).var() / y.var()
        if unexplained_ratio < 1e-9:
            rows.append((name, None, "collinear"))
            continue
        vif = 1 / unexplained_ratio
        rows.append(
            (name, vif, "severe" if vif > 10 else "warning" if vif > 5 else "ok")
        )
    return rows


def test_variance_inflation(spark, tables, sales):
    expected = compute_vif_by_regression(
        sales[list(exploration.OVERLAPPING_FEATURES)].dropna()
    )
    assert_rows_equal(statistics.variance_inflation(spark, tables), expected)


def test_variance_inflation_with_collinear_and_constant_features(spark, small_tables):
    sql = "SELECT * EXCLUDE (sample_id, gia) FROM model_rows"
    expected = compute_vif_by_regression(run_duckdb(small_tables, sql).to_pandas())
    assert ("tongphong", None, "collinear") in expected
    assert_rows_equal(statistics.variance_inflation_wide(spark, small_tables), expected)


def assert_exact_density(curve: pd.DataFrame, values: np.ndarray) -> None:
    curve = curve.sort_values("point_no")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min(), values.max(), 200)
    kernels = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert curve.point_no.tolist() == list(range(200))
    assert curve.x.to_numpy() == pytest.approx(x)
    assert curve.bandwidth.to_numpy() == pytest.approx(bandwidth)
    assert curve.density.to_numpy() == pytest.approx(
        expected, abs=1e-4 * expected.max()
    )


def test_density_curves(spark, tables):
    curves = statistics.density_curves(spark, tables).toPandas().groupby("column_name")
    assert len(curves) == 5
    for name, curve in curves:
        sql = f"SELECT {name} x FROM typed_listings WHERE isfinite(x)"
        assert_exact_density(curve, run_duckdb(tables, sql)["x"].to_numpy())


def test_density_with_bandwidth_far_below_grid_spacing(spark):
    values = np.append(np.random.default_rng(7).normal(size=20_000), [-1e4, 3e4])
    df = spark.createDataFrame(pd.DataFrame({"x": values, "same": 1.0}))
    assert_exact_density(
        shape.density_curve(melt_numeric(df, df.columns)).toPandas(), values
    )


def test_histogram_includes_upper_edge_and_centers_constant_column(spark):
    df = spark.createDataFrame([(x, 5) for x in (1, 2, 3, 10)], "x int, same int")
    histogram_df = shape.histogram(melt_numeric(df, df.columns), bins=3)
    counts = [
        row.n_rows for row in histogram_df.orderBy("column_name", "bin_no").collect()
    ]
    assert counts == [0, 4, 0, 3, 0, 1]


def test_approx_distinct_counts(spark, tables):
    listings = run_duckdb(tables, "FROM raw_listings").to_pandas()
    profiles = statistics.profile_columns_approx(spark, tables).collect()
    assert [row.column_name for row in profiles] == list(listings)
    for name, n_rows, n_missing, estimate in profiles:
        assert (n_rows, n_missing) == (len(listings), listings[name].isna().sum())
        assert estimate == pytest.approx(listings[name].nunique(), rel=0.05)


def test_approx_quartiles_by_district(spark, tables, sales):
    quartile_rows = statistics.group_quartiles_approx(spark, tables).collect()
    assert {
        row.quan: row.n_rows for row in quartile_rows
    } == sales.quan.value_counts().to_dict()
    for district, n, *estimates in quartile_rows:
        values = sales.gia_m2[sales.quan == district]
        for p, estimate in zip((0.25, 0.5, 0.75), estimates):
            assert (values < estimate).sum() <= (p + 0.001) * n + 1
            assert (values <= estimate).sum() >= (p - 0.001) * n - 1
