"""Exploratory analysis of parsed listings: price floors, derived columns and statistics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, log1p

from flatwise.functions.categories import direction_side
from flatwise.functions.measures import area_per_bedroom, clip_upper, price_segment
from flatwise.functions.prices import TRIEU_PER_TY
from flatwise.operators.table import (
    existing_columns,
    create_local_df,
    melt_numeric,
    nonfinite_to_null,
)
from flatwise.runtime.parallel import run_concurrently
from flatwise.runtime.storage import cached, materialize_summary
from flatwise.schema import CATEGORIES, MEASURES, ROOM_COLUMNS
from flatwise.sources.sinks import write_csv
from flatwise.stats import correlation, frequencies, hypothesis, profile, shape
from flatwise.stats.series import Part, Series, SeriesSummary
from flatwise.stats.shape import BY_COLUMN, BY_LEVEL

# Listings priced below these floors are deposits, rents or typos rather than sales.
UNIT_PRICE_FLOOR_TRIEU = 10.0
PRICE_FLOOR_TY = 0.8

MAX_BEDROOMS = 4.0
MAX_BATHROOMS = 3.0

TARGET = "log_gia"
GROUPINGS = ("phan_khuc", *CATEGORIES)
OVERLAPPING_FEATURES = ("dientich_m2", "gia_m2", *ROOM_COLUMNS)
TREND_FEATURES = (
    "dientich_m2",
    "gia_m2_trieu",
    "log_gia_m2_trieu",
    "phongngu_clipped",
    "dt_per_pn",
    "phongtam_clipped",
)
_PRICE_COLUMNS = ("gia", "log_gia", "gia_m2_trieu", "log_gia_m2_trieu")
_PROFILED_COLUMNS = ("gia_m2_trieu", "gia", *ROOM_COLUMNS)
_PROFILE_BINS = 30
_DISTRIBUTION_BINS = 50


def _meets_unit_price_floor() -> Column:
    unit_price_trieu = f"gia_m2 * {TRIEU_PER_TY}d"
    return expr(
        f"{unit_price_trieu} >= {UNIT_PRICE_FLOOR_TRIEU}d AND {unit_price_trieu} < double('inf')"
    )


def _meets_price_floor() -> Column:
    return expr(f"gia >= {PRICE_FLOOR_TY}d AND gia < double('inf')")


def _with_analysis_columns(listings: DataFrame) -> DataFrame:
    unit_price_trieu = col("gia_m2") * TRIEU_PER_TY
    return nonfinite_to_null(listings, ["dientich_m2", *ROOM_COLUMNS]).withColumns(
        {
            "gia_m2_trieu": unit_price_trieu,
            "log_gia_m2_trieu": log1p(unit_price_trieu),
            "log_gia": log1p("gia"),
            "phan_khuc": price_segment("gia"),
            "phongngu_clipped": clip_upper("phongngu", MAX_BEDROOMS),
            "phongtam_clipped": clip_upper("phongtam", MAX_BATHROOMS),
            "dt_per_pn": area_per_bedroom("dientich_m2", "phongngu"),
        }
    )


def build_analysis_table(listings: DataFrame) -> DataFrame:
    """Keep listings that meet both price floors and add log prices, segment and room features."""
    return _with_analysis_columns(
        listings.filter(_meets_unit_price_floor() & _meets_price_floor())
    )


def log_shape_report(
    analysis_df: DataFrame, bins: int = _DISTRIBUTION_BINS
) -> DataFrame:
    """Return histograms, skewness and kurtosis for raw and log-transformed price and unit price."""
    values = melt_numeric(analysis_df, _PRICE_COLUMNS)
    return _format_histograms(shape.histogram(values, bins=bins, with_moments=True))


def _format_histograms(histograms: DataFrame) -> DataFrame:
    return histograms.withColumnRenamed("column_name", "measure").drop("bin_high")


def _summarise(listings: DataFrame) -> SeriesSummary:
    """Compute summary statistics for every series in the report.

    Each price column is profiled just before its floor is applied, to show what gets filtered out.
    """
    unit_price_filter = _meets_unit_price_floor()
    sales_series = partial(Series, where=unit_price_filter & _meets_price_floor())
    prices = [
        Series("gia_m2_trieu", "gia_m2_trieu"),
        Series("gia", "gia", unit_price_filter),
    ]
    profiled = [*prices, *(sales_series(name, name) for name in ROOM_COLUMNS)]
    return SeriesSummary(
        _with_analysis_columns(listings),
        profiled=Part(profiled, boxes=True, bins=_PROFILE_BINS, densities=True),
        forms=Part(
            [sales_series(name, name) for name in _PRICE_COLUMNS],
            bins=_DISTRIBUTION_BINS,
        ),
        levels=Part(
            [sales_series(name, TARGET, category=name) for name in GROUPINGS],
            boxes=True,
        ),
        space=Part([sales_series("dt_per_pn", "dt_per_pn")], quartiles=True),
        corners=Part(
            [sales_series("cangoc", TARGET, category=hypothesis.corner_flag())],
            quartiles=True,
        ),
        sides=Part(
            [
                sales_series(
                    "huongbancong", TARGET, category=direction_side("huongbancong")
                )
            ]
        ),
    )


def _build_floor_report(profiled: DataFrame) -> DataFrame:
    """Report how many rows each price floor removes, using the profiled columns' row counts."""
    row_counts = dict(profiled.select("column_name", "n_rows").collect())
    n_read, n_valid_unit_price, n_retained = (
        row_counts.get(name, 0) for name in _PROFILED_COLUMNS[:3]
    )
    step_counts = {
        "read": n_read,
        "removed_unit_price_floor": n_read - n_valid_unit_price,
        "removed_price_floor": n_valid_unit_price - n_retained,
        "kept": n_retained,
    }
    return create_local_df(
        profiled.sparkSession, step_counts.items(), "measure string, n_rows long"
    )


def prepare_report_tables(listings: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Compute shared statistics and return a builder function for each report table, by name.

    The full report takes six passes over the listings, plus up to three more if a quartile
    depends on values that differ only in their least significant digits.
    """
    analysis_df = build_analysis_table(listings)
    # Run this pass alone: concurrent jobs on a cold cache would each read the input.
    feature_correlations = correlation.Correlations(analysis_df, OVERLAPPING_FEATURES)
    tasks = [
        partial(_summarise, listings),
        lambda: materialize_summary(
            correlation.sums_with_target(analysis_df, TREND_FEATURES, TARGET)
        ),
    ]
    summary, sums = run_concurrently(listings.sparkSession, tasks)
    moments = summary.moments
    quartiles = summary.quartiles
    points = summary.points
    counts = moments("levels").selectExpr("column_name", "category AS value", "n_rows")
    is_segment = col("column_name") == "phan_khuc"
    return {
        "profile_numeric": lambda: profile.profile_of(
            summary.values("profiled"),
            _PROFILED_COLUMNS,
            moments("profiled"),
            quartiles("profiled"),
        ),
        "box_by_group": lambda: shape.rank_by_median(
            shape.box_summary_from_points(
                points("levels").dropna(), quartiles("levels"), BY_LEVEL
            )
        ),
        "box_summary": lambda: shape.box_summary_from_points(
            points("profiled"), quartiles("profiled"), BY_COLUMN
        ),
        "numeric_histograms": lambda: shape.histogram_from_points(
            points("profiled"), moments("profiled"), BY_COLUMN, _PROFILE_BINS
        ),
        "density_curves": lambda: shape.density_curve_from_points(
            points("profiled"), moments("profiled"), BY_COLUMN
        ),
        "log_shape_report": lambda: _format_histograms(
            shape.histogram_from_points(
                points("forms"), moments("forms"), BY_COLUMN, _DISTRIBUTION_BINS, True
            )
        ),
        "value_frequencies": lambda: frequencies.frequencies_of(
            counts.filter(~is_segment)
        ),
        "segment_shares": lambda: frequencies.frequencies_of(counts.filter(is_segment)),
        "anova_oneway": lambda: hypothesis.anova_of(moments("levels")),
        "area_per_bedroom": lambda: profile.description_of(
            ["dt_per_pn"], moments("space"), quartiles("space")
        ),
        "corner_premium_test": lambda: hypothesis.corner_premium_of(
            moments("corners"), quartiles("corners")
        ),
        "direction_premium_test": lambda: hypothesis.direction_premium_of(
            moments("sides")
        ),
        "target_correlations": lambda: correlation.target_correlations_of(sums),
        "trend_lines": lambda: correlation.trend_lines_of(sums).coalesce(1),
        "correlation_matrix": feature_correlations.pairs,
        "variance_inflation": feature_correlations.inflation,
        "floors": lambda: _build_floor_report(moments("profiled")).coalesce(1),
    }


def write_report(listings: DataFrame, report_dir: str) -> None:
    """Write each report table to `report_dir` as `<name>.csv`.

    `listings` is read once into Spark's columnar cache, which serves all subsequent passes.
    """

    def write_table(name: str, build_table: Callable[[], DataFrame]) -> None:
        write_csv(build_table(), f"{report_dir}/{name}.csv")

    with cached(
        listings.select(*existing_columns(listings, (*MEASURES, *CATEGORIES)))
    ) as cached_df:
        write_tasks = (
            partial(write_table, *table)
            for table in prepare_report_tables(cached_df).items()
        )
        run_concurrently(listings.sparkSession, write_tasks)
