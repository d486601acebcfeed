"""Monitor a saved price model's accuracy against the asking prices of later crawls."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log1p, trunc

from flatwise.functions.dates import utc_day
from flatwise.functions.prices import TY, parse_price
from flatwise.operators.table import filter_range, with_columns_no_pushdown
from flatwise.plans.training import VALID_PRICE_RANGE_TY


def compute_monthly_errors(feed: DataFrame, model: PipelineModel) -> DataFrame:
    """Compute a price model's error metrics by UTC month and district on deduplicated crawls.

    Only scored crawls with a timestamp and a price within `VALID_PRICE_RANGE_TY` are included.
    Errors are measured on ln(1 + price), except `mape`, which is a percentage of the price.
    `baseline_rmse` is the RMSE of always predicting the mean label.
    """
    normalizer, *scoring_stages = model.stages
    timestamped = feed.filter("crawled_at IS NOT NULL")
    with_price = with_columns_no_pushdown(
        timestamped, {"price": parse_price("gia", TY)}
    )
    listings = normalizer.transform(
        filter_range(with_price, "price", *VALID_PRICE_RANGE_TY)
    )
    crawls = (
        PipelineModel(scoring_stages)
        .transform(listings.withColumn("district", col("quan")))
        .filter("scored")
        .select(
            "crawl_id",
            trunc(utc_day("crawled_at"), "month").alias("crawl_month"),
            col("district").alias("quan"),
            log1p("price").alias("actual"),
            *("price", "predicted_log", "predicted_ty"),
        )
        .distinct()
    )
    metric_exprs = (
        "count(*) AS n_crawls",
        "avg(actual) AS mean_actual",
        "avg(predicted_log) AS mean_predicted",
        "avg(abs(actual - predicted_log)) AS mae",
        "sqrt(avg(pow(actual - predicted_log, 2))) AS rmse",
        "avg(100 * abs(price - predicted_ty) / price) AS mape",
        f"sqrt(avg(pow(actual - {scoring_stages[-1].get('mean_label')!r}d, 2))) AS baseline_rmse",
    )
    return crawls.groupBy("crawl_month", "quan").agg(*map(expr, metric_exprs))
