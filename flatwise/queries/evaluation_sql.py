"""DuckDB reference queries for the `evaluation` jobs."""

from flatwise.queries.sql_fragments import histogram_ctes

_RESIDUALS_CTES = """residuals AS (
    SELECT *, actual - predicted AS residual FROM past_predictions
    WHERE split IN ('train', 'test') AND isfinite(actual) AND isfinite(predicted)
), tested AS (FROM residuals WHERE split = 'test')"""

MODEL_ERRORS = f"""
WITH {_RESIDUALS_CTES}, errors AS (
    SELECT model_name, split, count(*) AS n, avg(abs(residual)) AS mae, avg(residual ** 2) AS mse,
        if(min(actual) < max(actual), 1 - mse / var_pop(actual), NULL) AS r2
    FROM residuals GROUP BY model_name, split
)
SELECT model_name, coalesce(train.n, 0) AS n_train, coalesce(test.n, 0) AS n_test,
    test.mae AS mae_test, test.mse AS mse_test, sqrt(test.mse) AS rmse_test, test.r2 AS r2_test,
    sqrt(train.mse) AS rmse_train, train.r2 AS r2_train,
    coalesce(train.r2 - test.r2 > 0.15, false) AS overfit
FROM (FROM errors WHERE split = 'train') train
FULL JOIN (FROM errors WHERE split = 'test') test USING (model_name)
"""

LEADERBOARD = f"""
WITH {_RESIDUALS_CTES}, errors AS (
    SELECT model_name, sqrt(avg(residual ** 2)) AS rmse_test, avg(abs(residual)) AS mae_test
    FROM tested GROUP BY model_name
)
SELECT model_name, row_number() OVER (ORDER BY rmse_test, model_name)::INT AS place, rmse_test,
    mae_test, place = 1 AS is_best, params AS best_params
FROM errors LEFT JOIN past_models USING (model_name)
"""

ACTUAL_AND_PREDICTED = f"""
WITH {_RESIDUALS_CTES}
SELECT case_id, model_name, actual, predicted, residual, exp(actual) - 1 AS actual_ty,
    exp(predicted) - 1 AS predicted_ty,
    min(least(actual, predicted)) OVER (PARTITION BY model_name) AS range_low,
    max(greatest(actual, predicted)) OVER (PARTITION BY model_name) AS range_high
FROM tested
"""

RESIDUAL_HISTOGRAMS = f"""
WITH {_RESIDUALS_CTES}, points AS (SELECT model_name AS name, residual AS x FROM tested), {histogram_ctes(30)}
SELECT * RENAME (name AS model_name) FROM histogram
"""

RESIDUALS_VS_PREDICTIONS = f"""
WITH {_RESIDUALS_CTES},
points AS (SELECT model_name AS name, predicted AS x, residual FROM tested), {histogram_ctes(30)}
SELECT name AS model_name, bin_no, count(*) AS n_rows, avg(x) AS mean_predicted,
    avg(residual) AS mean_residual, stddev_samp(residual) AS std_residual
FROM binned GROUP BY name, bin_no
"""
