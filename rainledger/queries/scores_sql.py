"""DuckDB reference SQL for the queries in `scores`."""

from rainledger.queries.shared_sql import (
    CATALOG,
    ENRICHED,
    SCORES,
    TEST_SCORES,
    drop_incomplete,
    season,
    with_split,
)

ERROR_AGGREGATES = "avg(abs(prediction - rainfall)) AS mae, sqrt(avg(pow(prediction - rainfall, 2))) AS rmse"

_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
_PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
_RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
_CLASSIFICATION_METRICS = f"""coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    {_PRECISION} AS rain_precision, {_RECALL} AS rain_recall, {_F1} AS f1"""


def confusion_matrix_aggs(
    actual: str = "rainfall > 1",
    announced: str = "prediction > 1",
    counted: str = "true",
) -> str:
    """Build SQL for the confusion matrix of `actual` versus predicted (`announced`) rain, filtered by `counted`."""
    return f"""count(*) FILTER ({counted} AND NOT {actual} AND NOT {announced}) AS tn,
        count(*) FILTER ({counted} AND NOT {actual} AND {announced}) AS fp,
        count(*) FILTER ({counted} AND {actual} AND NOT {announced}) AS fn,
        count(*) FILTER ({counted} AND {actual} AND {announced}) AS tp"""


def _r2(actual: str, predicted: str, split_filter: str) -> str:
    mse = f"avg(pow({predicted} - {actual}, 2)) FILTER ({split_filter})"
    return f"""CASE WHEN count(*) FILTER ({split_filter}) < 2 THEN NULL
        WHEN count(DISTINCT {actual}) FILTER ({split_filter}) = 1 THEN ({mse} = 0)::DOUBLE
        ELSE 1 - {mse} / var_pop({actual}) FILTER ({split_filter}) END"""


def _r2_gap(actual: str, predicted: str) -> str:
    return f"""{_r2(actual, predicted, "NOT is_test")} AS train_r2, {_r2(actual, predicted, "is_test")} AS test_r2,
        train_r2 - test_r2 AS gap"""


AMOUNT_METRICS = f"""
SELECT model_name, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
    avg(abs(prediction - rainfall)) FILTER (is_test) AS mae,
    sqrt(avg(pow(prediction - rainfall, 2)) FILTER (is_test)) AS rmse, {_r2_gap("rainfall", "prediction")}
FROM {SCORES} GROUP BY model_name"""

RAIN_DAY_METRICS = f"""
SELECT model_name, count(*) FILTER (is_test) AS n_test, {confusion_matrix_aggs(counted="is_test")},
    tp + fn AS actual_rain_days, tp + fp AS predicted_rain_days, {_CLASSIFICATION_METRICS},
    {_r2_gap("(rainfall > 1)::INT", "(prediction > 1)::INT")}
FROM {SCORES} GROUP BY model_name"""

THRESHOLD_SWEEP = f"""
SELECT model_name, threshold_mm, {confusion_matrix_aggs("rainfall > threshold_mm", "prediction > threshold_mm")}, {_CLASSIFICATION_METRICS}
FROM (SELECT *, unnest([0, 0.1, 0.5, 1, 2.5, 5, 10, 25])::DOUBLE AS threshold_mm FROM {TEST_SCORES})
GROUP BY model_name, threshold_mm"""

BEST_RAIN_CUTOFF = f"""
WITH candidates AS (
    SELECT model_name, prediction AS cutoff_mm, count(*) FILTER (rainfall > 1) OVER up_to AS fn,
        count(*) FILTER (rainfall > 1) OVER model - count(*) FILTER (rainfall > 1) OVER up_to AS tp,
        count(*) FILTER (rainfall <= 1) OVER model - count(*) FILTER (rainfall <= 1) OVER up_to AS fp
    FROM {SCORES} WHERE NOT is_test
    WINDOW model AS (PARTITION BY model_name), up_to AS (PARTITION BY model_name ORDER BY prediction)),
chosen AS (
    SELECT model_name, cutoff_mm, {_F1} AS train_f1 FROM candidates
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY train_f1 DESC, cutoff_mm) = 1)
SELECT model_name, cutoff_mm, train_f1, {_PRECISION} AS test_precision, {_RECALL} AS test_recall, {_F1} AS test_f1
FROM (SELECT model_name, cutoff_mm, train_f1, {confusion_matrix_aggs(announced="prediction > cutoff_mm")}
      FROM chosen LEFT JOIN {TEST_SCORES} USING (model_name) GROUP BY 1, 2, 3)"""

RAIN_ROC_AUC = f"""
SELECT model_name, count(*) FILTER (rainfall > 1) AS n_rain, count(*) FILTER (rainfall <= 1) AS n_dry,
    (sum(mid_rank) FILTER (rainfall > 1) - n_rain * (n_rain + 1) / 2) / nullif(n_rain * n_dry, 0) AS auc
FROM (SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank FROM {TEST_SCORES}
      WINDOW ranked AS (PARTITION BY model_name ORDER BY prediction))
GROUP BY model_name"""

PREDICTION_CALIBRATION = f"""
SELECT model_name, (10 * place // n + 1)::INT AS decile, count(*) AS n_rows, min(prediction) AS min_prediction,
    max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(rainfall) AS mean_rainfall,
    avg((rainfall > 1)::INT) AS rain_share
FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY prediction, row_no) - 1 AS place,
          count(*) OVER (PARTITION BY model_name) AS n
      FROM {TEST_SCORES})
GROUP BY 1, 2"""

ERROR_BY_STATE_SEASON = f"""
SELECT model_name, state, {season("date_of_record")} AS season, count(*) AS n_rows, {ERROR_AGGREGATES},
    avg(rainfall) AS mean_rainfall, avg(prediction) AS mean_prediction,
    count(*) FILTER (prediction > 1 AND rainfall <= 1) AS false_alarms,
    count(*) FILTER (prediction <= 1 AND rainfall > 1) AS misses
FROM {TEST_SCORES} LEFT JOIN {CATALOG} USING (station_name)
GROUP BY 1, 2, 3"""

COMPARE_MODELS = f"""
WITH kept AS (
    SELECT *, (prediction > 1) = (rainfall > 1) AS is_right, abs(prediction - rainfall) AS miss FROM {TEST_SCORES}
    QUALIFY row_number() OVER (PARTITION BY model_name, station_name, date_of_record ORDER BY row_no) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_days, avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right
FROM kept a JOIN kept b USING (station_name, date_of_record)
WHERE a.model_name < b.model_name GROUP BY 1, 2"""

WORST_STATIONS = f"""
WITH stations AS (
    SELECT model_name, station_name, count(*) AS n_rows, sum(miss * miss) AS squares
    FROM (SELECT *, (prediction::DECIMAL(18, 9) - rainfall::DECIMAL(18, 9))::DECIMAL(19, 9) AS miss FROM {TEST_SCORES})
    GROUP BY 1, 2)
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY squares DESC, station_name))::INT AS error_rank,
    station_name, n_rows, squares::DOUBLE AS squared_error, sqrt(squares::DOUBLE / n_rows) AS rmse,
    coalesce(squares::DOUBLE / nullif(sum(squares) OVER (PARTITION BY model_name), 0)::DOUBLE, 0) AS error_share
FROM stations QUALIFY error_rank <= 20"""

NAIVE_BASELINES = f"""
WITH days AS {with_split(drop_incomplete(ENRICHED))},
estimates AS (
    SELECT rainfall, (SELECT avg(rainfall) FROM days WHERE NOT is_test) AS global_mean,
        (SELECT avg(rainfall) FROM days WHERE NOT is_test AND station_name = test.station_name
            AND month(date_of_record) = month(test.date_of_record)) AS station_month_mean,
        (SELECT arg_min(rainfall, row_no) FROM days WHERE station_name = test.station_name
            AND date_of_record = test.date_of_record - 1) AS yesterday
    FROM days test WHERE is_test)""" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS baseline, count(*) AS n_test,
    count(*) FILTER ({name} IS NULL AND '{name}' <> 'global_mean') AS n_fallback, {ERROR_AGGREGATES}
FROM (SELECT *, coalesce({name}, global_mean) AS prediction FROM estimates)"""
    for name in ("global_mean", "station_month_mean", "yesterday")
)
