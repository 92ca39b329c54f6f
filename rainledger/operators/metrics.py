"""Model evaluation metrics over rows with `rainfall`, `prediction` and `is_test` columns.

Most functions return aggregate expressions keyed by column name, so `measure` can compute any combination
of them in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.exact import exact_mean, exact_square
from rainledger.functions.statistics import (
    mean_absolute_error,
    r_squared,
    safe_divide,
    root_mean_squared_error,
    total,
    has_multiple_values,
)
from rainledger.functions.weather import RAIN_DAY_THRESHOLD_MM, is_rain, rain_flag
from rainledger.operators.rows import alias_columns

Aggregates = dict[str, Column]


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Return the rows that have both an observed value and a prediction."""
    return scored.dropna(subset=["rainfall", "prediction"])


def held_out(scored: DataFrame) -> DataFrame:
    """Return the valid rows of the test set."""
    return filter_valid_scores(scored).filter("is_test")


def measure(
    scored: DataFrame,
    aggregates: Mapping[str, Column],
    group_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Compute the aggregates over the valid rows, either globally or per group."""
    return (
        filter_valid_scores(scored).groupBy(*group_by).agg(*alias_columns(aggregates))
    )


def error() -> Column:
    """Return predicted minus observed rainfall, in millimetres."""
    return F.col("prediction") - F.col("rainfall")


def _when_test(value: Column) -> Column:
    return F.when(F.col("is_test"), value)


def _when_train(value: Column) -> Column:
    return F.when(~F.col("is_test"), value)


def split_sizes() -> Aggregates:
    """Return the row counts of the training and test sets."""
    return {"n_train": F.count_if(~F.col("is_test")), "n_test": F.count_if("is_test")}


def baseline_metrics() -> Aggregates:
    """Return the test rainfall variance and the test RMSE of always predicting the training mean.

    The sums are exact, so models evaluated on the same rows get an identical baseline.
    """
    rainfall = F.col("rainfall")
    test_mean = exact_mean(_when_test(rainfall))
    mean_square = exact_mean(_when_test(exact_square(rainfall)))
    variance = F.abs(mean_square - test_mean * test_mean) * has_multiple_values(
        _when_test(rainfall)
    ).cast("int")
    bias = exact_mean(_when_train(rainfall)) - test_mean
    return {"test_variance": variance, "baseline_rmse": F.sqrt(variance + bias * bias)}


def error_metrics() -> Aggregates:
    """Return the MAE and RMSE on the test set."""
    return {
        "mae": mean_absolute_error(_when_test(error())),
        "rmse": root_mean_squared_error(_when_test(error())),
    }


def _r2_by_split(actual: Column, predicted: Column) -> Aggregates:
    train_r2 = r_squared(_when_train(actual), predicted)
    test_r2 = r_squared(_when_test(actual), predicted)
    return {"train_r2": train_r2, "test_r2": test_r2, "gap": train_r2 - test_r2}


def r2_gap() -> Aggregates:
    """Return R-squared of rainfall amounts per split, and the train-minus-test gap, which indicates overfitting."""
    return _r2_by_split(F.col("rainfall"), F.col("prediction"))


def binary_r2_gap(threshold: float = RAIN_DAY_THRESHOLD_MM) -> Aggregates:
    """Return the `r2_gap` metrics for binary rain flags instead of amounts."""
    return _r2_by_split(
        rain_flag(F.col("rainfall"), threshold),
        rain_flag(F.col("prediction"), threshold),
    )


def confusion_matrix_aggs(
    observed: Column, announced: Column, weight: Column | int = 1
) -> Aggregates:
    """Return confusion matrix counts for observed and predicted (`announced`) rain, with rain as the positive class.

    Each row counts `weight` times. Rows where `observed` is null are ignored.
    """
    conditions = {
        "tn": ~observed & ~announced,
        "fp": ~observed & announced,
        "fn": observed & ~announced,
        "tp": observed & announced,
    }
    return {
        name: total(F.when(condition, weight)) for name, condition in conditions.items()
    }


def confusion_counts(threshold: float = RAIN_DAY_THRESHOLD_MM) -> Aggregates:
    """Return test set confusion matrix counts, applying the same threshold to observations and predictions."""
    return confusion_matrix_aggs(
        _when_test(is_rain(F.col("rainfall"), threshold)),
        is_rain(F.col("prediction"), threshold),
    )


def classification_metrics(
    tn: Column, fp: Column, fn: Column, tp: Column
) -> dict[str, Column]:
    """Return accuracy and the rain class's precision, recall and F1. A zero denominator gives 0."""
    return {
        "accuracy": safe_divide(tp + tn, tn + fp + fn + tp),
        "rain_precision": safe_divide(tp, tp + fp),
        "rain_recall": safe_divide(tp, tp + fn),
        "f1": f1_score(fp, fn, tp),
    }


def f1_score(fp: Column, fn: Column, tp: Column) -> Column:
    """Return F1 for the rain class only. Spark's built-in evaluator would average over both classes."""
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def amount_metrics() -> Aggregates:
    """Return regression metrics for rainfall amounts."""
    return split_sizes() | baseline_metrics() | error_metrics() | r2_gap()


def rain_day_metrics(threshold: float = RAIN_DAY_THRESHOLD_MM) -> Aggregates:
    """Return classification metrics for rain days versus dry days."""
    confusion_aggs = confusion_counts(threshold)
    return {
        "n_test": F.count_if("is_test"),
        **confusion_aggs,
        "actual_rain_days": confusion_aggs["tp"] + confusion_aggs["fn"],
        "predicted_rain_days": confusion_aggs["tp"] + confusion_aggs["fp"],
        **classification_metrics(**confusion_aggs),
        **binary_r2_gap(threshold),
    }


def monthly_metrics(
    scored: DataFrame, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Compute test errors and confusion matrix counts per model and calendar month. Supports streaming."""
    aggregates = {
        "n_rows": F.count("*"),
        **error_metrics(),
        **confusion_counts(threshold),
    }
    month_start = F.trunc("date_of_record", "month").alias("month_start")
    return measure(scored.filter("is_test"), aggregates, ["model_name", month_start])
