"""Evaluate a model's rain/dry classification performance across thresholds.

The score log may be heavily skewed towards one model, so no model's rows are sorted in a single task: see `ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.weather import RAIN_DAY_THRESHOLD_MM, is_rain, rain_flag
from rainledger.operators.metrics import (
    classification_metrics,
    confusion_matrix_aggs,
    f1_score,
    held_out,
    filter_valid_scores,
)
from rainledger.operators.ranking import add_group_row_number, add_running_totals
from rainledger.operators.rows import alias_columns

SWEEP_THRESHOLDS_MM = (0.0, 0.1, 0.5, 1.0, 2.5, 5.0, 10.0, 25.0)


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS_MM
) -> DataFrame:
    """Compute each model's test-set confusion matrix and classification metrics at each threshold.

    Rows are pre-aggregated by how many thresholds each amount exceeds, so only those counts are exploded.
    """
    sorted_thresholds = sorted({float(threshold) for threshold in thresholds})

    def count_exceeded_thresholds(column: str) -> Column:
        return sum(
            rain_flag(F.col(column), threshold) for threshold in sorted_thresholds
        ).alias(f"{column}_level")

    level = F.col("level")
    confusion_aggs = confusion_matrix_aggs(
        F.col("rainfall_level") > level,
        F.col("prediction_level") > level,
        F.col("count"),
    )
    return (
        held_out(scored)
        .groupBy(
            "model_name",
            count_exceeded_thresholds("rainfall"),
            count_exceeded_thresholds("prediction"),
        )
        .count()
        .select(
            "*", F.posexplode(F.lit(sorted_thresholds)).alias("level", "threshold_mm")
        )
        .groupBy("model_name", "threshold_mm")
        .agg(*alias_columns(confusion_aggs | classification_metrics(**confusion_aggs)))
    )


def _cumulative_counts_by_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    """Count `rain` and `dry` days per model and distinct prediction, with running and overall totals."""
    is_rain_day = is_rain(F.col("rainfall"), threshold)
    counts = scored.groupBy("model_name", "prediction").agg(
        F.count_if(is_rain_day).alias("rain"), F.count_if(~is_rain_day).alias("dry")
    )
    return add_running_totals(counts, "model_name", "prediction", ["rain", "dry"])


def rain_roc_auc(
    scored: DataFrame, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Compute exact ROC AUC per model: the fraction of (rain, dry) test pairs ranked correctly. Ties count as half."""
    n_dry_ranked_lower = F.col("dry_so_far") - F.col("dry") / 2
    n_pairs = F.sum("rain").cast("double") * F.sum("dry")
    return (
        _cumulative_counts_by_prediction(held_out(scored), threshold)
        .groupBy("model_name")
        .agg(
            F.sum("rain").alias("n_rain"),
            F.sum("dry").alias("n_dry"),
            F.try_divide(F.sum(F.col("rain") * n_dry_ranked_lower), n_pairs).alias(
                "auc"
            ),
        )
    )


def find_best_rain_cutoff(
    scored: DataFrame, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Find the prediction cutoff that maximises each model's training F1, and evaluate it on the test set.

    Every distinct training prediction is a candidate, and ties are broken by the lowest cutoff.
    """
    false_negatives = F.col("rain_so_far")
    train_f1 = f1_score(
        fp=F.col("dry_total") - F.col("dry_so_far"),
        fn=false_negatives,
        tp=F.col("rain_total") - false_negatives,
    )
    best_cutoffs = (
        _cumulative_counts_by_prediction(
            filter_valid_scores(scored).filter(~F.col("is_test")), threshold
        )
        .groupBy("model_name")
        .agg(
            F.min_by("prediction", F.struct(-train_f1, "prediction")).alias(
                "cutoff_mm"
            ),
            F.max(train_f1).alias("train_f1"),
        )
    )
    confusion_aggs = confusion_matrix_aggs(
        is_rain(F.col("rainfall"), threshold),
        is_rain(F.col("prediction"), F.col("cutoff_mm")),
    )
    test_metrics = classification_metrics(**confusion_aggs)
    # A null placeholder row per model keeps models with no test rows without affecting the confusion matrix. An outer
    # join would do the same, but Spark could then neither broadcast the cutoffs nor split a skewed partition.
    placeholders = scored.select("model_name").distinct()
    test_scores = (
        held_out(scored)
        .select("model_name", "rainfall", "prediction")
        .unionByName(placeholders, True)
    )
    return (
        test_scores.join(best_cutoffs, "model_name")
        .groupBy(*best_cutoffs.columns)
        .agg(
            test_metrics["rain_precision"].alias("test_precision"),
            test_metrics["rain_recall"].alias("test_recall"),
            test_metrics["f1"].alias("test_f1"),
        )
    )


def prediction_calibration(
    scored: DataFrame, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Compare predicted and observed rainfall in exact deciles of each model's test predictions."""
    test_scores = held_out(scored).select(
        "model_name", "row_no", "prediction", "rainfall"
    )
    decile = F.expr("10 * position DIV group_size + 1").cast("int")
    return (
        add_group_row_number(test_scores, "model_name", ["prediction", "row_no"])
        .groupBy("model_name", decile.alias("decile"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("rainfall").alias("mean_rainfall"),
            F.avg(rain_flag(F.col("rainfall"), threshold)).alias("rain_share"),
        )
    )
