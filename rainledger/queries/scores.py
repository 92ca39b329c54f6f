"""Model evaluation queries over the log of scored days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import diagnostics, metrics, thresholds
from rainledger.operators.catalog import station_catalog
from rainledger.operators.features import assign_split
from rainledger.operators.rows import drop_incomplete
from rainledger.schemas import DAY_KEY
from rainledger.sources.dataset import Dataset
from rainledger.sources.storage import staged


def _read_scored_days(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read("scored_days")


def amount_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's test errors in millimetres and its train/test R-squared gap."""
    aggregates = metrics.split_sizes() | metrics.error_metrics() | metrics.r2_gap()
    return metrics.measure(_read_scored_days(spark, folder), aggregates, ["model_name"])


def rain_day_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall, F1 and R-squared on rain/dry labels."""
    return metrics.measure(
        _read_scored_days(spark, folder), metrics.rain_day_metrics(), ["model_name"]
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's classification metrics across a range of rain thresholds."""
    return thresholds.threshold_sweep(_read_scored_days(spark, folder))


def best_rain_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Select each model's best cutoff for predicting rain on the training set and evaluate it on the test set."""
    return thresholds.find_best_rain_cutoff(_read_scored_days(spark, folder))


def rain_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's ROC AUC for rain/dry classification."""
    return thresholds.rain_roc_auc(_read_scored_days(spark, folder))


def prediction_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed rainfall by model and prediction decile."""
    return thresholds.prediction_calibration(_read_scored_days(spark, folder))


def error_by_state_season(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's test error, false alarms and misses by state and season."""
    catalog = station_catalog(Dataset(spark, folder).read("daily_history"))
    return diagnostics.error_by_state_season(_read_scored_days(spark, folder), catalog)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pair of models on their shared test days."""
    return diagnostics.compare_models(_read_scored_days(spark, folder))


def worst_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 stations that contribute most to each model's squared test error."""
    return diagnostics.worst_stations(_read_scored_days(spark, folder))


def naive_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test errors for three naive baselines that any trained model should outperform."""
    split_df = assign_split(
        drop_incomplete(Dataset(spark, folder).read("daily_enriched"))
    )
    return diagnostics.naive_baselines(
        staged(split_df.select("row_no", *DAY_KEY, "rainfall", "is_test"))
    )
