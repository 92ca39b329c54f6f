"""Queries for model training, evaluation and experiments."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.functions.weather import RAIN_DAY_THRESHOLD_MM
from rainledger.models import studies
from rainledger.models.ensemble import Boosting, NoTrainingRows
from rainledger.models.forecast import ForecastModel, build_next_day_pairs
from rainledger.models.rainfall import RainfallModel, is_saved
from rainledger.operators.features import LEGACY_FEATURES
from rainledger.operators.metrics import amount_metrics, measure, rain_day_metrics
from rainledger.operators.rows import conform_to_schema
from rainledger.plans import modelling, workflows
from rainledger.queries import AS_OF
from rainledger.queries.building import get_landed_archive
from rainledger.schemas import DAILY_ENRICHED, FORECASTS, SCORED_DAYS
from rainledger.sources.dataset import Dataset
from rainledger.sources.storage import scratch_folder

_ERROR_METRICS = ("mae", "rmse", "train_r2", "test_r2", "gap")


def _model_path(dataset: Dataset) -> str:
    """Return the session-scoped model path for the current version of the dataset's training table."""
    table = dataset.table("daily_enriched")
    fingerprint = hashlib.sha256(
        repr((table.path, table.location.stamp())).encode()
    ).hexdigest()
    return (scratch_folder(dataset.spark) / f"model-{fingerprint[:32]}").path


def get_or_train_model_path(dataset: Dataset) -> str:
    """Return the path of the model saved by `train_model` in this session, training it first if needed."""
    path = _model_path(dataset)
    if not is_saved(dataset.spark, path):
        modelling.train_model(dataset.read("daily_enriched"), path)
    return path


def _training_report(
    model: RainfallModel, daily: DataFrame, *extra_columns: str
) -> DataFrame:
    report = measure(
        model.score(daily),
        amount_metrics() | {"n_trees": F.lit(model.ensemble.n_trees)},
    )
    return report.select(
        "n_train", "n_test", "baseline_rmse", *extra_columns, *_ERROR_METRICS
    )


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the 17-feature random forest, and return its evaluation metrics."""
    dataset = Dataset(spark, folder)
    daily = dataset.read("daily_enriched")
    return _training_report(modelling.train_model(daily, _model_path(dataset)), daily)


def train_legacy_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the 15-feature random forest on the history table, and return its evaluation metrics."""
    dataset = Dataset(spark, folder)
    daily = dataset.read("daily_history")
    return _training_report(
        modelling.train_model(daily, dataset.scratch("model"), LEGACY_FEATURES), daily
    )


def train_boosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save gradient-boosted trees on the random forest's features and split, and return their metrics."""
    dataset = Dataset(spark, folder)
    daily = dataset.read("daily_enriched")
    return _training_report(
        modelling.train_model(daily, dataset.scratch("model"), learner=Boosting()),
        daily,
        "n_trees",
    )


def _score_with_saved_model(dataset: Dataset) -> DataFrame:
    return RainfallModel.load(dataset.spark, get_or_train_model_path(dataset)).score(
        dataset.read("daily_enriched")
    )


def evaluate_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved model's regression metrics for rainfall (mm) on its original train/test split."""
    report = measure(_score_with_saved_model(Dataset(spark, folder)), amount_metrics())
    return report.select("n_train", "n_test", "test_variance", *_ERROR_METRICS)


def evaluate_rain_days(
    spark: SparkSession, folder: str, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Compute the saved model's classification metrics for rain days versus dry days."""
    report = measure(
        _score_with_saved_model(Dataset(spark, folder)), rain_day_metrics(threshold)
    )
    count_columns = ["n_test", "actual_rain_days", "predicted_rain_days"]
    return report.select(*count_columns, *report.drop(*count_columns).columns)


def evaluate_model(
    spark: SparkSession, folder: str, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Compute the saved model's regression and rain-day classification metrics in a single scoring pass."""
    dataset = Dataset(spark, folder)
    return modelling.evaluate_model(
        dataset.read("daily_enriched"), get_or_train_model_path(dataset), threshold
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved random forest's feature importances in descending order."""
    return RainfallModel.load(
        spark, get_or_train_model_path(Dataset(spark, folder))
    ).feature_importance()


def score_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Score each complete row of the training table with the saved model."""
    dataset = Dataset(spark, folder)
    output_table = dataset.output("scored_days", SCORED_DAYS)
    result = modelling.score_daily(
        dataset.read("daily_enriched"),
        get_or_train_model_path(dataset),
        "forest",
        output_table,
    )
    return result.rows.drop("model_name")


def forecast_next_day(
    spark: SparkSession, folder: str, since: date = studies.FIRST_TEST_DAY
) -> DataFrame:
    """Forecast next-day rainfall per station with a random forest trained only on rainfall before `since`.

    If there is no training data before that date, return the rows with null predictions.
    """
    dataset = Dataset(spark, folder)
    daily = dataset.read("daily_enriched")
    model_path = dataset.scratch("forecast_model")
    try:
        ForecastModel.train(daily, model_path, before=since)
    except NoTrainingRows:
        unscored_df = build_next_day_pairs(daily).filter(
            F.col("forecast_date") >= F.lit(since)
        )
        return conform_to_schema(
            unscored_df.withColumn("prediction", F.lit(None)), FORECASTS
        )
    return modelling.forecast_daily(
        daily, model_path, since, dataset.output("forecasts", FORECASTS)
    ).rows


def archive_to_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end training pipeline: build, enrich, train and evaluate."""
    dataset = Dataset(spark, folder)
    return workflows.run_training_pipeline(
        dataset.table("daily_history"),
        dataset.mappings(),
        get_landed_archive(dataset),
        built=dataset.working_copy("daily_fetched"),
        cache=dataset.working_copy("moisture_cache"),
        enriched=dataset.output("enriched", DAILY_ENRICHED),
        model_path=dataset.scratch("model"),
    )


def top_up_and_retrain(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally load the history table and retrain the 15-feature random forest on the new version."""
    dataset = Dataset(spark, folder)
    history = dataset.working_copy("daily_history")
    return workflows.top_up_and_retrain(
        history,
        dataset.mappings(),
        get_landed_archive(dataset),
        dataset.scratch("model"),
        as_of,
    )


def train_lag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether lag and rolling-mean rainfall features improve the random forest on the latest years."""
    return studies.lag_study(Dataset(spark, folder).read("daily_enriched"))


def moisture_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Run an ablation study of the random forest's humidity and dew point features."""
    return studies.moisture_ablation(Dataset(spark, folder).read("daily_enriched"))


def pruning_study(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how maximum tree depth affects model size, test accuracy and overfitting."""
    return studies.pruning_study(Dataset(spark, folder).read("daily_enriched"))


def unseen_station_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well the random forest generalises to held-out stations."""
    return studies.unseen_station_validation(
        Dataset(spark, folder).read("daily_enriched")
    )
