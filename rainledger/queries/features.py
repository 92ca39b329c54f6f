"""Feature engineering queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import climate, features, rows, series
from rainledger.schemas import DAY_KEY, LABEL_CODES
from rainledger.sources.dataset import Dataset


def _fit_and_save_encoders(dataset: Dataset, table_name: str) -> DataFrame:
    return dataset.output("label_codes", LABEL_CODES).publish(
        features.fit_encoders(dataset.read(table_name))
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of the training table that have no missing values."""
    return rows.drop_incomplete(Dataset(spark, folder).read("daily_enriched"))


def fit_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Fit season, state and district label encoders on the training table and save them for downstream jobs."""
    return _fit_and_save_encoders(Dataset(spark, folder), "daily_enriched")


def apply_encoders(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Apply the training table's label encoders to the history table and flag the rows the model would accept."""
    history = (
        Dataset(spark, folder)
        .read("daily_history")
        .select("row_no", *features.LABEL_COLUMNS)
    )
    return features.apply_encoders(
        history, fit_encoders(spark, folder), strict=strict
    ).drop(*features.LABEL_COLUMNS)


def assign_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each complete row to the training or test set."""
    return features.assign_split(drop_incomplete(spark, folder)).select(
        "row_no", *DAY_KEY, "bucket", "is_test"
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 17 ordered features and the target for each complete row of the training table."""
    daily = Dataset(spark, folder).read("daily_enriched")
    return features.select_features(
        features.prepare_model_input(daily, fit_encoders(spark, folder))
    )


def legacy_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 ordered features and the target for each complete row of the history table."""
    dataset = Dataset(spark, folder)
    model_input = features.prepare_model_input(
        dataset.read("daily_history"), _fit_and_save_encoders(dataset, "daily_history")
    )
    return features.select_features(model_input, features.LEGACY_FEATURES)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's summary statistics and correlation with rainfall, to cross-check feature importances."""
    return climate.feature_correlations(
        feature_matrix(spark, folder), features.FULL_FEATURES
    )


def lag_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the one-day lag and rolling means of rainfall for each station-day."""
    return series.with_lag_features(
        series.daily_rainfall(Dataset(spark, folder).read("daily_enriched"))
    )
