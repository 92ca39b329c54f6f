"""Multi-job pipelines. Each stage reads the previous stage's persisted output, so restarts are safe."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.models.ensemble import DEFAULT_FOREST, Learner
from rainledger.operators.catalog import Mappings
from rainledger.operators.downloads import ARCHIVE_LAG_DAYS
from rainledger.operators.features import FULL_FEATURES, LEGACY_FEATURES
from rainledger.operators.metrics import amount_metrics, measure
from rainledger.plans.archive import Archive
from rainledger.plans.building import build_daily, enrich_daily
from rainledger.plans.modelling import evaluate_model, train_model
from rainledger.plans.upkeep import top_up_daily
from rainledger.sources.tables import Table


def _row_count(df: DataFrame) -> Column:
    return df.groupBy().count().scalar()


def run_training_pipeline(
    history: Table,
    mappings: Mappings,
    archive: Archive,
    built: Table,
    cache: Table,
    enriched: Table,
    model_path: str,
    learner: Learner = DEFAULT_FOREST,
) -> DataFrame:
    """Build and enrich the daily table, train and evaluate a model, and return a single-row report."""
    appended_df = build_daily(history, mappings, archive, built).rows
    enrich_daily(built, cache, archive, enriched)
    training_df = enriched.read()
    train_model(training_df, model_path, FULL_FEATURES, learner)
    return evaluate_model(training_df, model_path).select(
        _row_count(appended_df).alias("n_built"),
        _row_count(built.read()).alias("n_base"),
        _row_count(training_df.filter(F.isnotnull("humidity"))).alias("n_matched"),
        "n_train",
        "n_test",
        "baseline_rmse",
        "rmse",
        "test_r2",
        "f1",
    )


def top_up_and_retrain(
    history: Table,
    mappings: Mappings,
    archive: Archive,
    model_path: str,
    as_of: date,
    lag_days: int = ARCHIVE_LAG_DAYS,
    learner: Learner = DEFAULT_FOREST,
) -> DataFrame:
    """Incrementally load the history table, then retrain the 15-feature model on it and replace the saved model."""
    updated_df = top_up_daily(history, mappings, archive, as_of, lag_days).rows
    model = train_model(updated_df, model_path, LEGACY_FEATURES, learner)
    return measure(
        model.score(updated_df), amount_metrics() | {"n_new_used": F.count_if("is_new")}
    ).select(
        _row_count(updated_df).alias("n_rows"),
        _row_count(updated_df.filter("is_new")).alias("n_new"),
        "n_new_used",
        "n_train",
        "n_test",
        "baseline_rmse",
        "mae",
        "rmse",
        "test_r2",
    )
