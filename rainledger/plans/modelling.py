"""Jobs that train a model or apply a saved model to a daily table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.statistics import mean_absolute_error, root_mean_squared_error
from rainledger.functions.weather import RAIN_DAY_THRESHOLD_MM
from rainledger.models.ensemble import DEFAULT_FOREST, Learner
from rainledger.models.forecast import ForecastModel
from rainledger.models.rainfall import RainfallModel
from rainledger.operators.features import FULL_FEATURES
from rainledger.operators.metrics import (
    amount_metrics,
    measure,
    r2_gap,
    rain_day_metrics,
)
from rainledger.plans.result import JobResult
from rainledger.sources.storage import staged
from rainledger.sources.tables import Table

log = logging.getLogger(__name__)


def train_model(
    daily: DataFrame,
    model_path: str,
    features: Sequence[str] = FULL_FEATURES,
    learner: Learner = DEFAULT_FOREST,
) -> RainfallModel:
    """Fit a model on the complete training rows, and save it as the current model under `model_path`."""
    model = RainfallModel.train(daily, model_path, features, learner)
    for name, importance in model.ensemble.importances().items():
        log.info("importance of %s: %.6f", name, importance)
    return model


def build_quality_report(
    model: RainfallModel, daily: DataFrame, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Compute one row of amount and rain-day metrics in one pass. Rain-flag R-squared columns are prefixed `rain_`."""
    amount_aggs, rain_day_aggs = amount_metrics(), rain_day_metrics(threshold)
    rain_day_aggs |= {f"rain_{name}": rain_day_aggs.pop(name) for name in r2_gap()}
    return measure(model.score(daily), amount_aggs | rain_day_aggs)


def evaluate_model(
    daily: DataFrame, model_path: str, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Run `build_quality_report` for a saved model on its original train/test split, without refitting."""
    return build_quality_report(
        RainfallModel.load(daily.sparkSession, model_path), daily, threshold
    )


def score_daily(
    daily: DataFrame,
    model_path: str,
    model_name: str,
    scored: Table,
    append: bool = False,
) -> JobResult:
    """Overwrite `scored` with a saved model's prediction for every complete row, in the schema the metrics expect.

    With `append`, only rows not yet stored for this model name are added, so the table can be a streaming source.
    """
    model = RainfallModel.load(daily.sparkSession, model_path)
    predictions = (
        model.score(daily)
        .withColumn("model_name", F.lit(model_name))
        .select(*scored.schema.names)
    )
    if append:
        scored.append_new(
            staged(predictions),
            ["model_name", "row_no", "station_name", "date_of_record"],
        )
    else:
        scored.publish(predictions)
    rows = scored.read_or_empty()
    return JobResult(rows, lambda: measure(rows, amount_metrics(), ["model_name"]))


def forecast_daily(
    daily: DataFrame, model_path: str, since: date, forecasts: Table
) -> JobResult:
    """Overwrite `forecasts` with a saved model's rainfall forecasts from `since` onwards, without refitting.

    The report evaluates days with observed rainfall against a persistence baseline (the previous day's rainfall).
    """
    rows = forecasts.publish(
        ForecastModel.load(daily.sparkSession, model_path).forecast(daily, since)
    )
    error = F.col("prediction") - F.col("rainfall")
    report_aggs = [
        F.count("*").alias("n_forecasts"),
        F.count("rainfall").alias("n_known"),
        mean_absolute_error(error).alias("mae"),
        root_mean_squared_error(error).alias("rmse"),
        root_mean_squared_error(F.col("previous_rainfall") - F.col("rainfall")).alias(
            "persistence_rmse"
        ),
    ]
    return JobResult(rows, lambda: rows.agg(*report_aggs))
