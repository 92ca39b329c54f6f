"""The forecast model: predicts a station's next-day rainfall from the current day's observations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.models.ensemble import DEFAULT_FOREST, Ensemble, Learner, fit_ensemble
from rainledger.models.rainfall import label_codes_table, get_latest_version
from rainledger.operators.features import (
    FULL_FEATURES,
    fit_encoders,
    select_features,
    with_features,
)
from rainledger.operators.rows import dedupe_first, drop_incomplete
from rainledger.operators.series import daily_rainfall
from rainledger.schemas import DAY_KEY
from rainledger.sources.storage import HadoopPath, cached

FORECAST_FEATURES = (*FULL_FEATURES, "previous_rainfall")


def build_next_day_pairs(daily: DataFrame) -> DataFrame:
    """Join each station-day's first row, if it is complete, to the `rainfall` of the next day (`forecast_date`).

    The current day's rainfall is renamed to `previous_rainfall`. If the next calendar day is missing, `rainfall` is null.
    """
    today = drop_incomplete(dedupe_first(daily, DAY_KEY)).withColumnRenamed(
        "rainfall", "previous_rainfall"
    )
    tomorrow = daily_rainfall(daily).withColumnRenamed(
        "date_of_record", "forecast_date"
    )
    with_forecast_date = today.withColumn(
        "forecast_date", F.date_add("date_of_record", 1)
    )
    return with_forecast_date.join(tomorrow, ["station_name", "forecast_date"], "left")


@dataclass(frozen=True)
class ForecastModel:
    """A tree ensemble over a day's features and rainfall, saved with its label codes and feature order."""

    ensemble: Ensemble
    codes: DataFrame

    @classmethod
    def train(
        cls,
        daily: DataFrame,
        path: str,
        before: date,
        learner: Learner = DEFAULT_FOREST,
    ) -> ForecastModel:
        """Fit on rainfall recorded before the cutoff date `before`, to avoid leakage into forecasts from that date on."""
        with HadoopPath(daily.sparkSession, path).new_version() as version:
            label_codes_table(version).append(fit_encoders(daily))
            codes = label_codes_table(version).read()
            train_pairs = build_next_day_pairs(daily).filter(
                F.isnotnull("rainfall") & (F.col("forecast_date") < F.lit(before))
            )
            # Cache because fitting counts the rows before reading them, and building the pairs takes several shuffles.
            with cached(
                select_features(with_features(train_pairs, codes), FORECAST_FEATURES)
            ) as train:
                ensemble = fit_ensemble(train, FORECAST_FEATURES, learner, version)
        return cls(ensemble, codes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForecastModel:
        """Load the latest model version saved under `path`."""
        version = get_latest_version(spark, path)
        ensemble = Ensemble.load(version)
        if ensemble.features != FORECAST_FEATURES:
            raise ValueError(
                f"the model at {path} estimates the same day; it cannot forecast"
            )
        return cls(ensemble, label_codes_table(version).read())

    def forecast(self, daily: DataFrame, since: date) -> DataFrame:
        """Return the `build_next_day_pairs` rows with a `forecast_date` on or after `since`, adding `prediction`."""
        forecast_pairs = build_next_day_pairs(daily).filter(
            F.col("forecast_date") >= F.lit(since)
        )
        return self.ensemble.predict(with_features(forecast_pairs, self.codes))
