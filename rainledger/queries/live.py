"""Queries that derive readings, features and predictions from live provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import agreement, features
from rainledger.operators.rollup import daily_readings
from rainledger.operators.rows import repartition_small_scan
from rainledger.plans import live
from rainledger.queries.features import fit_encoders
from rainledger.queries.models import get_or_train_model_path
from rainledger.schemas import (
    LIVE_ESTIMATES,
    LIVE_READINGS,
    POLL_KEY,
    VERIFIED_ESTIMATES,
)
from rainledger.sources.dataset import Dataset
from rainledger.sources.live import FLAT, NESTED, build_live_snapshots
from rainledger.sources.tables import Table


def _load_snapshots(dataset: Dataset, provider: str) -> DataFrame:
    snapshots = live.extract_snapshots(
        dataset.table("live_payloads"), dataset.rejects(), [provider]
    )
    return snapshots.select(*POLL_KEY, *LIVE_READINGS)


def flat_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the seven live readings from the flat provider's single-document payloads."""
    return _load_snapshots(Dataset(spark, folder), FLAT)


def nested_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the seven live readings from the nested provider's current and forecast payloads."""
    return _load_snapshots(Dataset(spark, folder), NESTED)


def provider_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the differences between the two providers' readings, which feed the same model."""
    return agreement.provider_agreement(
        build_live_snapshots(
            repartition_small_scan(Dataset(spark, folder).read("live_payloads"))
        )
    )


def train_serve_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skew between point-in-time readings and the daily means used in training, by hour of day."""
    dataset = Dataset(spark, folder)
    snapshots = build_live_snapshots(
        repartition_small_scan(dataset.read("live_payloads")), [FLAT]
    )
    return agreement.train_serve_skew(
        snapshots, daily_readings(dataset.read("hourly_readings"))
    )


def _build_live_features(dataset: Dataset, rejects: Table) -> DataFrame:
    snapshots = live.extract_snapshots(dataset.table("live_payloads"), rejects)
    label_codes = fit_encoders(dataset.spark, dataset.folder)
    return live.set_aside(
        features.build_live_features(
            snapshots, dataset.read("live_locations"), label_codes
        ),
        rejects,
    )


def live_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model's 17 features from both providers' live snapshots."""
    dataset = Dataset(spark, folder)
    return _build_live_features(dataset, dataset.rejects()).select(
        "provider", *POLL_KEY, *features.FULL_FEATURES
    )


def live_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and latest timestamp of rejected live responses per location and reason."""
    dataset = Dataset(spark, folder)
    rejects = dataset.rejects()
    _build_live_features(dataset, rejects)
    return live.summarise_rejects(rejects.read())


def _predict_live(dataset: Dataset, provider: str) -> DataFrame:
    result = live.predict_live(
        dataset.table("live_payloads"),
        dataset.table("live_locations"),
        get_or_train_model_path(dataset),
        dataset.output("estimates", LIVE_ESTIMATES),
        dataset.rejects(),
        [provider],
    )
    return result.rows.drop("payload_id", "provider")


def predict_live_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Predict and classify same-day rainfall for each poll of the flat provider."""
    return _predict_live(Dataset(spark, folder), FLAT)


def predict_live_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Predict and classify same-day rainfall for each poll of the nested provider."""
    return _predict_live(Dataset(spark, folder), NESTED)


def verify_live_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Join both providers' live predictions to the hourly feed's observed rainfall by location and date."""
    dataset = Dataset(spark, folder)
    return live.verify_live(
        dataset.table("live_payloads"),
        dataset.table("live_locations"),
        dataset.table("hourly_readings"),
        get_or_train_model_path(dataset),
        dataset.output("verified", VERIFIED_ESTIMATES),
        dataset.rejects(),
    ).rows
