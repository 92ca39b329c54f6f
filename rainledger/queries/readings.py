"""Queries over hourly data: archive responses and the flat hourly feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import quality, rollup
from rainledger.operators.rows import repartition_small_scan
from rainledger.plans import archive
from rainledger.queries.building import get_landed_archive
from rainledger.schemas import ARCHIVE_HOURS
from rainledger.sources.archive import WEATHER
from rainledger.sources.dataset import Dataset


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of each landed archive response and quarantine invalid ones."""
    return archive.validate_payloads(get_landed_archive(Dataset(spark, folder))).rows


def flatten_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid archive responses into a typed table with one row per hour."""
    data = Dataset(spark, folder)
    return archive.flatten_archive(
        get_landed_archive(data), data.output("hours", ARCHIVE_HOURS)
    ).rows


def archive_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the first and last rainfall values for station-days with multiple archive responses."""
    payloads = repartition_small_scan(Dataset(spark, folder).read("archive_payloads"))
    return rollup.archive_revisions(rollup.aggregate_payloads_by_day(payloads, WEATHER))


def partial_rain_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find archive days with fewer than 24 hours of rainfall data, along with any more complete response."""
    return rollup.find_partial_rain_days(
        repartition_small_scan(Dataset(spark, folder).read("archive_payloads"))
    )


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the feed's temperature, wind, pressure and rainfall by station and local date."""
    return rollup.daily_weather(Dataset(spark, folder).read("hourly_readings"))


def daily_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """Average the feed's humidity and dew point by station and local date."""
    return rollup.daily_moisture(Dataset(spark, folder).read("hourly_readings"))


def feed_coverage_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of stations and station-days in the feed, per month and overall."""
    return quality.estimate_feed_coverage(
        Dataset(spark, folder).read("hourly_readings")
    )
