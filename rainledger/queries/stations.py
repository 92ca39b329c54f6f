"""Queries for the station catalog, archive request planning and station locations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import catalog, nearest, sites
from rainledger.operators.series import record_gaps
from rainledger.plans import downloads
from rainledger.queries import AS_OF
from rainledger.schemas import ARCHIVE_REQUESTS
from rainledger.sources.dataset import Dataset
from rainledger.sources.tables import get_completed_stations


def station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station in the history table with its attributes and date range."""
    return catalog.station_catalog(Dataset(spark, folder).read("daily_history"))


def validate_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalog rows whose station name and state appear in the mappings."""
    return catalog.validate_catalog(
        station_catalog(spark, folder), Dataset(spark, folder).mappings()
    )


def pending_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalog rows for valid stations that the build has not yet completed."""
    completed_stations = get_completed_stations(
        Dataset(spark, folder).table("daily_fetched")
    )
    return catalog.pending_stations(validate_catalog(spark, folder), completed_stations)


def resumed_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalog rows for valid stations that a resumed build skips as already completed."""
    completed_stations = get_completed_stations(
        Dataset(spark, folder).table("daily_fetched")
    )
    return catalog.resumed_stations(validate_catalog(spark, folder), completed_stations)


def station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's build status, such as rejected, completed or pending."""
    data = Dataset(spark, folder)
    return catalog.station_status(
        station_catalog(spark, folder), data.mappings(), data.read("daily_fetched")
    )


def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stations found, rejected, completed and pending."""
    data = Dataset(spark, folder)
    return catalog.catalog_audit(
        station_catalog(spark, folder), data.mappings(), data.read("daily_fetched")
    )


def feed_stations_left_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return stations whose hourly readings are excluded from the training table, with the reason."""
    data = Dataset(spark, folder)
    return catalog.excluded_stations(
        data.read("hourly_readings"), station_catalog(spark, folder), data.mappings()
    )


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find stations whose rows have conflicting coordinates, elevation, state or district."""
    return catalog.catalog_conflicts(Dataset(spark, folder).read("daily_history"))


def plan_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the remaining archive requests for a full backfill."""
    data = Dataset(spark, folder)
    history = data.table("daily_history")
    fetched = data.table("daily_fetched")
    return downloads.request_backfill(
        history, data.mappings(), fetched, data.output("requests", ARCHIVE_REQUESTS)
    ).rows


def plan_top_up(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Plan the archive requests to incrementally load each valid station up to a week before `as_of`."""
    data = Dataset(spark, folder)
    output = data.output("requests", ARCHIVE_REQUESTS)
    return downloads.request_top_up(
        data.table("daily_history"), data.mappings(), output, as_of
    ).rows


def plan_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the remaining humidity and dew point requests for enrichment."""
    data = Dataset(spark, folder)
    output = data.output("requests", ARCHIVE_REQUESTS)
    return downloads.request_moisture(
        data.table("daily_fetched"), data.table("moisture_cache"), output
    ).rows


def plan_gap_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing date ranges within each station's history, which incremental loads never fill."""
    return record_gaps(Dataset(spark, folder).read("daily_history"))


def colocated_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Group stations that share a site and would therefore fetch duplicate weather data."""
    return sites.find_colocated_stations(station_catalog(spark, folder))


def nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Find each live location's nearest training station, whose state and district are known to the model."""
    data = Dataset(spark, folder)
    return nearest.find_nearest_station(
        data.read("live_locations"),
        nearest.get_training_stations(data.read("daily_enriched")),
    )
