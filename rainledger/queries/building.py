"""Queries that build and enrich the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.functions.exact import exact_sum
from rainledger.operators import moisture
from rainledger.plans import building, feed, transfer
from rainledger.plans.archive import Archive, Waves
from rainledger.schemas import DAILY_ENRICHED, DAILY_FETCHED, MOISTURE_CACHE
from rainledger.sources.dataset import Dataset


def get_landed_archive(dataset: Dataset) -> Archive:
    """Return an `Archive` over the dataset's landed responses, with a new quarantine."""
    return Archive(dataset.read("archive_payloads"), dataset.quarantine())


def build_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Run the build and return the rows appended for valid stations not completed by earlier runs."""
    dataset = Dataset(spark, folder)
    built = dataset.working_copy("daily_fetched")
    return building.build_daily(
        dataset.table("daily_history"),
        dataset.mappings(),
        get_landed_archive(dataset),
        built,
    ).rows


def build_daily_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return a per-station summary after stopping a build halfway and restarting it."""
    dataset = Dataset(spark, folder)
    built = dataset.working_copy("daily_fetched")
    last_old_row_no = built.last_row_no()
    build_args = (
        dataset.table("daily_history"),
        dataset.mappings(),
        get_landed_archive(dataset),
        built,
    )
    building.build_daily(*build_args, waves=Waves(count=2, stop_after=1))
    building.build_daily(*build_args)
    return (
        built.read()
        .groupBy("station_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date_of_record").alias("first_date"),
            F.max("date_of_record").alias("last_date"),
            F.coalesce(exact_sum(F.col("rainfall")), F.lit(0.0)).alias(
                "total_rainfall"
            ),
            (F.min("row_no") <= last_old_row_no).alias("was_stored"),
        )
    )


def fill_moisture_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily humidity and dew point rows appended to the cache for uncached stations."""
    dataset = Dataset(spark, folder)
    cache = dataset.working_copy("moisture_cache")
    return building.fill_moisture_cache(
        dataset.table("daily_fetched"), cache, get_landed_archive(dataset)
    ).rows


def enrich_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich `daily_fetched` with humidity and dew point from the cache and newly landed responses."""
    dataset = Dataset(spark, folder)
    cache = dataset.working_copy("moisture_cache")
    enriched = dataset.output("enriched", DAILY_ENRICHED)
    return building.enrich_daily(
        dataset.table("daily_fetched"), cache, get_landed_archive(dataset), enriched
    ).rows


def enrich_plain_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table as plain CSV from plain CSV exports of `daily_fetched` and the cache."""
    dataset = Dataset(spark, folder)
    built = dataset.output("built.csv", DAILY_FETCHED)
    cache = dataset.output("cache.csv", MOISTURE_CACHE)
    transfer.copy_table(dataset.table("daily_fetched"), built.plain())
    transfer.copy_table(dataset.table("moisture_cache"), cache.plain())
    enriched = dataset.output("enriched.csv", DAILY_ENRICHED).plain()
    return building.enrich_daily(
        built, cache, get_landed_archive(dataset), enriched
    ).rows


def join_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """Join `daily_fetched` to the existing moisture cache without reading landed responses."""
    dataset = Dataset(spark, folder)
    return moisture.join_moisture(
        dataset.read("daily_fetched"), dataset.read("moisture_cache")
    )


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows with humidity after enrichment and the stations that still need fetching."""
    dataset = Dataset(spark, folder)
    built = dataset.table("daily_fetched")
    cache = dataset.working_copy("moisture_cache")
    appended_df = building.fill_moisture_cache(
        built, cache, get_landed_archive(dataset)
    ).rows
    cache_df = cache.read()
    return moisture.enrichment_coverage(
        moisture.join_moisture(built.read(), cache_df), cache_df, appended_df
    )


def missing_moisture_stations(spark: SparkSession, folder: str) -> DataFrame:
    """List the stations with no moisture data after enrichment, numbered in name order."""
    dataset = Dataset(spark, folder)
    built = dataset.table("daily_fetched")
    cache = dataset.working_copy("moisture_cache")
    building.fill_moisture_cache(built, cache, get_landed_archive(dataset))
    return moisture.list_missing_stations(built.read(), cache.read())


def feed_to_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the hourly feed into a training table with station attributes, month and season."""
    dataset = Dataset(spark, folder)
    enriched = dataset.output("enriched", DAILY_ENRICHED)
    result = feed.feed_to_enriched(
        dataset.table("hourly_readings"),
        dataset.table("daily_history"),
        dataset.mappings(),
        enriched,
    )
    return result.rows.drop("row_no")
