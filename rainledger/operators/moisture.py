"""Enrich a daily table with humidity and dew point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.statistics import total
from rainledger.operators.catalog import pending_stations, station_spans
from rainledger.operators.ranking import add_row_number
from rainledger.operators.rows import dedupe_first, join_skewed_lookup, union_batches
from rainledger.schemas import DAY_KEY, MOISTURE_MEASURES


def get_uncached_stations(base: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the date range and row count of each station in `base` that has no cached rows."""
    return pending_stations(
        station_spans(base), cache.select("station_name").distinct()
    )


def days_within_spans(days: DataFrame, spans: DataFrame) -> DataFrame:
    """Filter daily rows to their station's date range and select the cache columns."""
    in_range = F.col("date_of_record").between(F.col("start_date"), F.col("end_date"))
    return (
        days.join(spans, "station_name")
        .filter(in_range)
        .select("date_of_record", "station_name", *MOISTURE_MEASURES)
    )


def join_moisture(base: DataFrame, cache: DataFrame) -> DataFrame:
    """Left join moisture values onto `base`, using the first cache row per station-day to avoid duplicating rows."""
    moisture_lookup = dedupe_first(cache, DAY_KEY).select(*DAY_KEY, *MOISTURE_MEASURES)
    return join_skewed_lookup(base, moisture_lookup, DAY_KEY, "left").select(
        *base.columns, *MOISTURE_MEASURES
    )


def list_missing_stations(base: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the result of `get_uncached_stations` with a one-based `list_no` in station name order."""
    numbered = add_row_number(get_uncached_stations(base, cache), ["station_name"])
    return numbered.select(
        "station_name",
        (F.col("position") + 1).alias("list_no"),
        "start_date",
        "end_date",
        "n_rows",
    )


def enrichment_coverage(
    enriched: DataFrame, cache: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Return a single-row summary counting rows with humidity, and cached, fetched and missing stations.

    `cache` is the cache after a run, and `fetched` holds the rows that the run added to it.
    """
    station_counts = enriched.groupBy("station_name").agg(
        F.count("*").alias("n_rows"), F.count("humidity").alias("n_matched")
    )
    fetch_status = (
        union_batches(cache.select("station_name"), fetched.select("station_name"))
        .groupBy("station_name")
        .agg((F.max("source_rank") == 1).alias("fetched"))
    )
    return station_counts.join(fetch_status, "station_name", "left").agg(
        total("n_rows").alias("n_rows"),
        total("n_matched").alias("n_matched"),
        F.count("*").alias("n_stations"),
        F.count_if(~F.col("fetched")).alias("n_cached"),
        F.count_if("fetched").alias("n_fetched"),
        F.count_if(F.isnull("fetched")).alias("n_missing"),
    )
