"""Request tables for the downloader that writes archive responses to the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.schemas import MOISTURE_VARIABLES, WEATHER_VARIABLES

# Ten-year date range of a full backfill.
BACKFILL_START = date(2015, 1, 1)
BACKFILL_END = date(2024, 12, 31)
# Archive data for a date is final only after this many days.
ARCHIVE_LAG_DAYS = 7


def latest_archive_date(as_of: date, lag_days: int = ARCHIVE_LAG_DAYS) -> date:
    """Return the latest date with finalized archive data."""
    return as_of - timedelta(days=lag_days)


def _build_requests(
    catalog: DataFrame, start: Column, end: Column, variables: Sequence[str]
) -> DataFrame:
    return catalog.select(
        "station_name",
        "latitude",
        "longitude",
        start.alias("start_date"),
        end.alias("end_date"),
        F.lit(",".join(variables)).alias("hourly"),
        F.lit("auto").alias("timezone"),
    ).filter(F.col("start_date") <= F.col("end_date"))


def plan_backfill(
    catalog: DataFrame, start: date = BACKFILL_START, end: date = BACKFILL_END
) -> DataFrame:
    """Build one weather request per station for a fixed date range."""
    return _build_requests(catalog, F.lit(start), F.lit(end), WEATHER_VARIABLES)


def plan_top_up(
    catalog: DataFrame, as_of: date, lag_days: int = ARCHIVE_LAG_DAYS
) -> DataFrame:
    """Build one incremental weather request per out-of-date station, starting the day after its last record."""
    return _build_requests(
        catalog,
        F.date_add("end_date", 1),
        F.lit(latest_archive_date(as_of, lag_days)),
        WEATHER_VARIABLES,
    )


def plan_enrichment(catalog: DataFrame) -> DataFrame:
    """Build one humidity and dew point request per station, covering its recorded date range."""
    return _build_requests(
        catalog, F.col("start_date"), F.col("end_date"), MOISTURE_VARIABLES
    )
