"""Jobs that generate archive requests for the downloader."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.statistics import total
from rainledger.operators import downloads
from rainledger.operators.catalog import (
    Mappings,
    pending_stations,
    station_catalog,
    validate_catalog,
)
from rainledger.plans.result import JobResult
from rainledger.sources.tables import Table, get_completed_stations


def _publish_requests(requests: DataFrame, output: Table) -> JobResult:
    stored = output.publish(requests)
    n_days = F.datediff("end_date", "start_date") + 1
    return JobResult(
        stored,
        lambda: stored.agg(
            F.count("*").alias("n_requests"), total(n_days).alias("n_days")
        ),
    )


def request_backfill(
    history: Table,
    mappings: Mappings,
    daily: Table,
    output: Table,
    start: date = downloads.BACKFILL_START,
    end: date = downloads.BACKFILL_END,
) -> JobResult:
    """Request the full date range for every valid station that is not yet in `daily`."""
    valid_stations = validate_catalog(station_catalog(history.read()), mappings)
    return _publish_requests(
        downloads.plan_backfill(
            pending_stations(valid_stations, get_completed_stations(daily)), start, end
        ),
        output,
    )


def request_top_up(
    history: Table,
    mappings: Mappings,
    output: Table,
    as_of: date,
    lag_days: int = downloads.ARCHIVE_LAG_DAYS,
) -> JobResult:
    """Request an incremental download for every valid station, up to the archive's latest finalised day."""
    valid_stations = validate_catalog(station_catalog(history.read()), mappings)
    return _publish_requests(
        downloads.plan_top_up(valid_stations, as_of, lag_days), output
    )


def request_moisture(daily: Table, cache: Table, output: Table) -> JobResult:
    """Request humidity and dew point for every station in `daily` that is not yet cached."""
    uncached = pending_stations(
        station_catalog(daily.read()), get_completed_stations(cache)
    )
    return _publish_requests(downloads.plan_enrichment(uncached), output)
