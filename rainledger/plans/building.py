"""Jobs that build the daily table from the archive and enrich it into the training table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import functions as F

from rainledger.operators.catalog import (
    Mappings,
    build_run_audit,
    station_catalog,
    station_outcomes,
    unfinished_stations,
    with_rejection_reason,
)
from rainledger.operators.downloads import BACKFILL_END, BACKFILL_START
from rainledger.operators.moisture import (
    days_within_spans,
    enrichment_coverage,
    join_moisture,
    get_uncached_stations,
)
from rainledger.operators.quality import dataset_summary
from rainledger.operators.rollup import attach_station
from rainledger.plans.archive import SINGLE_BATCH, Archive, Waves, append_stations
from rainledger.plans.result import JobResult, StationJobResult
from rainledger.sources.archive import MOISTURE, WEATHER
from rainledger.sources.storage import staged
from rainledger.sources.tables import Table, get_completed_stations


class NoMoistureDataError(RuntimeError):
    """Raised when neither the cache nor the landed payloads contain humidity or dew point data."""


def build_daily(
    history: Table,
    mappings: Mappings,
    archive: Archive,
    daily: Table,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
    waves: Waves = SINGLE_BATCH,
) -> StationJobResult:
    """Append archive days from `start` to `end` for every eligible station that is not yet in `daily`.

    Stations and their attributes come from `history`. A station without a valid payload stays pending, and reruns
    are idempotent. The result contains the appended rows, a summary of the whole table, and the outcome for every
    station.
    """
    completed = get_completed_stations(daily).withColumn("is_done", F.lit(True))
    catalog = with_rejection_reason(station_catalog(history.read()), mappings)
    stations = staged(
        catalog.join(completed, "station_name", "left").fillna({"is_done": False})
    )
    build_daily_rows = partial(
        attach_station, where=F.col("date_of_record").between(F.lit(start), F.lit(end))
    )
    appended = append_stations(
        daily, unfinished_stations(stations), archive, WEATHER, build_daily_rows, waves
    )
    return StationJobResult(
        appended,
        report=lambda: dataset_summary({daily.path: daily.read_or_empty()}),
        stations=lambda: station_outcomes(stations, appended),
        audit=lambda: build_run_audit(station_outcomes(stations, appended), mappings),
    )


def fill_moisture_cache(
    daily: Table, cache: Table, archive: Archive, waves: Waves = SINGLE_BATCH
) -> JobResult:
    """Append daily humidity and dew point to the cache for each uncached station in `daily`, over its date range."""
    uncached = staged(get_uncached_stations(daily.read(), cache.read_or_empty()))
    appended = append_stations(
        cache, uncached, archive, MOISTURE, days_within_spans, waves
    )
    return JobResult(
        appended, lambda: dataset_summary({cache.path: cache.read_or_empty()})
    )


def enrich_daily(
    daily: Table,
    cache: Table,
    archive: Archive,
    enriched: Table,
    waves: Waves = SINGLE_BATCH,
) -> JobResult:
    """Fill the cache, then overwrite `enriched` with the daily rows joined to humidity and dew point.

    Rows with no match in the cache get null moisture values. The `daily` table is not modified.
    """
    newly_cached = fill_moisture_cache(daily, cache, archive, waves).rows
    moisture = cache.read_or_empty()
    if moisture.isEmpty():
        raise NoMoistureDataError(
            f"no moisture data in {cache.path} or among the landed payloads; download some first"
        )
    rows = enriched.publish(join_moisture(daily.read(), moisture))
    return JobResult(rows, lambda: enrichment_coverage(rows, moisture, newly_cached))
