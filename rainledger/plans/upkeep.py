"""Insert-only updates to the daily table. Each publishes a new version and retains the previous one."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.statistics import total
from rainledger.operators.catalog import (
    Mappings,
    eligible_stations,
    build_run_audit,
    station_catalog,
    station_outcomes,
    unfinished_stations,
    with_rejection_reason,
)
from rainledger.operators.downloads import ARCHIVE_LAG_DAYS, latest_archive_date
from rainledger.operators.merging import merge_audit, merge_daily
from rainledger.operators.rollup import attach_station
from rainledger.operators.rows import dedupe_first, create_literal_df
from rainledger.operators.series import record_gaps
from rainledger.plans.archive import Archive
from rainledger.plans.result import JobResult, StationJobResult
from rainledger.schemas import BOOLEAN, DATE, DAY_KEY, INT, LONG, struct_of
from rainledger.sources.archive import WEATHER
from rainledger.sources.numbering import row_no_after
from rainledger.sources.storage import staged
from rainledger.sources.tables import Table

log = logging.getLogger(__name__)


class _RunStats(NamedTuple):
    old_rows: int
    added_rows: int
    added_stations: int
    removed_rows: int
    total_rows: int
    published: bool


_RUN_STATS_COLUMNS = {**dict.fromkeys(_RunStats._fields, LONG), "published": BOOLEAN}


class _DailyInserter:
    """Inserts one or more batches into the daily table and tracks its row count."""

    def __init__(self, history: Table) -> None:
        self._history = history
        self._n_rows, self._last_row_no = self._extent()
        self._last_old_row_no = self._last_row_no

    def insert(self, new_df: DataFrame) -> _RunStats:
        """Merge in the new station-days and publish a new version. Skip the write if `new_df` is empty."""
        old_rows = self._n_rows
        added_rows, added_stations = new_df.agg(
            F.count("*"), F.count_distinct("station_name")
        ).first()
        if added_rows > 0:
            merged = merge_daily(
                self._history.read(), new_df.withColumn("row_no", F.lit(None))
            )
            self._history.publish(
                merged.withColumn(
                    "row_no", F.coalesce("row_no", row_no_after(self._last_row_no))
                )
            )
            self._n_rows, self._last_row_no = self._extent()
        removed_rows = old_rows + added_rows - self._n_rows
        return _RunStats(
            old_rows,
            added_rows,
            added_stations,
            removed_rows,
            self._n_rows,
            published=added_rows > 0,
        )

    def rows(self) -> DataFrame:
        """Return one row per station-day, with `is_new` flagging rows inserted by this instance."""
        stored = self._history.read()
        deduped = (
            stored
            if self._last_row_no > self._last_old_row_no
            else dedupe_first(stored, DAY_KEY)
        )
        return deduped.withColumn("is_new", F.col("row_no") > self._last_old_row_no)

    def _extent(self) -> tuple[int, int]:
        return (
            self._history.read()
            .agg(F.count("*"), F.coalesce(F.max("row_no"), F.lit(0)))
            .first()
        )


def top_up_daily(
    history: Table,
    mappings: Mappings,
    archive: Archive,
    as_of: date | Sequence[date],
    lag_days: int = ARCHIVE_LAG_DAYS,
) -> StationJobResult:
    """Incrementally load each eligible station from its last stored date to `lag_days` before `as_of`.

    Existing values are never updated and earlier gaps are not backfilled, but duplicate station-days are dropped.
    Nothing is written if there are no new days. Pass multiple dates to catch up on missed runs: each run builds
    on the version left by the previous one, and the payloads are parsed only once.

    The result has one row per station-day, with `is_new` flagging rows inserted by this call. It also provides
    a report with one row per run and the outcome for every station.
    """
    run_dates = [as_of] if isinstance(as_of, date) else list(as_of)
    record_date = F.col("date_of_record")
    cutoff_date = F.lit(latest_archive_date(max(run_dates), lag_days))
    catalog = with_rejection_reason(station_catalog(history.read()), mappings)
    stations = staged(
        catalog.withColumn(
            "is_done", (F.col("end_date") >= cutoff_date).eqNullSafe(True)
        )
    )
    pending = unfinished_stations(stations)
    with archive.days(WEATHER, pending) as days:
        incoming = staged(
            attach_station(
                days,
                pending,
                record_date.between(F.date_add("end_date", 1), cutoff_date),
            )
        )

    inserter = _DailyInserter(history)
    remaining = incoming
    report_rows = []
    for run_no, run_date in enumerate(run_dates, start=1):
        within_cutoff = record_date <= F.lit(latest_archive_date(run_date, lag_days))
        stats = inserter.insert(remaining.filter(within_cutoff))
        remaining = remaining.filter(~within_cutoff)
        log.info("top-up as of %s: %s", run_date, stats._asdict())
        report_rows.append((run_no, run_date, *stats))

    return StationJobResult(
        inserter.rows(),
        report=lambda: create_literal_df(
            history.spark,
            report_rows,
            struct_of(run_no=INT, as_of=DATE, **_RUN_STATS_COLUMNS),
        ),
        stations=lambda: station_outcomes(stations, incoming),
        audit=lambda: build_run_audit(station_outcomes(stations, incoming), mappings),
    )


def fill_record_gaps(history: Table, mappings: Mappings, archive: Archive) -> JobResult:
    """Backfill missing days between each eligible station's first and last stored dates from landed payloads.

    Incremental loads only add later dates, so they never fill these gaps. Existing rows are not updated, even if
    they contain nulls, date ranges are not extended, and nothing is written if there are no new days. The result has
    one row per station-day, with `is_new` flagging inserts, and reports row counts and the remaining `absent_days`.
    """
    stations = staged(eligible_stations(history.read(), mappings))
    in_date_range = F.col("date_of_record").between(
        F.col("start_date"), F.col("end_date")
    )
    with archive.days(WEATHER, stations) as days:
        incoming = staged(attach_station(days, stations, in_date_range))
    inserter = _DailyInserter(history)
    stats = inserter.insert(staged(history.absent(incoming, DAY_KEY)))
    result_df = inserter.rows()

    def build_report() -> DataFrame:
        counts = create_literal_df(
            history.spark, [stats], struct_of(**_RUN_STATS_COLUMNS)
        )
        return counts.withColumn(
            "absent_days", record_gaps(result_df).agg(total("n_days")).scalar()
        )

    return JobResult(result_df, build_report)


def merge_into(history: Table, batch: Table) -> JobResult:
    """Insert the station-days from `batch` that do not already exist in `history`.

    Each result row has a `from_batch` flag and a `source_row_no`, its row number in the table it came from.
    """
    stored, incoming = history.read(), batch.read()
    last_old_row_no = history.last_row_no()
    offset = last_old_row_no + 1 - (incoming.agg(F.min("row_no")).first()[0] or 0)
    merged = history.publish(
        merge_daily(stored, incoming.withColumn("row_no", F.col("row_no") + offset))
    )
    from_batch = F.col("row_no") > last_old_row_no
    source_row_no = F.col("row_no") - F.when(from_batch, offset).otherwise(0)
    result_df = merged.withColumns(
        {"from_batch": from_batch, "source_row_no": source_row_no}
    )
    return JobResult(result_df, lambda: merge_audit(stored, incoming))
