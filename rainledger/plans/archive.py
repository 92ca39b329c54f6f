"""Jobs and steps that process landed archive responses."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.membership import build_membership_filter
from rainledger.operators.ranking import add_row_number
from rainledger.operators.rollup import (
    select_first_payload_per_day,
    aggregate_payloads_by_day,
)
from rainledger.operators.rows import repartition_small_scan
from rainledger.plans.result import JobResult
from rainledger.schemas import DAY_KEY
from rainledger.sources.archive import (
    dedupe_payloads,
    flatten_hourly,
    parse_archive,
    get_payload_statuses,
    filter_invalid_payloads,
)
from rainledger.sources.storage import cached, staged
from rainledger.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archive:
    """Landed archive payloads and the quarantine table for invalid ones."""

    payloads: DataFrame
    quarantine: Table

    def set_aside(self, validated: DataFrame) -> None:
        """Append invalid payloads to the quarantine table, skipping duplicates and those already quarantined."""
        self.quarantine.append_new(
            filter_invalid_payloads(validated).distinct(), ["payload_id"]
        )

    def parsed_days(self, kind: str, stations: DataFrame | None = None) -> DataFrame:
        """Run `aggregate_payloads_by_day` for the given stations. The station filter may return false positives.

        A join would shuffle every payload body by a skewed key. Filtering in the scan avoids that shuffle.
        """
        filtered = (
            self.payloads
            if stations is None
            else self.payloads.filter(build_membership_filter(stations, "station_name"))
        )
        return aggregate_payloads_by_day(repartition_small_scan(filtered), kind)

    @contextmanager
    def days(self, kind: str, stations: DataFrame | None = None) -> Iterator[DataFrame]:
        """Yield the first valid payload's row per station-day of `parsed_days`, for callers to join to their stations.

        The same parse is reused to quarantine those stations' invalid payloads.
        """
        with cached(self.parsed_days(kind, stations)) as days:
            self.set_aside(
                days
                if stations is None
                else days.join(stations, "station_name", "left_semi")
            )
            yield select_first_payload_per_day(days)


@dataclass(frozen=True)
class Waves:
    """Splits a long run into `count` batches (waves) of stations, each saved before the next one starts.

    Every batch rescans the payloads but parses only its own. With `stop_after`, the run ends after that many
    batches and the next run resumes with the remaining stations.
    """

    count: int = 1
    stop_after: int | None = None

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("a run needs at least one wave")

    def of(self, stations: DataFrame, payloads: DataFrame) -> Iterator[DataFrame]:
        """Yield the stations in batches. Those with payloads are assigned round-robin to balance the work."""
        if self.count == 1:
            numbered = stations.withColumn("position", F.lit(0))
        else:
            with_payloads = stations.join(
                payloads.select("station_name").distinct(), "station_name"
            )
            numbered = staged(add_row_number(with_payloads, ["station_name"]))
        for batch_index in range(self.count)[: self.stop_after]:
            yield numbered.filter(F.col("position") % self.count == batch_index).drop(
                "position"
            )
            log.info("saved wave %d of %d", batch_index + 1, self.count)


SINGLE_BATCH = Waves()


def append_stations(
    output: Table,
    stations: DataFrame,
    archive: Archive,
    kind: str,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    batches: Waves,
) -> DataFrame:
    """Append `transform(days, stations)` to the output one batch at a time, and return the appended rows.

    Each station has at most one row per day and is written to a single file. Its write is therefore atomic even if
    the job fails during commit, so any stored row means the station is complete. This also holds for tables
    partitioned by station or bucket. When partitioned by season, one task moves a station's files sequentially.
    """
    high_watermark = output.last_row_no()
    # Repartition by hash: after a join on `station_name`, Spark may drop a repartition by that column and then
    # split the join's partitions.
    station_hash = F.xxhash64("station_name")
    for batch in batches.of(stations, archive.payloads.filter(F.col("kind") == kind)):
        with archive.days(kind, batch) as days:
            output.append(
                transform(days, batch)
                .repartition(station_hash)
                .sortWithinPartitions(*DAY_KEY)
            )
    return output.read_after(high_watermark)


def validate_payloads(archive: Archive) -> JobResult:
    """Validate every payload, quarantine the invalid ones, and report counts by kind and status."""
    statuses = staged(get_payload_statuses(repartition_small_scan(archive.payloads)))
    archive.set_aside(statuses)
    rows = statuses.select(
        "payload_id", "station_name", "kind", "status", "n_landed", "n_hours"
    )
    return JobResult(rows, lambda: rows.groupBy("kind", "status").count())


def flatten_archive(archive: Archive, output: Table) -> JobResult:
    """Overwrite the output with one typed row per payload and hour, quarantining invalid payloads."""
    with cached(parse_archive(dedupe_payloads(archive.payloads))) as parsed:
        hourly = output.publish(flatten_hourly(parsed))
        archive.set_aside(parsed)
    report_aggs = [
        F.count_if(F.col("hour_no") == 0).alias("n_payloads"),
        F.count("*").alias("n_hours"),
    ]
    return JobResult(hourly, lambda: hourly.agg(*report_aggs))
