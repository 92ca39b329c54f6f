"""Jobs that aggregate the flat hourly feed into stored daily tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators.catalog import (
    Mappings,
    eligible_stations,
    excluded_stations,
    station_catalog,
)
from rainledger.operators.membership import build_membership_filter
from rainledger.operators.merging import get_changed_rows, classify_upserts
from rainledger.operators.quality import dataset_summary
from rainledger.operators.rollup import attach_station, daily_readings, with_record_date
from rainledger.operators.rows import join_skewed_lookup
from rainledger.plans.result import JobResult, StationJobResult
from rainledger.schemas import (
    DATE,
    DAY_KEY,
    DOUBLE,
    LONG,
    MOISTURE_MEASURES,
    STRING,
    WEATHER_MEASURES,
    struct_of,
)
from rainledger.sources.tables import KeyedTable, Table

ROLLUP_COLUMNS = ("n_readings", *WEATHER_MEASURES, *MOISTURE_MEASURES)


def get_rollup_table(
    spark: SparkSession, path: str, columns: Sequence[str] = ROLLUP_COLUMNS
) -> KeyedTable:
    """Return the feed's rollup table with the given columns, keyed by station and day."""
    types = {name: LONG if name == "n_readings" else DOUBLE for name in columns}
    return KeyedTable(
        spark,
        path,
        struct_of(station_name=STRING, date_of_record=DATE, **types),
        DAY_KEY,
    )


def feed_to_enriched(
    feed: Table, history: Table, mappings: Mappings, enriched: Table
) -> StationJobResult:
    """Overwrite `enriched` with the feed's daily rows for eligible stations, and report the excluded stations."""
    readings = feed.read()
    catalog_rows = history.read()
    rows = enriched.publish(
        attach_station(
            daily_readings(readings), eligible_stations(catalog_rows, mappings)
        )
    )

    def get_exclusions() -> DataFrame:
        return excluded_stations(readings, station_catalog(catalog_rows), mappings)

    return StationJobResult(
        rows,
        report=lambda: dataset_summary({enriched.path: rows}),
        stations=get_exclusions,
        audit=lambda: get_exclusions()
        .groupBy("reason")
        .agg(F.count("*").alias("n_left_out")),
    )


def refresh_days(
    rollup: KeyedTable, existing_readings: DataFrame, new_readings: DataFrame
) -> None:
    """Recompute and upsert the station-days affected by `new_readings`, using both new and existing readings.

    Days are recomputed rather than incremented, so replaying the same readings never double-counts rainfall.
    Only files that overlap the new readings' dates are read, only their stations are shuffled, and only changed
    days are written.
    """
    affected_keys = with_record_date(new_readings).select(*DAY_KEY)
    first_day, last_day = affected_keys.agg(
        F.min("date_of_record"), F.max("date_of_record")
    ).first()
    if first_day is None:
        return
    since = F.lit(first_day)
    until = F.date_add(F.lit(last_day), 1)
    time_filter = (F.col("local_time") >= since.cast("timestamp_ntz")) & (
        F.col("local_time") < until.cast("timestamp_ntz")
    )
    station_filter = build_membership_filter(new_readings, "station_name")
    same_day_readings = join_skewed_lookup(
        with_record_date(existing_readings.filter(time_filter & station_filter)),
        affected_keys.distinct(),
        DAY_KEY,
        "left_semi",
    )
    affected_readings = new_readings.unionByName(
        same_day_readings.drop("date_of_record")
    )
    stored = rollup.read().filter(
        station_filter
        & (F.col("date_of_record") >= since)
        & (F.col("date_of_record") < until)
    )
    rollup.upsert(
        get_changed_rows(
            daily_readings(affected_readings).select(*stored.columns), stored, DAY_KEY
        )
    )


def upsert_days(
    rollup: KeyedTable, existing_readings: DataFrame, new_readings: DataFrame
) -> JobResult:
    """Run `refresh_days` as a batch job and return the whole table with each day's upsert `outcome`."""
    high_watermark = rollup.log.last_row_no()
    refresh_days(rollup, existing_readings, new_readings)
    rows = classify_upserts(rollup.log.read_or_empty(), DAY_KEY, high_watermark)
    return JobResult(rows, lambda: rows.groupBy("outcome").count())
