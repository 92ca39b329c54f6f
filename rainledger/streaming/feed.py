"""Streaming jobs for the hourly feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainledger.functions.dates import local_date
from rainledger.operators.downloads import ARCHIVE_LAG_DAYS, latest_archive_date
from rainledger.operators.rows import dedupe_last
from rainledger.plans.feed import refresh_days
from rainledger.schemas import (
    HOURLY_VARIABLES,
    TIMESTAMP_NTZ,
    LONG,
    STRING,
    double_fields,
    struct_of,
)
from rainledger.sources.tables import KeyedTable, Table
from rainledger.streaming.runner import StreamRun

ALLOWED_DELAY_HOURS = 7 * 24

_LATEST_READINGS_SCHEMA = struct_of(
    station_name=STRING,
    reading_id=LONG,
    local_time=TIMESTAMP_NTZ,
    **double_fields(*HOURLY_VARIABLES),
)


def start_daily_rollup_stream(
    feed: Table,
    rollup: KeyedTable,
    accepted_readings: Table,
    late_readings: Table,
    runner: StreamRun,
    allowed_delay_hours: int = ALLOWED_DELAY_HOURS,
) -> StreamingQuery:
    """Maintain a daily rollup, including corrections. Readings beyond the allowed delay go to `late_readings`.

    Lateness is computed per reading from `local_time` and `received_at`. A watermark would depend on other
    stations' event times and delay the latest days. A correction can lower a daily maximum, which a running
    aggregate cannot retract, so accepted readings are logged and each batch's affected days are recomputed
    from that log. A batch that is logged twice is not double-counted.
    """
    is_on_time = F.col("received_at") <= F.col("local_time") + F.make_dt_interval(
        hours=F.lit(allowed_delay_hours)
    )

    def process_batch(batch_df: DataFrame) -> None:
        late_readings.append_new(
            batch_df.filter(~is_on_time).distinct(), ["reading_id"]
        )
        on_time_df = batch_df.filter(is_on_time)
        refresh_days(rollup, accepted_readings.read_or_empty(), on_time_df)
        accepted_readings.append(on_time_df)

    return runner.start(runner.read(feed), process_batch, compacting=rollup)


def get_freshness_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for `start_station_freshness_stream`."""
    return KeyedTable(spark, path, _LATEST_READINGS_SCHEMA, ["station_name"])


def start_station_freshness_stream(
    feed: Table, freshness: KeyedTable, runner: StreamRun
) -> StreamingQuery:
    """Start a stream that upserts each station's latest reading. State is one row per station and never expires."""
    readings_df = runner.read(feed).select(*_LATEST_READINGS_SCHEMA.names)
    latest_df = dedupe_last(readings_df, ["station_name"], ["local_time", "reading_id"])
    return runner.start(latest_df, freshness.upsert, compacting=freshness)


def with_days_behind(
    latest_df: DataFrame, as_of: date, lag_days: int = ARCHIVE_LAG_DAYS
) -> DataFrame:
    """Add `days_behind`, the number of days an incremental load would fetch.

    The value grows while a station is not reporting, so it is not stored.
    """
    days_behind = F.datediff(
        F.lit(latest_archive_date(as_of, lag_days)), local_date("local_time")
    )
    return latest_df.withColumn("days_behind", F.greatest(days_behind, F.lit(0)))
