"""Incremental loads and maintenance for the daily tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators import merging
from rainledger.operators.rollup import daily_weather
from rainledger.operators.rows import dedupe_first, sort_daily, union_by_name
from rainledger.plans import building, feed, upkeep
from rainledger.plans.archive import Archive
from rainledger.queries import AS_OF
from rainledger.queries.building import get_landed_archive
from rainledger.schemas import DAILY_COLUMNS, DAILY_HISTORY, DAY_KEY, WEATHER_MEASURES
from rainledger.sources.dataset import Dataset

SECOND_LOAD_FROM = date(2024, 7, 15)


def top_up_daily(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Incrementally load the history table up to a week before `as_of`, flagging added rows with `is_new`."""
    data = Dataset(spark, folder)
    job = upkeep.top_up_daily(
        data.working_copy("daily_history"),
        data.mappings(),
        get_landed_archive(data),
        as_of,
    )
    return job.rows.drop("row_no")


def top_up_weekly(
    spark: SparkSession, folder: str, as_of: date = AS_OF, n_weeks: int = 4
) -> DataFrame:
    """Chain weekly incremental loads up to `as_of`, rerun the last one, and return each run's row counts."""
    data = Dataset(spark, folder)
    run_dates = [
        as_of - timedelta(weeks=weeks_ago) for weeks_ago in reversed(range(n_weeks))
    ] + [as_of]
    history = data.working_copy("daily_history")
    return upkeep.top_up_daily(
        history, data.mappings(), get_landed_archive(data), run_dates
    ).report()


def fill_record_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill gaps in the history table from landed payloads, flagging added rows with `is_new`."""
    data = Dataset(spark, folder)
    archive = Archive(data.read("gap_payloads"), data.quarantine())
    return upkeep.fill_record_gaps(
        data.working_copy("daily_history"), data.mappings(), archive
    ).rows.drop("row_no")


def station_run_report(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each station's outcome in a build and an incremental load: rejected, skipped, loaded or pending."""
    data = Dataset(spark, folder)
    mappings = data.mappings()
    archive = get_landed_archive(data)
    fetched = data.working_copy("daily_fetched")
    history = data.working_copy("daily_history")
    jobs = {
        "build": building.build_daily(history, mappings, archive, fetched),
        "top_up": upkeep.top_up_daily(history, mappings, archive, as_of),
    }
    return union_by_name(
        job.stations().select(F.lit(name).alias("job_name"), "*")
        for name, job in jobs.items()
    )


def publish_with_backup(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the history table after an incremental load and compare it with its backup by station."""
    data = Dataset(spark, folder)
    history = data.output("daily_history", DAILY_HISTORY)
    history.publish(data.read("daily_history"))
    initial_version_path = history.current_path()
    updated_df = upkeep.top_up_daily(
        history, data.mappings(), get_landed_archive(data), as_of
    ).rows
    if history.current_path() == initial_version_path:
        history.publish(sort_daily(updated_df))
    return merging.compare_versions(history.read_backup(), history.read())


def daily_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the history table to CSV and read it back."""
    data = Dataset(spark, folder)
    return data.output("daily_history.csv", DAILY_HISTORY).publish(
        data.read("daily_history")
    )


def dedupe_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the history table, keeping the first row per station-day, and sort by station and date."""
    return sort_daily(
        dedupe_first(Dataset(spark, folder).read("daily_history"), DAY_KEY)
    )


def merge_daily_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new station-days from `daily_fetched` into `daily_history`, recording each row's source."""
    data = Dataset(spark, folder)
    merged_df = upkeep.merge_into(
        data.working_copy("daily_history"), data.table("daily_fetched")
    ).rows
    source_table = F.when(F.col("from_batch"), "daily_fetched").otherwise(
        "daily_history"
    )
    return merged_df.select(
        *DAILY_COLUMNS, source_table.alias("source_table"), "source_row_no"
    )


def merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts that merging `daily_fetched` into `daily_history` would produce."""
    data = Dataset(spark, folder)
    return merging.merge_audit(data.read("daily_history"), data.read("daily_fetched"))


def upsert_corrected_days(
    spark: SparkSession, folder: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Roll up readings received before `second_load_from`, upsert the rest, and return each day's outcome."""
    data = Dataset(spark, folder)
    readings = data.read("hourly_readings")
    is_initial_load = F.col("received_at") < F.lit(second_load_from).cast(
        "timestamp_ntz"
    )
    rollup = feed.get_rollup_table(spark, data.scratch("rollup"), WEATHER_MEASURES)
    rollup.upsert(daily_weather(readings.filter(is_initial_load)))
    return feed.upsert_days(
        rollup, readings.filter(is_initial_load), readings.filter(~is_initial_load)
    ).rows
