"""Streaming queries. Each processes all available input files and returns the resulting table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rainledger.plans.feed import get_rollup_table
from rainledger.queries import AS_OF
from rainledger.queries.models import get_or_train_model_path
from rainledger.schemas import HOURLY_READINGS, LIVE_ESTIMATES, LIVE_READINGS, POLL_KEY
from rainledger.sources.dataset import Dataset
from rainledger.streaming import archive, feed, live, metrics
from rainledger.streaming.runner import StreamRun


def _new_run(data: Dataset) -> StreamRun:
    return StreamRun(data.scratch("checkpoint"))


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream archive responses into `daily_fetched` and return the appended daily rows."""
    data = Dataset(spark, folder)
    payloads = data.table("archive_payloads")
    history = data.table("daily_history")
    fetched = data.working_copy("daily_fetched")
    prev_max_row_no = fetched.last_row_no()
    query = archive.start_ingest_stream(
        payloads, history, data.mappings(), fetched, data.quarantine(), _new_run(data)
    )
    query.awaitTermination()
    return fetched.read_after(prev_max_row_no)


def moisture_cache_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream daily humidity and dew point from archive responses into the cache and return the appended rows."""
    data = Dataset(spark, folder)
    cache = data.working_copy("moisture_cache")
    prev_max_row_no = cache.last_row_no()
    query = archive.start_moisture_cache_stream(
        data.table("archive_payloads"), cache, data.quarantine(), _new_run(data)
    )
    query.awaitTermination()
    return cache.read_after(prev_max_row_no)


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score flat live responses with the saved model as they arrive and return the predictions."""
    data = Dataset(spark, folder)
    payloads = data.table("live_payloads")
    locations = data.table("live_locations")
    estimates = data.output("estimates", LIVE_ESTIMATES)
    query = live.start_scoring_stream(
        payloads,
        locations,
        get_or_train_model_path(data),
        estimates,
        data.rejects(),
        _new_run(data),
    )
    query.awaitTermination()
    return estimates.read_or_empty().drop("provider")


def nested_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Pair the nested provider's current and forecast responses as they arrive, keeping incomplete polls."""
    data = Dataset(spark, folder)
    polls = live.get_polls_table(spark, data.scratch("polls"))
    live.start_nested_snapshot_stream(
        data.table("live_payloads"), polls, data.rejects(), _new_run(data)
    ).awaitTermination()
    return polls.read().select(*POLL_KEY, *LIVE_READINGS, "status")


def daily_rollup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a daily weather rollup per station from the feed, accepting readings up to seven days late."""
    data = Dataset(spark, folder)
    rollup = get_rollup_table(spark, data.scratch("rollup"))
    accepted = data.output("accepted", HOURLY_READINGS)
    too_late = data.output("too_late", HOURLY_READINGS)
    query = feed.start_daily_rollup_stream(
        data.table("hourly_readings"), rollup, accepted, too_late, _new_run(data)
    )
    query.awaitTermination()
    return rollup.read()


def station_freshness_stream(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each station's latest reading and the number of days an incremental load would need to fetch."""
    data = Dataset(spark, folder)
    freshness = feed.get_freshness_table(spark, data.scratch("freshness"))
    feed.start_station_freshness_stream(
        data.table("hourly_readings"), freshness, _new_run(data)
    ).awaitTermination()
    return feed.with_days_behind(freshness.read(), as_of)


def metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Update each model's monthly test error and rain/dry confusion matrix as scored rows arrive."""
    data = Dataset(spark, folder)
    monthly_metrics = metrics.get_metrics_table(spark, data.scratch("metrics"))
    metrics.start_metrics_stream(
        data.table("scored_days"), monthly_metrics, _new_run(data)
    ).awaitTermination()
    return monthly_metrics.read()
