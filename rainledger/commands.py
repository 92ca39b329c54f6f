"""CLI commands for the jobs. Each command's parameters become its options, and its return value is printed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rainledger import schemas
from rainledger.functions.weather import (
    RAIN_DAY_THRESHOLD_MM,
    RAIN_VERDICT_THRESHOLD_MM,
)
from rainledger.models.ensemble import LEARNERS, Learner
from rainledger.models.forecast import ForecastModel
from rainledger.models.rainfall import RainfallModel, feature_importance
from rainledger.operators.catalog import Mappings
from rainledger.operators.downloads import (
    ARCHIVE_LAG_DAYS,
    BACKFILL_END,
    BACKFILL_START,
)
from rainledger.operators.features import FEATURE_SETS
from rainledger.plans import (
    archive,
    building,
    downloads,
    feed,
    live,
    modelling,
    transfer,
    upkeep,
    workflows,
)
from rainledger.plans.result import StationJobResult
from rainledger.queries.directory import discover_queries
from rainledger.sources.dataset import STANDARD_TABLES
from rainledger.sources.live import PROVIDERS
from rainledger.sources.tables import Table, read_mapping
from rainledger.streaming import archive as archive_streams
from rainledger.streaming import feed as feed_streams
from rainledger.streaming import live as live_streams
from rainledger.streaming import metrics as metrics_streams
from rainledger.streaming.runner import StreamRun

COMMANDS: dict[str, Callable] = {}

# Options that take a table path, mapped to the table's schema and help text.
TABLE_OPTIONS = {
    "history": (
        schemas.DAILY_HISTORY,
        "the hand-kept daily table, which also defines the stations",
    ),
    "built": (schemas.DAILY_FETCHED, "the daily table built from the archive"),
    "enriched": (
        schemas.DAILY_ENRICHED,
        "the training table: daily rows with humidity and dew point",
    ),
    "cache": (
        schemas.MOISTURE_CACHE,
        "the daily humidity and dew point gathered so far",
    ),
    "station_mapping": (schemas.MAPPING, "the accepted station names"),
    "state_mapping": (schemas.MAPPING, "the accepted states"),
    "payloads": (schemas.PAYLOADS, "the landed responses"),
    "quarantine": (schemas.QUARANTINE, "where unsound archive responses are set aside"),
    "requests": (schemas.ARCHIVE_REQUESTS, "the requests for the downloader"),
    "hours": (schemas.ARCHIVE_HOURS, "one row per archive response and hour"),
    "readings": (schemas.HOURLY_READINGS, "the hourly feed"),
    "arrivals": (
        schemas.HOURLY_READINGS,
        "readings that the rollup does not reflect yet",
    ),
    "accepted": (
        schemas.HOURLY_READINGS,
        "the stream's log of readings that came in time",
    ),
    "too_late": (
        schemas.HOURLY_READINGS,
        "where readings that came too late are set aside",
    ),
    "locations": (schemas.LIVE_LOCATIONS, "the watched places"),
    "estimates": (schemas.LIVE_ESTIMATES, "the live estimates and verdicts"),
    "rejects": (
        schemas.LIVE_REJECTS,
        "where live responses without an estimate are set aside",
    ),
    "scored": (
        schemas.SCORED_DAYS,
        "observed and estimated rainfall per model and day",
    ),
    "forecasts": (schemas.FORECASTS, "the forecast rainfall per station and day"),
    "verified": (
        schemas.VERIFIED_ESTIMATES,
        "the live estimates beside the rainfall that was recorded later",
    ),
}
OPTION_HELP = {name: help_text for name, (_, help_text) in TABLE_OPTIONS.items()} | {
    "as_of": "the day to take as today",
    "lag_days": "how many days the archive needs to finalise its figures",
    "n_waves": "save the stations in this many shares, one after the other",
    "stop_after_waves": "end the run early; the next run carries on",
    "model": "the folder of the saved model",
    "n_trees": "instead of the method's usual number of trees",
    "max_depth": "instead of the method's usual depth limit",
    "n_groves": "in how many parts a forest is fitted and saved",
    "min_tasks": "deal the training rows to at least this many tasks",
    "rows_per_task": "and give each task at most this many of them",
    "before": "learn only from rainfall that was recorded before this day",
    "since": "the first day to forecast",
    "station_report": "where to store the list of stations (default: beside the output, with _stations added)",
    "append": "add to the table instead of replacing it",
    "plain": "write the table without row_no",
    "partition_by": "comma-separated columns, or station_bucket, by which to put the copy into folders",
    "threshold_mm": "a rain day has more than this many millimetres",
    "verdict_mm": "announce rain above this estimate",
    "checkpoint": "the folder in which the stream records its progress",
    "interval": 'keep running and look for new files this often, such as "1 minute"',
    "table": "which kind of table the files hold",
    "name": "one of %(choices)s",
    "data": "the dataset folder",
}
OPTION_CHOICES = {
    "method": LEARNERS,
    "provider": PROVIDERS,
    "table": STANDARD_TABLES,
    "name": discover_queries(),
}


def _mappings(station_mapping: Table, state_mapping: Table) -> Mappings:
    return Mappings(read_mapping(station_mapping), read_mapping(state_mapping))


def _landed(payloads: Table, quarantine: Table) -> archive.Archive:
    return archive.Archive(payloads.read(), quarantine)


def _waves(n_waves: int = 1, stop_after_waves: int | None = None) -> archive.Waves:
    return archive.Waves(n_waves, stop_after_waves)


def _stream_run(
    checkpoint: str, interval: str | None = None, max_files_per_batch: int | None = None
) -> StreamRun:
    return StreamRun(checkpoint, interval, max_files_per_batch)


def _daily(enriched: Table | None = None, history: Table | None = None) -> DataFrame:
    if (enriched is None) == (history is None):
        raise ValueError("give either --enriched or --history")
    return (enriched or history).read()


def _learner(
    method: str = "forest",
    n_trees: int | None = None,
    max_depth: int | None = None,
    n_groves: int | None = None,
    min_tasks: int | None = None,
    rows_per_task: int | None = None,
) -> Learner:
    params = {
        "n_trees": n_trees,
        "max_depth": max_depth,
        "n_groves": n_groves,
        "min_tasks": min_tasks,
        "rows_per_task": rows_per_task,
    }
    overrides = {name: value for name, value in params.items() if value is not None}
    unknown_params = overrides.keys() - {
        field.name for field in fields(LEARNERS[method])
    }
    if unknown_params:
        raise ValueError(f"{method} has no setting {', '.join(sorted(unknown_params))}")
    return LEARNERS[method](**overrides)


# Parameters that expand into a group of options, mapped to the factory that builds the argument from them.
OPTION_GROUPS = {
    "mappings": _mappings,
    "landed": _landed,
    "waves": _waves,
    "run": _stream_run,
    "daily": _daily,
    "learner": _learner,
}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Write a report whose size scales with the data, and return its path and row count."""
    table = Table(report_df.sparkSession, path, report_df.schema)
    table.publish(report_df)
    return transfer.get_table_result(table).report()


def _build_job_reports(
    result: StationJobResult, output: Table, station_report: str | None
) -> list[DataFrame]:
    return [
        result.report(),
        result.audit(),
        _write_report(
            result.stations(), station_report or f"{output.path.rstrip('/')}_stations"
        ),
    ]


@command
def import_files(spark: SparkSession, table: str, source: str, target: str):
    """Load CSV or Parquet files that lack row_no into a table, numbering the rows in file order."""
    return transfer.import_files(source, Table(spark, target, STANDARD_TABLES[table]))


@command
def copy_table(
    spark: SparkSession,
    table: str,
    source: str,
    target: str,
    append: bool = False,
    plain: bool = False,
    partition_by: str | None = None,
):
    """Copy a table. Paths ending in .csv are treated as CSV, so this also imports and exports CSV."""
    schema = STANDARD_TABLES[table]
    target_table = Table(
        spark, target, schema, partition_by.split(",") if partition_by else ()
    )
    return transfer.copy_table(
        Table(spark, source, schema),
        target_table.plain() if plain else target_table,
        append,
    )


@command
def plan_backfill(
    history: Table,
    mappings: Mappings,
    built: Table,
    requests: Table,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
):
    """Write the outstanding archive requests for a full backfill."""
    return downloads.request_backfill(history, mappings, built, requests, start, end)


@command
def plan_top_up(
    history: Table,
    mappings: Mappings,
    requests: Table,
    as_of: date,
    lag_days: int = ARCHIVE_LAG_DAYS,
):
    """Write the archive requests that bring every station up to date."""
    return downloads.request_top_up(history, mappings, requests, as_of, lag_days)


@command
def plan_enrichment(built: Table, cache: Table, requests: Table):
    """Write the outstanding humidity and dew point requests."""
    return downloads.request_moisture(built, cache, requests)


@command
def validate_payloads(landed: archive.Archive):
    """Validate all landed archive responses and quarantine the invalid ones."""
    return archive.validate_payloads(landed)


@command
def flatten(landed: archive.Archive, hours: Table):
    """Flatten archive responses into a table with one row per hour."""
    return archive.flatten_archive(landed, hours)


@command
def build(
    history: Table,
    mappings: Mappings,
    landed: archive.Archive,
    built: Table,
    waves: archive.Waves,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
    station_report: str | None = None,
):
    """Append daily rows for every valid station not completed by a previous run."""
    result = building.build_daily(history, mappings, landed, built, start, end, waves)
    return _build_job_reports(result, built, station_report)


@command
def fill_cache(
    built: Table, cache: Table, landed: archive.Archive, waves: archive.Waves
):
    """Append daily humidity and dew point for the stations that are not cached yet."""
    return building.fill_moisture_cache(built, cache, landed, waves)


@command
def enrich(
    built: Table,
    cache: Table,
    landed: archive.Archive,
    enriched: Table,
    waves: archive.Waves,
    plain: bool = False,
):
    """Add humidity and dew point to the built table and write the training table."""
    return building.enrich_daily(
        built, cache, landed, enriched.plain() if plain else enriched, waves
    )


@command
def top_up(
    history: Table,
    mappings: Mappings,
    landed: archive.Archive,
    as_of: date,
    lag_days: int = ARCHIVE_LAG_DAYS,
    station_report: str | None = None,
):
    """Incrementally load newer days into the history table, keeping the previous version as a backup."""
    return _build_job_reports(
        upkeep.top_up_daily(history, mappings, landed, as_of, lag_days),
        history,
        station_report,
    )


@command
def fill_gaps(history: Table, mappings: Mappings, landed: archive.Archive):
    """Backfill gaps within each station's history from landed responses, keeping a backup."""
    return upkeep.fill_record_gaps(history, mappings, landed)


@command
def merge(history: Table, built: Table):
    """Insert the built table's new station-days into the history table, keeping a backup."""
    return upkeep.merge_into(history, built)


@command
def feed_to_enriched(
    readings: Table,
    history: Table,
    mappings: Mappings,
    enriched: Table,
    station_report: str | None = None,
):
    """Build a training table from the hourly feed and write a report of excluded stations."""
    return _build_job_reports(
        feed.feed_to_enriched(readings, history, mappings, enriched),
        enriched,
        station_report,
    )


@command
def upsert_days(spark: SparkSession, rollup: str, readings: Table, arrivals: Table):
    """Upsert the days affected by new readings into the rollup table, taking earlier readings into account."""
    return feed.upsert_days(
        feed.get_rollup_table(spark, rollup), readings.read_or_empty(), arrivals.read()
    )


@command
def train(daily: DataFrame, model: str, learner: Learner):
    """Train and save a model, using 17 features with --enriched or 15 with --history."""
    features = FEATURE_SETS["full" if "humidity" in daily.columns else "legacy"]
    trained_model = modelling.train_model(daily, model, features, learner)
    return [
        modelling.build_quality_report(trained_model, daily),
        trained_model.feature_importance(),
    ]


@command
def evaluate(daily: DataFrame, model: str, threshold_mm: float = RAIN_DAY_THRESHOLD_MM):
    """Evaluate a saved model on rainfall amounts and rain-day classification, without retraining."""
    return modelling.evaluate_model(daily, model, threshold_mm)


@command
def importance(spark: SparkSession, model: str):
    """List a saved model's feature importances."""
    return RainfallModel.load(spark, model).feature_importance()


@command
def score(
    daily: DataFrame, model: str, model_name: str, scored: Table, append: bool = False
):
    """Write a saved model's estimate for every complete daily row. Use --append if stream-metrics reads the table."""
    return modelling.score_daily(daily, model, model_name, scored, append)


@command
def train_forecast(enriched: Table, model: str, before: date, learner: Learner):
    """Train and save a next-day rainfall model. Use a separate directory from the same-day model."""
    trained_model = ForecastModel.train(enriched.read(), model, before, learner)
    return feature_importance(trained_model.ensemble)


@command
def forecast(enriched: Table, model: str, since: date, forecasts: Table):
    """Forecast next-day rainfall for each recorded station-day using a saved forecast model."""
    return modelling.forecast_daily(enriched.read(), model, since, forecasts)


@command
def predict(
    payloads: Table,
    locations: Table,
    model: str,
    estimates: Table,
    rejects: Table,
    provider: str | None = None,
    verdict_mm: float = RAIN_VERDICT_THRESHOLD_MM,
):
    """Estimate today's rainfall for every monitored location, using one or both live providers."""
    providers = PROVIDERS if provider is None else [provider]
    return live.predict_live(
        payloads, locations, model, estimates, rejects, providers, verdict_mm
    )


@command
def verify_live(
    payloads: Table,
    locations: Table,
    readings: Table,
    model: str,
    verified: Table,
    rejects: Table,
    threshold_mm: float = RAIN_DAY_THRESHOLD_MM,
):
    """Compare a saved model's live estimates with the rainfall that the hourly feed recorded later."""
    return live.verify_live(
        payloads, locations, readings, model, verified, rejects, threshold_mm
    )


@command
def archive_to_model(
    history: Table,
    mappings: Mappings,
    landed: archive.Archive,
    built: Table,
    cache: Table,
    enriched: Table,
    model: str,
):
    """Run the full training pipeline: build, enrich, train and evaluate."""
    return workflows.run_training_pipeline(
        history, mappings, landed, built, cache, enriched, model
    )


@command
def top_up_and_retrain(
    history: Table,
    mappings: Mappings,
    landed: archive.Archive,
    model: str,
    as_of: date,
    lag_days: int = ARCHIVE_LAG_DAYS,
):
    """Incrementally update the history table and retrain the 15-feature model on the new version."""
    return workflows.top_up_and_retrain(
        history, mappings, landed, model, as_of, lag_days
    )


@command
def stream_ingest(
    payloads: Table,
    history: Table,
    mappings: Mappings,
    built: Table,
    quarantine: Table,
    run: StreamRun,
):
    """Append daily rows to the built table as archive responses land."""
    return archive_streams.start_ingest_stream(
        payloads, history, mappings, built, quarantine, run
    )


@command
def stream_cache(payloads: Table, cache: Table, quarantine: Table, run: StreamRun):
    """Append daily humidity and dew point to the cache as archive responses land."""
    return archive_streams.start_moisture_cache_stream(payloads, cache, quarantine, run)


@command
def stream_rollup(
    spark: SparkSession,
    readings: Table,
    rollup: str,
    accepted: Table,
    too_late: Table,
    run: StreamRun,
):
    """Maintain a daily weather rollup per station from the hourly feed."""
    return feed_streams.start_daily_rollup_stream(
        readings, feed.get_rollup_table(spark, rollup), accepted, too_late, run
    )


@command
def stream_freshness(
    spark: SparkSession, readings: Table, freshness: str, run: StreamRun
):
    """Track the latest reading for each station."""
    return feed_streams.start_station_freshness_stream(
        readings, feed_streams.get_freshness_table(spark, freshness), run
    )


@command
def stream_polls(
    spark: SparkSession, payloads: Table, polls: str, rejects: Table, run: StreamRun
):
    """Pair the nested provider's current and forecast documents as they arrive."""
    return live_streams.start_nested_snapshot_stream(
        payloads, live_streams.get_polls_table(spark, polls), rejects, run
    )


@command
def stream_estimates(
    payloads: Table,
    locations: Table,
    model: str,
    estimates: Table,
    rejects: Table,
    run: StreamRun,
    verdict_mm: float = RAIN_VERDICT_THRESHOLD_MM,
):
    """Estimate rainfall for flat live responses as they arrive."""
    return live_streams.start_scoring_stream(
        payloads, locations, model, estimates, rejects, run, verdict_mm
    )


@command
def stream_metrics(spark: SparkSession, scored: Table, metrics: str, run: StreamRun):
    """Keep each model's monthly test metrics up to date."""
    return metrics_streams.start_metrics_stream(
        scored, metrics_streams.get_metrics_table(spark, metrics), run
    )


@command
def query(spark: SparkSession, name: str, data: str, output: str | None = None):
    """Run a predefined query on a dataset directory, and print or write the full result."""
    result_df = discover_queries()[name](spark, data)
    return result_df if output is None else _write_report(result_df, output)
