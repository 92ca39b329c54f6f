"""Jobs that estimate today's rainfall for monitored locations from landed live responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.statistics import mean_absolute_error
from rainledger.functions.weather import (
    RAIN_DAY_THRESHOLD_MM,
    RAIN_VERDICT_THRESHOLD_MM,
)
from rainledger.models.parallel import run_concurrently
from rainledger.models.rainfall import RainfallModel
from rainledger.operators.agreement import prefilter_readings, verify_estimates
from rainledger.operators.rollup import daily_readings
from rainledger.operators.rows import repartition_small_scan
from rainledger.plans.result import JobResult
from rainledger.schemas import LIVE_ESTIMATES, LIVE_REJECTS
from rainledger.sources.live import (
    PROVIDERS,
    assemble_polls,
    get_unpaired_poll_rejects,
    parse_live_payloads,
    get_unusable_payload_rejects,
    filter_complete_snapshots,
)
from rainledger.sources.storage import cached, make_scratch_path, staged
from rainledger.sources.tables import Table


def set_aside(df: DataFrame, rejects: Table) -> DataFrame:
    """Append rows that have a `reason` to `rejects`, once per payload and reason, and return the remaining rows."""
    rejected = df.filter(F.isnotnull("reason")).select(*LIVE_REJECTS.names).distinct()
    rejects.append_new(rejected, ["reason", "payload_id"])
    return df.filter(F.isnull("reason")).drop("reason")


def summarise_rejects(rejects: DataFrame) -> DataFrame:
    """Return the reject count and latest observation time per location and reason."""
    return rejects.groupBy("station_name", "reason").agg(
        F.count("*").alias("n_rejects"), F.max("observed_at").alias("last_observed_at")
    )


def extract_snapshots(
    payloads: Table, rejects: Table, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Return the seven readings of each complete poll, writing unusable and unpaired payloads to `rejects`."""
    parsed = staged(
        parse_live_payloads(repartition_small_scan(payloads.read()), providers)
    )
    polls = assemble_polls(parsed)
    set_aside(
        get_unusable_payload_rejects(parsed).unionByName(
            get_unpaired_poll_rejects(polls)
        ),
        rejects,
    )
    return filter_complete_snapshots(polls)


def predict_live(
    payloads: Table,
    locations: Table,
    model_path: str,
    estimates: Table,
    rejects: Table,
    providers: Sequence[str] = PROVIDERS,
    verdict_mm: float = RAIN_VERDICT_THRESHOLD_MM,
) -> JobResult:
    """Overwrite `estimates` with a saved model's predicted rainfall (mm) and verdict for every scorable poll.

    All other records are written to `rejects` with a reason and do not fail the job.
    """
    model = RainfallModel.load(payloads.spark, model_path)
    # Executors are mostly idle while the trees are packed for broadcast, so parse the payloads concurrently.
    steps = [
        model.ensemble.broadcast,
        lambda: extract_snapshots(payloads, rejects, providers),
    ]
    _, snapshots = run_concurrently(payloads.spark, lambda step: step(), steps)
    scored = model.score_live(snapshots, locations.read(), verdict_mm)
    with cached(scored.select(*LIVE_ESTIMATES.names, "reason")) as outcomes:
        rows = estimates.publish(set_aside(outcomes, rejects))
    return JobResult(rows, lambda: rows.groupBy("provider", "verdict").count())


def verify_live(
    payloads: Table,
    locations: Table,
    feed: Table,
    model_path: str,
    verified: Table,
    rejects: Table,
    threshold: float = RAIN_DAY_THRESHOLD_MM,
) -> JobResult:
    """Overwrite `verified` with a saved model's live estimates joined to the rainfall later observed in the feed."""
    spark = payloads.spark
    scratch = Table(spark, make_scratch_path(spark, "estimates"), LIVE_ESTIMATES)
    estimates = predict_live(payloads, locations, model_path, scratch, rejects).rows
    days = daily_readings(prefilter_readings(feed.read(), estimates))
    rows = verified.publish(verify_estimates(estimates, days, threshold))
    report_aggs = [
        F.count("*").alias("n_estimates"),
        mean_absolute_error(F.col("error_mm")).alias("mae"),
    ]
    return JobResult(
        rows, lambda: rows.groupBy("provider", "outcome").agg(*report_aggs)
    )
