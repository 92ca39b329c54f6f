"""Streaming jobs for live responses.

A duplicate or the missing half of a poll can arrive arbitrarily late, so a watermark could never evict state.
The output table serves as the state instead, and each batch reads only the part relevant to its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainledger.functions.weather import RAIN_VERDICT_THRESHOLD_MM
from rainledger.models.rainfall import RainfallModel
from rainledger.operators.membership import build_range_filter
from rainledger.operators.rows import repartition_small_scan
from rainledger.plans.live import set_aside
from rainledger.schemas import (
    LIVE_ESTIMATES,
    LIVE_READINGS,
    TIMESTAMP_NTZ,
    LONG,
    POLL_KEY,
    STRING,
    double_fields,
    struct_of,
)
from rainledger.sources.live import (
    FLAT,
    NESTED,
    UNUSABLE_PAYLOAD,
    assemble_polls,
    parse_live_payloads,
    get_unusable_payload_rejects,
)
from rainledger.sources.storage import cached
from rainledger.sources.tables import KeyedTable, Table
from rainledger.streaming.runner import StreamRun

_POLLS_SCHEMA = struct_of(
    provider=STRING,
    station_name=STRING,
    observed_at=TIMESTAMP_NTZ,
    **double_fields(*LIVE_READINGS),
    status=STRING,
    current_id=LONG,
    forecast_id=LONG,
)


def get_polls_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for `start_nested_snapshot_stream`."""
    return KeyedTable(spark, path, _POLLS_SCHEMA, POLL_KEY)


def start_nested_snapshot_stream(
    payloads: Table, polls: KeyedTable, rejects: Table, runner: StreamRun
) -> StreamingQuery:
    """Merge current and forecast payloads as they arrive. Partial polls are written immediately and completed later."""

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            parse_live_payloads(repartition_small_scan(batch_df), [NESTED])
        ) as parsed_df:
            set_aside(get_unusable_payload_rejects(parsed_df), rejects)
            usable_df = parsed_df.filter("usable")
            range_filter = build_range_filter(usable_df, "observed_at")
            if range_filter is not None:
                existing_df = (
                    polls.read()
                    .filter(range_filter)
                    .join(usable_df.select(*POLL_KEY).distinct(), POLL_KEY)
                )
                polls.upsert(
                    assemble_polls(
                        usable_df.unionByName(existing_df, allowMissingColumns=True)
                    )
                )

    return runner.start(runner.read(payloads), process_batch, compacting=polls)


def start_scoring_stream(
    payloads: Table,
    locations: Table,
    model_path: str,
    estimates: Table,
    rejects: Table,
    runner: StreamRun,
    verdict_threshold_mm: float = RAIN_VERDICT_THRESHOLD_MM,
) -> StreamingQuery:
    """Start a stream that appends one estimate per usable flat payload. The model is loaded and broadcast once.

    Batches with few files are repartitioned to parse on all cores, and payloads are deduplicated before scoring.
    """
    model = RainfallModel.load(payloads.spark, model_path)
    locations_df = locations.read()
    model.ensemble.broadcast()
    reject_reason = F.when(F.col("usable"), F.col("reason")).otherwise(UNUSABLE_PAYLOAD)

    def process_batch(batch_df: DataFrame) -> None:
        snapshots_df = parse_live_payloads(
            repartition_small_scan(batch_df), [FLAT]
        ).dropDuplicates(["payload_id"])
        scored_df = model.score_live(snapshots_df, locations_df, verdict_threshold_mm)
        with cached(
            scored_df.select(*LIVE_ESTIMATES.names, reject_reason.alias("reason"))
        ) as results_df:
            estimates.append_new(set_aside(results_df, rejects), ["payload_id"])

    return runner.start(runner.read(payloads), process_batch)
