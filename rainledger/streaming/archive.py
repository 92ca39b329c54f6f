"""Streaming ingestion of archive responses.

Each day is taken entirely from the lowest `payload_id` that contains it, and stored days are never updated. Files
should therefore arrive in `payload_id` order. To check this, the streams record each day's source payload in a lineage
table under the checkpoint directory. A lower ID that arrives after one of its days was stored is quarantined as
`out_of_order`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainledger.operators.catalog import Mappings, eligible_stations
from rainledger.operators.rollup import attach_station
from rainledger.plans.archive import Archive
from rainledger.schemas import DAY_KEY, DAY_ORIGINS
from rainledger.sources.archive import MOISTURE, WEATHER
from rainledger.sources.partitions import STATION_BUCKET
from rainledger.sources.storage import cached, staged
from rainledger.sources.tables import Table
from rainledger.streaming.runner import StreamRun

OUT_OF_ORDER = "out_of_order"


def start_ingest_stream(
    payloads: Table,
    history: Table,
    mappings: Mappings,
    output: Table,
    quarantine: Table,
    runner: StreamRun,
) -> StreamingQuery:
    """Start a stream that appends days not yet in `output`, for the stations eligible at startup."""
    stations_df = staged(eligible_stations(history.read(), mappings))
    lineage = _get_lineage_table(output, runner)

    def process_batch(batch_df: DataFrame) -> None:
        with Archive(batch_df, quarantine).days(WEATHER, stations_df) as daily_df:
            _append_new_days(
                attach_station(daily_df, stations_df),
                WEATHER,
                output,
                lineage,
                quarantine,
            )

    return runner.start(runner.read(payloads), process_batch)


def start_moisture_cache_stream(
    payloads: Table, cache: Table, quarantine: Table, runner: StreamRun
) -> StreamingQuery:
    """Start a stream that appends humidity and dew point for days not yet in the cache."""
    lineage = _get_lineage_table(cache, runner)

    def process_batch(batch_df: DataFrame) -> None:
        with Archive(batch_df, quarantine).days(MOISTURE) as daily_df:
            _append_new_days(daily_df, MOISTURE, cache, lineage, quarantine)

    return runner.start(runner.read(payloads), process_batch)


def _get_lineage_table(output: Table, runner: StreamRun) -> Table:
    """Return the table of each stored day's source payload, partitioned by station bucket if `output` is."""
    partition_cols = [
        name for name in output.partition_columns() if name == STATION_BUCKET
    ]
    return Table(
        output.spark,
        f"{runner.checkpoint.rstrip('/')}/origins",
        DAY_ORIGINS,
        partition_cols,
    )


def _append_new_days(
    daily_df: DataFrame, kind: str, output: Table, lineage: Table, quarantine: Table
) -> None:
    """Append days not yet in `output`. Lineage is written first, so a crash cannot leave a stored day without it."""
    lineage_df = lineage.read_near(daily_df, DAY_KEY)
    if lineage_df is not None:
        matched_df = daily_df.join(
            lineage_df.withColumnRenamed("payload_id", "stored_id"), DAY_KEY
        )
        out_of_order_df = (
            matched_df.filter(F.col("payload_id") < F.col("stored_id"))
            .select("payload_id", "station_name")
            .distinct()
        )
        # The body is valid and remains in the source payloads, so it is not copied to quarantine.
        quarantine_cols = {
            "kind": F.lit(kind),
            "status": F.lit(OUT_OF_ORDER),
            "body": F.lit(None),
        }
        quarantine.append_new(
            out_of_order_df.withColumns(quarantine_cols), ["payload_id"]
        )
    with cached(output.absent(daily_df, DAY_KEY)) as new_days_df:
        lineage.append(new_days_df)
        output.append(new_days_df, keep_order=False)
