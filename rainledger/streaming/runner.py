"""Configuration and startup of streaming queries.

Spark replays a micro-batch if the stream stops before the batch is committed. Every sink in this package is
idempotent, either inserting only new keys or upserting, so a restart neither loses nor duplicates data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rainledger.sources.tables import KeyedTable, Table


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming query. Without a trigger `interval` (e.g. "1 minute"), it processes available files and stops."""

    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    batches_per_compaction: int = 100

    def read(self, source: Table) -> DataFrame:
        return source.read_stream(self.max_files_per_batch)

    def start(
        self,
        stream_df: DataFrame,
        sink: Callable[[DataFrame], None],
        compacting: KeyedTable | None = None,
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to `sink`, and periodically compact `compacting` if given."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink(batch_df)
            if (
                compacting is not None
                and (batch_id + 1) % self.batches_per_compaction == 0
            ):
                compacting.compact()

        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        return writer.start(checkpointLocation=self.checkpoint)
