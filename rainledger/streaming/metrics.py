"""Streaming job that computes model metrics from the log of scored days."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rainledger.functions.weather import RAIN_DAY_THRESHOLD_MM
from rainledger.operators.metrics import monthly_metrics
from rainledger.schemas import DATE, DOUBLE, LONG, STRING, struct_of
from rainledger.sources.tables import KeyedTable, Table
from rainledger.streaming.runner import StreamRun

_MONTHLY_METRICS_SCHEMA = struct_of(
    model_name=STRING,
    month_start=DATE,
    n_rows=LONG,
    mae=DOUBLE,
    rmse=DOUBLE,
    tn=LONG,
    fp=LONG,
    fn=LONG,
    tp=LONG,
)


def get_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for `start_metrics_stream`."""
    return KeyedTable(
        spark, path, _MONTHLY_METRICS_SCHEMA, ["model_name", "month_start"]
    )


def start_metrics_stream(
    scored_days: Table,
    metrics: KeyedTable,
    runner: StreamRun,
    threshold: float = RAIN_DAY_THRESHOLD_MM,
) -> StreamingQuery:
    """Maintain monthly test metrics per model. State is one row per model and month, so late data is never dropped."""
    return runner.start(
        monthly_metrics(runner.read(scored_days), threshold),
        metrics.upsert,
        compacting=metrics,
    )
