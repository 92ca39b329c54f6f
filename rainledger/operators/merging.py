"""Merge daily tables and audit the resulting changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.statistics import total
from rainledger.operators.rows import conform_to_schema, dedupe_first, union_batches
from rainledger.schemas import DAILY_HISTORY, DAY_KEY


def merge_daily(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Run an insert-only merge, keeping one whole row per station-day: existing rows first, then lowest `row_no`.

    Retained rows keep their `row_no`. `source_rank` is 0 for existing rows and 1 for batch rows.
    The result is sorted by station and date. A single range shuffle serves both the sort and the deduplication.
    """
    combined = union_batches(
        conform_to_schema(existing, DAILY_HISTORY),
        conform_to_schema(batch, DAILY_HISTORY),
    )
    deduplicated = dedupe_first(
        combined.repartitionByRange(*DAY_KEY), DAY_KEY, ["source_rank", "row_no"]
    )
    return deduplicated.sortWithinPartitions(*DAY_KEY)


def _count_rows_per_day(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count old and new rows for every station-day in either input. Null keys are treated as equal."""
    is_new = F.col("source_rank") == 1
    combined = union_batches(old.select(*DAY_KEY), new.select(*DAY_KEY))
    return combined.groupBy(*DAY_KEY).agg(
        F.count_if(~is_new).alias("n_old"), F.count_if(is_new).alias("n_new")
    )


def merge_audit(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a single-row summary that reconciles the row counts of `merge_daily`."""
    n_old, n_new = F.col("n_old"), F.col("n_new")
    return _count_rows_per_day(existing, batch).agg(
        total(n_old).alias("old_rows"),
        total(n_new).alias("fetched_rows"),
        F.count_distinct(F.when(n_new > 0, F.col("station_name"))).alias(
            "fetched_stations"
        ),
        F.count_if(n_old == 0).alias("inserted_rows"),
        total(n_old + n_new - 1).alias("removed_rows"),
        total(F.when(n_old > 0, n_old - 1)).alias("removed_old_rows"),
        F.count("*").alias("total_rows"),
    )


def compare_versions(backup: DataFrame, current: DataFrame) -> DataFrame:
    """Compare a daily table with its backup, reporting row counts, last dates and added days per station."""
    record_date = F.col("date_of_record")
    in_backup = F.col("n_old") > 0
    in_current = F.col("n_new") > 0
    return (
        _count_rows_per_day(backup, current)
        .groupBy("station_name")
        .agg(
            F.sum("n_old").alias("backup_rows"),
            F.sum("n_new").alias("current_rows"),
            F.max(F.when(in_backup, record_date)).alias("backup_last_date"),
            F.max(F.when(in_current, record_date)).alias("current_last_date"),
            F.count(F.when(~in_backup, record_date)).alias("added_days"),
        )
    )


def get_changed_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows that are new or changed relative to `existing`, which must have one row per key."""
    value_struct = F.struct(*[name for name in incoming.columns if name not in keys])
    joined = incoming.join(
        existing.select(*keys, value_struct.alias("stored_values")), list(keys), "left"
    )
    return joined.filter(~value_struct.eqNullSafe(F.col("stored_values"))).drop(
        "stored_values"
    )


def classify_upserts(
    change_log: DataFrame, keys: Sequence[str], last_old_row_no: int
) -> DataFrame:
    """Return the latest row per key, marked `inserted`, `updated` or `unchanged` since `last_old_row_no`."""
    value_columns = [
        name for name in change_log.columns if name not in (*keys, "row_no")
    ]
    outcome = (
        F.when(F.min("row_no") > last_old_row_no, "inserted")
        .when(F.max("row_no") > last_old_row_no, "updated")
        .otherwise("unchanged")
    )
    return change_log.groupBy(*keys).agg(
        *[F.max_by(name, "row_no").alias(name) for name in value_columns],
        outcome.alias("outcome"),
    )
