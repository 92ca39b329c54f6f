"""Profiling and data quality checks for stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.dates import local_date, month_name, season_of
from rainledger.functions.statistics import total
from rainledger.operators.rows import (
    join_skewed_lookup,
    explode_entries,
    union_by_name,
    append_null_row,
)
from rainledger.schemas import DAY_KEY


def dataset_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each daily table's row count, exact distinct station and station-day counts, and date range."""

    def summarize_table(name: str, daily: DataFrame) -> DataFrame:
        return (
            daily.groupBy(*DAY_KEY)
            .count()
            .agg(
                F.lit(name).alias("table_name"),
                total("count").alias("n_rows"),
                F.count_distinct("station_name").alias("n_stations"),
                F.count_if(~_has_null_key()).alias("n_station_days"),
                F.min("date_of_record").alias("first_date"),
                F.max("date_of_record").alias("last_date"),
            )
        )

    return union_by_name(summarize_table(name, daily) for name, daily in tables.items())


def profile_missing_values(daily: DataFrame) -> DataFrame:
    """Count each column's nulls, and the rows dropped from training because only that column is null."""
    columns = [name for name in daily.columns if name != "row_no"]
    n_nulls = F.col("n_gaps")
    counts = daily.withColumn(
        "n_gaps", sum(F.isnull(name).cast("int") for name in columns)
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(n_nulls == 0).alias("n_complete"),
        *[F.count_if(F.isnull(name)).alias(name) for name in columns],
        *[
            F.count_if(F.isnull(name) & (n_nulls == 1)).alias(f"only_{name}")
            for name in columns
        ],
    )
    column_stats = {
        name: {"n_missing": F.col(name), "n_only_missing": F.col(f"only_{name}")}
        for name in columns
    }
    return counts.select(
        explode_entries("column_name", column_stats), "n_rows", "n_complete"
    )


def unmapped_labels(daily: DataFrame, mappings: Mapping[str, DataFrame]) -> DataFrame:
    """Return the labels in `daily` that are missing from `mappings`, which holds the accepted labels by column."""
    accepted_labels = union_by_name(
        mapping.withColumn("column_name", F.lit(name))
        for name, mapping in mappings.items()
    )
    labels = explode_entries(
        "column_name", {name: {"label": F.col(name)} for name in mappings}
    )
    return (
        daily.groupBy(*mappings)
        .agg(F.count("*").alias("n_rows"), F.min("row_no").alias("first_row_no"))
        .select(labels, "n_rows", "first_row_no")
        .filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(
            F.sum("n_rows").alias("n_rows"), F.min("first_row_no").alias("first_row_no")
        )
        .join(accepted_labels, ["column_name", "label"], "left_anti")
    )


def _has_null_key() -> Column:
    return F.isnull("station_name") | F.isnull("date_of_record")


def _row_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each row-level rule. A comparison with null is not a violation."""
    min_temp = F.col("min_temp")
    avg_temp = F.col("avg_temp")
    max_temp = F.col("max_temp")
    return {
        "no_key": _has_null_key(),
        "temp_order": (min_temp > avg_temp)
        | (min_temp > max_temp)
        | (avg_temp > max_temp),
        "impossible_value": (F.col("rainfall") < 0)
        | (F.col("wind_speed") < 0)
        | (F.col("air_pressure") <= 0),
        "wrong_month": F.col("month") != month_name("date_of_record"),
        "wrong_season": F.col("season") != season_of("date_of_record"),
    }


def find_rule_violations(daily: DataFrame) -> DataFrame:
    """Return `row_no` and `rule_name` for each violation. `repeated_day` flags all but a station-day's first row."""
    violated_rules = F.array(
        *[
            F.when(condition, name)
            for name, condition in _row_violation_conditions().items()
        ]
    )
    row_violations = daily.select(
        "row_no", F.explode(violated_rules).alias("rule_name")
    ).filter(F.col("rule_name").isNotNull())
    duplicate_keys = (
        daily.groupBy(*DAY_KEY)
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    duplicates = join_skewed_lookup(daily, duplicate_keys, DAY_KEY).filter(
        F.col("row_no") > F.col("first_row_no")
    )
    return row_violations.unionByName(
        duplicates.select("row_no", F.lit("repeated_day").alias("rule_name"))
    )


def estimate_feed_coverage(readings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the feed's distinct station and station-day counts, per month and overall (`all`).

    Only theta sketches of `2 ** sketch_bits` hashes are shuffled. Counts are exact up to that many values, with
    about 0.8% error beyond that at the default size. Row order and duplicates do not affect the estimates.
    """
    reading_date = local_date("local_time")
    key_hashes = {
        "approx_stations": F.xxhash64("station_name"),
        "approx_station_days": F.xxhash64("station_name", reading_date),
    }
    monthly_sketches = readings.groupBy(
        F.trunc(reading_date, "month").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        *[
            F.theta_sketch_agg(key_hash, sketch_bits).alias(name)
            for name, key_hash in key_hashes.items()
        ],
    )
    periods = F.explode(
        F.array_compact(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    )
    return (
        append_null_row(monthly_sketches)
        .withColumn("period_name", periods)
        .groupBy("period_name")
        .agg(
            total("n_rows").alias("n_rows"),
            *[
                F.theta_sketch_estimate(F.theta_union_agg(name, sketch_bits)).alias(
                    name
                )
                for name in key_hashes
            ],
        )
    )
