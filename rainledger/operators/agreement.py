"""Reconciliation metrics that compare the same measures across two sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.dates import hour_number, local_date
from rainledger.functions.exact import exact_difference, exact_mean
from rainledger.functions.weather import RAIN_DAY_THRESHOLD_MM, is_rain
from rainledger.operators.membership import build_membership_filter
from rainledger.operators.rows import dedupe_first, join_skewed_lookup, explode_entries
from rainledger.schemas import DAY_KEY, LIVE_READINGS, POLL_KEY, WEATHER_MEASURES
from rainledger.sources.live import FLAT

# Readings that are instantaneous values at serving time but daily means in the training data.
INSTANT_READINGS = ("avg_temp", "wind_speed", "air_pressure", "humidity", "dew_point")


def summarise_differences(
    pairs_df: DataFrame, group_col: str, measures: Sequence[str]
) -> DataFrame:
    """Aggregate `candidate` minus `standard` by group and measure. Both columns are structs of the measures."""
    entries = {
        name: {side: F.col(side)[name] for side in ("candidate", "standard")}
        for name in measures
    }
    difference = F.col("difference")
    return (
        pairs_df.select(group_col, explode_entries("measure_name", entries))
        .withColumn(
            "difference", exact_difference(F.col("candidate"), F.col("standard"))
        )
        .groupBy(group_col, "measure_name")
        .agg(
            F.count(difference).alias("n_pairs"),
            exact_mean(difference).alias("mean_diff"),
            exact_mean(F.abs(difference)).alias("mean_abs_diff"),
            F.max(F.abs(difference)).alias("max_abs_diff"),
        )
        .filter(F.col("n_pairs") > 0)
    )


def provider_agreement(
    snapshots_df: DataFrame, tolerance_minutes: int = 30
) -> DataFrame:
    """Summarise nested-provider minus flat-provider readings for each station.

    Each nested snapshot is matched to the latest flat snapshot within the tolerance. This as-of join uses a window
    partitioned by station and clock hour. Flat snapshots are replicated into the later hours in which they are
    still valid, so a heavily polled station is spread across many tasks.
    """
    is_flat = F.col("provider") == FLAT
    expires_at = F.col("observed_at") + F.make_dt_interval(
        mins=F.when(is_flat, tolerance_minutes).otherwise(0)
    )
    timeline_df = snapshots_df.select(
        *POLL_KEY,
        "provider",
        expires_at.alias("expires_at"),
        F.struct(*LIVE_READINGS).alias("readings"),
        F.explode(
            F.sequence(hour_number("observed_at"), hour_number(expires_at))
        ).alias("hour_no"),
    )
    asof_window = (
        Window.partitionBy("station_name", "hour_no")
        .orderBy("observed_at", is_flat.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_flat = F.last(
        F.when(is_flat, F.struct("expires_at", "readings")), ignorenulls=True
    ).over(asof_window)
    pairs_df = (
        timeline_df.withColumn("flat", latest_flat)
        .filter(~is_flat & (F.col("observed_at") <= F.col("flat.expires_at")))
        .select(
            "station_name",
            F.col("readings").alias("candidate"),
            F.col("flat.readings").alias("standard"),
        )
    )
    return summarise_differences(pairs_df, "station_name", LIVE_READINGS)


def train_serve_skew(snapshots_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Summarise instantaneous readings minus the same day's means, by hour of day."""
    readings_df = snapshots_df.select(
        "station_name",
        local_date("observed_at").alias("date_of_record"),
        F.hour("observed_at").alias("hour_of_day"),
        F.struct(*INSTANT_READINGS).alias("candidate"),
    )
    pairs_df = join_skewed_lookup(
        readings_df,
        daily_df.select(*DAY_KEY, F.struct(*INSTANT_READINGS).alias("standard")),
        DAY_KEY,
    )
    summary_df = summarise_differences(pairs_df, "hour_of_day", INSTANT_READINGS)
    return summary_df.select(
        "measure_name", "hour_of_day", "n_pairs", "mean_diff", "mean_abs_diff"
    )


def source_reconciliation(history_df: DataFrame, built_df: DataFrame) -> DataFrame:
    """Summarise archive-built minus manually maintained measures on shared station-days, by the built row's state."""

    def dedupe_and_nest(
        daily_df: DataFrame, struct_col: str, *label_cols: str
    ) -> DataFrame:
        deduped_df = dedupe_first(
            daily_df.select("row_no", *DAY_KEY, *label_cols, *WEATHER_MEASURES), DAY_KEY
        )
        return deduped_df.select(
            *DAY_KEY, *label_cols, F.struct(*WEATHER_MEASURES).alias(struct_col)
        )

    pairs_df = dedupe_and_nest(built_df, "candidate", "state").join(
        dedupe_and_nest(history_df, "standard"), DAY_KEY
    )
    return summarise_differences(pairs_df, "state", WEATHER_MEASURES)


def prefilter_readings(readings_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
    """Filter readings to station-days that have an estimate, without a shuffle. A few false positives may remain."""

    def with_day_hash(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.withColumn(
            "station_day", F.xxhash64("station_name", local_date(timestamp_col))
        )

    may_have_estimate = build_membership_filter(
        with_day_hash(estimates_df, "observed_at"), "station_day"
    )
    return (
        with_day_hash(readings_df, "local_time")
        .filter(may_have_estimate)
        .drop("station_day")
    )


def verify_estimates(
    estimates_df: DataFrame,
    daily_df: DataFrame,
    threshold: float = RAIN_DAY_THRESHOLD_MM,
) -> DataFrame:
    """Compare each live estimate with the rainfall from `daily_readings` for the same station and day.

    A day with no precipitation readings has no ground truth, so it is `unverified` rather than dry. Otherwise
    `outcome` is `tp`, `fp`, `fn` or `tn`, with rain as the positive class.
    """
    actuals_df = daily_df.filter(F.col("n_precipitation") > 0).select(
        *DAY_KEY, "n_precipitation", "rainfall"
    )
    rain_observed = is_rain(F.col("rainfall"), threshold)
    rain_predicted = is_rain(F.col("prediction"), threshold)
    outcome = (
        F.when(F.isnull("rainfall"), "unverified")
        .when(rain_predicted, F.when(rain_observed, "tp").otherwise("fp"))
        .otherwise(F.when(rain_observed, "fn").otherwise("tn"))
    )
    return join_skewed_lookup(
        estimates_df.withColumn("date_of_record", local_date("observed_at")),
        actuals_df,
        DAY_KEY,
        "left",
    ).select(
        "provider",
        *POLL_KEY,
        F.coalesce("n_precipitation", F.lit(0)).alias("n_values"),
        "rainfall",
        "prediction",
        (F.col("prediction") - F.col("rainfall")).alias("error_mm"),
        outcome.alias("outcome"),
    )
