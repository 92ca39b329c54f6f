"""Distribution statistics for the training table's target and measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.statistics import correlation, has_multiple_values
from rainledger.functions.weather import RAIN_DAY_THRESHOLD_MM, is_rain
from rainledger.operators.rows import alias_columns, explode_entries, append_null_row
from rainledger.operators.series import measured_days
from rainledger.schemas import LIVE_READINGS

# Accuracy for `percentile_approx`: the relative rank error within a group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def seasonal_rainfall(
    daily_df: DataFrame, threshold: float = RAIN_DAY_THRESHOLD_MM
) -> DataFrame:
    """Compute coverage, rain-day count, and mean and maximum rainfall by state, calendar year and stored season."""
    return (
        measured_days(daily_df, "state", "season")
        .groupBy("state", F.year("date_of_record").alias("year"), "season")
        .agg(
            F.count("*").alias("n_days"),
            F.count_distinct("station_name").alias("n_stations"),
            F.count_if(is_rain(F.col("rainfall"), threshold)).alias("n_rain_days"),
            F.avg("rainfall").alias("mean_rainfall"),
            F.max("rainfall").alias("max_rainfall"),
        )
    )


def _approx_percentiles(value_col: str, percentiles: Sequence[int]) -> Column:
    return F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )


def _quantile_columns(
    quantiles_col: str, percentiles: Sequence[int]
) -> dict[str, Column]:
    return {
        f"p{percentile:02d}": F.col(quantiles_col)[index]
        for index, percentile in enumerate(percentiles)
    }


def rainfall_quantiles(
    daily_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    threshold: float = RAIN_DAY_THRESHOLD_MM,
) -> DataFrame:
    """Compute approximate quantiles of rainfall on rain days, by state and season."""
    return (
        daily_df.filter(is_rain(F.col("rainfall"), threshold))
        .groupBy("state", "season")
        .agg(
            F.count("*").alias("n_rain_days"),
            _approx_percentiles("rainfall", percentiles).alias("quantiles"),
            F.max("rainfall").alias("max_rainfall"),
        )
        .select(
            "state",
            "season",
            "n_rain_days",
            *alias_columns(_quantile_columns("quantiles", percentiles)),
            "max_rainfall",
        )
    )


def yearly_quantiles(
    daily_df: DataFrame,
    measures: Sequence[str] = LIVE_READINGS,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate quantiles of each measure by calendar year to help detect drift and outliers."""
    yearly_df = daily_df.groupBy(F.year("date_of_record").alias("year")).agg(
        *[F.count(name).alias(f"n_{name}") for name in measures],
        *[_approx_percentiles(name, percentiles).alias(name) for name in measures],
    )
    stats = {
        name: {"n_values": F.col(f"n_{name}"), **_quantile_columns(name, percentiles)}
        for name in measures
    }
    return (
        yearly_df.select("year", explode_entries("measure_name", stats))
        .filter(F.col("n_values") > 0)
        .select("measure_name", "year", *stats[measures[0]])
    )


def feature_correlations(features_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's range, mean, standard deviation and correlation with rainfall in a single pass."""
    value = F.col("value")
    exploded = F.posexplode(
        F.array(*[F.col(name).cast("double") for name in features])
    ).alias("feature", "value")
    return (
        append_null_row(features_df)
        .select(exploded, "rainfall")
        .groupBy("feature")
        .agg(
            F.count(value).alias("n_rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            (F.stddev_pop(value) * has_multiple_values(value).cast("int")).alias(
                "std_value"
            ),
            correlation(value, F.col("rainfall")).alias("correlation"),
        )
        .withColumn("feature", F.get(F.lit(list(features)), "feature"))
    )
