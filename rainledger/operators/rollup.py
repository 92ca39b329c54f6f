"""Aggregate hourly readings to one row per station and local day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.dates import local_date, month_name, season_of
from rainledger.functions.exact import (
    round_elevation,
    round_measure,
    rounded_mean,
    rounded_sum_ratio,
)
from rainledger.functions.weather import is_rain
from rainledger.operators.rows import dedupe_first, dedupe_last, alias_columns
from rainledger.schemas import (
    DAY_KEY,
    ENRICHED_COLUMNS,
    MOISTURE_MEASURES,
    QUARANTINE,
    STATION_ATTRIBUTES,
    WEATHER_MEASURES,
)
from rainledger.sources.archive import (
    KIND_VARIABLES,
    STATUS_VALID,
    WEATHER,
    parse_archive,
)


def _weather_aggs(copies: Column) -> dict[str, Column]:
    """Build daily weather aggregates for readings that each appear `copies` times. Missing rainfall defaults to 0."""
    temperature = F.col("temperature_2m")
    return {
        "avg_temp": rounded_mean(temperature),
        "min_temp": round_measure(F.min(temperature)),
        "max_temp": round_measure(F.max(temperature)),
        "wind_speed": rounded_mean(F.col("wind_speed_10m")),
        "air_pressure": rounded_mean(F.col("pressure_msl")),
        "rainfall": F.coalesce(
            rounded_sum_ratio(F.col("precipitation"), copies), F.lit(0.0)
        ),
    }


def _moisture_aggs() -> dict[str, Column]:
    return {
        "humidity": rounded_mean(F.col("relative_humidity_2m")),
        "dew_point": rounded_mean(F.col("dew_point_2m")),
    }


def with_record_date(readings: DataFrame) -> DataFrame:
    """Add `date_of_record`, the local date of each reading."""
    return readings.withColumn("date_of_record", local_date("local_time"))


def daily_readings(readings: DataFrame) -> DataFrame:
    """Aggregate the feed into all eight daily measures and their reading counts, keeping incomplete days.

    Readings are deduplicated by station and timestamp, keeping the highest `reading_id` so corrections take
    precedence. Both steps partially aggregate before the shuffle and neither groups by station alone, so a
    high-frequency station does not cause skew. Measures that the caller does not select are pruned from the scan.
    """
    deduped = dedupe_last(readings, ["station_name", "local_time"], ["reading_id"])
    return (
        with_record_date(deduped)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            *alias_columns(_weather_aggs(copies=F.lit(1)) | _moisture_aggs()),
            F.count("relative_humidity_2m").alias("n_humidity"),
            F.count("dew_point_2m").alias("n_dew_point"),
            F.count("precipitation").alias("n_precipitation"),
        )
    )


def daily_weather(readings: DataFrame) -> DataFrame:
    """Return temperature, wind, pressure and rainfall per station and day."""
    return daily_readings(readings).select(*DAY_KEY, "n_readings", *WEATHER_MEASURES)


def daily_moisture(readings: DataFrame) -> DataFrame:
    """Return mean humidity and dew point per station and day."""
    return daily_readings(readings).select(
        *DAY_KEY, *MOISTURE_MEASURES, "n_humidity", "n_dew_point"
    )


def aggregate_payloads_by_day(
    payloads: DataFrame, kind: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the daily measures and any `extra_aggs` per payload and day, for archive payloads of the given kind.

    An invalid payload produces one row with a null date, its `status` and its `body`, so a single parse serves both
    the daily table and the quarantine. Hourly values are aggregated map-side, so only daily rows are shuffled.
    """
    dates = F.col("hourly.local_time").cast("array<date>")
    # Append each distinct date after the last hour as a sentinel with no readings. Counting the sentinels gives
    # the number of copies of the payload, which avoids shuffling payload bodies to deduplicate them.
    positions = F.posexplode_outer(F.concat(dates, F.array_distinct(dates))).alias(
        "position", "date_of_record"
    )
    copies = F.count_if(F.col("position") >= F.array_size("hourly.local_time"))
    return (
        parse_archive(payloads, kind)
        .select("*", positions)
        .withColumns(
            {
                name: F.get(F.col("hourly")[name], "position")
                for name in KIND_VARIABLES[kind]
            }
        )
        .groupBy(*QUARANTINE.names, "date_of_record")
        .agg(
            *alias_columns(
                _weather_aggs(copies) if kind == WEATHER else _moisture_aggs()
            ),
            *extra_aggs,
        )
    )


def _filter_valid_days(days: DataFrame) -> DataFrame:
    return days.filter(F.col("status") == STATUS_VALID).drop("kind", "status", "body")


def select_first_payload_per_day(days: DataFrame) -> DataFrame:
    """Keep the valid `aggregate_payloads_by_day` row with the lowest `payload_id` for each station-day."""
    return dedupe_first(_filter_valid_days(days), DAY_KEY, ["payload_id"])


def find_partial_rain_days(payloads: DataFrame) -> DataFrame:
    """Return the station-days whose first payload has precipitation readings for fewer than 24 clock hours.

    These days would enter training with zero or understated rainfall. The `fuller_` columns describe the payload
    that covers the most hours (the earliest on a tie), and are null unless it covers more than the first payload.
    """
    hour = F.when(
        F.isnotnull("precipitation"), F.hour(F.get("hourly.local_time", "position"))
    )
    n_hours = F.coalesce(
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour))), F.lit(0)
    )
    payload_stats = F.struct("payload_id", "n_hours", "rainfall")
    most_complete = F.min_by(payload_stats, F.struct(-F.col("n_hours"), "payload_id"))
    better_payload = F.when(
        F.col("fullest.n_hours") > F.col("first.n_hours"), F.col("fullest")
    )
    return (
        _filter_valid_days(
            aggregate_payloads_by_day(payloads, WEATHER, n_hours.alias("n_hours"))
        )
        .groupBy(*DAY_KEY)
        .agg(F.min(payload_stats).alias("first"), most_complete.alias("fullest"))
        .filter(F.col("first.n_hours") < 24)
        .select(
            *DAY_KEY,
            "first.*",
            better_payload["payload_id"].alias("fuller_payload_id"),
            better_payload["n_hours"].alias("fuller_hours"),
            better_payload["rainfall"].alias("fuller_rainfall"),
        )
    )


def archive_revisions(days: DataFrame) -> DataFrame:
    """Return the station-days found in multiple weather payloads, with the first and last payload's rainfall."""
    return (
        _filter_valid_days(days)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("n_payloads"),
            F.min("payload_id").alias("first_payload_id"),
            F.max("payload_id").alias("last_payload_id"),
            F.min_by("rainfall", "payload_id").alias("first_rainfall"),
            F.max_by("rainfall", "payload_id").alias("last_rainfall"),
        )
        .filter(F.col("n_payloads") > 1)
        .withColumn(
            "rain_day_changed",
            is_rain(F.col("first_rainfall")) != is_rain(F.col("last_rainfall")),
        )
    )


def attach_station(
    days: DataFrame, catalog: DataFrame, where: Column | None = None
) -> DataFrame:
    """Build daily-table rows by enriching daily measures with station attributes, month and season.

    Rows are dropped if their station is not in the catalog or they fail the `where` predicate, which may reference
    any catalog column. Rows from the archive keep their `payload_id`.
    """
    df = days.join(
        catalog.select("station_name", *STATION_ATTRIBUTES, "start_date", "end_date"),
        "station_name",
    )
    if where is not None:
        df = df.filter(where)
    df = df.withColumns(
        {
            "month": month_name("date_of_record"),
            "season": season_of("date_of_record"),
            "elevation": round_elevation("elevation"),
        }
    )
    available_columns = set(df.columns)
    return df.select(
        *[
            name
            for name in (*ENRICHED_COLUMNS, "payload_id")
            if name in available_columns
        ]
    )
