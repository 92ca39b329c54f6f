"""Parse raw responses from the two live weather providers into the seven readings the model needs.

The `flat` provider returns one document per poll. The `nested` provider returns two: a `current` document
with the current conditions and a `forecast` document with today's minimum and maximum temperatures.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rainledger.functions.costly import evaluate_once, bind_once
from rainledger.functions.documents import first_json_element, parse_document
from rainledger.schemas import (
    DOUBLE,
    LIVE_READINGS,
    POLL_KEY,
    STRING,
    double_fields,
    struct_of,
)

FLAT = "flat"
NESTED = "nested"
PROVIDERS = (FLAT, NESTED)
STATUS_PAIRED = "paired"
UNUSABLE_PAYLOAD = "unusable_payload"

_MIN_MAX_TEMP_COLUMNS = ("min_temp", "max_temp")
_DEGREES_SCHEMA = struct_of(degrees=DOUBLE)
_FORECAST_DAY_SCHEMA = struct_of(
    minTemperature=_DEGREES_SCHEMA, maxTemperature=_DEGREES_SCHEMA
)
# Only today's element is used, so elements stay strings: a malformed later one cannot invalidate the payload.
_DAY_LIST_SCHEMA = ArrayType(STRING)


@dataclass(frozen=True)
class _DocumentSpec:
    provider: str
    parse: Callable[[Column], Column]
    readings: Callable[[Column], dict[str, Column]]


def _extract_flat_readings(body: Column) -> dict[str, Column]:
    def get_today_value(name: str) -> Column:
        return first_json_element(
            F.col("body"), body["daily"][name], f"$.daily.{name}"
        ).try_cast(DOUBLE)

    current = body["current"]
    return {
        "avg_temp": current["temperature_2m"],
        "min_temp": get_today_value("temperature_2m_min"),
        "max_temp": get_today_value("temperature_2m_max"),
        "humidity": current["relative_humidity_2m"],
        "dew_point": current["dew_point_2m"],
        "wind_speed": current["wind_speed_10m"],
        "air_pressure": current["pressure_msl"],
    }


def _extract_current_readings(body: Column) -> dict[str, Column]:
    return {
        "avg_temp": body["temperature"]["degrees"],
        "humidity": body["relativeHumidity"],
        "dew_point": body["dewPoint"]["degrees"],
        "wind_speed": body["wind"]["speed"]["value"],
        "air_pressure": body["airPressure"]["meanSeaLevelMillibars"],
    }


def _parse_today_forecast(body: Column) -> Column:
    forecast_days = parse_document(body, struct_of(forecastDays=_DAY_LIST_SCHEMA))[
        "forecastDays"
    ]
    return bind_once(
        first_json_element(body, forecast_days, "$.forecastDays"),
        lambda today: parse_document(today, _FORECAST_DAY_SCHEMA),
    )


def _extract_forecast_readings(today: Column) -> dict[str, Column]:
    return {
        "min_temp": today["minTemperature"]["degrees"],
        "max_temp": today["maxTemperature"]["degrees"],
    }


_FLAT_BODY_SCHEMA = struct_of(
    current=struct_of(
        **double_fields(
            "temperature_2m",
            "relative_humidity_2m",
            "dew_point_2m",
            "pressure_msl",
            "wind_speed_10m",
        )
    ),
    daily=struct_of(
        temperature_2m_max=_DAY_LIST_SCHEMA, temperature_2m_min=_DAY_LIST_SCHEMA
    ),
)
_CURRENT_BODY_SCHEMA = struct_of(
    temperature=_DEGREES_SCHEMA,
    relativeHumidity=DOUBLE,
    dewPoint=_DEGREES_SCHEMA,
    airPressure=struct_of(meanSeaLevelMillibars=DOUBLE),
    wind=struct_of(speed=struct_of(value=DOUBLE)),
)
_DOCUMENT_SPECS = {
    "flat": _DocumentSpec(
        FLAT, partial(parse_document, schema=_FLAT_BODY_SCHEMA), _extract_flat_readings
    ),
    "current": _DocumentSpec(
        NESTED,
        partial(parse_document, schema=_CURRENT_BODY_SCHEMA),
        _extract_current_readings,
    ),
    "forecast": _DocumentSpec(
        NESTED, _parse_today_forecast, _extract_forecast_readings
    ),
}


def parse_live_payloads(
    payloads: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Extract readings from the given providers' payloads without a shuffle. Supports batch and streaming input.

    A row is `usable` when its body is well-formed and every reading for its kind is a JSON number. Its payload ID
    is then copied to `current_id` if it has current conditions, and to `forecast_id` if it has min/max temperatures.
    """
    specs_by_kind = {
        kind: document
        for kind, document in _DOCUMENT_SPECS.items()
        if document.provider in providers
    }

    def dispatch_by_kind(build_column: Callable[[_DocumentSpec], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("kind") == kind, build_column(document))
                for kind, document in specs_by_kind.items()
            ]
        )

    def get_id_if_present(reading_name: str) -> Column:
        return F.when(F.col("readings")[reading_name].isNotNull(), F.col("payload_id"))

    return (
        payloads.filter(F.col("kind").isin(*specs_by_kind))
        .withColumn(
            "readings", evaluate_once(dispatch_by_kind(_extract_usable_readings))
        )
        .select(
            "payload_id",
            dispatch_by_kind(lambda document: F.lit(document.provider)).alias(
                "provider"
            ),
            *POLL_KEY,
            "readings.*",
            F.col("readings").isNotNull().alias("usable"),
            get_id_if_present("avg_temp").alias("current_id"),
            get_id_if_present("max_temp").alias("forecast_id"),
        )
    )


def _extract_usable_readings(document: _DocumentSpec) -> Column:
    def build_readings_struct(body: Column) -> Column:
        readings = document.readings(body)
        null_reading = F.lit(None).cast(DOUBLE)
        readings_struct = F.struct(
            *[readings.get(name, null_reading).alias(name) for name in LIVE_READINGS]
        )

        def nullify_if_incomplete(values: Column) -> Column:
            return F.when(
                F.forall(F.array(*[values[name] for name in readings]), F.isnotnull),
                values,
            )

        return bind_once(readings_struct, nullify_if_incomplete)

    return bind_once(document.parse(F.col("body")), build_readings_struct)


def assemble_polls(poll_parts: DataFrame) -> DataFrame:
    """Merge current and forecast readings into one row per provider, station and observation time.

    Each set of readings comes from the usable payload with the lowest ID. `status` is `paired`, `no_forecast` or
    `no_current`. The input can be rows from `parse_live_payloads` or earlier output of this function, so polls can
    be completed incrementally. Pairing uses one aggregation instead of a join, so duplicate responses never fan out.
    """

    def get_first_reading(reading_name: str) -> Column:
        return F.min_by(
            reading_name,
            "forecast_id" if reading_name in _MIN_MAX_TEMP_COLUMNS else "current_id",
        ).alias(reading_name)

    status = (
        F.when(F.col("forecast_id").isNull(), "no_forecast")
        .when(F.col("current_id").isNull(), "no_current")
        .otherwise(STATUS_PAIRED)
    )
    return (
        poll_parts.filter(F.coalesce("current_id", "forecast_id").isNotNull())
        .groupBy("provider", *POLL_KEY)
        .agg(
            *map(get_first_reading, LIVE_READINGS),
            F.min("current_id").alias("current_id"),
            F.min("forecast_id").alias("forecast_id"),
        )
        .withColumns(
            {"payload_id": F.coalesce("current_id", "forecast_id"), "status": status}
        )
    )


def filter_complete_snapshots(polls: DataFrame) -> DataFrame:
    """Return the polls that have all seven readings."""
    return polls.filter(F.col("status") == STATUS_PAIRED).select(
        "payload_id", "provider", *POLL_KEY, *LIVE_READINGS
    )


def build_live_snapshots(
    payloads: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Build a snapshot of all seven readings per provider, station and observation time from raw payloads."""
    return filter_complete_snapshots(
        assemble_polls(parse_live_payloads(payloads, providers))
    )


def get_unusable_payload_rejects(parsed_payloads: DataFrame) -> DataFrame:
    """Return reject records for `parse_live_payloads` rows that produced no readings."""
    return parsed_payloads.filter(~F.col("usable")).select(
        "payload_id", *POLL_KEY, F.lit(UNUSABLE_PAYLOAD).alias("reason")
    )


def get_unpaired_poll_rejects(polls: DataFrame) -> DataFrame:
    """Return reject records for polls missing either the current or the forecast readings."""
    return polls.filter(F.col("status") != STATUS_PAIRED).select(
        "payload_id", *POLL_KEY, F.col("status").alias("reason")
    )
