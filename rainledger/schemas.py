"""Table schemas and the column groups shared across operators."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
# Timestamps are in station-local time. NTZ keeps the session time zone from shifting a reading to another day.
TIMESTAMP_NTZ = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def double_fields(*names: str) -> dict[str, DataType]:
    """Map each column name to `DoubleType`, for unpacking into `struct_of`."""
    return dict.fromkeys(names, DOUBLE)


DAY_KEY = ["station_name", "date_of_record"]
POLL_KEY = ["station_name", "observed_at"]

# Hourly variables, named as they are in the archive and the feed.
WEATHER_VARIABLES = (
    "temperature_2m",
    "pressure_msl",
    "wind_speed_10m",
    "precipitation",
)
MOISTURE_VARIABLES = ("relative_humidity_2m", "dew_point_2m")
HOURLY_VARIABLES = WEATHER_VARIABLES + MOISTURE_VARIABLES

WEATHER_MEASURES = (
    "avg_temp",
    "min_temp",
    "max_temp",
    "wind_speed",
    "air_pressure",
    "rainfall",
)
MOISTURE_MEASURES = ("humidity", "dew_point")
LIVE_READINGS = (
    "avg_temp",
    "min_temp",
    "max_temp",
    "humidity",
    "dew_point",
    "wind_speed",
    "air_pressure",
)
STATION_ATTRIBUTES = ("latitude", "longitude", "state", "district", "elevation")


def _build_daily_schema(elevation_type: DataType, *extra_measures: str) -> StructType:
    return struct_of(
        row_no=LONG,
        date_of_record=DATE,
        month=STRING,
        season=STRING,
        station_name=STRING,
        state=STRING,
        district=STRING,
        **double_fields(
            "avg_temp", "min_temp", "max_temp", "wind_speed", "air_pressure"
        ),
        elevation=elevation_type,
        **double_fields("latitude", "longitude", "rainfall", *extra_measures),
    )


# `row_no` records insertion order. It is unique but may have gaps.
DAILY_HISTORY = _build_daily_schema(DOUBLE)
DAILY_FETCHED = _build_daily_schema(INT)
DAILY_ENRICHED = _build_daily_schema(INT, *MOISTURE_MEASURES)
MOISTURE_CACHE = struct_of(
    row_no=LONG,
    date_of_record=DATE,
    station_name=STRING,
    **double_fields(*MOISTURE_MEASURES),
)

DAILY_COLUMNS = tuple(DAILY_FETCHED.names[1:])
ENRICHED_COLUMNS = tuple(DAILY_ENRICHED.names[1:])

HOURLY_READINGS = struct_of(
    reading_id=LONG,
    station_name=STRING,
    local_time=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    **double_fields(*HOURLY_VARIABLES),
)
PAYLOADS = struct_of(
    payload_id=LONG,
    station_name=STRING,
    observed_at=TIMESTAMP_NTZ,
    kind=STRING,
    body=STRING,
)
MAPPING = struct_of(original=STRING, code=LONG)
LIVE_LOCATIONS = struct_of(
    station_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation=INT,
    state=STRING,
    district=STRING,
    season=STRING,
)
SCORED_DAYS = struct_of(
    row_no=LONG,
    model_name=STRING,
    station_name=STRING,
    date_of_record=DATE,
    rainfall=DOUBLE,
    prediction=DOUBLE,
    is_test=BOOLEAN,
)

ARCHIVE_REQUESTS = struct_of(
    station_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    start_date=DATE,
    end_date=DATE,
    hourly=STRING,
    timezone=STRING,
)
ARCHIVE_HOURS = struct_of(
    payload_id=LONG,
    hour_no=INT,
    station_name=STRING,
    local_time=TIMESTAMP_NTZ,
    **double_fields(*HOURLY_VARIABLES),
)
QUARANTINE = struct_of(
    payload_id=LONG, station_name=STRING, kind=STRING, status=STRING, body=STRING
)
DAY_ORIGINS = struct_of(station_name=STRING, date_of_record=DATE, payload_id=LONG)
FORECASTS = struct_of(
    station_name=STRING,
    forecast_date=DATE,
    **double_fields("previous_rainfall", "rainfall", "prediction"),
)
LABEL_CODES = struct_of(column_name=STRING, label=STRING, code=INT)
LIVE_REJECTS = struct_of(
    payload_id=LONG, station_name=STRING, observed_at=TIMESTAMP_NTZ, reason=STRING
)
LIVE_ESTIMATES = struct_of(
    payload_id=LONG,
    provider=STRING,
    station_name=STRING,
    observed_at=TIMESTAMP_NTZ,
    **double_fields(*LIVE_READINGS, "prediction"),
    verdict=STRING,
)
VERIFIED_ESTIMATES = struct_of(
    provider=STRING,
    station_name=STRING,
    observed_at=TIMESTAMP_NTZ,
    n_values=LONG,
    **double_fields("rainfall", "prediction", "error_mm"),
    outcome=STRING,
)
