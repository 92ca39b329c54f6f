"""Test record builders. All stations, readings and provider responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from rainledger.schemas import MOISTURE_VARIABLES, WEATHER_VARIABLES

NAN = float("nan")
LANDED_AT = datetime(2025, 2, 15, 6)
_SEASONS = (
    ["Winter"] * 2
    + ["Summer"] * 3
    + ["Monsoon"] * 4
    + ["Post-Monsoon"] * 2
    + ["Winter"]
)


def make_date_range(start: date, n_days: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(n_days)]


def add_row_numbers(records: Iterable[dict], column: str = "row_no") -> list[dict]:
    return [
        {**record, column: row_number}
        for row_number, record in enumerate(records, start=1)
    ]


def make_daily_row(station: str | None, day: date, **overrides) -> dict:
    """Build a complete daily row with plausible default values."""
    return {
        "date_of_record": day,
        "month": day.strftime("%B"),
        "season": _SEASONS[day.month - 1],
        "station_name": station,
        "state": "S1",
        "district": "D1",
        "avg_temp": 25.0,
        "min_temp": 20.0,
        "max_temp": 30.0,
        "wind_speed": 8.0,
        "air_pressure": 1010.0,
        "elevation": 900,
        "latitude": 12.5,
        "longitude": 77.5,
        "rainfall": 0.0,
        "humidity": 60.0,
        "dew_point": 15.0,
        **overrides,
    }


def make_reading(
    station: str,
    timestamp: datetime,
    delay: timedelta = timedelta(minutes=5),
    **overrides,
) -> dict:
    return {
        "station_name": station,
        "local_time": timestamp,
        "received_at": timestamp + delay,
        "temperature_2m": 20.0,
        "pressure_msl": 1010.0,
        "wind_speed_10m": 5.0,
        "precipitation": 0.0,
        "relative_humidity_2m": 60.0,
        "dew_point_2m": 12.0,
        **overrides,
    }


def make_mapping_rows(*labels: str) -> list[dict]:
    return [{"original": label, "code": labels.index(label)} for label in labels]


def make_payload(
    station: str, kind: str, body: str | None, observed_at: datetime = LANDED_AT
) -> dict:
    return {
        "station_name": station,
        "kind": kind,
        "body": body,
        "observed_at": observed_at,
    }


def make_archive_body(
    kind: str, days: Sequence[date], hours: Sequence[int] = (0, 12), **overrides
) -> str:
    """Build an archive response body. Hourly values default to 1.0; `overrides` replaces individual arrays."""
    times = [f"{day}T{hour:02d}:00" for day in days for hour in hours]
    variables = WEATHER_VARIABLES if kind == "weather" else MOISTURE_VARIABLES
    hourly = {
        "time": times,
        **dict.fromkeys(variables, [1.0] * len(times)),
        **overrides,
    }
    return json.dumps({"elevation": 1, "hourly": hourly})


def make_archive_payload(
    station: str, kind: str, days: Sequence[date], **overrides
) -> dict:
    return make_payload(station, kind, make_archive_body(kind, days, **overrides))


def make_flat_body(
    temperature=25.0, humidity=60, highs=(30.0, 31.0), lows=(20.0, 21.0)
) -> str:
    current = {
        "temperature_2m": temperature,
        "relative_humidity_2m": humidity,
        "dew_point_2m": 15.0,
        "pressure_msl": 1010.1,
        "wind_speed_10m": 8.0,
    }
    return json.dumps(
        {
            "current": current,
            "daily": {"temperature_2m_max": highs, "temperature_2m_min": lows},
        }
    )


def make_current_body(temperature=25.0, humidity=60) -> str:
    return json.dumps(
        {
            "temperature": {"degrees": temperature, "unit": "CELSIUS"},
            "relativeHumidity": humidity,
            "dewPoint": {"degrees": 15.0},
            "airPressure": {"meanSeaLevelMillibars": 1010.1},
            "wind": {"speed": {"value": 8.0}},
        }
    )


def make_forecast_body(high=30.0, low=20.0, later: Sequence = ()) -> str:
    today = {"maxTemperature": {"degrees": high}, "minTemperature": {"degrees": low}}
    return json.dumps({"forecastDays": [today, *later]})
