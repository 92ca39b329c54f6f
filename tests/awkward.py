"""A synthetic dataset of edge cases that are rare in real data.

It covers ties, nulls, NaN, duplicates, high-precision floats, unusual names and deliberately malformed responses.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from rainledger.schemas import HOURLY_VARIABLES, MOISTURE_VARIABLES, WEATHER_VARIABLES
from tests.records import (
    NAN,
    make_archive_body,
    make_current_body,
    make_daily_row,
    make_date_range,
    make_flat_body,
    make_forecast_body,
    make_mapping_rows,
    add_row_numbers,
    make_payload,
    make_reading,
)

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "Alder",
    "alder",
    " Alder ",
    'B, "north"',
    "Côte",
    "Côte",
    "",
    "null",
    "a\\b\nc",
    "Ａ",
    "\U0001f327",
]
STATES = ["S1", "S2", "", "Ａ", "\U0001f327"]

_ARCHIVE_DAYS = [date(2024, 3, 9)]
_VALID_WEATHER_BODY = make_archive_body("weather", _ARCHIVE_DAYS)
# Suffixes that would make a malformed body parse as valid JSON if it were wrapped in an array.
_CLOSING_SUFFIXES = [
    '],"x":[1',
    '],"closed":true}<html>',
    ',{"seal":"0"}]}',
    f'],"entries":[{{}},{_VALID_WEATHER_BODY}',
]
INVALID_WEATHER_CASES = [
    (None, "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    ("<html>busy</html>", "bad_json"),
    (_VALID_WEATHER_BODY[:-9], "bad_json"),
    (_VALID_WEATHER_BODY + " trailing", "bad_json"),
    (_VALID_WEATHER_BODY + _VALID_WEATHER_BODY, "bad_json"),
    (f"{_VALID_WEATHER_BODY},{_VALID_WEATHER_BODY}", "bad_json"),
    (f"[{_VALID_WEATHER_BODY}]", "bad_json"),
    *[(_VALID_WEATHER_BODY + suffix, "bad_json") for suffix in _CLOSING_SUFFIXES],
    (_VALID_WEATHER_BODY.replace('"', "'"), "bad_json"),
    (_VALID_WEATHER_BODY.replace("1.0]", "1.0,]"), "bad_json"),
    (make_archive_body("weather", _ARCHIVE_DAYS, precipitation=[NAN, 1]), "bad_json"),
    ('{"error": true}', "missing_array"),
    ('{"hourly": [1]}', "missing_array"),
    ('{"hourly": ""}', "missing_array"),
    (_VALID_WEATHER_BODY.replace("hourly", "Hourly"), "missing_array"),
    (_VALID_WEATHER_BODY.replace("pressure_msl", "PRESSURE_MSL"), "missing_array"),
    (make_archive_body("moisture", _ARCHIVE_DAYS), "missing_array"),
    (make_archive_body("weather", _ARCHIVE_DAYS, precipitation=None), "missing_array"),
    (
        make_archive_body(
            "weather", _ARCHIVE_DAYS, precipitation="[1, 2]", pressure_msl=[1]
        ),
        "missing_array",
    ),
    (
        make_archive_body("weather", _ARCHIVE_DAYS, precipitation={"a": 1}),
        "missing_array",
    ),
    (make_archive_body("weather", _ARCHIVE_DAYS, precipitation=["x"]), "ragged"),
    (make_archive_body("weather", _ARCHIVE_DAYS, time=[]), "ragged"),
    (make_archive_body("weather", []), "empty"),
    *[
        (
            make_archive_body("weather", _ARCHIVE_DAYS, pressure_msl=[1, entry]),
            "bad_entry",
        )
        for entry in ("1.5", "NaN", "", True, [1], {"a": 1})
    ],
    *[
        (
            make_archive_body(
                "weather", _ARCHIVE_DAYS, time=["2024-03-09T00:00", entry]
            ),
            "bad_entry",
        )
        for entry in (
            "2023-02-29T00:00",
            "2024-03-09T24:00",
            "2024-03-09T01:60",
            "2024-3-09T01:00",
            "2024-03-09 01:00",
            "2024-03-09T01:00:00",
            "2024-03-09T01:00\n",
            None,
            20240309,
        )
    ],
]

UNUSABLE_LIVE_CASES = [
    ("flat", None),
    ("flat", make_flat_body()[:-1]),
    ("flat", make_flat_body() + "x"),
    *[("flat", make_flat_body() + suffix) for suffix in _CLOSING_SUFFIXES],
    ("flat", make_flat_body(highs="[30.0]")),
    ("flat", make_flat_body(temperature="25.0")),
    ("flat", make_flat_body(temperature=NAN)),
    ("flat", make_flat_body(humidity=None)),
    ("flat", make_flat_body(highs=[])),
    ("flat", make_flat_body(highs=30.0)),
    ("flat", make_flat_body(highs=["30.0"])),
    ("flat", make_flat_body(lows=[None, 20.0])),
    ("flat", make_flat_body(lows=[True])),
    ("flat", make_current_body()),
    ("current", make_current_body(humidity="60")),
    ("current", '{"error": {"code": 429}}'),
    ("forecast", make_forecast_body(high="30")),
    ("forecast", make_forecast_body(low=[20.0])),
    ("forecast", '{"forecastDays": []}'),
    (
        "forecast",
        json.dumps(
            {
                "forecastDays": list(
                    map(json.dumps, json.loads(make_forecast_body())["forecastDays"])
                )
            }
        ),
    ),
]


class _RandomDataGenerator(random.Random):
    def measure(self, missing_values: tuple = (None, NAN)) -> float | None:
        """Return a random measurement: usually from a small set to produce ties, sometimes missing or high-precision."""
        edge_values = [
            *missing_values,
            0.1 + 0.2,
            0.25,
            0.35,
            -0.05,
            1e-7,
            0.0500001,
            -0.0,
        ]
        return (
            self.choice(edge_values)
            if self.random() < 0.25
            else self.choice([0.0, 0.1, 0.2, 0.5, 1.0, 1.1, 2.5, 20.3])
        )

    def blanked(self, record: dict, columns: str, null_probability: float) -> dict:
        return {
            **record,
            **{
                name: None
                for name in columns.split()
                if self.random() < null_probability
            },
        }

    def with_copies(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.choices(records, k=len(records) // 4)
        return self.sample(with_duplicates, len(with_duplicates))


def _generate_daily_rows(
    rng: _RandomDataGenerator,
    stations: list[str],
    days: list[date],
    count: int,
    missing_values: tuple,
    elevations: list,
) -> list[dict]:
    measurement_cols = (
        "avg_temp",
        "min_temp",
        "max_temp",
        "wind_speed",
        "air_pressure",
        "humidity",
        "dew_point",
    )
    return [
        make_daily_row(
            rng.choice(stations),
            rng.choice(days),
            state=rng.choice(STATES),
            district=rng.choice([*NAMES, None]),
            elevation=rng.choice(elevations),
            latitude=rng.choice(
                [12.5, 12.503, 12.506, 12.52, 12.5, 12.503, 12.506, NAN]
            ),
            longitude=rng.choice([179.999, -179.999, 77.5]),
            rainfall=rng.measure(missing_values),
            **{name: rng.measure() for name in measurement_cols},
        )
        for _ in range(count)
    ]


def _history(rng: _RandomDataGenerator) -> list[dict]:
    days = make_date_range(date(2024, 3, 1), 14) + make_date_range(date(2025, 1, 10), 6)
    rows = _generate_daily_rows(
        rng, NAMES, days, 150, (None, NAN), [920.5, 921.5, -0.5, NAN, None]
    )
    rows = [
        rng.blanked(
            row, "station_name date_of_record month season state longitude", 0.06
        )
        for row in rows
    ]
    return add_row_numbers(
        [
            *rows,
            make_daily_row(
                "Unlisted",
                days[0],
                month="MARCH",
                season="Winter",
                rainfall=-1.0,
                latitude=95.0,
            ),
            make_daily_row("Stateless", days[0], state=None),
            make_daily_row("Abroad", days[0], state="s1"),
            make_daily_row("Unlevelled", days[0], elevation=NAN),
            make_daily_row("Undated", days[0], date_of_record=None),
        ]
    )


def _generate_archive_payloads(
    rng: _RandomDataGenerator, stations: list[str]
) -> list[dict]:
    start_dates = [
        date(2014, 12, 30),
        date(2024, 3, 1),
        date(2024, 3, 8),
        date(2024, 12, 29),
    ]
    start_dates += [date(2025, 1, 13), date(2025, 1, 30), date(2025, 2, 6)]
    records = [
        make_payload(rng.choice(stations), "weather", body)
        for body, _ in INVALID_WEATHER_CASES
    ]
    records += [
        make_payload("Alder", "Weather", _VALID_WEATHER_BODY),
        make_payload("Alder", "other", "{"),
    ]
    for _ in range(160):
        kind = rng.choice(["weather", "weather", "moisture"])
        days = rng.sample(
            make_date_range(rng.choice(start_dates), 5), rng.randint(1, 4)
        )
        hours = rng.choices([0, 2, 23], k=rng.randint(1, 4))
        variables = WEATHER_VARIABLES if kind == "weather" else MOISTURE_VARIABLES
        arrays = {
            name: [rng.measure((None,)) for _ in range(len(days) * len(hours))]
            for name in variables
        }
        extra_fields = {
            name: "ignored"
            for name in HOURLY_VARIABLES
            if name not in variables and rng.random() < 0.2
        }
        records.append(
            make_payload(
                rng.choice(stations),
                kind,
                make_archive_body(kind, days, hours, **arrays, **extra_fields),
            )
        )
    return rng.with_copies(
        add_row_numbers(rng.sample(records, len(records)), "payload_id")
    )


def _generate_boundary_timestamp(rng: _RandomDataGenerator) -> datetime:
    """Return a timestamp near midnight or near the DST gap in the test session's time zone."""
    start = rng.choice(
        [
            datetime(2024, 3, 10, 1, 30),
            datetime(2024, 7, 13, 23, 0),
            datetime(2025, 2, 8, 23, 0),
        ]
    )
    return start + timedelta(
        minutes=15 * rng.randrange(8), microseconds=rng.choice([0, 0, 0, 1])
    )


def _generate_feed_readings(
    rng: _RandomDataGenerator, stations: list[str]
) -> list[dict]:
    week = timedelta(hours=168)
    delays = [
        timedelta(0),
        timedelta(0),
        week,
        week + timedelta(microseconds=1),
        timedelta(days=200),
    ]
    records = [
        make_reading(
            rng.choice(stations), _generate_boundary_timestamp(rng), rng.choice(delays)
        )
        | {name: rng.measure() for name in HOURLY_VARIABLES}
        for _ in range(400)
    ]
    records.append(
        make_reading("Silent", datetime(2024, 1, 1), **dict.fromkeys(HOURLY_VARIABLES))
    )
    return rng.with_copies(add_row_numbers(records, "reading_id"))


def _generate_live_payloads(rng: _RandomDataGenerator) -> list[dict]:
    def generate_value() -> float:
        return rng.measure(())

    responses = list(UNUSABLE_LIVE_CASES) + [("other", make_flat_body())]
    for _ in range(150):
        responses += [
            (
                "flat",
                make_flat_body(
                    generate_value(),
                    rng.randrange(100),
                    [generate_value(), "n/a"],
                    [generate_value(), None, {}],
                ),
            ),
            ("current", make_current_body(generate_value(), rng.randrange(100))),
            (
                "forecast",
                make_forecast_body(generate_value(), generate_value(), later=["n/a"]),
            ),
        ]
    records = [
        make_payload(
            rng.choice(NAMES[:8]), kind, body, _generate_boundary_timestamp(rng)
        )
        for kind, body in responses
    ]
    return rng.with_copies(add_row_numbers(records, "payload_id"))


def _generate_locations() -> list[dict]:
    base_location = {
        "latitude": 12.5,
        "longitude": 77.5,
        "elevation": 900,
        "state": "S1",
        "district": "Alder",
    }
    overrides = [
        {},
        {"season": "Summer", "latitude": -40.0, "longitude": -100.0},
        {"season": "summer"},
        {"state": "\U0001f327", "district": "", "longitude": -179.9995},
        {"elevation": None},
        {"latitude": NAN},
        {"district": "Elsewhere", "latitude": 90.0},
    ]
    return [
        {**base_location, **override, "station_name": name}
        for name, override in zip(NAMES, overrides, strict=False)
    ]


def _generate_scores(rng: _RandomDataGenerator) -> list[dict]:
    def make_scored_row(
        model_name: str, is_test: bool, rainfall: float | None, prediction: float | None
    ) -> dict:
        return {
            "model_name": model_name,
            "station_name": rng.choice(NAMES + [f"Gauge {i}" for i in range(14)]),
            "date_of_record": rng.choice(make_date_range(date(2024, 2, 28), 4)),
            "is_test": is_test,
            "rainfall": rainfall,
            "prediction": prediction,
        }

    records = [
        make_scored_row(
            rng.choice(STATES), rng.random() < 0.6, rng.measure(), rng.measure()
        )
        for _ in range(700)
    ]
    records += [
        make_scored_row("dry and right", is_test, 0.1, 0.1)
        for is_test in (True, False) * 3
    ]
    records += [
        make_scored_row("dry and wrong", is_test, 0.1, 0.3)
        for is_test in (True, False) * 3
    ]
    records += [
        make_scored_row("never tested", False, rainfall, rainfall / 2)
        for rainfall in (0.0, 3.0)
    ]
    records += [
        make_scored_row("one test row", True, 2.0, 1.0),
        make_scored_row("nothing usable", True, NAN, 1.0),
    ]
    return add_row_numbers(records)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    invalid_stations = ["Stateless", "Abroad", "Unlevelled", "Undated"]
    all_stations = [*NAMES, *invalid_stations, "Unlisted", "Orphan"]
    march_dates = make_date_range(date(2024, 3, 2), 10)
    boundary_dates = (
        make_date_range(date(2022, 12, 20), 25)
        + make_date_range(date(2024, 2, 20), 15)
        + [date(2024, 7, 1)]
    )
    cache_rows = [
        make_daily_row(
            rng.choice([*NAMES[:2], "Cached only"]),
            rng.choice(march_dates),
            humidity=rng.measure(),
            dew_point=None,
        )
        for _ in range(30)
    ]
    return {
        "daily_history": _history(rng),
        "daily_fetched": add_row_numbers(
            _generate_daily_rows(
                rng,
                [*NAMES[:5], "Orphan", *NAMES[-2:], "Unheard"],
                march_dates,
                60,
                (NAN,),
                [7],
            )
        ),
        "daily_enriched": add_row_numbers(
            _generate_daily_rows(rng, NAMES, boundary_dates, 600, (NAN,), [0, 900])
        ),
        "moisture_cache": add_row_numbers(cache_rows),
        "station_mapping": make_mapping_rows(
            *NAMES, *invalid_stations, "Alder", "Unused"
        ),
        "state_mapping": make_mapping_rows(*STATES, "S1"),
        "district_mapping": make_mapping_rows(*NAMES[:5], "Alder"),
        "archive_payloads": _generate_archive_payloads(rng, all_stations),
        "hourly_readings": _generate_feed_readings(rng, all_stations),
        "live_payloads": _generate_live_payloads(rng),
        "live_locations": _generate_locations(),
        "scored_days": _generate_scores(rng),
        "gap_payloads": _generate_archive_payloads(rng, all_stations),
    }
