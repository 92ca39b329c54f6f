"""DuckDB reference SQL for the queries in `live`."""

from rainledger.operators.features import FULL_FEATURES
from rainledger.queries.features_sql import with_features
from rainledger.queries.shared_sql import (
    JSON_BODY,
    LIVE_READINGS,
    LOCATIONS,
    drop_incomplete,
    difference_stats,
    aggregate_feed_by_day,
    season,
)


def _parse_payloads(kind: str, **json_paths: str) -> str:
    numeric_columns = ", ".join(
        f"""CASE WHEN json_type(document, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string(document, '$.{path}')::DOUBLE END AS {name}"""
        for name, path in json_paths.items()
    )
    return f"""(SELECT payload_id, station_name, observed_at, {numeric_columns}
        FROM (SELECT *, {JSON_BODY} AS document FROM live_payloads WHERE kind = '{kind}'))"""


def _first_complete_per_poll(parsed: str) -> str:
    return f"""(SELECT * EXCLUDE (payload_id) FROM {drop_incomplete(parsed)}
        QUALIFY row_number() OVER (PARTITION BY station_name, observed_at ORDER BY payload_id) = 1)"""


_PARSED = [
    _parse_payloads(
        "flat",
        avg_temp="current.temperature_2m",
        min_temp="daily.temperature_2m_min[0]",
        max_temp="daily.temperature_2m_max[0]",
        humidity="current.relative_humidity_2m",
        dew_point="current.dew_point_2m",
        wind_speed="current.wind_speed_10m",
        air_pressure="current.pressure_msl",
    ),
    _parse_payloads(
        "current",
        avg_temp="temperature.degrees",
        humidity="relativeHumidity",
        dew_point="dewPoint.degrees",
        wind_speed="wind.speed.value",
        air_pressure="airPressure.meanSeaLevelMillibars",
    ),
    _parse_payloads(
        "forecast",
        min_temp="forecastDays[0].minTemperature.degrees",
        max_temp="forecastDays[0].maxTemperature.degrees",
    ),
]
_FLAT, CURRENT_HALVES, FORECAST_HALVES = map(_first_complete_per_poll, _PARSED)

FLAT_SNAPSHOTS = f"SELECT * FROM {_FLAT}"

NESTED_SNAPSHOTS = f"""
SELECT station_name, observed_at, {LIVE_READINGS}
FROM {CURRENT_HALVES} JOIN {FORECAST_HALVES} USING (station_name, observed_at)"""

_PROVIDER_PAIRS = f"""({NESTED_SNAPSHOTS}) candidate ASOF JOIN {_FLAT} standard
    ON candidate.station_name = standard.station_name AND candidate.observed_at >= standard.observed_at
    WHERE candidate.observed_at <= standard.observed_at + INTERVAL 30 MINUTE"""

PROVIDER_AGREEMENT = f"SELECT * FROM {difference_stats(_PROVIDER_PAIRS, 'candidate.station_name', LIVE_READINGS)}"

_SKEW = difference_stats(
    f"""{_FLAT} candidate JOIN {aggregate_feed_by_day()} standard
        ON candidate.station_name = standard.station_name AND observed_at::DATE = date_of_record""",
    "hour(observed_at)::INT AS hour_of_day",
    "avg_temp, wind_speed, air_pressure, humidity, dew_point",
)

TRAIN_SERVE_SKEW = (
    f"SELECT measure_name, hour_of_day, n_pairs, mean_diff, mean_abs_diff FROM {_SKEW}"
)

_SNAPSHOTS = f"(SELECT 'flat' AS provider, * FROM {_FLAT} UNION ALL SELECT 'nested', * FROM ({NESTED_SNAPSHOTS}))"
_SNAPSHOTS_WITH_LOCATION = f"""(SELECT * REPLACE (coalesce(season, {season("observed_at")}) AS season),
        observed_at::DATE AS date_of_record
    FROM {_SNAPSHOTS} JOIN {LOCATIONS} USING (station_name))"""

LIVE_FEATURES = f"""
SELECT provider, station_name, observed_at, {", ".join(FULL_FEATURES)} FROM {drop_incomplete(with_features(_SNAPSHOTS_WITH_LOCATION))}"""


def _filter_incomplete(relation: str) -> str:
    return (
        f"(SELECT * FROM {relation} EXCEPT SELECT * FROM {drop_incomplete(relation)})"
    )


_REJECTS = " UNION ALL ".join(
    f"SELECT station_name, observed_at, '{reason}' AS reason FROM {relation}"
    for reason, relation in [
        *[("unusable_payload", _filter_incomplete(parsed)) for parsed in _PARSED],
        (
            "no_forecast",
            f"{CURRENT_HALVES} ANTI JOIN {FORECAST_HALVES} USING (station_name, observed_at)",
        ),
        (
            "no_current",
            f"{FORECAST_HALVES} ANTI JOIN {CURRENT_HALVES} USING (station_name, observed_at)",
        ),
        (
            "unknown_place",
            f"{_SNAPSHOTS} ANTI JOIN live_locations USING (station_name)",
        ),
        ("missing_attribute", _filter_incomplete(_SNAPSHOTS_WITH_LOCATION)),
        (
            "unseen_label",
            _filter_incomplete(
                with_features(drop_incomplete(_SNAPSHOTS_WITH_LOCATION))
            ),
        ),
    ]
)

LIVE_REJECTS = f"""
SELECT station_name, reason, count(*) AS n_rejects, max(observed_at) AS last_observed_at
FROM ({_REJECTS}) GROUP BY station_name, reason"""
