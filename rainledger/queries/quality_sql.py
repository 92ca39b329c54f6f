"""DuckDB reference SQL for the queries in `quality`."""

from rainledger.queries.shared_sql import (
    ENRICHED,
    FETCHED,
    HISTORY,
    WEATHER_MEASURES,
    drop_incomplete,
    difference_stats,
    first_per_day,
    season,
)
from rainledger.schemas import DAILY_COLUMNS, ENRICHED_COLUMNS

DATASET_SUMMARY = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT station_name) AS n_stations,
    count(DISTINCT date_of_record || station_name) AS n_station_days,
    min(date_of_record) AS first_date, max(date_of_record) AS last_date
FROM {table}"""
    for table in ("daily_history", "daily_fetched", "moisture_cache", "daily_enriched")
)


def _profile_column(table: str, relation: str, column: str) -> str:
    other_columns = (
        f"(SELECT * EXCLUDE ({column}) FROM {relation} WHERE {column} IS NULL)"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS n_missing,
    (SELECT count(*) FROM {drop_incomplete(other_columns)}) AS n_only_missing,
    count(*) AS n_rows, (SELECT count(*) FROM {drop_incomplete(relation)}) AS n_complete
FROM {relation}"""


MISSING_VALUE_PROFILE = " UNION ALL ".join(
    [_profile_column("daily_history", HISTORY, name) for name in DAILY_COLUMNS]
    + [_profile_column("daily_enriched", ENRICHED, name) for name in ENRICHED_COLUMNS]
)

_MAPPINGS = {
    "station_name": "station_mapping",
    "state": "state_mapping",
    "district": "district_mapping",
}

UNMAPPED_LABELS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {name} AS label, count(*) AS n_rows, min(row_no) AS first_row_no
FROM daily_history WHERE {name} IS NOT NULL AND {name} NOT IN (SELECT original FROM {mapping}) GROUP BY {name}"""
    for name, mapping in _MAPPINGS.items()
)

_RULES = {
    "no_key": "station_name IS NULL OR date_of_record IS NULL",
    "repeated_day": """EXISTS (SELECT 1 FROM daily_history other WHERE other.row_no < daily.row_no
        AND other.station_name = daily.station_name AND other.date_of_record = daily.date_of_record)""",
    "temp_order": "min_temp > avg_temp OR min_temp > max_temp OR avg_temp > max_temp",
    "impossible_value": "rainfall < 0 OR wind_speed < 0 OR air_pressure <= 0",
    "wrong_month": "month <> monthname(date_of_record)",
    "wrong_season": f"season <> {season('date_of_record')}",
}

DAILY_QUALITY_CHECKS = " UNION ALL ".join(
    f"SELECT row_no, '{name}' AS rule_name FROM {HISTORY} daily WHERE {predicate}"
    for name, predicate in _RULES.items()
)

_OVERLAPPING_DAYS = f"""{first_per_day(FETCHED)} candidate
    JOIN {first_per_day(HISTORY)} standard USING (station_name, date_of_record)"""

SOURCE_RECONCILIATION = f"SELECT * FROM {difference_stats(_OVERLAPPING_DAYS, 'candidate.state', WEATHER_MEASURES)}"
