"""DuckDB reference SQL for the queries in `features`."""

from rainledger.operators.features import FULL_FEATURES, LABEL_COLUMNS, LEGACY_FEATURES
from rainledger.queries.shared_sql import (
    ENRICHED,
    HISTORY,
    drop_incomplete,
    first_per_day,
    pearson,
    with_split,
)


def _codes(table: str, column: str) -> str:
    return f"""(SELECT {column} AS label, (row_number() OVER (ORDER BY {column}) - 1)::INT AS code
        FROM (SELECT DISTINCT {column} FROM {drop_incomplete(table)}))"""


def with_features(relation: str, fitted_on: str = ENRICHED) -> str:
    """Return a subquery that adds derived features to `relation` and label-encodes its categorical columns."""
    joins = " ".join(
        f"LEFT JOIN {_codes(fitted_on, name)} {name}_codes ON {name}_codes.label = given.{name}"
        for name in LABEL_COLUMNS
    )
    encoded_columns = ", ".join(
        f"{name}_codes.code AS {name}" for name in LABEL_COLUMNS
    )
    return f"""(SELECT given.* REPLACE ({encoded_columns}), max_temp - min_temp AS temp_range, year(date_of_record)::INT AS year,
            month(date_of_record)::INT AS month_num, dayofyear(date_of_record)::INT AS day_of_year
        FROM {relation} given {joins})"""


DROP_INCOMPLETE = f"SELECT * FROM {drop_incomplete(ENRICHED)}"

FIT_ENCODERS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, * FROM {_codes(ENRICHED, name)}"
    for name in LABEL_COLUMNS
)

APPLY_ENCODERS = f"""
SELECT row_no, season AS season_code, state AS state_code, district AS district_code,
    season + state + district IS NOT NULL AS accepted
FROM {with_features(HISTORY)}"""

ASSIGN_SPLIT = f"SELECT row_no, station_name, date_of_record, bucket, is_test FROM {with_split(drop_incomplete(ENRICHED))}"

FEATURE_MATRIX = f"SELECT row_no, {', '.join(FULL_FEATURES)}, rainfall FROM {with_features(drop_incomplete(ENRICHED))}"

LEGACY_FEATURE_MATRIX = f"""
SELECT row_no, {", ".join(LEGACY_FEATURES)}, rainfall FROM {with_features(drop_incomplete(HISTORY), fitted_on=HISTORY)}"""

FEATURE_CORRELATIONS = f"WITH matrix AS MATERIALIZED ({FEATURE_MATRIX})" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature, count(*) AS n_rows, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value,
    avg({name}) AS mean_value, stddev_pop({name}) AS std_value, {pearson(name, "rainfall")} AS correlation
FROM matrix""" for name in FULL_FEATURES
)

LAG_ROLLING_FEATURES = f"""
WITH days AS {first_per_day(ENRICHED)}
SELECT today.station_name, today.date_of_record, today.rainfall,
    max(past.rainfall) FILTER (past.date_of_record = today.date_of_record - 1) AS rain_lag_1,
    avg(past.rainfall) FILTER (past.date_of_record >= today.date_of_record - 3) AS rain_mean_3,
    avg(past.rainfall) FILTER (past.date_of_record >= today.date_of_record - 7) AS rain_mean_7,
    avg(past.rainfall) AS rain_mean_30, count(past.rainfall)::INT AS n_days_30
FROM days today LEFT JOIN days past ON past.station_name = today.station_name
    AND past.date_of_record BETWEEN today.date_of_record - 30 AND today.date_of_record - 1
GROUP BY 1, 2, 3"""
