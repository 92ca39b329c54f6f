"""DuckDB SQL fragments shared by the `*_sql` modules.

The reference SQL favours clarity, using decimals, window functions and cross joins where they are easiest to read.
It is only used in tests to verify the Spark queries; the library never runs it.
"""

from __future__ import annotations

_DAILY_DOUBLE_COLUMNS = (
    "avg_temp min_temp max_temp wind_speed air_pressure latitude longitude rainfall"
)

WEATHER_MEASURES = "avg_temp, min_temp, max_temp, wind_speed, air_pressure, rainfall"
LIVE_READINGS = (
    "avg_temp, min_temp, max_temp, humidity, dew_point, wind_speed, air_pressure"
)
HOURLY_VARIABLES = "temperature_2m, pressure_msl, wind_speed_10m, precipitation, relative_humidity_2m, dew_point_2m"


def _nan_to_null(table: str, columns: str) -> str:
    exprs = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}"
        for name in columns.replace(",", "").split()
    )
    return f"(SELECT * REPLACE ({exprs}) FROM {table})"


HISTORY = _nan_to_null("daily_history", f"{_DAILY_DOUBLE_COLUMNS} elevation")
FETCHED = _nan_to_null("daily_fetched", _DAILY_DOUBLE_COLUMNS)
ENRICHED = _nan_to_null("daily_enriched", f"{_DAILY_DOUBLE_COLUMNS} humidity dew_point")
CACHE = _nan_to_null("moisture_cache", "humidity dew_point")
READINGS = _nan_to_null("hourly_readings", HOURLY_VARIABLES)
LOCATIONS = _nan_to_null("live_locations", "latitude longitude")
SCORES = (
    "(SELECT * FROM scored_days WHERE NOT isnan(rainfall) AND NOT isnan(prediction))"
)
TEST_SCORES = f"(SELECT * FROM {SCORES} WHERE is_test)"


def to_decimal(value: str) -> str:
    """Build SQL that casts a double to a decimal via its string representation."""
    return f"({value})::VARCHAR::DECIMAL(38, 18)"


def round_to_tenths(value: str, divisor: str = "1") -> str:
    """Build SQL that divides a decimal by an integer, rounding half to even to one place using integer arithmetic."""
    unscaled = f"replace(abs({value})::VARCHAR, '.', '')::HUGEINT"
    step = f"({divisor} * 100000000000000000::HUGEINT)"
    should_round_up = f"2 * ({unscaled} % {step}) + ({unscaled} // {step}) % 2 > {step}"
    return f"(sign({value}) * ({unscaled} // {step} + ({should_round_up})::INT))::DOUBLE / 10"


def _mean(column: str) -> str:
    return round_to_tenths(f"sum({to_decimal(column)})", f"nullif(count({column}), 0)")


WEATHER_AGGREGATES = f"""
    {_mean("temperature_2m")} AS avg_temp,
    {round_to_tenths(to_decimal("min(temperature_2m)"))} AS min_temp,
    {round_to_tenths(to_decimal("max(temperature_2m)"))} AS max_temp,
    {_mean("wind_speed_10m")} AS wind_speed,
    {_mean("pressure_msl")} AS air_pressure,
    coalesce({round_to_tenths("sum(" + to_decimal("precipitation") + ")")}, 0) AS rainfall"""
MOISTURE_AGGREGATES = (
    f"{_mean('relative_humidity_2m')} AS humidity, {_mean('dew_point_2m')} AS dew_point"
)


def season(date_col: str) -> str:
    return f"""CASE WHEN month({date_col}) IN (12, 1, 2) THEN 'Winter' WHEN month({date_col}) <= 5 THEN 'Summer'
        WHEN month({date_col}) <= 9 THEN 'Monsoon' WHEN month({date_col}) <= 11 THEN 'Post-Monsoon' END"""


def first_per_day(table: str, order_by: str = "row_no") -> str:
    return f"""(SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY station_name, date_of_record ORDER BY {order_by}) = 1)"""


def drop_incomplete(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE COLUMNS(*) IS NOT NULL)"


def with_split(table: str) -> str:
    return f"""(SELECT *, bucket < 20 AS is_test FROM (
        SELECT *, (('0x' || md5('42|' || station_name || '|' || date_of_record)[:8])::BIGINT % 100)::INT AS bucket
        FROM {table}))"""


def build_catalog(table: str) -> str:
    first_non_null_aggs = ", ".join(
        f"arg_min({name}, row_no) FILTER ({name} IS NOT NULL) AS {name}"
        for name in ("latitude", "longitude", "state", "district", "elevation")
    )
    return f"""(SELECT station_name, {first_non_null_aggs},
            min(date_of_record) AS start_date, max(date_of_record) AS end_date, count(*) AS n_rows
        FROM {table} WHERE station_name IS NOT NULL GROUP BY station_name)"""


CATALOG = build_catalog(HISTORY)
VALID_STATIONS = f"""(SELECT * FROM {CATALOG}
    WHERE station_name IN (SELECT original FROM station_mapping) AND state IN (SELECT original FROM state_mapping))"""
REJECTION_CASES = """WHEN station_name NOT IN (SELECT original FROM station_mapping) THEN 'unknown_name'
    WHEN state IS NULL OR state NOT IN (SELECT original FROM state_mapping) THEN 'unknown_state'"""


def build_daily_rows(daily_table: str, condition: str, extra_columns: str = "") -> str:
    """Build SQL that selects daily-table rows for eligible stations, filtered by `condition`."""
    return f"""(SELECT date_of_record, monthname(date_of_record) AS month, {season("date_of_record")} AS season,
            station_name, state, district, avg_temp, min_temp, max_temp, wind_speed, air_pressure,
            round_even(elevation, 0)::INT AS elevation, latitude, longitude, rainfall {extra_columns}
        FROM {daily_table} JOIN {VALID_STATIONS} USING (station_name) WHERE elevation IS NOT NULL AND {condition})"""


def aggregate_feed_by_day(condition: str = "true") -> str:
    """Build SQL for the daily rollup of feed rows matching `condition`."""
    return f"""(SELECT station_name, local_time::DATE AS date_of_record, count(*) AS n_readings,
            {WEATHER_AGGREGATES}, {MOISTURE_AGGREGATES},
            count(relative_humidity_2m) AS n_humidity, count(dew_point_2m) AS n_dew_point,
            count(precipitation) AS n_precipitation
        FROM (SELECT * FROM {READINGS} WHERE {condition}
              QUALIFY row_number() OVER (PARTITION BY station_name, local_time ORDER BY reading_id DESC) = 1)
        GROUP BY 1, 2)"""


# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, which are not valid JSON.
JSON_BODY = r"""CASE WHEN json_valid(body)
    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]') THEN body END"""

_ARRAYS = f"""(SELECT payload_id, json_type(document) = 'OBJECT' AS is_object, name,
        json_type(document, '$.hourly.' || name) = 'ARRAY' AS is_array,
        json_type(json_extract(document, '$.hourly.' || name), '$[*]') AS types,
        json_extract_string(json_extract(document, '$.hourly.' || name), '$[*]') AS entries
    FROM (SELECT payload_id, {JSON_BODY} AS document, unnest(CASE kind
            WHEN 'weather' THEN ['time', 'temperature_2m', 'pressure_msl', 'wind_speed_10m', 'precipitation']
            WHEN 'moisture' THEN ['time', 'relative_humidity_2m', 'dew_point_2m'] ELSE [NULL] END) AS name
          FROM (SELECT DISTINCT * FROM archive_payloads)))"""

_IS_VALID_TIMESTAMP = r"""coalesce(regexp_full_match(entry, '\d{4}-\d\d-\d\dT\d\d:\d\d')
    AND try_strptime(entry, '%Y-%m-%dT%H:%M') IS NOT NULL, false)"""

PAYLOAD_STATUSES = f"""(SELECT payload_id, max(len(entries)) AS n_entries, CASE
        WHEN NOT bool_and(is_object IS TRUE) THEN 'bad_json'
        WHEN NOT bool_and(is_array IS TRUE) THEN 'missing_array'
        WHEN min(len(entries)) < max(len(entries)) THEN 'ragged'
        WHEN max(len(entries)) = 0 THEN 'empty'
        WHEN sum(if(name = 'time', len(list_filter(entries, lambda entry: NOT {_IS_VALID_TIMESTAMP})),
                    len(list_filter(types, lambda entry: entry NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))))) > 0
            THEN 'bad_entry'
        ELSE 'sound' END AS status
    FROM {_ARRAYS} GROUP BY payload_id)"""


def _unnest_hourly_arrays(kind: str, columns: str) -> str:
    return ", ".join(
        f"unnest(json_extract_string(if(kind = '{kind}', document, NULL), '$.hourly.{name}[*]'))::DOUBLE AS {name}"
        for name in columns.split()
    )


ARCHIVE_HOURS = f"""(SELECT payload_id, unnest(range(n_entries))::INT AS hour_no, station_name,
        strptime(unnest(json_extract_string(document, '$.hourly.time[*]')), '%Y-%m-%dT%H:%M') AS local_time,
        {_unnest_hourly_arrays("weather", "temperature_2m pressure_msl wind_speed_10m precipitation")},
        {_unnest_hourly_arrays("moisture", "relative_humidity_2m dew_point_2m")}, kind
    FROM (SELECT DISTINCT payload_id, station_name, kind, n_entries, body AS document
          FROM archive_payloads JOIN {PAYLOAD_STATUSES} USING (payload_id) WHERE status = 'sound'))"""


def aggregate_payloads_by_day(kind: str) -> str:
    aggregates = WEATHER_AGGREGATES if kind == "weather" else MOISTURE_AGGREGATES
    return f"""(SELECT payload_id, station_name, local_time::DATE AS date_of_record, {aggregates}
        FROM {ARCHIVE_HOURS} WHERE kind = '{kind}' GROUP BY 1, 2, 3)"""


WEATHER_DAYS = first_per_day(aggregate_payloads_by_day("weather"), "payload_id")
GAP_DAYS = WEATHER_DAYS.replace("archive_payloads", "gap_payloads")
MOISTURE_DAYS = first_per_day(aggregate_payloads_by_day("moisture"), "payload_id")


def difference_stats(join_sql: str, group_by: str, measures: str) -> str:
    """Build SQL for statistics of `candidate.<measure> - standard.<measure>`; `join_sql` must join those tables."""
    names = measures.split(", ")
    diffs = ", ".join(
        f"{to_decimal('candidate.' + name)} - {to_decimal('standard.' + name)}"
        for name in names
    )
    return f"""(SELECT * EXCLUDE (gap), count(*) AS n_pairs, sum(gap)::DOUBLE / count(*) AS mean_diff,
            sum(abs(gap))::DOUBLE / count(*) AS mean_abs_diff, max(abs(gap))::DOUBLE AS max_abs_diff
        FROM (SELECT {group_by}, unnest({names}) AS measure_name, unnest([{diffs}]) AS gap FROM {join_sql})
        WHERE gap IS NOT NULL GROUP BY ALL)"""


def pearson(left: str, right: str) -> str:
    return f"CASE WHEN min({left}) < max({left}) AND min({right}) < max({right}) THEN corr({left}, {right}) END"
