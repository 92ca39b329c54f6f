"""DuckDB reference SQL for the queries in `building`."""

from rainledger.queries.shared_sql import (
    CACHE,
    FETCHED,
    MOISTURE_DAYS,
    WEATHER_DAYS,
    build_catalog,
    aggregate_feed_by_day,
    first_per_day,
    build_daily_rows,
)

_PENDING_BUILD_FILTER = """date_of_record BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
    AND station_name NOT IN (SELECT station_name FROM daily_fetched)"""

BUILD_DAILY = f"SELECT * FROM {build_daily_rows(WEATHER_DAYS, _PENDING_BUILD_FILTER)}"

BUILD_DAILY_RESTART = f"""
SELECT station_name, count(*) AS n_rows, min(date_of_record) AS first_date, max(date_of_record) AS last_date,
    coalesce(sum(rainfall), 0) AS total_rainfall, count(row_no) > 0 AS was_stored
FROM (SELECT * FROM {FETCHED} UNION ALL BY NAME {BUILD_DAILY})
GROUP BY station_name"""

FILL_MOISTURE_CACHE = f"""
SELECT date_of_record, station_name, humidity, dew_point
FROM {MOISTURE_DAYS} JOIN {build_catalog(FETCHED)} USING (station_name)
WHERE date_of_record BETWEEN start_date AND end_date
    AND station_name NOT IN (SELECT station_name FROM moisture_cache)"""

ENRICH_DAILY = f"""
SELECT base.*, humidity, dew_point
FROM {FETCHED} base
LEFT JOIN (SELECT * FROM {first_per_day(CACHE)} UNION ALL BY NAME {FILL_MOISTURE_CACHE})
    USING (station_name, date_of_record)"""

ENRICH_PLAIN_CSV = f"""
SELECT * EXCLUDE (row_no) REPLACE (nullif(month, '') AS month, nullif(season, '') AS season,
    nullif(station_name, '') AS station_name, nullif(state, '') AS state, nullif(district, '') AS district,
    if(station_name = '', NULL, humidity) AS humidity, if(station_name = '', NULL, dew_point) AS dew_point)
FROM ({ENRICH_DAILY})"""

JOIN_MOISTURE = f"""
SELECT base.*, humidity, dew_point
FROM {FETCHED} base LEFT JOIN {first_per_day(CACHE)} USING (station_name, date_of_record)"""

_MOISTURE_SOURCES = f"""(SELECT *, station_name IN (SELECT station_name FROM moisture_cache) AS is_cached,
        station_name IN (SELECT station_name FROM ({FILL_MOISTURE_CACHE})) AS is_fetched
    FROM {build_catalog(FETCHED)})"""

ENRICHMENT_COVERAGE = f"""
SELECT (SELECT count(*) FROM daily_fetched) AS n_rows, (SELECT count(humidity) FROM ({ENRICH_DAILY})) AS n_matched,
    count(*) AS n_stations, count(*) FILTER (is_cached) AS n_cached, count(*) FILTER (is_fetched) AS n_fetched,
    count(*) FILTER (NOT is_cached AND NOT is_fetched) AS n_missing
FROM {_MOISTURE_SOURCES}"""

MISSING_MOISTURE_STATIONS = f"""
SELECT station_name, row_number() OVER (ORDER BY station_name) AS list_no, start_date, end_date, n_rows
FROM {_MOISTURE_SOURCES} WHERE NOT is_cached AND NOT is_fetched"""

FEED_TO_ENRICHED = f"SELECT * FROM {build_daily_rows(aggregate_feed_by_day(), 'true', ', humidity, dew_point')}"
