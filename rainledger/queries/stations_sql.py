"""DuckDB reference SQL for the queries in `stations`."""

from rainledger.queries.shared_sql import (
    CATALOG,
    ENRICHED,
    FETCHED,
    HISTORY,
    LOCATIONS,
    REJECTION_CASES,
    VALID_STATIONS,
    build_catalog,
    drop_incomplete,
)

_IS_BUILT = "station_name IN (SELECT station_name FROM daily_fetched)"
_WEATHER_REQUEST = "'temperature_2m,pressure_msl,wind_speed_10m,precipitation' AS hourly, 'auto' AS timezone"
_HAVERSINE_KM = """2 * 6371 * asin(sqrt(least(1, greatest(0, pow(sin(radians(there.latitude - here.latitude) / 2), 2)
    + cos(radians(here.latitude)) * cos(radians(there.latitude))
    * pow(sin(radians(there.longitude - here.longitude) / 2), 2)))))"""

STATION_CATALOG = f"SELECT * FROM {CATALOG}"
VALIDATE_CATALOG = f"SELECT * FROM {VALID_STATIONS}"
PENDING_STATIONS = f"SELECT * FROM {VALID_STATIONS} WHERE NOT {_IS_BUILT}"
RESUMED_STATIONS = f"SELECT * FROM {VALID_STATIONS} WHERE {_IS_BUILT}"

STATION_STATUS = f"""
SELECT station_name, state,
    CASE WHEN n_rows IS NULL THEN 'orphan' {REJECTION_CASES} WHEN saved IS NULL THEN 'pending' ELSE 'done' END AS status,
    coalesce(saved, 0) AS saved_rows
FROM {CATALOG} FULL JOIN (SELECT station_name, count(*) AS saved FROM daily_fetched GROUP BY 1) USING (station_name)"""

CATALOG_AUDIT = f"""
SELECT (SELECT count(DISTINCT original) FROM station_mapping) AS mapped_stations,
    (SELECT count(DISTINCT original) FROM state_mapping) AS mapped_states,
    (SELECT count(DISTINCT station_name) FROM daily_history) AS n_found,
    (SELECT count(DISTINCT station_name) FROM daily_history) - count(*) AS n_rejected,
    (SELECT count(DISTINCT station_name) FROM daily_fetched) AS n_saved,
    count(*) FILTER ({_IS_BUILT}) AS n_resumed, count(*) FILTER (NOT {_IS_BUILT}) AS n_to_fetch
FROM {VALID_STATIONS}"""

FEED_STATIONS_LEFT_OUT = f"""
SELECT station_name, n_readings,
    CASE WHEN n_rows IS NULL THEN 'not_in_catalog' {REJECTION_CASES}
        WHEN elevation IS NULL THEN 'no_elevation' END AS reason
FROM (SELECT station_name, count(*) AS n_readings FROM hourly_readings GROUP BY 1)
LEFT JOIN {CATALOG} USING (station_name)
WHERE reason IS NOT NULL"""

CATALOG_CONFLICTS = " UNION ALL ".join(
    f"""
SELECT station_name, '{name}' AS attribute, count(DISTINCT daily.{name}) AS n_values, min(row_no) AS first_row_no,
    count(*) FILTER (daily.{name} <> chosen.{name}) AS n_differing,
    min(date_of_record) FILTER (daily.{name} <> chosen.{name}) AS first_differing_date
FROM {HISTORY} daily JOIN {CATALOG} chosen USING (station_name)
WHERE daily.{name} IS NOT NULL GROUP BY station_name HAVING n_values > 1"""
    for name in ("state", "district", "elevation", "latitude", "longitude")
)

PLAN_BACKFILL = f"""
SELECT station_name, latitude, longitude, DATE '2015-01-01' AS start_date, DATE '2024-12-31' AS end_date,
    {_WEATHER_REQUEST}
FROM ({PENDING_STATIONS})"""

PLAN_TOP_UP = f"""
SELECT station_name, latitude, longitude, known.end_date + 1 AS start_date, DATE '2025-02-08' AS end_date,
    {_WEATHER_REQUEST}
FROM {VALID_STATIONS} known WHERE known.end_date < DATE '2025-02-08'"""

PLAN_ENRICHMENT = f"""
SELECT station_name, latitude, longitude, start_date, end_date,
    'relative_humidity_2m,dew_point_2m' AS hourly, 'auto' AS timezone
FROM {build_catalog(FETCHED)} WHERE station_name NOT IN (SELECT station_name FROM moisture_cache)"""

PLAN_GAP_REFETCH = f"""
WITH absent_days AS (
    SELECT station_name, unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE AS absent_day FROM {CATALOG}
    EXCEPT SELECT station_name, date_of_record FROM daily_history)
SELECT station_name, min(absent_day) AS start_date, max(absent_day) AS end_date, count(*)::INT AS n_days
FROM (SELECT *, absent_day - (row_number() OVER (PARTITION BY station_name ORDER BY absent_day))::INT AS run
      FROM absent_days)
GROUP BY station_name, run"""

COLOCATED_STATIONS = f"""
WITH RECURSIVE located AS (
    SELECT * FROM {CATALOG} WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
links AS MATERIALIZED (
    SELECT here.station_name AS near, there.station_name AS far
    FROM located here JOIN located there ON {_HAVERSINE_KM} <= 0.5),
reached(station_name, near) AS (
    SELECT station_name, station_name FROM located
    UNION SELECT station_name, far FROM reached JOIN links USING (near))
SELECT station_name, min(near) AS site_name, count(*) AS site_size FROM reached GROUP BY station_name"""

NEAREST_STATION = f"""
SELECT here.station_name, there.station_name AS nearest_name, there.state AS nearest_state,
    there.district AS nearest_district, if(there.station_name IS NULL, NULL, {_HAVERSINE_KM}) AS distance_km
FROM {LOCATIONS} here
LEFT JOIN {build_catalog(drop_incomplete(ENRICHED))} there ON here.latitude IS NOT NULL AND here.longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY here.station_name ORDER BY round(distance_km, 9), nearest_name) = 1"""
