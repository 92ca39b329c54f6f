"""DuckDB reference SQL for the queries in `readings`."""

from rainledger.queries.shared_sql import (
    ARCHIVE_HOURS,
    PAYLOAD_STATUSES,
    WEATHER_MEASURES,
    aggregate_feed_by_day,
    first_per_day,
    aggregate_payloads_by_day,
)

VALIDATE_PAYLOADS = f"""
SELECT payload_id, station_name, kind, status, count(*) AS n_landed,
    if(status = 'sound', n_entries, NULL)::INT AS n_hours
FROM archive_payloads JOIN {PAYLOAD_STATUSES} USING (payload_id)
GROUP BY ALL"""

FLATTEN_HOURLY = f"SELECT * EXCLUDE (kind) FROM {ARCHIVE_HOURS}"

ARCHIVE_REVISIONS = f"""
SELECT station_name, date_of_record, count(*) AS n_payloads,
    min(payload_id) AS first_payload_id, max(payload_id) AS last_payload_id,
    arg_min(rainfall, payload_id) AS first_rainfall, arg_max(rainfall, payload_id) AS last_rainfall,
    (first_rainfall > 1) <> (last_rainfall > 1) AS rain_day_changed
FROM {aggregate_payloads_by_day("weather")}
GROUP BY station_name, date_of_record HAVING count(*) > 1"""

PARTIAL_RAIN_DAYS = f"""
WITH coverage AS (
    SELECT payload_id, local_time::DATE AS date_of_record,
        count(DISTINCT hour(local_time)) FILTER (precipitation IS NOT NULL)::INT AS n_hours
    FROM {ARCHIVE_HOURS} GROUP BY 1, 2),
answers AS (FROM {aggregate_payloads_by_day("weather")} JOIN coverage USING (payload_id, date_of_record))
SELECT used.station_name, used.date_of_record, used.payload_id, used.n_hours, used.rainfall,
    fuller.payload_id AS fuller_payload_id, fuller.n_hours AS fuller_hours, fuller.rainfall AS fuller_rainfall
FROM {first_per_day("answers", "payload_id")} used
LEFT JOIN {first_per_day("answers", "n_hours DESC, payload_id")} fuller ON fuller.station_name = used.station_name
    AND fuller.date_of_record = used.date_of_record AND fuller.n_hours > used.n_hours
WHERE used.n_hours < 24"""

DAILY_WEATHER = f"SELECT station_name, date_of_record, n_readings, {WEATHER_MEASURES} FROM {aggregate_feed_by_day()}"

DAILY_MOISTURE = f"""
SELECT station_name, date_of_record, humidity, dew_point, n_humidity, n_dew_point FROM {aggregate_feed_by_day()}"""
