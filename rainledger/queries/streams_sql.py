"""DuckDB reference SQL for the queries in `streams`."""

from rainledger.queries.live_sql import CURRENT_HALVES, FORECAST_HALVES
from rainledger.queries.scores_sql import ERROR_AGGREGATES, confusion_matrix_aggs
from rainledger.queries.shared_sql import (
    HOURLY_VARIABLES,
    LIVE_READINGS,
    MOISTURE_DAYS,
    READINGS,
    TEST_SCORES,
    WEATHER_DAYS,
    aggregate_feed_by_day,
    build_daily_rows,
)

INGEST_STREAM = f"""
SELECT * FROM {build_daily_rows(WEATHER_DAYS, "true")} ANTI JOIN daily_fetched USING (station_name, date_of_record)"""

MOISTURE_CACHE_STREAM = f"""
SELECT date_of_record, station_name, humidity, dew_point
FROM {MOISTURE_DAYS} ANTI JOIN moisture_cache USING (station_name, date_of_record)"""

NESTED_SNAPSHOT_STREAM = f"""
SELECT station_name, observed_at, {LIVE_READINGS},
    CASE WHEN max_temp IS NULL THEN 'no_forecast' WHEN avg_temp IS NULL THEN 'no_current' ELSE 'paired' END AS status
FROM {CURRENT_HALVES} FULL JOIN {FORECAST_HALVES} USING (station_name, observed_at)"""

DAILY_ROLLUP_STREAM = f"""
SELECT * EXCLUDE (n_humidity, n_dew_point, n_precipitation)
FROM {aggregate_feed_by_day("received_at <= local_time + INTERVAL 168 HOUR")}"""

STATION_FRESHNESS_STREAM = f"""
SELECT station_name, reading_id, local_time, {HOURLY_VARIABLES},
    greatest(0, DATE '2025-02-08' - local_time::DATE)::INT AS days_behind
FROM {READINGS}
QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY local_time DESC, reading_id DESC) = 1"""

METRICS_STREAM = f"""
SELECT model_name, date_trunc('month', date_of_record)::DATE AS month_start, count(*) AS n_rows, {ERROR_AGGREGATES}, {confusion_matrix_aggs()}
FROM {TEST_SCORES} GROUP BY 1, 2"""
