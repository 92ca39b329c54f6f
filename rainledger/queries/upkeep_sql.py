"""DuckDB SQL equivalents of the queries in `upkeep`."""

from rainledger.queries.building_sql import BUILD_DAILY
from rainledger.queries.shared_sql import (
    CATALOG,
    FETCHED,
    GAP_DAYS,
    HISTORY,
    REJECTION_CASES,
    WEATHER_DAYS,
    WEATHER_MEASURES,
    aggregate_feed_by_day,
    first_per_day,
    build_daily_rows,
)
from rainledger.queries.stations_sql import PLAN_GAP_REFETCH

_NEW_DAYS = build_daily_rows(
    WEATHER_DAYS, "date_of_record > end_date AND date_of_record <= DATE '2025-02-08'"
)

DEDUPE_DAILY = f"SELECT * FROM {first_per_day(HISTORY)}"

TOP_UP_DAILY = f"""
SELECT * EXCLUDE (row_no), false AS is_new FROM ({DEDUPE_DAILY})
UNION ALL SELECT *, true FROM {_NEW_DAYS}"""

_DAYS_IN_GAPS = f"""(SELECT days.* FROM {GAP_DAYS} days JOIN ({PLAN_GAP_REFETCH}) gaps
    ON days.station_name = gaps.station_name AND date_of_record BETWEEN gaps.start_date AND gaps.end_date)"""

FILL_RECORD_GAPS = f"""
SELECT * EXCLUDE (row_no), false AS is_new FROM ({DEDUPE_DAILY})
UNION ALL SELECT *, true FROM {build_daily_rows(_DAYS_IN_GAPS, "true")}"""


def _station_outcomes_sql(
    job_name: str, done_condition: str, added_rows_sql: str
) -> str:
    return f"""SELECT '{job_name}' AS job_name, station_name,
            CASE {REJECTION_CASES} WHEN {done_condition} THEN 'done' WHEN n_added > 0 THEN 'added' ELSE 'pending' END AS outcome,
            coalesce(n_added, 0) AS added_rows
        FROM {CATALOG}
        LEFT JOIN (SELECT station_name, count(*) AS n_added FROM {added_rows_sql} GROUP BY 1) USING (station_name)"""


STATION_RUN_REPORT = f"""
{_station_outcomes_sql("build", "station_name IN (SELECT station_name FROM daily_fetched)", f"({BUILD_DAILY})")}
UNION ALL {_station_outcomes_sql("top_up", "end_date >= DATE '2025-02-08'", _NEW_DAYS)}"""

TOP_UP_WEEKLY = f"""
WITH runs(run_no, previous, as_of) AS (VALUES
    (1, DATE '0001-01-08', DATE '2025-01-25'), (2, DATE '2025-01-25', DATE '2025-02-01'),
    (3, DATE '2025-02-01', DATE '2025-02-08'), (4, DATE '2025-02-08', DATE '2025-02-15'),
    (5, DATE '2025-02-15', DATE '2025-02-15')),
added AS (
    SELECT run_no, as_of, count(station_name) AS added_rows, count(DISTINCT station_name) AS added_stations
    FROM runs LEFT JOIN {_NEW_DAYS} ON date_of_record > previous - 7 AND date_of_record <= as_of - 7
    GROUP BY run_no, as_of),
totals AS (
    SELECT *, if(sum(added_rows) OVER so_far = 0, (SELECT count(*) FROM daily_history),
        (SELECT count(*) FROM ({DEDUPE_DAILY})) + sum(added_rows) OVER so_far)::BIGINT AS total_rows
    FROM added WINDOW so_far AS (ORDER BY run_no)),
steps AS (
    SELECT *, coalesce(lag(total_rows) OVER (ORDER BY run_no), (SELECT count(*) FROM daily_history)) AS old_rows
    FROM totals)
SELECT run_no, as_of, old_rows, added_rows, added_stations, old_rows + added_rows - total_rows AS removed_rows,
    total_rows, added_rows > 0 AS published
FROM steps"""

PUBLISH_WITH_BACKUP = f"""
WITH old AS (
    SELECT station_name, count(*) AS backup_rows, max(date_of_record) AS backup_last_date
    FROM daily_history GROUP BY station_name),
new AS (
    SELECT station_name, count(*) AS current_rows, max(date_of_record) AS current_last_date,
        count(*) FILTER (is_new) AS added_days
    FROM ({TOP_UP_DAILY}) GROUP BY station_name)
SELECT old.station_name, backup_rows, current_rows, backup_last_date, current_last_date, added_days
FROM old JOIN new ON old.station_name IS NOT DISTINCT FROM new.station_name"""

DAILY_CSV_ROUND_TRIP = f"""
SELECT * REPLACE (nullif(month, '') AS month, nullif(season, '') AS season, nullif(station_name, '') AS station_name,
    nullif(state, '') AS state, nullif(district, '') AS district)
FROM {HISTORY}"""

_UNIONED_DAILY = f"""(SELECT *, 'daily_history' AS source_table FROM {HISTORY}
    UNION ALL SELECT *, 'daily_fetched' FROM {FETCHED})"""

MERGE_DAILY_TABLES = f"""
SELECT * EXCLUDE (row_no), row_no AS source_row_no FROM {first_per_day(_UNIONED_DAILY, "source_table DESC, row_no")}"""

MERGE_AUDIT = f"""
SELECT (SELECT count(*) FROM daily_history) AS old_rows, (SELECT count(*) FROM daily_fetched) AS fetched_rows,
    (SELECT count(DISTINCT station_name) FROM daily_fetched) AS fetched_stations,
    count(*) FILTER (source_table = 'daily_fetched') AS inserted_rows,
    (SELECT count(*) FROM {_UNIONED_DAILY}) - count(*) AS removed_rows,
    (SELECT count(*) FROM daily_history) - count(*) FILTER (source_table = 'daily_history') AS removed_old_rows,
    count(*) AS total_rows
FROM ({MERGE_DAILY_TABLES})"""

_FIRST_LOAD = aggregate_feed_by_day("received_at < TIMESTAMP '2024-07-15'")

UPSERT_CORRECTED_DAYS = f"""
SELECT station_name, date_of_record, {WEATHER_MEASURES}, CASE
    WHEN first_measures IS NULL THEN 'inserted'
    WHEN first_measures IS DISTINCT FROM [{WEATHER_MEASURES}] THEN 'updated' ELSE 'unchanged' END AS outcome
FROM {aggregate_feed_by_day()}
LEFT JOIN (SELECT station_name, date_of_record, [{WEATHER_MEASURES}] AS first_measures FROM {_FIRST_LOAD})
    USING (station_name, date_of_record)"""
