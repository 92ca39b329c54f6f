"""DuckDB reference SQL for the exact (non-approximate) queries in `climate`."""

from rainledger.queries.shared_sql import ENRICHED, first_per_day, pearson

_DAYS_WITH_RAINFALL = (
    f"(SELECT * FROM {first_per_day(ENRICHED)} WHERE rainfall IS NOT NULL)"
)

SEASONAL_RAINFALL = f"""
SELECT state, year(date_of_record)::INT AS year, season, count(*) AS n_days,
    count(DISTINCT station_name) AS n_stations, count(*) FILTER (rainfall > 1) AS n_rain_days,
    avg(rainfall) AS mean_rainfall, max(rainfall) AS max_rainfall
FROM {_DAYS_WITH_RAINFALL} GROUP BY 1, 2, 3"""

WET_DRY_SPELLS = f"""
WITH marked AS (
    SELECT *, rainfall > 1 AS is_wet,
        (lag(date_of_record) OVER days = date_of_record - 1 AND (lag(rainfall) OVER days > 1) = (rainfall > 1))
            IS NOT TRUE AS opens_spell
    FROM {_DAYS_WITH_RAINFALL} WINDOW days AS (PARTITION BY station_name ORDER BY date_of_record))
SELECT station_name, min(date_of_record) AS start_date, max(date_of_record) AS end_date, is_wet,
    count(*)::INT AS n_days, sum(rainfall) AS total_rainfall
FROM (SELECT *, sum(opens_spell::INT) OVER (PARTITION BY station_name ORDER BY date_of_record) AS spell FROM marked)
GROUP BY station_name, spell, is_wet"""

RAINFALL_AUTOCORRELATION = f"""
SELECT later.state, lag_days, count(*) AS n_pairs, {pearson("earlier.rainfall", "later.rainfall")} AS correlation
FROM (SELECT *, unnest(range(1, 8))::INT AS lag_days FROM {_DAYS_WITH_RAINFALL}) later
JOIN {_DAYS_WITH_RAINFALL} earlier
    ON earlier.station_name = later.station_name AND earlier.date_of_record = later.date_of_record - lag_days
GROUP BY 1, 2"""
