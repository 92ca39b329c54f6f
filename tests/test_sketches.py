"""Tests that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from rainledger.operators.quality import estimate_feed_coverage
from rainledger.queries import climate, readings
from rainledger.schemas import LIVE_READINGS
from rainledger.sources.dataset import Dataset
from tests.support import run_sql, get_sample_dir, to_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward):
    return awkward if request.param == "awkward" else get_sample_dir("sf0.1")


def assert_quantiles(row, sorted_values, percentiles):
    rank_tolerance = 0.001 * len(sorted_values) + 1
    for percentile in percentiles:
        value = row[f"p{percentile:02d}"]
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= percentile / 100 * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_rainfall_quantiles(spark, folder):
    sql = """SELECT state, season, list(rainfall ORDER BY rainfall) FROM daily_enriched
        WHERE rainfall > 1 AND NOT isnan(rainfall) GROUP BY ALL"""
    groups = {
        (state, season): values
        for state, season, values in to_sorted_tuples(run_sql(sql, folder))
    }
    actual = climate.rainfall_quantiles_approx(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        values = groups[row[:2]]
        assert (row.n_rain_days, row.max_rainfall) == (len(values), values[-1])
        assert_quantiles(row, values, (50, 90, 99))


def test_feature_quantiles(spark, folder):
    sql = " UNION ALL ".join(
        f"""SELECT '{name}', year(date_of_record), list({name} ORDER BY {name}) FROM daily_enriched
            WHERE NOT isnan({name}) GROUP BY 2"""
        for name in LIVE_READINGS
    )
    groups = {
        (name, year): values
        for name, year, values in to_sorted_tuples(run_sql(sql, folder))
    }
    actual = climate.feature_quantiles_approx(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        assert row.n_values == len(groups[row[:2]])
        assert_quantiles(row, groups[row[:2]], (1, 25, 50, 75, 99))


def test_feed_coverage(spark, folder):
    sql = """SELECT coalesce(period, 'all'), count(*), count(DISTINCT station_name),
            count(DISTINCT (station_name, local_time::DATE))
        FROM (SELECT *, strftime(local_time, '%Y-%m') AS period FROM hourly_readings) GROUP BY ROLLUP (period)"""
    expected = to_sorted_tuples(run_sql(sql, folder))
    actual = to_sorted_tuples(readings.feed_coverage_approx(spark, folder))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for approx_row, exact_row in zip(actual, expected, strict=True):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_feed_coverage_ignores_duplicates_and_row_order_in_estimation_mode(spark):
    feed_df = Dataset(spark, get_sample_dir("sf0.01")).read("hourly_readings")
    baseline_df = estimate_feed_coverage(feed_df, sketch_bits=6)
    with_duplicates_df = estimate_feed_coverage(
        feed_df.union(feed_df).repartition(7), sketch_bits=6
    )
    assert to_sorted_tuples(baseline_df.drop("n_rows")) == to_sorted_tuples(
        with_duplicates_df.drop("n_rows")
    )
