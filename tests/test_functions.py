import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rainledger.functions import dates, exact, geo, statistics, weather
from rainledger.operators.rows import alias_columns
from rainledger.schemas import (
    DATE,
    DOUBLE,
    INT,
    TIMESTAMP_NTZ,
    double_fields,
    struct_of,
)
from tests.support import make_df


def apply_column_function(spark, function, values, data_type=DOUBLE):
    df = make_df(
        spark, [{"value": value} for value in values], struct_of(value=data_type)
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def apply_aggregate_function(spark, function, pairs):
    records = [{"left": left, "right": right} for left, right in pairs]
    df = make_df(spark, records, struct_of(**double_fields("left", "right")))
    return df.agg(function(F.col("left"), F.col("right"))).first()[0]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_sums_and_rounded_means_match_fraction_arithmetic(spark, n_partitions):
    rng = random.Random(n_partitions)
    groups = [
        [
            round(rng.uniform(-50, 1050), decimals)
            for _ in range(rng.choice([1, 2, 4, 24]))
        ]
        for decimals in [1] * 1500 + [2, 7, 12] * 200
    ]
    groups += [
        [20.0, 20.5],
        [-20.0, -20.5],
        [0.1 + 0.2, 0.2],
        [0.0499999, 0.0500001],
        [0.25, 0.25, 0.250000000001],
    ]
    records = [
        {"group": group_id, "value": value}
        for group_id, values in enumerate(groups)
        for value in values
    ]
    df = make_df(spark, records, struct_of(group=INT, value=DOUBLE)).repartition(
        n_partitions
    )

    actual = (
        df.groupBy("group")
        .agg(exact.rounded_mean(F.col("value")), exact.exact_sum(F.col("value")))
        .collect()
    )

    assert len(actual) == len(groups)
    for group_id, mean, total in actual:
        expected_total = sum(
            Fraction(Decimal(repr(value))) for value in groups[group_id]
        )
        assert mean == float(round(expected_total / len(groups[group_id]), 1))
        assert total == (
            float(expected_total)
            if group_id < 1500
            else pytest.approx(float(expected_total), rel=1e-15)
        )


def test_rounding_is_half_even_and_avoids_negative_zero(spark):
    rounded = apply_column_function(
        spark, exact.round_measure, [0.25, 0.35, 1.15, -0.04, None]
    )
    assert list(map(repr, rounded)) == ["0.2", "0.4", "1.2", "0.0", "None"]
    assert apply_column_function(
        spark, exact.round_elevation, [920.5, 921.5, -0.5, None]
    ) == [920, 922, 0, None]


def test_large_values_lose_precision_without_failing(spark):
    assert apply_aggregate_function(
        spark, lambda left, _: exact.rounded_mean(left), [(1e30, 0), (3e30, 0)]
    ) == pytest.approx(2e30)


def test_differences_have_no_floating_point_error(spark):
    assert apply_column_function(
        spark,
        lambda value: exact.exact_difference(value, F.lit(1013.1)),
        [1013.3, None],
    ) == [0.2, None]
    squares = apply_column_function(
        spark,
        lambda value: exact.exact_square(exact.exact_difference(value, F.lit(0.3))),
        [0.1, 0.5],
    )
    assert squares == [0.04, 0.04]


def test_seasons_and_month_names(spark):
    month_starts = [date(2024, month, 1) for month in range(1, 13)]
    seasons = (
        ["Winter"] * 2
        + ["Summer"] * 3
        + ["Monsoon"] * 4
        + ["Post-Monsoon"] * 2
        + ["Winter", None]
    )
    assert (
        apply_column_function(spark, dates.season_of, [*month_starts, None], DATE)
        == seasons
    )
    assert apply_column_function(spark, dates.month_name, month_starts[::4], DATE) == [
        "January",
        "May",
        "September",
    ]


def test_calendar_features_handle_leap_years(spark):
    days = [date(2024, 2, 29), date(2024, 12, 31)]
    features = apply_column_function(
        spark,
        lambda day: F.struct(*alias_columns(dates.calendar_features(day))),
        days,
        DATE,
    )
    assert features == [(2024, 2, 29, 60), (2024, 12, 31, 366)]


def test_local_times_ignore_session_time_zone(spark):
    timestamps = [datetime(2024, 3, 10, hour, 30) for hour in (0, 1, 2, 3, 23)]
    assert set(
        apply_column_function(spark, dates.local_date, timestamps, TIMESTAMP_NTZ)
    ) == {date(2024, 3, 10)}
    hours = apply_column_function(spark, dates.hour_number, timestamps, TIMESTAMP_NTZ)
    assert [hour - hours[0] for hour in hours] == [0, 1, 2, 3, 23]


def test_rain_thresholds_are_exclusive(spark):
    amounts = [0.0, 0.5, 1.0, 1.1, None]
    assert apply_column_function(spark, weather.rain_flag, amounts) == [
        0,
        0,
        0,
        1,
        None,
    ]
    assert apply_column_function(spark, weather.rain_verdict, amounts) == [
        "No Rain",
        *["Rain Expected"] * 3,
        None,
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], None),
        ([(1.0, 1.0)], None),
        ([(0.1, 0.1)] * 3, 1.0),
        ([(0.1, 0.1), (0.1, 0.2)], 0.0),
        ([(0.0, 10.0), (2.0, 12.0)], -99.0),
    ],
)
def test_r_squared_edge_cases(spark, pairs, expected):
    assert apply_aggregate_function(spark, statistics.r_squared, pairs) == expected


def test_correlation_with_a_constant_is_null(spark):
    assert (
        apply_aggregate_function(
            spark, statistics.correlation, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)]
        )
        is None
    )
    assert apply_aggregate_function(
        spark, statistics.correlation, [(1.0, 4.0), (2.0, 2.0)]
    ) == pytest.approx(-1)


def test_distances_along_the_equator(spark):
    def distance_from_date_line(longitude):
        return geo.distance_km(
            geo.to_unit_sphere(F.lit(0.0), F.lit(180.0)),
            geo.to_unit_sphere(F.lit(0.0), longitude),
        )

    assert apply_column_function(
        spark, distance_from_date_line, [180.0, -179.0, 0.0]
    ) == pytest.approx([0, 111.194927, 20015.086796])
