"""Operator unit tests with small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from rainledger import schemas
from rainledger.operators import (
    agreement,
    catalog,
    downloads,
    features,
    merging,
    metrics,
    moisture,
    rollup,
)
from rainledger.operators.rows import drop_incomplete, nan_to_null, sort_daily
from rainledger.sources.live import build_live_snapshots
from tests.records import (
    NAN,
    make_current_body,
    make_daily_row,
    make_date_range,
    make_flat_body,
    make_forecast_body,
    add_row_numbers,
    make_payload,
    make_reading,
)
from tests.support import make_df, mappings, to_sorted_tuples

DAYS = make_date_range(date(2024, 1, 1), 40)


def daily(spark, records, schema=schemas.DAILY_HISTORY):
    return nan_to_null(make_df(spark, reversed(add_row_numbers(records)), schema))


def test_daily_weather(spark):
    observations = [
        (datetime(2024, 2, 29, 0), 99.0, 999.0, 99.0, 99.0),
        (datetime(2024, 2, 29, 0), 20.0, 1010.0, 5.0, 0.4),
        (datetime(2024, 2, 29, 23), 20.5, 1010.4, 6.0, 0.6),
        (datetime(2024, 3, 1, 0), None, 1008.0, 4.0, None),
        (datetime(2024, 3, 1, 1), 22.0, 1008.2, NAN, NAN),
        (datetime(2024, 12, 31, 12), None, 1015.0, 3.0, 2.5),
    ]
    records = [
        make_reading(
            "A", ts, **dict(zip(schemas.WEATHER_VARIABLES, values, strict=True))
        )
        for ts, *values in observations
    ]
    readings_df = nan_to_null(
        make_df(
            spark, add_row_numbers(records, "reading_id") * 2, schemas.HOURLY_READINGS
        )
    )
    daily_df = rollup.daily_weather(readings_df)
    assert sort_daily(daily_df).collect() == [
        ("A", date(2024, 2, 29), 2, 20.2, 20.0, 20.5, 5.5, 1010.2, 1.0),
        ("A", date(2024, 3, 1), 2, 22.0, 22.0, 22.0, 4.0, 1008.1, 0.0),
        ("A", date(2024, 12, 31), 1, None, None, None, 3.0, 1015.0, 2.5),
    ]
    assert drop_incomplete(daily_df).count() == 2


def test_catalog_uses_first_non_null_value_per_attribute(spark):
    rows = [
        make_daily_row("A", DAYS[1], latitude=NAN, district=None),
        make_daily_row("A", DAYS[0], latitude=13.0, state="S2", district=""),
        make_daily_row("A", DAYS[2], latitude=14.0),
        make_daily_row(None, DAYS[0]),
    ]
    stations_df = catalog.station_catalog(daily(spark, rows))
    assert to_sorted_tuples(stations_df) == [
        ("A", 13.0, 77.5, "S1", "", 900.0, DAYS[0], DAYS[2], 3)
    ]


def test_validation_checks_name_and_state_but_not_district(spark):
    rows = [
        make_daily_row("Stranger", DAYS[0]),
        make_daily_row("A", DAYS[0], state="S9"),
        make_daily_row("B", DAYS[0], district="D9"),
    ]
    valid_df = catalog.validate_catalog(
        catalog.station_catalog(daily(spark, rows)), mappings(spark, "A", "B")
    )
    assert to_sorted_tuples(valid_df.select("station_name")) == [("B",)]


def test_incremental_requests_end_one_week_before_as_of_date(spark):
    rows = [
        make_daily_row(name, date(2024, 6, last_day))
        for name, last_day in (("A", 1), ("B", 7), ("C", 8))
    ]
    requests_df = downloads.plan_top_up(
        catalog.station_catalog(daily(spark, rows)), as_of=date(2024, 6, 15)
    )
    assert to_sorted_tuples(
        requests_df.select("station_name", "start_date", "end_date")
    ) == [
        ("A", date(2024, 6, 2), date(2024, 6, 8)),
        ("B", date(2024, 6, 8), date(2024, 6, 8)),
    ]


def test_merge_keeps_existing_rows_unchanged_on_conflict(spark):
    existing_df = daily(
        spark,
        [make_daily_row("A", DAYS[0]), make_daily_row("A", DAYS[1], rainfall=None)],
    )
    batch_df = daily(
        spark,
        [make_daily_row("A", day, rainfall=9.0) for day in DAYS[1:3]],
        schemas.DAILY_FETCHED,
    )
    assert [
        row.rainfall
        for row in sort_daily(merging.merge_daily(existing_df, batch_df)).collect()
    ] == [0.0, None, 9.0]
    assert to_sorted_tuples(merging.merge_audit(existing_df, batch_df)) == [
        (2, 2, 1, 1, 1, 0, 3)
    ]


def test_duplicate_cache_keys_do_not_cause_join_fan_out(spark):
    base_df = daily(spark, [make_daily_row(name, DAYS[0]) for name in "AB"])
    cache_rows = [
        make_daily_row("A", DAYS[0], dew_point=None),
        make_daily_row("A", DAYS[0], humidity=1.0),
        make_daily_row("Z", DAYS[0]),
    ]
    cache_df = daily(spark, cache_rows, schemas.MOISTURE_CACHE)
    enriched_df = moisture.join_moisture(base_df, cache_df)
    assert to_sorted_tuples(
        enriched_df.select("station_name", "humidity", "dew_point")
    ) == [("A", 60.0, None), ("B", None, None)]
    assert to_sorted_tuples(moisture.list_missing_stations(base_df, cache_df)) == [
        ("B", 1, DAYS[0], DAYS[0], 1)
    ]


@pytest.mark.parametrize(
    ("minutes_later", "n_pairs"), [(-1, 0), (0, 1), (30, 1), (31, 0)]
)
def test_provider_snapshots_match_within_30_minutes_across_midnight(
    spark, minutes_later, n_pairs
):
    flat_ts = datetime(2024, 1, 1, 23, 45)
    nested_ts = flat_ts + timedelta(minutes=minutes_later)
    records = [
        make_payload("A", "flat", make_flat_body(temperature=24.9), flat_ts),
        make_payload("A", "current", make_current_body(), nested_ts),
        make_payload("A", "forecast", make_forecast_body(), nested_ts),
    ]
    payloads_df = make_df(
        spark, add_row_numbers(records, "payload_id"), schemas.PAYLOADS
    )
    agreement_df = agreement.provider_agreement(build_live_snapshots(payloads_df))
    assert (
        to_sorted_tuples(agreement_df.filter("measure_name = 'avg_temp'"))
        == [("A", "avg_temp", 1, 0.1, 0.1, 0.1)] * n_pairs
    )


def test_split_depends_only_on_station_and_date(spark):
    rows = sort_daily(
        features.assign_split(
            daily(spark, [make_daily_row("ST_A", day) for day in DAYS[:8]])
        )
    ).collect()
    assert [row.bucket for row in rows] == [57, 50, 9, 26, 58, 8, 76, 4]
    assert [row.date_of_record.day for row in rows if row.is_test] == [3, 6, 8]


def test_encoding_uses_code_point_order_and_strict_mode_reports_unseen_label(spark):
    states = ["", "B", "a", "Ａ", "\U0001f327"]
    rows = [make_daily_row("A", DAYS[0], state=state) for state in states] + [
        make_daily_row("A", DAYS[0], state="C", month=None)
    ]
    label_codes = features.fit_encoders(daily(spark, rows))
    encoded_rows = (
        features.apply_encoders(daily(spark, rows), label_codes)
        .orderBy("row_no")
        .collect()
    )
    assert [row.state_code for row in encoded_rows] == [0, 1, 2, 3, 4, None]
    assert [row.accepted for row in encoded_rows] == [True] * 5 + [False]
    with pytest.raises(PySparkException, match="lack the state 'C'"):
        features.apply_encoders(daily(spark, rows), label_codes, strict=True).collect()


def test_metrics_match_hand_computed_values(spark):
    pairs = [
        (0, 0.2),
        (0, 1.5),
        (1, 1),
        (0.5, 2),
        (2, 0.5),
        (5, 4),
        (10, 8),
        (1.5, 3),
        (NAN, 1),
        (1, None),
    ]
    records = [
        {"rainfall": actual, "prediction": predicted, "is_test": True}
        for actual, predicted in pairs
    ]
    scored_df = make_df(spark, records, schemas.SCORED_DAYS)
    regression = metrics.measure(scored_df, metrics.amount_metrics()).first()
    assert (regression.mae, regression.rmse, regression.test_r2) == pytest.approx(
        (1.15, 1.324764, 0.829818)
    )
    assert (regression.n_train, regression.train_r2, regression.gap) == (0, None, None)
    classification = metrics.measure(scored_df, metrics.rain_day_metrics()).first()
    assert (
        classification.tn,
        classification.fp,
        classification.fn,
        classification.tp,
    ) == (2, 2, 1, 3)
    scores = (
        classification.accuracy,
        classification.rain_precision,
        classification.rain_recall,
        classification.f1,
        classification.test_r2,
    )
    assert scores == pytest.approx((0.625, 0.6, 0.75, 2 / 3, -0.5))
