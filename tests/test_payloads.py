from datetime import date, datetime

from rainledger.operators.rollup import (
    select_first_payload_per_day,
    aggregate_payloads_by_day,
)
from rainledger.schemas import LIVE_READINGS, PAYLOADS
from rainledger.sources import archive, live
from tests.awkward import INVALID_WEATHER_CASES, UNUSABLE_LIVE_CASES
from tests.records import (
    make_archive_payload,
    make_current_body,
    make_date_range,
    make_flat_body,
    make_forecast_body,
    add_row_numbers,
    make_payload,
)
from tests.support import make_df, to_sorted_tuples

DAY = date(2024, 3, 10)


def landed(spark, records, copies=1):
    return make_df(spark, add_row_numbers(records, "payload_id") * copies, PAYLOADS)


def test_invalid_payloads_have_expected_status(spark):
    payloads_df = landed(
        spark,
        [make_payload("A", "weather", body) for body, _ in INVALID_WEATHER_CASES],
        copies=2,
    )
    rows = archive.get_payload_statuses(payloads_df).orderBy("payload_id").collect()
    assert [(row.body, row.status) for row in rows] == INVALID_WEATHER_CASES
    assert {(row.n_landed, row.n_hours) for row in rows} == {(2, None)}


def test_flatten_preserves_duplicate_hours_and_nulls(spark):
    hourly_values = {"relative_humidity_2m": [55, None], "precipitation": [9, 9]}
    record = make_archive_payload("A", "moisture", [DAY], hours=[2, 2], **hourly_values)
    hourly_df = archive.flatten_hourly(
        archive.parse_archive(
            archive.dedupe_payloads(landed(spark, [record], copies=2))
        )
    )
    observed_at = datetime(2024, 3, 10, 2)
    assert to_sorted_tuples(hourly_df) == [
        (1, 0, "A", observed_at, None, None, None, None, 55.0, 1.0),
        (1, 1, "A", observed_at, None, None, None, None, None, 1.0),
    ]


def test_daily_rollup_uses_only_lowest_valid_payload_id_and_ignores_duplicates(spark):
    day1, day2 = make_date_range(DAY, 2)
    records = [
        make_archive_payload("A", "weather", [day1], precipitation=[50, "n/a"]),
        make_archive_payload(
            "A", "weather", [day1], precipitation=[0.4, 0.6], pressure_msl=[None, None]
        ),
        make_archive_payload(
            "A", "weather", [day1, day2], precipitation=[7, 7, None, None]
        ),
    ]
    daily_df = select_first_payload_per_day(
        aggregate_payloads_by_day(
            landed(spark, records, copies=3).repartition(4), "weather"
        )
    )
    assert to_sorted_tuples(
        daily_df.select("date_of_record", "air_pressure", "rainfall")
    ) == [(day1, None, 1.0), (day2, 1.0, 0.0)]


def test_ten_year_payload_is_fully_parsed(spark):
    record = make_archive_payload(
        "A", "weather", make_date_range(date(2015, 1, 1), 3653), hours=range(24)
    )
    daily_df = select_first_payload_per_day(
        aggregate_payloads_by_day(landed(spark, [record]), "weather")
    )
    assert to_sorted_tuples(daily_df.groupBy("rainfall").count()) == [(24.0, 3653)]


def test_malformed_live_payloads_are_marked_unusable(spark):
    parsed_df = live.parse_live_payloads(
        landed(
            spark, [make_payload("A", kind, body) for kind, body in UNUSABLE_LIVE_CASES]
        )
    )
    assert [row.usable for row in parsed_df.collect()] == [False] * len(
        UNUSABLE_LIVE_CASES
    )


def test_providers_produce_same_snapshot_from_first_usable_responses(spark):
    responses = [
        ("flat", make_flat_body(temperature="warm")),
        ("flat", make_flat_body(highs=[30.0, "n/a"])),
        ("flat", make_flat_body(temperature=99)),
        ("forecast", make_forecast_body(later=["n/a"])),
        ("forecast", make_forecast_body(high=99)),
        ("current", make_current_body()),
        ("current", make_current_body(temperature=99)),
    ]
    records = [make_payload("A", kind, body) for kind, body in responses] + [
        make_payload("Half", "current", make_current_body())
    ]
    snapshots_df = live.build_live_snapshots(landed(spark, records, copies=2))
    readings = (25.0, 20.0, 30.0, 60.0, 15.0, 8.0, 1010.1)
    assert to_sorted_tuples(snapshots_df.select("provider", *LIVE_READINGS)) == [
        ("flat", *readings),
        ("nested", *readings),
    ]


def test_duplicate_json_key_in_later_array_element_is_ignored(spark):
    later_element = {"first": 1, "second": 2}
    responses = {
        "flat": make_flat_body(highs=[30.0, later_element]),
        "forecast": make_forecast_body(later=[later_element]),
    }
    records = [
        make_payload("A", kind, body.replace("second", "first"))
        for kind, body in responses.items()
    ]
    assert (
        to_sorted_tuples(
            live.parse_live_payloads(landed(spark, records)).select(
                "usable", "max_temp"
            )
        )
        == [(True, 30.0)] * 2
    )
