"""Tests that live verification aggregates only days with an estimate, using all readings for those days."""

from datetime import timedelta
from unittest.mock import Mock

from rainledger import schemas
from rainledger.plans import live
from tests.records import (
    LANDED_AT,
    make_daily_row,
    make_flat_body,
    add_row_numbers,
    make_payload,
    make_reading,
)
from tests.support import to_sorted_tuples


def test_days_without_estimates_are_dropped_before_rollup(
    table, steady_model, monkeypatch
):
    timestamps = [LANDED_AT + timedelta(hours=offset) for offset in range(-240, 240)]
    readings = [
        make_reading(station, timestamp, precipitation=0.5)
        for station in "AB"
        for timestamp in timestamps
    ]
    readings.append(make_reading("A", LANDED_AT, timedelta(days=30), precipitation=3.5))
    monkeypatch.setattr(
        live, "daily_readings", rollup_spy := Mock(wraps=live.daily_readings)
    )

    job = live.verify_live(
        table(
            "payloads",
            schemas.PAYLOADS,
            add_row_numbers(
                [make_payload("A", "flat", make_flat_body())], "payload_id"
            ),
        ),
        table(
            "locations", schemas.LIVE_LOCATIONS, [make_daily_row("A", LANDED_AT.date())]
        ),
        table("feed", schemas.HOURLY_READINGS, add_row_numbers(readings, "reading_id")),
        steady_model,
        table("verified", schemas.VERIFIED_ESTIMATES),
        table("rejects", schemas.LIVE_REJECTS),
    )

    assert to_sorted_tuples(
        job.rows.select("n_values", "rainfall", "error_mm", "outcome")
    ) == [(24, 15.0, -13.0, "tp")]
    assert rollup_spy.call_args.args[0].count() < len(readings) / 8
