"""Tests that live prediction parses payloads while the model loads, so executors are not idle."""

from threading import Barrier

from rainledger import schemas
from rainledger.models import scoring
from rainledger.plans import live
from tests.records import (
    LANDED_AT,
    make_daily_row,
    make_flat_body,
    add_row_numbers,
    make_payload,
)
from tests.support import to_sorted_tuples


def test_payload_parsing_and_model_loading_run_concurrently(
    table, steady_model, monkeypatch
):
    start_barrier = Barrier(2, timeout=30)

    def with_barrier(func):
        def wait_and_run(*args):
            start_barrier.wait()
            return func(*args)

        return wait_and_run

    monkeypatch.setattr(scoring, "_read_grove", with_barrier(scoring._read_grove))
    monkeypatch.setattr(live, "extract_snapshots", with_barrier(live.extract_snapshots))
    job = live.predict_live(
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
        steady_model,
        table("estimates", schemas.LIVE_ESTIMATES),
        table("rejects", schemas.LIVE_REJECTS),
    )
    assert to_sorted_tuples(
        job.rows.select("station_name", "prediction", "verdict")
    ) == [("A", 2.0, "Rain Expected")]
