"""Tests that the live scoring stream avoids redundant model inference."""

from rainledger import schemas
from rainledger.models.ensemble import Ensemble
from rainledger.streaming.live import start_scoring_stream
from rainledger.streaming.runner import StreamRun
from tests.records import (
    LANDED_AT,
    make_daily_row,
    make_flat_body,
    add_row_numbers,
    make_payload,
)
from tests.support import to_sorted_tuples


def test_payloads_are_deduplicated_before_scoring(
    spark, table, steady_model, tmp_path, monkeypatch
):
    original_predict = Ensemble.predict
    n_scored = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_scored.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        Ensemble,
        "predict",
        lambda self, df: original_predict(self, df.mapInArrow(count_rows, df.schema)),
    )
    unique_payloads = add_row_numbers(
        [
            make_payload("A", "flat", body)
            for body in (make_flat_body(), make_flat_body(26.0), None)
        ],
        "payload_id",
    )
    payloads = table("payloads", schemas.PAYLOADS, unique_payloads * 50)
    locations = table(
        "locations", schemas.LIVE_LOCATIONS, [make_daily_row("A", LANDED_AT.date())]
    )
    estimates = table("estimates", schemas.LIVE_ESTIMATES)
    rejects = table("rejects", schemas.LIVE_REJECTS)
    runner = StreamRun(str(tmp_path / "checkpoint"))

    start_scoring_stream(
        payloads, locations, steady_model, estimates, rejects, runner
    ).awaitTermination()

    assert n_scored.value == len(unique_payloads)
    assert to_sorted_tuples(
        estimates.read().select("payload_id", "avg_temp", "prediction")
    ) == [(1, 25.0, 2.0), (2, 26.0, 2.0)]
    assert to_sorted_tuples(rejects.read().select("payload_id", "reason")) == [
        (3, "unusable_payload")
    ]
