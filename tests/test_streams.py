"""Tests that streaming results match batch results regardless of micro-batch boundaries, crashes and restarts."""

from dataclasses import dataclass
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rainledger import schemas
from rainledger.models.ensemble import Forest
from rainledger.operators.metrics import monthly_metrics
from rainledger.plans.feed import get_rollup_table
from rainledger.plans.modelling import score_daily, train_model
from rainledger.queries import AS_OF, streams_sql
from rainledger.sources.dataset import STANDARD_TABLES, Dataset
from rainledger.sources.live import FLAT, parse_live_payloads
from rainledger.sources.partitions import STATION_BUCKET, UnsupportedLayoutError
from rainledger.sources.tables import Table
from rainledger.streaming import archive, feed, live, metrics
from rainledger.streaming.runner import StreamRun
from tests.records import make_archive_payload, make_date_range, add_row_numbers
from tests.support import (
    assert_same_rows,
    make_df,
    write_partitioned_copy,
    run_sql,
    to_sorted_tuples,
)


@dataclass(frozen=True)
class CrashingStreamRunner(StreamRun):
    """Runner that fails after writing its first micro-batch but before Spark commits it, so a restart replays it."""

    def start(self, stream, sink, compacting=None):
        def write_and_crash(batch_df):
            sink(batch_df)
            raise InterruptedError("staged crash")

        return super().start(stream, write_and_crash, compacting)


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


@pytest.fixture
def replay(data, table, tmp_path):
    """Replay a table as three files in ID order, restarting the stream for each and crashing on the second."""

    def replay_table(name, start_stream):
        arrow_table = pq.read_table(data.table(name).path)
        arrow_table = arrow_table.sort_by(arrow_table.column_names[0])
        source = table("landing", STANDARD_TABLES[name])
        rows_per_file = arrow_table.num_rows // 3 + 1
        settings = {
            "checkpoint": str(tmp_path / "checkpoint"),
            "max_files_per_batch": 1,
            "batches_per_compaction": 2,
        }
        (tmp_path / "landing").mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table.slice(part * rows_per_file, rows_per_file),
                tmp_path / "landing" / f"{part}.parquet",
            )
            if part == 1:
                with pytest.raises(StreamingQueryException, match="staged crash"):
                    start_stream(
                        source, CrashingStreamRunner(**settings)
                    ).awaitTermination()
            else:
                start_stream(source, StreamRun(**settings)).awaitTermination()

    return replay_table


def assert_unique_keys(rejects, key):
    ids = [row[key] for row in rejects.read().collect()]
    assert ids
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("partitioned", [False, True])
def test_ingest(data, replay, partitioned):
    target = (
        write_partitioned_copy(data, "daily_fetched", "season")
        if partitioned
        else data.working_copy("daily_fetched")
    )
    quarantine = data.quarantine()
    history = data.table("daily_history")
    last_old_row_no = target.last_row_no()
    replay(
        "archive_payloads",
        lambda source, runner: archive.start_ingest_stream(
            source, history, data.mappings(), target, quarantine, runner
        ),
    )
    assert_same_rows(
        target.read_after(last_old_row_no),
        run_sql(streams_sql.INGEST_STREAM, data.folder),
    )
    assert_unique_keys(quarantine, "payload_id")


def test_moisture_cache(data, replay):
    cache = data.working_copy("moisture_cache")
    quarantine = data.quarantine()
    last_old_row_no = cache.last_row_no()
    replay(
        "archive_payloads",
        lambda source, runner: archive.start_moisture_cache_stream(
            source, cache, quarantine, runner
        ),
    )
    assert_same_rows(
        cache.read_after(last_old_row_no),
        run_sql(streams_sql.MOISTURE_CACHE_STREAM, data.folder),
    )


def test_out_of_order_payload_for_cached_day_is_quarantined(spark, table, tmp_path):
    days = make_date_range(date(2024, 6, 1), 3)
    responses = [
        (days[:2], 10),
        (days[1:], 20),
        (days[1:], 30),
        ([date(2024, 7, 1)], 40),
    ]
    records = [
        make_archive_payload(
            "A", "moisture", dates, dew_point_2m=[value] * 2 * len(dates)
        )
        for dates, value in responses
    ]
    records = add_row_numbers(records, "payload_id")
    landing = table("landing", schemas.PAYLOADS)
    quarantine = table("quarantine", schemas.QUARANTINE)
    cache = Table(
        spark, str(tmp_path / "cache"), schemas.MOISTURE_CACHE, [STATION_BUCKET]
    )

    for batch in (records[1::2], records[::2]):
        landing.append(make_df(spark, batch, schemas.PAYLOADS))
        archive.start_moisture_cache_stream(
            landing, cache, quarantine, StreamRun(str(tmp_path / "run"))
        ).awaitTermination()

    assert [
        row.dew_point for row in cache.read().orderBy("date_of_record").collect()
    ] == [10, 20, 20, 40]
    assert to_sorted_tuples(quarantine.read().select("payload_id", "status")) == [
        (1, archive.OUT_OF_ORDER)
    ]


def test_metrics_stream_reads_appends_across_restarts_and_rejects_overwritten_source(
    spark, data
):
    daily_df = data.read("daily_enriched")
    model_path = data.scratch("model")
    train_model(daily_df, model_path, learner=Forest(n_trees=1))
    scored_table = data.output("scored", schemas.SCORED_DAYS)
    metrics_table = metrics.get_metrics_table(spark, data.scratch("metrics"))
    runner = StreamRun(data.scratch("checkpoint"))

    for batch_df in (daily_df.filter("row_no < 300"), daily_df):
        score_daily(batch_df, model_path, "forest", scored_table, append=True)
        metrics.start_metrics_stream(
            scored_table, metrics_table, runner
        ).awaitTermination()

    assert_same_rows(
        metrics_table.read(),
        monthly_metrics(score_daily(daily_df, model_path, "forest", scored_table).rows),
    )
    with pytest.raises(UnsupportedLayoutError, match="versions"):
        metrics.start_metrics_stream(scored_table, metrics_table, runner)


def test_nested_snapshot_pairs_partial_payloads_across_restarts(spark, data, replay):
    polls = live.get_polls_table(spark, data.scratch("polls"))
    rejects = data.rejects()
    replay(
        "live_payloads",
        lambda source, runner: live.start_nested_snapshot_stream(
            source, polls, rejects, runner
        ),
    )
    expected = run_sql(streams_sql.NESTED_SNAPSHOT_STREAM, data.folder)
    assert_same_rows(polls.read().select(*expected.column_names), expected)
    assert_unique_keys(rejects, "payload_id")


def test_daily_rollup(spark, data, replay):
    rollup = get_rollup_table(spark, data.scratch("rollup"))
    accepted_table, late_table = (
        data.output(name, schemas.HOURLY_READINGS) for name in ("accepted", "too_late")
    )
    replay(
        "hourly_readings",
        lambda source, runner: feed.start_daily_rollup_stream(
            source, rollup, accepted_table, late_table, runner
        ),
    )
    assert_same_rows(
        rollup.read(), run_sql(streams_sql.DAILY_ROLLUP_STREAM, data.folder)
    )
    late_ids_sql = "SELECT DISTINCT reading_id FROM hourly_readings WHERE received_at > local_time + INTERVAL 7 DAY"
    assert_same_rows(
        late_table.read().select("reading_id"), run_sql(late_ids_sql, data.folder)
    )


def test_station_freshness(spark, data, replay):
    freshness = feed.get_freshness_table(spark, data.scratch("freshness"))
    replay(
        "hourly_readings",
        lambda source, runner: feed.start_station_freshness_stream(
            source, freshness, runner
        ),
    )
    actual_df = feed.with_days_behind(freshness.read(), AS_OF)
    assert_same_rows(
        actual_df, run_sql(streams_sql.STATION_FRESHNESS_STREAM, data.folder)
    )


def test_monthly_metrics(spark, data, replay):
    metrics_table = metrics.get_metrics_table(spark, data.scratch("metrics"))
    replay(
        "scored_days",
        lambda source, runner: metrics.start_metrics_stream(
            source, metrics_table, runner
        ),
    )
    assert_same_rows(
        metrics_table.read(), run_sql(streams_sql.METRICS_STREAM, data.folder)
    )


def test_every_flat_payload_is_scored_or_rejected_exactly_once(data, replay):
    model_path = data.scratch("model")
    locations = data.table("live_locations")
    model = train_model(
        data.read("daily_enriched"), model_path, learner=Forest(n_trees=2)
    )
    estimates = data.output("estimates", schemas.LIVE_ESTIMATES)
    rejects = data.rejects()

    replay(
        "live_payloads",
        lambda source, runner: live.start_scoring_stream(
            source, locations, model_path, estimates, rejects, runner
        ),
    )

    batch_scored_df = model.score_live(
        parse_live_payloads(data.read("live_payloads").distinct(), [FLAT]),
        locations.read(),
    )
    assert_same_rows(
        estimates.read(),
        batch_scored_df.filter("usable AND reason IS NULL").select(
            *estimates.schema.names
        ),
    )
    processed_ids_df = (
        estimates.read().select("payload_id").union(rejects.read().select("payload_id"))
    )
    flat_ids = run_sql(
        "SELECT DISTINCT payload_id FROM live_payloads WHERE kind = 'flat'", data.folder
    )
    assert_same_rows(processed_ids_df, flat_ids)
    reasons = {row.reason for row in rejects.read().collect()}
    assert reasons == {
        "unusable_payload",
        "unknown_place",
        "missing_attribute",
        "unseen_label",
    }
