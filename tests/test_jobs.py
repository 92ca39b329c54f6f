"""Tests for the data that batch jobs write, including after interruptions and reruns."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rainledger import schemas
from rainledger.plans import building, feed, upkeep
from rainledger.plans.archive import Archive, Waves, append_stations, validate_payloads
from rainledger.queries import building_sql
from rainledger.queries.building import get_landed_archive
from rainledger.sources.dataset import Dataset
from tests.records import (
    make_archive_payload,
    make_daily_row,
    make_date_range,
    add_row_numbers,
    make_payload,
    make_reading,
)
from tests.support import (
    disable_coalescing_and_broadcast,
    assert_same_rows,
    make_df,
    mappings,
    write_partitioned_copy,
    run_sql,
    session_settings,
    to_sorted_tuples,
)

DAYS = make_date_range(date(2024, 6, 1), 6)
STATIONS = list("ABCDE")


@pytest.fixture
def history(table):
    rows = [
        make_daily_row(name, day, rainfall=7.0)
        for name in ["Unlisted", "Unlucky", *STATIONS]
        for day in DAYS[2::-2]
    ]
    return table(
        "history",
        schemas.DAILY_HISTORY,
        add_row_numbers([*rows, make_daily_row("A", DAYS[0], rainfall=99.0)]),
    )


@pytest.fixture
def accepted(spark):
    return mappings(spark, "Unlucky", *STATIONS)


@pytest.fixture
def archive(table):
    kinds = ("weather", "moisture")
    records = [
        make_archive_payload(name, kind, DAYS)
        for name in ["Unlisted", *STATIONS]
        for kind in kinds
    ]
    # A deliberately truncated response.
    records.append(make_payload("Unlucky", "weather", '{"hourly": {'))
    payloads = table(
        "payloads", schemas.PAYLOADS, add_row_numbers(records, "payload_id") * 2
    )
    return Archive(payloads.read(), table("quarantine", schemas.QUARANTINE))


def count_rows_per_station(df):
    return dict(df.groupBy("station_name").count().collect())


def read_rows_per_file(table):
    return [
        pq.read_table(file).to_pylist()
        for file in sorted(Path(table.current_path()).glob("*.parquet"))
    ]


def list_stations_across_files(table):
    """Return sorted station names, repeated once for each file that contains the station."""
    return sorted(
        name
        for rows in read_rows_per_file(table)
        for name in {row["station_name"] for row in rows}
    )


@pytest.mark.parametrize("name", ["built", "built.csv"])
def test_build_creates_table_and_is_idempotent(history, accepted, archive, table, name):
    built = table(name, schemas.DAILY_FETCHED)
    first_run = building.build_daily(
        history, accepted, archive, built, start=DAYS[1], end=DAYS[4]
    )
    assert tuple(first_run.rows.columns) == schemas.DAILY_COLUMNS
    assert count_rows_per_station(first_run.rows) == dict.fromkeys(STATIONS, 4)

    rerun = building.build_daily(history, accepted, archive, built)
    assert rerun.rows.count() == 0
    assert rerun.report().select("n_rows", "n_stations").first() == (20, 5)
    assert to_sorted_tuples(
        archive.quarantine.read().select("station_name", "status")
    ) == [("Unlucky", "bad_json")]


def test_interrupted_build_resumes_with_remaining_stations(
    spark, history, accepted, archive, table
):
    built = table("built", schemas.DAILY_FETCHED)
    with disable_coalescing_and_broadcast(spark):
        building.build_daily(
            history, accepted, archive, built, waves=Waves(count=3, stop_after=1)
        )
        first_run_counts = count_rows_per_station(built.read())
        resumed_run = building.build_daily(
            history, accepted, archive, built, waves=Waves(count=2)
        )

    assert first_run_counts == {"A": 6, "D": 6}
    assert count_rows_per_station(resumed_run.rows) == {"B": 6, "C": 6, "E": 6}
    assert list_stations_across_files(built) == STATIONS
    assert built.read().select("row_no").distinct().count() == 30


def test_station_stays_in_one_file_when_aqe_switches_to_broadcast_join(
    spark, archive, table
):
    def make_station_rows(n_rows):
        name = F.get(F.lit(STATIONS), (F.col("id") % len(STATIONS)).cast("int"))
        return spark.range(n_rows, numPartitions=4).select(
            name.alias("station_name"), F.rand(1).alias("rainfall")
        )

    def build_joined_rows(*_):
        return (
            make_station_rows(5000)
            .join(stations_df, "station_name")
            .withColumn("date_of_record", F.lit(DAYS[0]))
        )

    stations_df = make_station_rows(len(STATIONS)).drop("rainfall")
    schema = schemas.struct_of(
        row_no=schemas.LONG, station_name=schemas.STRING, rainfall=schemas.DOUBLE
    )
    output = table("output", schema)
    with disable_coalescing_and_broadcast(spark), session_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"}
    ):
        append_stations(
            output, stations_df, archive, "weather", build_joined_rows, Waves()
        )
    assert list_stations_across_files(output) == STATIONS


def test_enrichment_fills_cache_once_and_leaves_base_table_unchanged(archive, table):
    base_rows = add_row_numbers(
        make_daily_row(name, day)
        for name in ("A", "B", "Unheard")
        for day in (DAYS[1], DAYS[3], DAYS[3])
    )
    built = table("built", schemas.DAILY_FETCHED, base_rows)
    cache = table(
        "cache", schemas.MOISTURE_CACHE, add_row_numbers([make_daily_row("A", DAYS[1])])
    )
    enriched = table("enriched", schemas.DAILY_ENRICHED)
    base_before = read_rows_per_file(built)

    first_run = building.enrich_daily(built, cache, archive, enriched)
    assert to_sorted_tuples(first_run.report()) == [(9, 4, 3, 1, 1, 1)]
    rerun = building.enrich_daily(built, cache, archive, enriched)

    assert to_sorted_tuples(rerun.report()) == [(9, 4, 3, 2, 0, 1)]
    assert to_sorted_tuples(enriched.read()) == to_sorted_tuples(first_run.rows)
    assert count_rows_per_station(cache.read()) == {"A": 1, "B": 3}
    assert read_rows_per_file(built) == base_before


def test_enrichment_fails_without_moisture_data(archive, table):
    built = table(
        "built",
        schemas.DAILY_FETCHED,
        add_row_numbers([make_daily_row("Unheard", DAYS[0])]),
    )
    enriched = table("enriched", schemas.DAILY_ENRICHED)
    with pytest.raises(building.NoMoistureDataError):
        building.enrich_daily(
            built, table("cache", schemas.MOISTURE_CACHE), archive, enriched
        )
    assert not enriched.exists()


def test_top_up_only_extends_history_and_skips_publish_without_new_days(
    spark, history, accepted, archive
):
    original_rows = to_sorted_tuples(history.read())
    noop_job = upkeep.top_up_daily(history, accepted, archive, as_of=DAYS[5])
    assert to_sorted_tuples(noop_job.report()) == [(1, DAYS[5], 15, 0, 0, 0, 15, False)]
    assert (noop_job.rows.count(), history.current_path()) == (14, history.path)

    with disable_coalescing_and_broadcast(spark):
        job = upkeep.top_up_daily(history, accepted, archive, as_of=DAYS[5], lag_days=1)
    assert to_sorted_tuples(job.report()) == [(1, DAYS[5], 15, 10, 5, 1, 24, True)]
    assert to_sorted_tuples(history.read_backup()) == original_rows
    stored_rows = [row for rows in read_rows_per_file(history) for row in rows]
    days = [
        (row["station_name"], row["date_of_record"].day, row["rainfall"])
        for row in stored_rows
    ]
    assert days == sorted(days)
    assert days[:4] == [("A", 1, 7.0), ("A", 3, 7.0), ("A", 4, 2.0), ("A", 5, 2.0)]
    assert len({row["row_no"] for row in stored_rows}) == 24

    published_path = history.current_path()
    upkeep.top_up_daily(history, accepted, archive, as_of=DAYS[5], lag_days=1)
    assert history.current_path() == published_path


def test_appends_to_partitioned_tables_match_reference_and_are_idempotent(
    spark, awkward
):
    dataset = Dataset(spark, awkward)
    built = write_partitioned_copy(dataset, "daily_fetched", "season")
    cache = write_partitioned_copy(dataset, "moisture_cache", "date_of_record")

    def build():
        return building.build_daily(
            dataset.table("daily_history"),
            dataset.mappings(),
            get_landed_archive(dataset),
            built,
        ).rows

    def fill_cache():
        return building.fill_moisture_cache(
            dataset.table("daily_fetched"), cache, get_landed_archive(dataset)
        ).rows

    for job, sql in (
        (build, building_sql.BUILD_DAILY),
        (fill_cache, building_sql.FILL_MOISTURE_CACHE),
    ):
        assert_same_rows(job(), run_sql(sql, awkward))
        assert job().isEmpty()


def test_audit_distinguishes_wrong_mapping_from_no_new_data(
    spark, history, accepted, archive, table
):
    built = table(
        "built", schemas.DAILY_FETCHED, add_row_numbers([make_daily_row("A", DAYS[0])])
    )
    audit = (
        building.build_daily(history, accepted, archive, built).audit().first().asDict()
    )
    expected_counts = {
        "n_found": 7,
        "n_rejected": 1,
        "n_done": 1,
        "n_added": 4,
        "n_pending": 1,
    }
    assert audit == {"mapped_stations": 6, "mapped_states": 1, **expected_counts}

    noop_job = upkeep.top_up_daily(
        history, mappings(spark, "Nobody"), archive, as_of=DAYS[5], lag_days=0
    )
    assert to_sorted_tuples(noop_job.audit()) == [(1, 1, 7, 7, 0, 0, 0)]
    assert {row[1:] for row in noop_job.stations().collect()} == {("unknown_name", 0)}


def test_gap_fill_is_idempotent_and_fills_only_interior_gaps(
    history, accepted, archive
):
    original_rows = to_sorted_tuples(history.read())
    job = upkeep.fill_record_gaps(history, accepted, archive)
    assert to_sorted_tuples(job.rows.filter("is_new").select(*schemas.DAY_KEY)) == [
        (name, DAYS[1]) for name in STATIONS
    ]
    assert to_sorted_tuples(job.report()) == [(15, 5, 5, 1, 19, True, 2)]
    assert to_sorted_tuples(history.read_backup()) == original_rows
    days = [
        (row["station_name"], row["date_of_record"])
        for rows in read_rows_per_file(history)
        for row in rows
    ]
    assert days == sorted(days)

    published_path = history.current_path()
    assert to_sorted_tuples(
        upkeep.fill_record_gaps(history, accepted, archive).report()
    ) == [(19, 0, 0, 0, 19, False, 2)]
    assert (history.current_path(), archive.quarantine.read().count()) == (
        published_path,
        1,
    )


def test_merge_is_idempotent(history, table):
    batch = table(
        "built",
        schemas.DAILY_FETCHED,
        add_row_numbers(make_daily_row("A", day) for day in DAYS),
    )
    assert upkeep.merge_into(history, batch).report().first().inserted_rows == 4
    assert upkeep.merge_into(history, batch).report().first().inserted_rows == 0
    assert to_sorted_tuples(history.read()) == to_sorted_tuples(history.read_backup())


def test_validation_quarantines_each_invalid_payload_once_with_its_body(archive):
    for _ in range(2):
        report_df = validate_payloads(archive).report()
    assert to_sorted_tuples(report_df) == [
        ("moisture", "sound", 6),
        ("weather", "bad_json", 1),
        ("weather", "sound", 6),
    ]
    assert to_sorted_tuples(archive.quarantine.read()) == [
        (13, "Unlucky", "weather", "bad_json", '{"hourly": {')
    ]


def test_repeated_upsert_does_not_double_count_rainfall(spark, tmp_path):
    day_hours = [(1, 0), (2, 0), (1, 1), (2, 0), (3, 0)]
    records = add_row_numbers(
        [
            make_reading("A", datetime(2024, 6, *day_hour), precipitation=1.5)
            for day_hour in day_hours
        ],
        "reading_id",
    )
    early_df, late_df = (
        make_df(spark, batch, schemas.HOURLY_READINGS)
        for batch in (records[:2], records[2:])
    )
    rollup = feed.get_rollup_table(spark, str(tmp_path), ["rainfall"])
    feed.upsert_days(rollup, early_df, early_df)

    def upsert_late_readings():
        return [
            row[2:]
            for row in to_sorted_tuples(
                feed.upsert_days(rollup, early_df.union(late_df), late_df).rows
            )
        ]

    assert upsert_late_readings() == [
        (3.0, "updated"),
        (1.5, "unchanged"),
        (1.5, "inserted"),
    ]
    assert upsert_late_readings() == [
        (3.0, "unchanged"),
        (1.5, "unchanged"),
        (1.5, "unchanged"),
    ]
