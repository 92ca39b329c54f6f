from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rainledger.plans.transfer import copy_table, import_files
from rainledger.schemas import (
    DAILY_HISTORY,
    DOUBLE,
    HOURLY_READINGS,
    LONG,
    MAPPING,
    MOISTURE_CACHE,
    STRING,
    struct_of,
)
from rainledger.sources.partitions import STATION_BUCKET, UnsupportedLayoutError
from rainledger.sources.storage import get_checkpoint_dir
from rainledger.sources.tables import (
    SPLIT_CSV_CONFIG_KEY,
    KeyedTable,
    Table,
    get_completed_stations,
    read_mapping,
)
from tests.records import NAN, make_daily_row, add_row_numbers, make_reading
from tests.support import make_arrow_table, make_df, session_settings, to_sorted_tuples

SAMPLE_SCHEMA = struct_of(row_no=LONG, station_name=STRING, rainfall=DOUBLE)
JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)


def notes(spark, *names, rainfall=1.0):
    return make_df(
        spark,
        [{"station_name": name, "rainfall": rainfall} for name in names],
        SAMPLE_SCHEMA,
    ).drop("row_no")


def collect_station_names(df):
    return [row.station_name for row in df.orderBy("row_no").collect()]


def test_csv_round_trip_preserves_values(spark, table):
    texts = [
        'a,"b"',
        " padded\t",
        " ",
        "line\nbreak",
        "a\r\nb",
        "\r",
        "back\\slash\\",
        '"',
        '""',
        "#hash",
        "\\N",
    ]
    texts += [
        "null",
        "NaN",
        "1.0",
        "station_name",
        "Côte",
        "﻿mark",
        "nul\x00byte",
        "\U0001f327",
        "x" * 50_000,
    ]
    numbers = [0.1 + 0.2, 1e-300, -1.5e300, 5e-324]
    records = [make_daily_row(text, date(1500, 3, 1), month=text) for text in texts]
    records += [
        make_daily_row("A", date(2024, 2, 29), rainfall=number) for number in numbers
    ]
    original_df = make_df(spark, add_row_numbers(records), DAILY_HISTORY)
    assert to_sorted_tuples(
        table("daily.csv", DAILY_HISTORY).publish(original_df.repartition(5))
    ) == to_sorted_tuples(original_df)


def test_csv_round_trip_preserves_microseconds(spark, table):
    original_df = make_df(
        spark,
        [make_reading("A", datetime(2024, 3, 10, 2, 30, 0, 7), reading_id=1)],
        HOURLY_READINGS,
    )
    assert to_sorted_tuples(
        table("feed.csv", HOURLY_READINGS).publish(original_df)
    ) == to_sorted_tuples(original_df)


def test_csv_writes_missing_values_as_empty_fields(spark, table):
    export = table("notes.csv", SAMPLE_SCHEMA)
    published_df = export.publish(
        make_df(
            spark, [{"row_no": 1, "station_name": "", "rainfall": NAN}], SAMPLE_SCHEMA
        ).coalesce(1)
    )
    assert to_sorted_tuples(published_df) == [(1, None, None)]
    assert [file.read_text() for file in Path(export.current_path()).glob("*.csv")] == [
        "row_no,station_name,rainfall\n1,,\n"
    ]


# These files are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "text",
    [
        "row_no,rainfall,station_name\n1,2,3\n",
        "row_no,station_name\n1,A\n",
        "row_no,station_name,rainfall\n1,A,wet\n",
        "row_no,station_name,rainfall\n1,A\n",
        "row_no,station_name,rainfall\n1,A,2.0,extra\n",
    ],
)
def test_csv_read_fails_on_wrong_header_or_malformed_line(table, tmp_path, text):
    (tmp_path / "notes.csv").write_text(text)
    with pytest.raises(JOB_EXCEPTIONS):
        table("notes.csv", SAMPLE_SCHEMA).read().collect()


@pytest.mark.parametrize("name", ["notes", "notes.csv"])
def test_append_preserves_order_and_publish_replaces_rows(spark, table, name):
    target = table(name, SAMPLE_SCHEMA)
    for batch in (["A", "B"], [], ["C"]):
        target.append(notes(spark, *batch))
    assert collect_station_names(target.read()) == ["A", "B", "C"]

    target.publish(target.read().filter("station_name != 'B'"))
    target.append(notes(spark, "D"))
    assert collect_station_names(target.read()) == ["A", "C", "D"]
    assert collect_station_names(target.read_backup()) == ["A", "B", "C"]
    with pytest.raises(FileNotFoundError):
        target.read_backup(2)


def test_failed_publish_leaves_current_version_unchanged(spark, table):
    target = table("notes", SAMPLE_SCHEMA)
    target.publish(notes(spark, "old"))
    failing_predicate = F.assert_true(F.col("station_name") == "A").isNull()
    with pytest.raises(JOB_EXCEPTIONS):
        target.publish(notes(spark, "A", "B").repartition(2).filter(failing_predicate))
    with pytest.raises(InterruptedError), target.location.new_version() as version:
        notes(spark, "never published").write.parquet(version.path)
        raise InterruptedError
    assert collect_station_names(target.read()) == ["old"]

    snapshot_df = target.read()
    target.publish(notes(spark, "new"))
    assert [
        collect_station_names(df)
        for df in (snapshot_df, target.read_backup(), target.read())
    ] == [["old"], ["old"], ["new"]]


def test_append_ignores_uncommitted_files_from_killed_append(spark, table, tmp_path):
    orphaned_task_dir = tmp_path / "notes" / "_temporary" / "0" / "task_1_0001_m_000000"
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table([{"row_no": 1, "station_name": "A"}], SAMPLE_SCHEMA),
        orphaned_task_dir / "part-killed.parquet",
    )
    target = table("notes", SAMPLE_SCHEMA)
    target.append_new(notes(spark, "A"), ["station_name"])
    assert collect_station_names(target.read()) == ["A"]


def test_missing_table_has_no_completed_stations_and_raises_on_read(table, tmp_path):
    (tmp_path / "notes" / "_temporary").mkdir(parents=True)
    missing_table = table("notes", SAMPLE_SCHEMA)
    assert get_completed_stations(missing_table).count() == 0
    with pytest.raises(FileNotFoundError):
        missing_table.read()


def test_parquet_missing_schema_columns_is_rejected(table):
    table("notes", struct_of(station_name=STRING), [{"station_name": "A"}])
    with pytest.raises(ValueError, match="row_no, rainfall"):
        table("notes", SAMPLE_SCHEMA).check_columns()


def test_last_row_no_updates_after_append_and_publish(spark, table):
    target = table("notes", SAMPLE_SCHEMA, [{"row_no": 50}])
    assert target.last_row_no() == 50
    target.append(make_df(spark, [{"row_no": 70}], SAMPLE_SCHEMA))
    assert target.last_row_no() == 70
    target.publish(make_df(spark, [{"row_no": 3}], SAMPLE_SCHEMA))
    assert target.last_row_no() == 3


def test_append_new_is_idempotent(spark, table):
    target = table("notes", SAMPLE_SCHEMA)
    for batch in (["B", "D"], ["B", "D"], ["A", "B", "C"], []):
        target.append_new(notes(spark, *batch), ["station_name"])
    assert sorted(collect_station_names(target.read())) == ["A", "B", "C", "D"]


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        struct_of(station_name=STRING, rainfall=DOUBLE),
        ["station_name"],
    )
    keyed_table.upsert(notes(spark, "A", "B", "C"))
    keyed_table.upsert(notes(spark, "B", rainfall=None))
    keyed_table.compact()
    keyed_table.upsert(notes(spark, "C", rainfall=3.0))
    assert to_sorted_tuples(keyed_table.read()) == [("A", 1.0), ("B", None), ("C", 3.0)]
    assert keyed_table.log.read().count() == 4


def test_mapping_file_requires_only_original_column(table, tmp_path):
    (tmp_path / "states.csv").write_text("Number,Original\n0,S1\n1,007\n0,S1\n")
    assert to_sorted_tuples(read_mapping(table("states.csv", MAPPING))) == [
        ("007",),
        ("S1",),
    ]


def test_imported_rows_are_numbered_in_file_order_and_can_be_exported(table, tmp_path):
    (tmp_path / "given.csv").mkdir()
    for file_name, names in {"1.csv": "Z", "2.csv": "YAX"}.items():
        lines = [
            "date_of_record,station_name,humidity,dew_point",
            *[f"2024-01-01,{name},50.0," for name in names],
        ]
        (tmp_path / "given.csv" / file_name).write_text("\r\n".join(lines))
    cache = table("cache", MOISTURE_CACHE)
    export = table("export.csv", MOISTURE_CACHE)
    assert collect_station_names(
        import_files(str(tmp_path / "given.csv"), cache).rows
    ) == list("ZYAX")

    copy_table(cache, export)
    assert collect_station_names(copy_table(cache, export, append=True).rows) == list(
        "ZYAX" * 2
    )


def test_upserts_are_numbered_sequentially_regardless_of_partition_count(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        struct_of(station_name=STRING, rainfall=DOUBLE),
        ["station_name"],
    )
    for _ in range(2):
        keyed_table.upsert(notes(spark, *"ABCDEFGH").repartition(8))
    assert keyed_table.log.last_row_no() == 2


def test_micro_batch_appends_keep_row_numbers_unique_and_small(spark, table):
    target = table("notes", SAMPLE_SCHEMA)
    for names in ("ABCDEFGH", "IJKLMNOP"):
        target.append_new(notes(spark, *names).repartition(8), ["station_name"])
    assert target.read().select("row_no").distinct().count() == 16
    assert target.last_row_no() < 2**30


@pytest.mark.parametrize("name", ["notes", "notes.csv"])
@pytest.mark.parametrize("layout", [["rainfall", "station_name"], [STATION_BUCKET]])
def test_append_and_publish_preserve_partition_layout(
    spark, table, tmp_path, name, layout
):
    Table(spark, str(tmp_path / name), SAMPLE_SCHEMA, partition_by=layout).append(
        notes(spark, "A/[1]", None)
    )
    target = table(name, SAMPLE_SCHEMA)
    target.append(notes(spark, "B", rainfall=2.0))
    target.append_new(notes(spark, "A/[1]", "C"), ["station_name"])
    assert target.read().columns == SAMPLE_SCHEMA.names

    target.publish(target.read().filter("rainfall = 1"))
    target.append(notes(spark, "D"))
    assert target.partition_columns() == layout
    assert collect_station_names(target.read()) == ["A/[1]", None, "C", "D"]
    assert collect_station_names(target.read_backup()) == ["A/[1]", None, "B", "C"]
    assert target.publish(notes(spark)).isEmpty()
    target.check_columns()


def test_append_rejects_layouts_that_would_lose_rows(spark, table, tmp_path):
    single_row_df = make_df(spark, [{"row_no": 1, "station_name": "A"}], SAMPLE_SCHEMA)
    single_row_df.withColumn("year", F.lit(2024)).write.parquet(
        str(tmp_path / "foreign"), partitionBy="year"
    )
    mixed_layout_table = table("mixed", SAMPLE_SCHEMA, [{"row_no": 2}])
    single_row_df.write.parquet(mixed_layout_table.path, "append", "station_name")
    for target in (table("foreign", SAMPLE_SCHEMA), mixed_layout_table):
        with pytest.raises(UnsupportedLayoutError):
            target.append(notes(spark, "B"))


def test_station_lookup_prunes_partitions_and_filters_rows_without_shuffle(
    spark, tmp_path
):
    all_stations_df = notes(
        spark, *[f"Gauge {index}" for index in range(20)] * 2
    ).coalesce(1)
    for name, layout in {"flat": [], "bucketed": [STATION_BUCKET]}.items():
        target = Table(spark, str(tmp_path / name), SAMPLE_SCHEMA, layout)
        target.append(all_stations_df)
        matched_df = target.read_near(
            notes(spark, "Gauge 7"), ["station_name", "rainfall"]
        )
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
        assert (
            collect_station_names(matched_df) == ["Gauge 7"] * 2
            and "Exchange" not in plan
        )
        assert ("PartitionFilters: []" in plan) == (name == "flat")


def test_csv_without_row_numbers_is_read_in_file_order_and_keeps_header_on_append(
    spark, table, tmp_path
):
    (tmp_path / "notes.csv").mkdir()
    for file_name, names in {"y 1.csv": "Z", "z.csv": "YAX"}.items():
        (tmp_path / "notes.csv" / file_name).write_text(
            "station_name,rainfall\n" + ",1.0\n".join([*names, ""])
        )
    target = table("notes.csv", SAMPLE_SCHEMA)
    last_old_row_no = target.last_row_no()
    target.append(notes(spark, "B"))
    assert collect_station_names(target.read()) == list("ZYAXB")
    assert to_sorted_tuples(target.read_after(last_old_row_no)) == [("B", 1.0)]
    assert {
        file.read_text().split()[0] for file in Path(target.path).glob("*.csv")
    } == {"station_name,rainfall"}


def test_append_to_single_file_table_adds_rows_without_modifying_original_file(
    spark, table, tmp_path
):
    text = "station_name,rainfall\nZ,1.0\n"
    (tmp_path / "notes.csv").write_text(text)
    table("folder", SAMPLE_SCHEMA, [{"row_no": 1, "station_name": "Z"}])
    for name in ("notes.csv", "folder/rows.parquet"):
        for _ in range(2):
            table(name, SAMPLE_SCHEMA).append_new(
                notes(spark, "A", "Z"), ["station_name"]
            )
        assert collect_station_names(table(name, SAMPLE_SCHEMA).read()) == ["Z", "A"]
    assert (tmp_path / "notes.csv").read_text() == text


def test_plain_csv_export_preserves_order_and_is_splittable(spark, table):
    names = [f"Gauge {index}" for index in range(3000)]
    source = table(
        "notes",
        SAMPLE_SCHEMA,
        add_row_numbers({"station_name": name} for name in names)[::-1],
    )
    export = table("notes.csv", SAMPLE_SCHEMA)
    assert copy_table(source, export.plain()).rows.columns == [
        "station_name",
        "rainfall",
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert export.plain().read().rdd.getNumPartitions() == 1
        with session_settings(spark, {SPLIT_CSV_CONFIG_KEY: "true"}):
            assert export.plain().read().rdd.getNumPartitions() > 5
            assert collect_station_names(export.read()) == names


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
