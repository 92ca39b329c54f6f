from datetime import date

import pytest

from rainledger import schemas
from rainledger.cli import build_parser, main
from rainledger.commands import COMMANDS
from rainledger.models.rainfall import RainfallModel
from rainledger.queries import stations_sql, streams_sql
from rainledger.sources.tables import SPLIT_CSV_CONFIG_KEY, Table
from rainledger.streaming.metrics import get_metrics_table
from tests.support import assert_same_rows, run_sql, get_sample_dir


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands IN/ to the sample directory and OUT/ to the test's temp directory."""

    def run_command(command: str) -> str:
        dirs = {"IN": get_sample_dir("sf0.001"), "OUT": str(tmp_path)}
        arg_parts = (arg.partition("/") for arg in command.split())
        main([dirs.get(prefix, prefix) + sep + rest for prefix, sep, rest in arg_parts])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: rainledger {name}" in capsys.readouterr().out


def test_options_are_typed_and_have_defaults():
    command = "top-up --history h --station-mapping a --state-mapping b --payloads p --quarantine q --as-of 2025-02-15"
    options = build_parser().parse_args(command.split())
    assert (options.as_of, options.lag_days) == (date(2025, 2, 15), 7)


def test_end_to_end_from_csv_to_live_estimates(run):
    run(
        "copy-table --table daily_history --source IN/daily_history.parquet --target OUT/history.csv"
    )
    run(
        "copy-table --table daily_fetched --source IN/daily_fetched.parquet --target OUT/built.csv"
    )
    run(
        "copy-table --table moisture_cache --source IN/moisture_cache.parquet --target OUT/cache"
    )
    station_args = (
        "--history OUT/history.csv --station-mapping IN/station_mapping.parquet"
    )
    station_args += " --state-mapping IN/state_mapping.parquet"
    archive_args = "--payloads IN/archive_payloads.parquet --quarantine OUT/quarantine"

    assert "n_stations" in run(
        f"build {station_args} {archive_args} --built OUT/built.csv"
    )
    assert "n_missing" in run(
        f"enrich {archive_args} --built OUT/built.csv --cache OUT/cache --enriched OUT/enriched.csv"
    )
    train_output = run("train --enriched OUT/enriched.csv --model OUT/model")
    assert (
        run("evaluate --enriched OUT/enriched.csv --model OUT/model").count(
            "rain_precision"
        )
        == 1
    )
    assert run("importance --model OUT/model") in train_output
    live_args = (
        "--payloads IN/live_payloads.parquet --locations IN/live_locations.parquet"
    )
    assert "Rain Expected" in run(
        f"predict {live_args} --model OUT/model --estimates OUT/today --rejects OUT/rejects"
    )


def test_enrich_and_train_accept_plain_csv(run, tmp_path):
    run(
        "copy-table --plain --table daily_fetched --source IN/daily_fetched.parquet --target OUT/built.csv"
    )
    run(
        "copy-table --plain --table moisture_cache --source IN/moisture_cache.parquet --target OUT/cache.csv"
    )
    archive_args = "--payloads IN/archive_payloads.parquet --quarantine OUT/quarantine"
    run(
        f"enrich --plain {archive_args} --built OUT/built.csv --cache OUT/cache.csv --enriched OUT/enriched.csv"
    )

    for name, columns in (
        ("built.csv", schemas.DAILY_COLUMNS),
        ("enriched.csv", schemas.ENRICHED_COLUMNS),
    ):
        assert {
            file.read_text().split("\n")[0]
            for file in (tmp_path / name).glob("*/*.csv")
        } == {",".join(columns)}
    largest_file = max(
        (tmp_path / "enriched.csv").glob("*/*.csv"),
        key=lambda file: file.stat().st_size,
    )
    train_output = run(
        f"train --enriched {largest_file} --model OUT/model --n-trees 2 --n-groves 1 --min-tasks 3"
    )
    assert (
        run(f"evaluate --enriched {largest_file} --model OUT/model").split("\n")[0]
        in train_output
    )


def test_top_up_and_fill_gaps_support_partitioned_table(run, tmp_path):
    run(
        "copy-table --table daily_history --source IN/daily_history.parquet --target OUT/days --partition-by elevation"
    )
    input_args = "--history OUT/days --station-mapping IN/station_mapping.parquet --state-mapping IN/state_mapping.parquet"
    top_up_output = run(
        f"top-up {input_args} --payloads IN/archive_payloads.parquet --quarantine OUT/bad --as-of 2025-02-15"
    )
    assert all(
        name in top_up_output
        for name in ("added_rows", "mapped_states", "n_pending", "days_stations")
    )
    assert "absent_days" in run(
        f"fill-gaps {input_args} --payloads IN/gap_payloads.parquet --quarantine OUT/bad_gaps"
    )
    assert list((tmp_path / "days" / "v000002").glob("elevation=*"))


def test_live_estimates_are_verified(run):
    run(
        "train --enriched IN/daily_enriched.parquet --model OUT/model --n-trees 1 --max-depth 2"
    )
    live_args = "--payloads IN/live_payloads.parquet --locations IN/live_locations.parquet --model OUT/model"
    output_args = "--verified OUT/verified --rejects OUT/rejects"
    assert "n_estimates" in run(
        f"verify-live {live_args} --readings IN/hourly_readings.parquet {output_args}"
    )


def test_csv_splitting_is_opt_in():
    argv = ["importance", "--model", "m"]
    assert build_parser().parse_args(argv).conf == []
    assert build_parser().parse_args(["--split-csv", *argv]).conf == [
        (SPLIT_CSV_CONFIG_KEY, "true")
    ]


def test_long_reports_are_stored_or_printed_in_full(spark, run, tmp_path):
    data_dir = get_sample_dir("sf0.1")
    tables = {"readings": "hourly_readings", "history": "daily_history"}
    tables |= {f"{label}-mapping": f"{label}_mapping" for label in ("station", "state")}
    input_args = " ".join(
        f"--{option} {data_dir}/{name}.parquet" for option, name in tables.items()
    )
    expected = run_sql(stations_sql.FEED_STATIONS_LEFT_OUT, data_dir)
    report_path = str(tmp_path / "enriched_stations" / "v000001")

    assert expected.num_rows > 100
    assert f"{report_path}\t{expected.num_rows}" in run(
        f"feed-to-enriched {input_args} --enriched OUT/enriched"
    )
    assert_same_rows(spark.read.parquet(report_path), expected)
    assert (
        len(run(f"query --name feed_stations_left_out --data {data_dir}").splitlines())
        == expected.num_rows + 2
    )


def test_forecast_applies_saved_model_and_rejects_same_day_model(run):
    common_args = "--enriched IN/daily_enriched.parquet --model OUT/model"
    assert "previous_rainfall" in run(
        f"train-forecast {common_args} --before 2023-01-01 --n-trees 2"
    )
    assert "persistence_rmse" in run(
        f"forecast {common_args} --since 2023-01-01 --forecasts OUT/forecasts"
    )
    run(f"train {common_args} --n-trees 1 --max-depth 1")
    with pytest.raises(ValueError, match="cannot forecast"):
        run(f"forecast {common_args} --since 2023-01-01 --forecasts OUT/forecasts")


def test_train_on_history_table_with_custom_hyperparameters(spark, run, tmp_path):
    run(
        "train --history IN/daily_history.parquet --model OUT/model --method boosting --n-trees 2 --max-depth 1"
    )
    ensemble = RainfallModel.load(spark, str(tmp_path / "model")).ensemble
    assert (len(ensemble.features), ensemble.n_trees, ensemble.n_nodes) == (15, 2, 6)


def test_stream_command_processes_all_available_files(spark, run, tmp_path):
    run(
        "stream-metrics --scored IN/scored_days.parquet --metrics OUT/metrics --checkpoint OUT/checkpoint"
    )
    expected = run_sql(streams_sql.METRICS_STREAM, get_sample_dir("sf0.001"))
    assert_same_rows(
        get_metrics_table(spark, str(tmp_path / "metrics")).read(), expected
    )


def test_query_writes_result_to_output_path(spark, run, tmp_path):
    run("query --name plan_top_up --data IN/ --output OUT/requests.csv")
    stored_df = Table(
        spark, str(tmp_path / "requests.csv"), schemas.ARCHIVE_REQUESTS
    ).read()
    assert_same_rows(
        stored_df, run_sql(stations_sql.PLAN_TOP_UP, get_sample_dir("sf0.001"))
    )
