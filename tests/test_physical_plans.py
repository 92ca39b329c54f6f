"""Test the physical plan properties that jobs need to scale to large and skewed data."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from rainledger.models.ensemble import Forest
from rainledger.models.rainfall import RainfallModel
from rainledger.operators import merging, moisture, rollup
from rainledger.operators.membership import build_membership_filter
from rainledger.operators.ranking import add_group_row_number
from rainledger.operators.rows import repartition_small_scan
from rainledger.plans.archive import Archive
from rainledger.plans.modelling import build_quality_report
from rainledger.queries.directory import discover_queries
from rainledger.sources import archive, live
from rainledger.sources.dataset import STANDARD_TABLES, Dataset
from tests.records import make_daily_row, add_row_numbers
from tests.support import (
    make_arrow_table,
    disable_coalescing_and_broadcast,
    session_settings,
    write_dataset,
)

LAZY_QUERIES = """archive_revisions daily_weather daily_moisture station_catalog validate_catalog pending_stations
    station_status catalog_audit catalog_conflicts plan_gap_refetch join_moisture dedupe_daily merge_audit
    dataset_summary unmapped_labels daily_quality_checks source_reconciliation seasonal_rainfall wet_dry_spells
    rainfall_autocorrelation lag_rolling_features amount_metrics threshold_sweep error_by_state_season compare_models
    worst_stations naive_baselines provider_agreement train_serve_skew""".split()
SMALL_DATA_SKEW_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, awkward):
    """Yield a function that returns a query's physical plan, with scans split into many partitions."""
    with disable_coalescing_and_broadcast(spark), session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "512"}
    ):
        yield lambda name: get_physical_plan(discover_queries()[name](spark, awkward))


def get_pre_shuffle_operators(plan_text: str, column: str) -> list[str]:
    """Return operator names from the first shuffle down to, but excluding, the scan that reads the column."""
    lines = [line.lstrip(" :+-") for line in plan_text.splitlines()]
    scan_idx = next(
        i
        for i, line in enumerate(lines)
        if line.startswith("FileScan") and f"{column}#" in line
    )
    shuffle_idx = max(
        i for i, line in enumerate(lines[:scan_idx]) if line.startswith("Exchange")
    )
    return [re.match(r"\w+", line).group() for line in lines[shuffle_idx:scan_idx]]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_udfs_cross_joins_or_forced_broadcasts(plan, name):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|Broadcast", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("daily_weather", "reading_id"),
        ("archive_revisions", "body"),
        ("validate_catalog", "latitude"),
        ("pending_stations", "latitude"),
        ("unmapped_labels", "district"),
        ("dedupe_daily", "latitude"),
        ("wet_dry_spells", "rainfall"),
        ("worst_stations", "prediction"),
    ],
)
def test_partial_aggregation_precedes_first_shuffle(plan, name, column):
    assert get_pre_shuffle_operators(plan(name), column)[1] in (
        "HashAggregate",
        "SortAggregate",
    )


def test_payloads_are_parsed_before_shuffle_when_filtered_by_station(
    spark, awkward, plan
):
    data = Dataset(spark, awkward)
    landed_archive = Archive(data.read("archive_payloads"), data.quarantine())
    operators = get_pre_shuffle_operators(
        get_physical_plan(
            landed_archive.parsed_days(archive.WEATHER, data.read("daily_fetched"))
        ),
        "body",
    )
    assert operators[1] == "HashAggregate" and "Generate" in operators


def test_payload_deduplication_shuffles_only_duplicates(spark, awkward, plan):
    payloads_df = Dataset(spark, awkward).read("archive_payloads")
    unique_branch_plan = get_physical_plan(archive.dedupe_payloads(payloads_df)).split(
        "FileScan"
    )[0]
    assert "Union" in unique_branch_plan and "Exchange" not in unique_branch_plan


@pytest.mark.parametrize("n_members", [0, 1, 3000])
def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark, n_members):
    filtered_df = spark.range(100_000).where(
        build_membership_filter(spark.range(n_members), "id")
    )
    assert filtered_df.where(filtered_df.id < n_members).count() == n_members
    assert filtered_df.count() - n_members < 100_000 / 64


def test_merge_uses_single_shuffle(spark, awkward, plan):
    data = Dataset(spark, awkward)
    plan_text = get_physical_plan(
        merging.merge_daily(data.read("daily_history"), data.read("daily_fetched"))
    )
    assert re.findall(r"Exchange \w+", plan_text) == ["Exchange rangepartitioning"]


def test_small_scan_is_repartitioned_to_default_parallelism(spark, awkward):
    payloads_df = Dataset(spark, awkward).read("archive_payloads")
    assert payloads_df.rdd.getNumPartitions() == 1
    assert (
        repartition_small_scan(payloads_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_uncached_station_lookup_aggregates_by_station_before_shuffle(spark, awkward):
    data = Dataset(spark, awkward)
    with disable_coalescing_and_broadcast(spark):
        plan_text = get_physical_plan(
            moisture.get_uncached_stations(
                data.read("daily_fetched"), data.read("moisture_cache")
            )
        )
    assert get_pre_shuffle_operators(plan_text, "date_of_record")[1] == "HashAggregate"


@pytest.mark.parametrize(
    "name", ["join_moisture", "daily_quality_checks", "naive_baselines"]
)
def test_hot_station_day_key_triggers_skew_join(spark, tmp_path, name):
    day = date(2024, 1, 3)
    rows = [make_daily_row("ST_A", day)] * 6000 + [
        make_daily_row(f"Gauge {i}", day) for i in range(100)
    ]
    folder = write_dataset(tmp_path, {"moisture_cache": add_row_numbers(rows[-101:])})
    for table in ("daily_history", "daily_fetched", "daily_enriched"):
        pq.write_table(
            make_arrow_table(add_row_numbers(rows), STANDARD_TABLES[table]),
            f"{folder}/{table}.parquet",
            500,
        )
    with disable_coalescing_and_broadcast(spark), session_settings(
        spark, SMALL_DATA_SKEW_CONFIG
    ):
        result_df = discover_queries()[name](spark, folder)
        result_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result_df)


def test_group_row_number_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(6000).selectExpr("id", "least(id, 100) AS group")
    with disable_coalescing_and_broadcast(spark), session_settings(
        spark, SMALL_DATA_SKEW_CONFIG
    ):
        result_df = add_group_row_number(skewed_df, "group", ["id"])
        assert all(row.position == row.id - row.group for row in result_df.collect())
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result_df)


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    assert "temperature_2m" not in plan("daily_moisture")
    assert "rainfall" not in plan("station_catalog")
    assert "EqualTo(kind,weather)" in plan("archive_revisions")


def test_top_n_station_limit_is_applied_before_shuffle(plan):
    """The limit is 21 because each task emits 20 stations plus one total row per model."""
    assert re.search(r"WindowGroupLimit .*, 21, Partial", plan("worst_stations"))


def test_filters_do_not_reparse_valid_payloads(spark, awkward):
    data = Dataset(spark, awkward)
    assert (
        get_physical_plan(
            live.build_live_snapshots(data.read("live_payloads"), [live.FLAT])
        ).count("from_json(")
        == 1
    )
    daily_df = rollup.select_first_payload_per_day(
        rollup.aggregate_payloads_by_day(data.read("archive_payloads"), archive.WEATHER)
    )
    assert (
        get_physical_plan(daily_df).count(
            "StructField(precipitation,ArrayType(DoubleType"
        )
        == 1
    )


def test_prediction_filter_does_not_score_rows_twice(spark, awkward, tmp_path):
    daily_df = Dataset(spark, awkward).read("daily_enriched")
    model = RainfallModel.train(
        daily_df, str(tmp_path), learner=Forest(n_trees=1, max_depth=1)
    )
    assert (
        get_physical_plan(build_quality_report(model, daily_df)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_forecast_is_parsed_once_for_min_and_max_temp(spark, awkward):
    plan_text = get_physical_plan(
        live.parse_live_payloads(
            Dataset(spark, awkward).read("live_payloads"), [live.NESTED]
        )
    )
    assert (plan_text.count("get_json_object("), plan_text.count("from_json(")) == (
        1,
        3,
    )
