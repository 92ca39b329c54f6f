"""Test the predefined model experiments and workflows with production settings on the smallest sample."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from rainledger.queries import building_sql, features_sql, models, upkeep_sql
from rainledger.queries.shared_sql import (
    ENRICHED,
    drop_incomplete,
    first_per_day,
    with_split,
)
from tests.support import (
    run_sql,
    get_sample_dir,
    extract_split_stats,
    compute_expected_split_stats,
    to_sorted_tuples,
)

SPLIT_COUNTS_SCHEMA = "n_train bigint, n_test bigint"
TEST_METRICS_SCHEMA = "mae double, rmse double, test_r2 double"


@pytest.fixture(scope="module")
def folder():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="module")
def usual_sides(folder):
    return compute_expected_split_stats(with_split(drop_incomplete(ENRICHED)), folder)


@pytest.fixture
def run(spark, folder):
    """Return a function that runs a query, checks its schema, and returns its sorted rows."""

    def run_query(query, expected_schema):
        result_df = query(spark, folder)
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        return sorted(result_df.collect())

    return run_query


def test_boosted_trees(run, usual_sides):
    metrics_schema = (
        "mae double, rmse double, train_r2 double, test_r2 double, gap double"
    )
    [result] = run(
        models.train_boosted_model,
        f"{SPLIT_COUNTS_SCHEMA}, baseline_rmse double, n_trees int, {metrics_schema}",
    )
    assert (extract_split_stats(result), result.n_trees) == (usual_sides, 40)
    assert result.mae <= result.rmse < result.baseline_rmse
    assert result.gap == pytest.approx(result.train_r2 - result.test_r2)


def test_combined_evaluation_matches_individual_evaluations(spark, folder, usual_sides):
    result = models.evaluate_model(spark, folder).first()
    rain_day_metrics = models.evaluate_rain_days(spark, folder).first().asDict()
    rain_day_metrics |= {
        f"rain_{name}": rain_day_metrics.pop(name)
        for name in ("train_r2", "test_r2", "gap")
    }
    expected = models.evaluate_amount(spark, folder).first().asDict() | rain_day_metrics
    assert {name: result[name] for name in expected} == pytest.approx(expected)
    assert extract_split_stats(result) == usual_sides
    assert result.tn + result.fp + result.fn + result.tp == result.n_test


def test_end_to_end_training_pipeline(run, folder):
    counts_schema = "n_built bigint, n_base bigint, n_matched bigint"
    metrics_schema = "baseline_rmse double, rmse double, test_r2 double, f1 double"
    [result] = run(
        models.archive_to_model,
        f"{counts_schema}, {SPLIT_COUNTS_SCHEMA}, {metrics_schema}",
    )
    assert result.n_built == run_sql(building_sql.BUILD_DAILY, folder).num_rows
    assert (
        result.n_base == result.n_built + run_sql("FROM daily_fetched", folder).num_rows
    )
    assert 0 < result.n_train + result.n_test <= result.n_matched <= result.n_base
    assert result.rmse < result.baseline_rmse and 0 <= result.f1 <= 1


def test_top_up_and_retrain(run, folder):
    counts_schema = "n_rows bigint, n_new bigint, n_new_used bigint"
    [result] = run(
        models.top_up_and_retrain,
        f"{counts_schema}, {SPLIT_COUNTS_SCHEMA}, baseline_rmse double, {TEST_METRICS_SCHEMA}",
    )
    published_sql = f"({upkeep_sql.TOP_UP_DAILY})"
    relations = (
        published_sql,
        f"{published_sql} WHERE is_new",
        f"{drop_incomplete(published_sql)} WHERE is_new",
    )
    assert list(result[:3]) == [
        run_sql(f"FROM {relation}", folder).num_rows for relation in relations
    ]
    assert extract_split_stats(result) == compute_expected_split_stats(
        with_split(drop_incomplete(published_sql)), folder
    )
    assert result.mae <= result.rmse < result.baseline_rmse


def test_lag_study(run, folder):
    metrics_schema = (
        f"baseline_rmse double, persistence_rmse double, {TEST_METRICS_SCHEMA}"
    )
    base, with_lags = run(
        models.train_lag_model,
        f"feature_set string, {SPLIT_COUNTS_SCHEMA}, {metrics_schema}",
    )
    split_sql = f"""(SELECT days.rainfall, date_of_record >= DATE '2023-01-01' AS is_test
        FROM {drop_incomplete(first_per_day(ENRICHED))} days
        JOIN ({features_sql.LAG_ROLLING_FEATURES}) USING (station_name, date_of_record) WHERE rain_lag_1 IS NOT NULL)"""
    assert (base.feature_set, with_lags.feature_set) == ("base", "with_lags")
    for result in (base, with_lags):
        assert extract_split_stats(result) == compute_expected_split_stats(
            split_sql, folder
        )
        assert result.mae <= result.rmse < result.baseline_rmse


def test_moisture_ablation(run, usual_sides):
    metrics_schema = (
        "baseline_rmse double, mae double, rmse double, train_r2 double, test_r2 double"
    )
    full, legacy = run(
        models.moisture_ablation,
        f"feature_set string, n_features int, {SPLIT_COUNTS_SCHEMA}, {metrics_schema}",
    )
    assert (full[:2], legacy[:2]) == (("full", 17), ("legacy", 15))
    assert (full.rmse < legacy.rmse) == (full.test_r2 > legacy.test_r2)
    for result in (full, legacy):
        assert extract_split_stats(result) == usual_sides
        assert result.mae <= result.rmse < result.baseline_rmse


def test_pruning_study(run, usual_sides):
    metrics_schema = "rmse double, train_r2 double, test_r2 double, gap double"
    results = run(
        models.pruning_study,
        f"max_depth int, {SPLIT_COUNTS_SCHEMA}, n_nodes bigint, {metrics_schema}",
    )
    assert [row[:3] for row in results] == [
        (depth, *usual_sides.expected[:2]) for depth in (4, 8, 16)
    ]
    assert all(
        150 <= row.n_nodes <= 150 * (2 ** (row.max_depth + 1) - 1) and row.test_r2 > 0
        for row in results
    )
    assert (
        results[0].n_nodes < results[2].n_nodes
        and results[0].train_r2 < results[2].train_r2
    )


def test_unseen_station_validation_assigns_five_folds_by_md5(run, folder):
    rows_by_fold = defaultdict(list)
    for station, rainfall in to_sorted_tuples(
        run_sql(
            f"SELECT station_name, rainfall FROM {drop_incomplete(ENRICHED)}", folder
        )
    ):
        rows_by_fold[
            int(hashlib.md5(f"42|{station}".encode()).hexdigest()[:8], 16) % 5
        ].append((station, rainfall))
    expected_schema = f"fold int, {SPLIT_COUNTS_SCHEMA}, n_test_stations bigint, baseline_rmse double, {TEST_METRICS_SCHEMA}"
    results = run(models.unseen_station_validation, expected_schema)

    assert [result.fold for result in results] == sorted(rows_by_fold)
    for result in results:
        test_stations, y_test = zip(*rows_by_fold[result.fold], strict=True)
        y_train = [
            rainfall
            for fold in rows_by_fold
            if fold != result.fold
            for _, rainfall in rows_by_fold[fold]
        ]
        baseline_rmse = math.sqrt(np.mean((np.array(y_test) - np.mean(y_train)) ** 2))
        assert result[1:5] == pytest.approx(
            (len(y_train), len(y_test), len(set(test_stations)), baseline_rmse)
        )
        assert result.mae <= result.rmse
    assert (
        sum(
            result.n_test * (result.rmse**2 - result.baseline_rmse**2)
            for result in results
        )
        < 0
    )
