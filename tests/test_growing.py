"""Tests that tree training matches Spark ML's splits and keeps its work distributed and bounded."""

import pickle
import uuid
from contextlib import contextmanager
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from rainledger.models import growing
from rainledger.models.binning import Block
from rainledger.models.ensemble import Boosting, Forest, fit_ensemble
from rainledger.models.splits import NODE, TreeParams
from rainledger.sources.storage import HadoopPath
from tests.support import to_sorted_tuples

FEATURES = ("smooth", "coarse", "often_zero", "constant")
N_ROWS = 12_000


class DeterministicForest(Forest):
    """A forest without subsampling: every tree uses all rows and every node considers all features."""

    def estimators(self, n_features):
        return [
            estimator.setSubsamplingRate(1.0).setFeatureSubsetStrategy(str(n_features))
            for estimator in super().estimators(1)
        ]


@pytest.fixture(scope="module")
def rows(spark):
    # Synthetic test data.
    rng = np.random.default_rng(7)
    smooth = rng.normal(size=N_ROWS)
    coarse = rng.integers(0, 9, N_ROWS)
    often_zero = rng.exponential(size=N_ROWS) * (rng.random(N_ROWS) < 0.4)
    rainfall = np.exp(smooth) + coarse % 3 * often_zero + rng.random(N_ROWS)
    columns = dict(
        zip(FEATURES, (smooth, coarse, often_zero, np.ones(N_ROWS)), strict=True)
    )
    return spark.createDataFrame(
        pa.table({"row_no": np.arange(N_ROWS), **columns, "rainfall": rainfall})
    )


@pytest.fixture
def folder(spark, tmp_path):
    return HadoopPath(spark, str(tmp_path))


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the stages that completed tasks inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += [
        stage
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    ]


def assert_fit_matches_spark_ml(ensemble, df, learner, n_tasks):
    partitioned_df = df.repartition(n_tasks, "row_no").sortWithinPartitions(
        *FEATURES, "rainfall"
    )
    train_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="feature_vector"
    ).transform(partitioned_df)
    [estimator] = learner.estimators(len(FEATURES))
    model = estimator.fit(train_df)
    actual, expected = (
        np.array(to_sorted_tuples(scored_df.select("row_no", "prediction")))
        for scored_df in (ensemble.predict(df), model.transform(train_df))
    )
    assert actual[:, 1] == pytest.approx(
        expected[:, 1].clip(*ensemble.rainfall_range), rel=1e-9
    )
    assert ensemble.n_nodes == model.totalNumNodes
    assert [ensemble.importances()[name] for name in FEATURES] == pytest.approx(
        model.featureImportances.toArray()
    )


def test_stage_count_does_not_scale_with_tree_depth(spark, rows, folder):
    with stages_run(spark) as shallow_stages:
        shallow = fit_ensemble(
            rows,
            FEATURES,
            DeterministicForest(n_trees=1, max_depth=3),
            folder / "shallow",
        )
    with stages_run(spark) as deep_stages:
        deep = fit_ensemble(
            rows,
            FEATURES,
            DeterministicForest(n_trees=1, max_depth=16),
            folder / "deep",
        )
    assert deep.n_nodes > 20 * shallow.n_nodes
    assert 0 < len(deep_stages) <= len(shallow_stages) + 1


@pytest.mark.parametrize("n_tasks", [2, 12])
def test_tree_matches_spark_ml_regardless_of_rows_per_task(rows, folder, n_tasks):
    forest = DeterministicForest(n_trees=1, rows_per_task=N_ROWS // n_tasks)
    assert_fit_matches_spark_ml(
        fit_ensemble(rows, FEATURES, forest, folder), rows, forest, n_tasks
    )


def test_each_tree_trains_on_its_own_subsample(spark, rows, folder):
    [path] = fit_ensemble(
        rows, FEATURES, Forest(n_trees=3, n_groves=1, rows_per_task=1000), folder
    ).model_paths
    leaves_df = spark.read.parquet(f"{path}/data").filter("nodeData.leftChild < 0")
    counts = [
        count
        for _, count in leaves_df.groupBy("treeID")
        .agg(F.sum("nodeData.rawCount"))
        .collect()
    ]
    assert counts == pytest.approx([0.632 * N_ROWS] * 3, rel=0.03)
    assert len(set(counts)) > 1


@pytest.mark.parametrize("n_rows", [1, 500])
def test_constant_rainfall_produces_no_splits(rows, folder, n_rows):
    constant_df = rows.filter(F.col("row_no") < n_rows).withColumn(
        "rainfall", F.lit(0.1)
    )
    forest = fit_ensemble(constant_df, FEATURES, Forest(n_trees=4, n_groves=1), folder)
    assert forest.n_nodes == 4
    assert to_sorted_tuples(
        forest.predict(constant_df).select("prediction").distinct()
    ) == [(0.1,)]


def test_rejects_infinite_feature_value(rows, folder):
    invalid_df = rows.withColumn(
        "smooth", F.when(F.col("row_no") == 5, float("inf")).otherwise(F.col("smooth"))
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="NaN or infinite"):
        fit_ensemble(invalid_df, FEATURES, Forest(n_trees=1), folder)


def test_boosted_trees_match_spark_ml(rows, folder):
    boosting = Boosting(n_trees=4)
    assert_fit_matches_spark_ml(
        fit_ensemble(rows, FEATURES, boosting, folder),
        rows,
        boosting,
        boosting.min_tasks,
    )


def test_boosting_rounds_do_not_launch_one_task_per_block(spark, rows, folder):
    n_blocks = 2 * spark.sparkContext.defaultParallelism + 1
    n_wide_stages = []
    for n_trees in (1, 3):
        with stages_run(spark) as stages:
            fit_ensemble(
                rows,
                FEATURES,
                Boosting(n_trees, max_depth=2, min_tasks=n_blocks),
                folder / str(n_trees),
            )
        n_wide_stages.append(sum(stage.numTasks == n_blocks for stage in stages))
    assert n_wide_stages[0] == n_wide_stages[1]


def test_boosting_aggregates_at_most_half_the_rows_per_level_below_root(
    rows, folder, monkeypatch
):
    original_level_sums = growing._level_sums
    row_counts = []

    def spy_level_sums(blocks, level, params):
        sums = original_level_sums(blocks, level, params)
        row_counts.append(sums[0][:, 0].imag.sum())
        return sums

    monkeypatch.setattr(growing, "_level_sums", spy_level_sums)
    fit_ensemble(rows, FEATURES, Boosting(n_trees=1), folder)
    root_count, *non_root_counts = row_counts
    assert (root_count, len(non_root_counts)) == (N_ROWS, 4)
    assert max(non_root_counts) <= N_ROWS / 2


def test_sub_forests_share_aggregation_passes_for_top_levels(rows, folder, monkeypatch):
    forest = Forest(n_trees=3, n_groves=3, max_depth=2, rows_per_task=3000)
    monkeypatch.setattr(
        growing, "_level_sums", level_sums_spy := Mock(wraps=growing._level_sums)
    )
    shared_pass_model = fit_ensemble(rows, FEATURES, forest, folder / "together")
    assert level_sums_spy.call_count == 2

    monkeypatch.setattr(growing, "_NODES_PER_PASS", 1)
    separate_pass_model = fit_ensemble(rows, FEATURES, forest, folder / "apart")
    assert level_sums_spy.call_count == 2 + 3 * 2
    assert to_sorted_tuples(separate_pass_model.predict(rows)) == to_sorted_tuples(
        shared_pass_model.predict(rows)
    )


def test_sizes_and_importances_are_computed_without_reading_saved_models(
    rows, folder, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.delattr(DataFrameReader, "parquet")
        forest = fit_ensemble(
            rows, FEATURES, Forest(n_trees=3, n_groves=2, max_depth=8), folder
        )
    for member, path in zip(forest.members, forest.model_paths, strict=True):
        saved_model = RandomForestRegressionModel.load(path)
        assert (member.n_nodes, len(member.tree_weights)) == (
            saved_model.totalNumNodes,
            sum(saved_model.treeWeights),
        )
        assert member.importances == pytest.approx(
            saved_model.featureImportances.toArray()
        )


def test_rows_are_shuffled_once_per_task_not_per_tree():
    # Synthetic test data.
    rng = np.random.default_rng(7)
    block = Block(0, rng.integers(0, 32, (15, N_ROWS), np.uint8), rng.random(N_ROWS))
    root = np.zeros(1, NODE)
    root["sum"] = 0.632j * N_ROWS

    def measure_shuffle_bytes(n_trees):
        blocks = Mock()
        growing.grow_branches(
            blocks,
            [growing.Trunk(root, [0])] * n_trees,
            TreeParams(15, 3, 32, 16, 20, 0.632, 42),
            1,
        )
        [partition_block] = blocks.flatMap.call_args.args
        return len(pickle.dumps(list(partition_block(block))))

    assert measure_shuffle_bytes(20) < 2 * measure_shuffle_bytes(1)


def test_forest_is_independent_of_subtree_batch_size(rows, folder, monkeypatch):
    forest = Forest(n_trees=4, n_groves=1, rows_per_task=3000)
    default_model = fit_ensemble(rows, FEATURES, forest, folder / "together")
    monkeypatch.setattr(growing, "_ROWS_PER_BUNDLE", 100)
    small_batch_model = fit_ensemble(rows, FEATURES, forest, folder / "apart")
    assert to_sorted_tuples(small_batch_model.predict(rows)) == to_sorted_tuples(
        default_model.predict(rows)
    )
