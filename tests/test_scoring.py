"""Tests that saved trees serialize compactly and produce the same predictions as Spark ML."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from rainledger.models import scoring
from tests.support import session_settings

FEATURES = ["first", "second", "third"]
DEPTH = 10


@pytest.fixture(scope="module")
def rows(spark):
    # Synthetic test data.
    values = np.random.default_rng(11).normal(size=(3, 3000))
    table = pa.table(
        {**dict(zip(FEATURES, values, strict=True)), "label": values.sum(axis=0)}
    )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        spark.createDataFrame(table)
    )


@pytest.fixture(scope="module")
def saved(rows, tmp_path_factory):
    model = RandomForestRegressor(numTrees=2, maxDepth=DEPTH, seed=1).fit(rows)
    path = str(tmp_path_factory.mktemp("forest") / "trees")
    model.save(path)
    return model, {path: [0.5, 0.5]}


def test_scorer_matches_spark_ml_predictions_with_spark_ml_node_ids(spark, rows, saved):
    model, weights = saved
    scorer = scoring.TreeScorer(spark, weights, DEPTH)
    expected, actual = zip(
        *model.transform(rows).select("prediction", scorer(FEATURES)).collect(),
        strict=True,
    )
    assert actual == pytest.approx(expected, rel=1e-12)


def test_broadcast_size_is_under_fifteen_bytes_per_node(spark, saved, monkeypatch):
    model, weights = saved
    broadcast_values = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_values.append)
    scoring.TreeScorer(spark, weights, DEPTH)
    assert 8 < len(pickle.dumps(broadcast_values)) / model.totalNumNodes < 15


@pytest.mark.parametrize("feature", [0, 70])
def test_traversal_reaches_every_leaf_with_thousands_of_thresholds(feature):
    depth = 12
    node_ids = np.arange(2 ** (depth + 1) - 1)
    level = np.log2(node_ids + 1).astype(int)
    # Each node stores the midpoint of its subinterval of [0, 2 ** depth].
    midpoints = (node_ids + 1.5 - 2**level) * 2 ** (depth - level)
    split_features, left, right = (
        np.where(level < depth, x, -1)
        for x in (feature, 2 * node_ids + 1, 2 * node_ids + 2)
    )
    values = np.arange(1.0, 2**depth + 1)
    predictions = np.zeros(2**depth)
    scoring.pack_grove([1.0], node_ids, split_features, midpoints, left, right).add_to(
        predictions, [values] * (feature + 1), depth
    )
    assert predictions.tolist() == (values - 0.5).tolist()


def test_small_batches_are_coalesced():
    values = np.arange(45_000.0)
    coalesced = list(
        scoring._coalesce_batches(
            (pa.array(chunk), pa.array(-chunk)) for chunk in np.split(values, 45)
        )
    )
    assert [columns.shape for columns in coalesced] == [
        (2, 20_000),
        (2, 20_000),
        (2, 5000),
    ]
    assert np.hstack(coalesced).tolist() == [values.tolist(), (-values).tolist()]


def test_coalescing_single_feature_batches_preserves_rows(spark, rows, tmp_path):
    single_feature_df = VectorAssembler(
        inputCols=["first"], outputCol="single"
    ).transform(rows)
    model = RandomForestRegressor(featuresCol="single", numTrees=1, seed=1).fit(
        single_feature_df
    )
    path = str(tmp_path / "trees")
    model.save(path)
    scorer = scoring.TreeScorer(spark, {path: [1.0]}, model.getMaxDepth())
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        expected, actual = zip(
            *model.transform(single_feature_df)
            .select("prediction", scorer(["first"]))
            .collect(),
            strict=True,
        )
    assert actual == expected
