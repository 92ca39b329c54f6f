"""Check that saving trees keeps Python worker overhead low and preserves every node."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from rainledger.models import saving
from rainledger.models.splits import NODE, TreeParams, grow_branch
from rainledger.sources.storage import HadoopPath


def test_saving_module_does_not_import_spark_ml():
    script = (
        "import sys, rainledger.models.saving; sys.exit('pyspark.ml' in sys.modules)"
    )
    assert (
        subprocess.run(
            [sys.executable, "-c", script], cwd=Path(__file__).parents[1], timeout=120
        ).returncode
        == 0
    )


def test_large_tree_is_fully_saved_without_map_in_arrow(spark, tmp_path, monkeypatch):
    # Synthetic data: each row has a unique pair of bins, so it gets its own leaf.
    bins = np.indices((128, 64), np.uint8).reshape(2, -1)
    target = np.arange(128 * 64.0)
    tree = grow_branch(
        np.zeros(1, NODE), bins, target, TreeParams(2, 2, 128, 16, 1, 1, 42), (0,)
    )
    trees_rdd = spark.sparkContext.parallelize([(0, tree)], 1)
    thresholds = [np.arange(127) + 0.5, np.arange(63) + 0.5]
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)

    saving.save_trees(
        trees_rdd,
        [1.0],
        thresholds,
        RandomForestRegressor(numTrees=1),
        HadoopPath(spark, str(tmp_path)),
    )

    model = RandomForestRegressionModel.load(str(tmp_path))
    assert model.totalNumNodes == 2 * len(target) - 1
    assert [
        model.predict(Vectors.dense(row)) for row in bins.T[::455]
    ] == pytest.approx(target[::455])
