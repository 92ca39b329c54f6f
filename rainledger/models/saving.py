"""Save trained trees in Spark ML's model format, so that the estimator's model class can `load` them."""

from __future__ import annotations

import io
import json
import time
from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD, AccumulatorParam, SparkContext

from rainledger.models.splits import NODE, mean_target
from rainledger.sources.storage import HadoopPath

# Every Python worker that saves trees imports this module, and Spark ML is slow to import.
if TYPE_CHECKING:
    from pyspark.ml import Estimator

_SPARK_ML_PACKAGE = "org.apache.spark.ml.regression"
_NODE_LISTS_SCHEMA = """treeID INT, id ARRAY<INT>, prediction ARRAY<DOUBLE>, n ARRAY<DOUBLE>, gain ARRAY<DOUBLE>,
    left ARRAY<INT>, feature ARRAY<INT>, threshold ARRAY<DOUBLE>"""
_NODES_PER_ROW = 8192


def save_trees(
    trees: RDD,
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
    estimator: Estimator,
    folder: HadoopPath,
) -> None:
    """Write (tree ID, tree) pairs directly from the executors. Node variance is not tracked and is saved as NaN."""
    spark = folder.spark
    threshold_offsets = np.cumsum([0, *map(len, thresholds)])
    all_thresholds = np.concatenate([*thresholds, [np.nan]])

    def to_node_batches(indexed_tree: tuple[int, np.ndarray]) -> Iterator[tuple]:
        tree_id, tree = indexed_tree
        threshold = all_thresholds[threshold_offsets[tree["feature"]] + tree["cut"]]
        splits = tree["gain"], tree["left"], tree["feature"], threshold
        columns = np.arange(len(tree)), mean_target(tree), tree["sum"].imag, *splits
        for start in range(0, len(tree), _NODES_PER_ROW):
            yield tree_id, *(
                column[start : start + _NODES_PER_ROW].tolist() for column in columns
            )

    node_batches = spark.createDataFrame(
        trees.flatMap(to_node_batches), _NODE_LISTS_SCHEMA, verifySchema=False
    )
    node_batches.selectExpr(
        "treeID",
        "inline(arrays_zip(id, prediction, n, gain, left, feature, threshold))",
    ).selectExpr(
        "treeID",
        """struct(id, prediction, double('NaN') AS impurity, array(n, n * prediction, double('NaN')) AS impurityStats,
            bigint(n) AS rawCount, if(left > 0, gain / n, -1) AS gain,
            if(left > 0, left, -1) AS leftChild, if(left > 0, left + 1, -1) AS rightChild,
            struct(if(left > 0, feature, -1) AS featureIndex,
                if(left > 0, array(threshold), array()) AS leftCategoriesOrThreshold, -1 AS numCategories) AS split
        ) AS nodeData""",
    ).write.parquet(
        (folder / "data").path
    )

    def build_metadata_json(
        model_class: str, params: dict, **extra_metadata: int
    ) -> str:
        base_metadata = {
            "class": f"{_SPARK_ML_PACKAGE}.{model_class}",
            "uid": estimator.uid,
            "sparkVersion": spark.version,
        }
        run_metadata = {
            "timestamp": int(time.time() * 1000),
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(base_metadata | run_metadata | extra_metadata)

    trees_metadata = {
        "treeID": np.arange(len(weights), dtype=np.int32),
        "metadata": [build_metadata_json("DecisionTreeRegressionModel", {})]
        * len(weights),
        "weights": np.array(weights, float),
    }
    pq.write_table(pa.table(trees_metadata), buffer := io.BytesIO())
    (folder / "treesMetadata" / "part-00000.parquet").create(buffer.getvalue())
    model_class = type(estimator).__name__.replace("Regressor", "RegressionModel")
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    (folder / "metadata" / "part-00000").create(
        build_metadata_json(
            model_class, params, numFeatures=len(thresholds), numTrees=len(weights)
        )
    )


class _DictAccumulatorParam(AccumulatorParam):
    """Merges dictionaries by key, so updates are idempotent when a task is retried."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1


class TreeTotals:
    """Per-tree node counts and gains, accumulated by the tasks that save the trees to avoid reloading the model."""

    def __init__(self, sc: SparkContext, n_features: int) -> None:
        self._noted = sc.accumulator({}, _DictAccumulatorParam())
        self._n_features = n_features

    def noting(self, model_name: str, trees: RDD) -> RDD:
        """Return the same (tree ID, tree) pairs, recording their totals under `model_name` when an action runs."""

        def record_totals(
            indexed_tree: tuple[int, np.ndarray],
        ) -> tuple[int, np.ndarray]:
            tree_id, tree = indexed_tree
            gains = np.bincount(tree["feature"], tree["gain"], self._n_features)
            self._noted.add({(model_name, tree_id): (len(tree), gains)})
            return indexed_tree

        return trees.map(record_totals)

    def of(self, model_name: str, n_trees: int) -> tuple[int, np.ndarray]:
        """Return a model's total node count and its squared error reduction per tree and feature."""
        node_counts, gains = zip(
            *(self._noted.value[model_name, tree_id] for tree_id in range(n_trees)),
            strict=True,
        )
        return sum(node_counts), np.array(gains)
