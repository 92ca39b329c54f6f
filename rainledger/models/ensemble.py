"""Tree ensembles for rainfall, fitted on Spark and saved as Spark ML models."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property
from threading import Lock
from typing import NamedTuple, Protocol

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.costly import evaluate_once
from rainledger.models.binning import (
    BLOCK_STORAGE,
    Block,
    build_binned_blocks,
    split_thresholds,
)
from rainledger.models.growing import boost, grow_branches, grow_trunks
from rainledger.models.parallel import run_concurrently
from rainledger.models.saving import TreeTotals, save_trees
from rainledger.models.scoring import MAX_GROVE_NODES, TreeScorer
from rainledger.models.splits import TreeParams
from rainledger.operators.features import SEED
from rainledger.session import ship_library
from rainledger.sources.storage import HadoopPath, cached, get_checkpoint_dir

log = logging.getLogger(__name__)

_MANIFEST = "ensemble.json"
_COLUMNS = {"featuresCol": "feature_vector", "labelCol": "rainfall"}
# Forests with adjacent seeds must not share a sub-forest seed.
_SEED_STRIDE = 2**32
# Target number of tasks per core, which determines how many sub-forests are trained concurrently.
_TASKS_PER_CORE = 2
# The expected fraction of distinct rows in a bootstrap sample.
_ROWS_PER_TREE = 1 - 1 / math.e
# Binning and subtree training use a lot of memory and disk, so only one fit at a time may run each step.
_BINNING, _BRANCHING = Lock(), Lock()


class NoTrainingRows(ValueError):
    """Raised when the training set is empty."""


class GroveTooLarge(ValueError):
    """Raised when an ensemble member has too many nodes to broadcast to the executors."""


class Learner(Protocol):
    """Ensemble hyperparameters. Training uses at least `min_tasks` partitions of at most `rows_per_task` rows."""

    max_bins: int
    seed: int
    min_tasks: int
    rows_per_task: int

    def estimators(self, n_features: int) -> list[Estimator]:
        """Return a configured Spark ML estimator for each of the models that are averaged."""


@dataclass(frozen=True)
class Forest:
    """A random forest regressor. Depth and leaf limits bound the model size regardless of data volume.

    Each tree samples as many distinct rows as a bootstrap sample would contain, but without replacement, so
    that `min_leaf_rows` counts distinct rows.

    Each tree shuffles its rows at most once. Trees are independent, so the forest is trained as `n_groves`
    sub-forests, each on all training rows, and only the sub-forests in progress have shuffle files on disk.
    """

    n_trees: int = 150
    max_depth: int = 16
    min_leaf_rows: int = 20
    max_bins: int = 32
    seed: int = SEED
    n_groves: int = 8
    min_tasks: int = 2
    rows_per_task: int = 250_000

    def estimators(self, n_features: int) -> list[Estimator]:
        n_subforests = min(self.n_groves, self.n_trees)
        return [
            RandomForestRegressor(
                **_COLUMNS,
                numTrees=len(range(subforest_id, self.n_trees, n_subforests)),
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                bootstrap=False,
                subsamplingRate=_ROWS_PER_TREE,
                # Round the square root down; Spark's built-in "sqrt" rounds up.
                featureSubsetStrategy=str(math.isqrt(n_features)),
                maxBins=self.max_bins,
                seed=self.seed + subforest_id * _SEED_STRIDE,
            )
            for subforest_id in range(n_subforests)
        ]


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted regression trees with squared loss. Hyperparameters are fixed, not tuned on the data."""

    n_trees: int = 40
    max_depth: int = 5
    learning_rate: float = 0.15
    min_leaf_rows: int = 20
    max_bins: int = 64
    seed: int = SEED
    min_tasks: int = 4
    rows_per_task: int = 100_000

    def estimators(self, n_features: int) -> list[Estimator]:
        return [
            GBTRegressor(
                **_COLUMNS,
                lossType="squared",
                maxIter=self.n_trees,
                maxDepth=self.max_depth,
                stepSize=self.learning_rate,
                minInstancesPerNode=self.min_leaf_rows,
                maxBins=self.max_bins,
                seed=self.seed,
            )
        ]


DEFAULT_FOREST = Forest()
LEARNERS = {"forest": Forest, "boosting": Boosting}


@dataclass(frozen=True)
class EnsembleMember:
    """One Spark ML model of an ensemble, saved in the subfolder `name`."""

    name: str
    tree_weights: list[float]
    max_depth: int
    n_nodes: int
    importances: list[float]


@dataclass(frozen=True)
class Ensemble:
    """Saved Spark ML models that share an ordered feature list. Predictions are averaged, weighted by tree count."""

    folder: HadoopPath
    features: tuple[str, ...]
    members: tuple[EnsembleMember, ...]
    rainfall_range: tuple[float, float]

    @classmethod
    def load(cls, folder: HadoopPath) -> Ensemble:
        manifest = json.loads((folder / _MANIFEST).read_text())
        members = tuple(EnsembleMember(**member) for member in manifest["members"])
        return cls(
            folder,
            tuple(manifest["features"]),
            members,
            tuple(manifest["rainfall_range"]),
        )

    @property
    def n_trees(self) -> int:
        return sum(len(member.tree_weights) for member in self.members)

    @property
    def n_nodes(self) -> int:
        return sum(member.n_nodes for member in self.members)

    @property
    def model_paths(self) -> list[str]:
        """The path of each member's saved Spark ML model."""
        return [(self.folder / member.name).path for member in self.members]

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction, in descending order with ties broken by name."""
        weights = sum(
            np.array(member.importances) * self._share(member)
            for member in self.members
        )
        normalized = zip(
            self.features, (weights / (weights.sum() or 1.0)).tolist(), strict=True
        )
        return dict(sorted(normalized, key=lambda entry: (-entry[1], entry[0])))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction` in millimetres, clipped to the training range. Needs no shuffle and supports streaming."""
        lower, upper = map(F.lit, self.rainfall_range)
        return df.withColumn(
            "prediction",
            evaluate_once(
                F.greatest(lower, F.least(upper, self._scorer(self.features)))
            ),
        )

    def broadcast(self) -> TreeScorer:
        """Load and broadcast the trees eagerly, rather than on the first `predict` call."""
        return self._scorer

    def _share(self, member: EnsembleMember) -> float:
        return len(member.tree_weights) / self.n_trees

    @cached_property
    def _scorer(self) -> TreeScorer:
        weights = [
            [weight * self._share(member) for weight in member.tree_weights]
            for member in self.members
        ]
        depth = max(member.max_depth for member in self.members)
        return TreeScorer(
            self.folder.spark, dict(zip(self.model_paths, weights, strict=True)), depth
        )


class TargetStats(NamedTuple):
    """Row count and minimum and maximum rainfall of the training data."""

    n_rows: int
    least: float | None
    greatest: float | None


@dataclass(frozen=True)
class TrainingSet:
    """Binned training data that can be reused across fits. `blocks` is None if there are no rows."""

    features: tuple[str, ...]
    n_rows: int
    n_tasks: int
    rainfall_range: list[float]
    thresholds: list[np.ndarray]
    blocks: RDD[Block] | None

    def fit(self, learner: Learner, folder: HadoopPath) -> Ensemble:
        """Fit an ensemble and save it in a new folder. The learner's bin, seed and task settings must match this set's.

        A model that is too large for scoring is rejected here, before it can be published.
        """
        if self.blocks is None:
            raise NoTrainingRows("there are no complete training rows")
        log.info("fitting %s on %d rows", learner, self.n_rows)
        # Copying an estimator makes Spark ML validate its params.
        estimators = {
            f"trees_{i}": estimator.copy()
            for i, estimator in enumerate(learner.estimators(len(self.features)))
        }
        members = _fit_members(
            self.blocks,
            self.thresholds,
            estimators,
            folder,
            self.n_tasks,
            learner.rows_per_task,
        )
        if (n_nodes := max(member.n_nodes for member in members)) > MAX_GROVE_NODES:
            raise GroveTooLarge(
                f"a grove has {n_nodes} nodes; use more groves or shallower trees"
            )
        manifest = {"features": self.features, "rainfall_range": self.rainfall_range}
        (folder / _MANIFEST).create(
            json.dumps(manifest | {"members": list(map(asdict, members))}, indent=2)
        )
        return Ensemble.load(folder)


@contextmanager
def training_set(
    train: DataFrame,
    features: Sequence[str],
    learner: Learner,
    extent: TargetStats | None = None,
) -> Iterator[TrainingSet]:
    """Bin rows that have `row_no`, the features and `rainfall`, and cache them until the context exits.

    Rows are partitioned by `row_no` and sorted, so each tree samples the same rows on any cluster and when a
    lost partition is recomputed. Pass precomputed target statistics as `extent` to avoid an extra scan.
    """
    n_rows, *rainfall_range = (
        extent or train.agg(F.count("*"), F.min("rainfall"), F.max("rainfall")).first()
    )
    n_tasks = max(learner.min_tasks, math.ceil(n_rows / learner.rows_per_task))
    partitioned = train.repartition(n_tasks, "row_no").sortWithinPartitions(
        *features, "rainfall"
    )
    examples = partitioned.select(
        *[F.col(name).cast("double") for name in (*features, "rainfall")]
    )
    thresholds, blocks = [], None
    with ExitStack() as stack:
        if n_rows:
            with _BINNING, cached(examples):
                get_checkpoint_dir(train.sparkSession)
                ship_library(train.sparkSession)
                thresholds = split_thresholds(
                    examples.select(*features), n_rows, learner.max_bins, learner.seed
                )
                blocks = build_binned_blocks(examples, n_rows, thresholds).persist(
                    BLOCK_STORAGE
                )
                stack.callback(blocks.unpersist)
                blocks.checkpoint()
                blocks.count()
        yield TrainingSet(
            tuple(features), n_rows, n_tasks, rainfall_range, thresholds, blocks
        )


def fit_ensemble(
    train: DataFrame,
    features: Sequence[str],
    learner: Learner,
    folder: HadoopPath,
    extent: TargetStats | None = None,
) -> Ensemble:
    """Fit on rows that have `row_no`, the features and `rainfall`, and save the result in a new folder."""
    with training_set(train, features, learner, extent) as binned:
        return binned.fit(learner, folder)


def _fit_members(
    blocks: RDD[Block],
    thresholds: list[np.ndarray],
    estimators: dict[str, Estimator],
    folder: HadoopPath,
    n_tasks: int,
    max_subtree_rows: int,
) -> list[EnsembleMember]:
    """Fit and save one model per estimator.

    The trunks (top levels) of all trees are trained together first. A trunk needs a sequence of short jobs, each of
    which would otherwise queue behind other sub-forests' long subtree tasks while its own sub-forest ran no tasks.
    """
    tree_params = {
        name: _build_tree_params(estimator, thresholds)
        for name, estimator in estimators.items()
    }
    weights = {name: _tree_weights(estimator) for name, estimator in estimators.items()}
    subforests = [
        name
        for name, estimator in estimators.items()
        if not isinstance(estimator, GBTRegressor)
    ]
    totals = TreeTotals(blocks.context, len(thresholds))

    def fit_and_save(name: str) -> None:
        if name in subforests:
            trees = grow_branches(blocks, trunks[name], tree_params[name], n_tasks)
        else:
            trees = blocks.context.parallelize(
                list(enumerate(boost(blocks, weights[name], tree_params[name]))), 1
            )
        save_trees(
            totals.noting(name, trees),
            weights[name],
            thresholds,
            estimators[name],
            folder / name,
        )
        trees.cleanShuffleDependencies(blocking=True)

    def build_member(name: str) -> EnsembleMember:
        n_nodes, gains = totals.of(name, len(weights[name]))
        importances = _normalize_to_unit_sum(
            sum(map(_normalize_to_unit_sum, gains))
            if name in subforests
            else gains.sum(axis=0)
        )
        tree_weights = (
            [1 / len(gains)] * len(gains) if name in subforests else weights[name]
        )
        return EnsembleMember(
            name,
            tree_weights,
            tree_params[name].max_depth,
            n_nodes,
            importances.tolist(),
        )

    trunk_lists = grow_trunks(
        blocks,
        [(len(weights[name]), tree_params[name]) for name in subforests],
        max_subtree_rows,
    )
    trunks = dict(zip(subforests, trunk_lists, strict=True))
    max_workers = math.ceil(
        _TASKS_PER_CORE * blocks.context.defaultParallelism / n_tasks
    )
    with _BRANCHING:
        run_concurrently(folder.spark, fit_and_save, estimators, max_workers)
    return list(map(build_member, estimators))


def _tree_weights(settings: Estimator) -> list[float]:
    """Return the tree weights that Spark ML would save for this estimator."""
    if isinstance(settings, GBTRegressor):
        return [1.0] + [settings.getStepSize()] * (settings.getMaxIter() - 1)
    return [1.0] * settings.getNumTrees()


def _build_tree_params(settings: Estimator, thresholds: list[np.ndarray]) -> TreeParams:
    is_boosted = isinstance(settings, GBTRegressor)
    return TreeParams(
        n_features=len(thresholds),
        n_candidates=(
            len(thresholds) if is_boosted else int(settings.getFeatureSubsetStrategy())
        ),
        n_bins=max(map(len, thresholds)) + 1,
        max_depth=settings.getMaxDepth(),
        min_leaf_rows=settings.getMinInstancesPerNode(),
        row_share=settings.getSubsamplingRate(),
        seed=settings.getSeed(),
    )


def _normalize_to_unit_sum(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1.0)
