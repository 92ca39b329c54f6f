"""Vectorized batch inference for saved Spark ML tree ensembles.

Spark ML's `transform` evaluates every tree for one row at a time. A deep forest is far larger than the CPU
cache, so nearly every node lookup is a cache miss. Evaluating one tree at a time on a whole Arrow batch
keeps that tree in cache and produces the same predictions many times faster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rainledger.models.parallel import run_concurrently
from rainledger.models.splits import take_unchecked
from rainledger.session import ship_library

# Maximum number of nodes (12 or 16 bytes each) per broadcast. A grove of 38 trees of depth 16 stays below this
# regardless of training set size. Forest size is unbounded, since a forest can contain any number of groves.
MAX_GROVE_NODES = 5_000_000
# Limit concurrent reads: collecting and sorting a grove takes several times its final memory footprint.
_GROVES_READ_AT_ONCE = 3
# Up to this depth, evaluating every node on whole byte columns is cheaper than a per-row node lookup.
_CROWN_DEPTH = 4
# Enough rows to amortize loading a tree from memory, while their ranks still fit in cache alongside it.
_ROWS_PER_WALK = 20_000

# Subset of Spark ML's saved tree schema needed for prediction. Leaves have child IDs of -1.
_SAVED_NODES = """treeID INT, nodeData STRUCT<id: INT, prediction: DOUBLE, leftChild: INT, rightChild: INT,
    split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>>>"""


class Tree(NamedTuple):
    """A bit-packed decision tree.

    `crown` holds the split features and cut points of each top level, and `exits` the indices of the nodes just
    below those levels. `words` and `values` hold each node's packed encoding and weighted value.
    """

    crown: list[tuple[np.ndarray, np.ndarray]]
    exits: np.ndarray
    words: np.ndarray
    values: np.ndarray

    def below_crown(self, ranks: np.ndarray) -> np.ndarray:
        """Return each row's node after the top levels. Each level stores all left children, then all right ones."""
        exit_idx = np.arange(len(self.exits), dtype=np.uint8)[:, None]
        for features, cuts in reversed(self.crown):
            left = exit_idx[: len(features)]
            right = exit_idx[len(features) :]
            exit_idx = (ranks[features] > cuts).view(np.uint8)
            exit_idx *= right - left
            exit_idx += left
        return take_unchecked(self.exits, exit_idx[0])


class Grove(NamedTuple):
    """A group of trees that split on ranks. A value's rank is the number of its feature's thresholds below it.

    Each node is packed into one word. From the least significant bit, the fields are the feature index, the
    headroom (maximum rank minus cut point) and the left child index. Adding a rank above the cut point overflows
    the headroom field and carries into the child index, selecting the right child, which is stored next.
    A leaf points to itself and never overflows.
    """

    thresholds: dict[int, np.ndarray]
    feature_bits: int
    rank_bits: int
    trees: list[Tree]

    def add_to(
        self, predictions: np.ndarray, columns: Sequence[np.ndarray], depth: int
    ) -> None:
        """Add each row's weighted leaf values to `predictions` in place."""
        child_shift = self.feature_bits + self.rank_bits
        ranks = np.zeros(
            (len(columns), len(predictions)), _min_unsigned_dtype(self.rank_bits)
        )
        for feature, thresholds in self.thresholds.items():
            (columns[feature] > thresholds[:, None]).view(np.uint8).sum(
                axis=0, dtype=ranks.dtype, out=ranks[feature]
            )
        ranks_by_row = ranks.T.copy()
        row_starts = np.arange(
            0,
            ranks.size,
            len(columns),
            np.result_type(np.uint32, np.min_scalar_type(ranks.size)),
        )
        for tree in self.trees:
            node = tree.below_crown(ranks)
            for _ in range(depth - len(tree.crown)):
                node = take_unchecked(tree.words, node)
                rank_idx = (node & (2**self.feature_bits - 1)) + row_starts
                node += np.left_shift(
                    take_unchecked(ranks_by_row, rank_idx),
                    self.feature_bits,
                    dtype=node.dtype,
                )
                node >>= child_shift
            predictions += take_unchecked(tree.values, node)


class TreeScorer:
    """Scores rows as a weighted sum of saved trees. Each model is collected, broadcast and applied separately."""

    def __init__(
        self,
        spark: SparkSession,
        tree_weights: Mapping[str, Sequence[float]],
        depth: int,
    ) -> None:
        """`tree_weights` maps the path of each saved model to the weights of its trees."""

        def load_grove(path: str) -> Grove:
            return _read_grove(spark, path, tree_weights[path])

        ship_library(spark)
        groves = run_concurrently(spark, load_grove, tree_weights, _GROVES_READ_AT_ONCE)
        broadcast_groves = [spark.sparkContext.broadcast(grove) for grove in groves]

        @F.arrow_udf("double")
        def weighted_sum(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for columns in _coalesce_batches(batches):
                predictions = np.zeros(len(columns[0]))
                for grove in broadcast_groves:
                    grove.value.add_to(predictions, columns, depth)
                yield pa.array(predictions)

        self._weighted_sum = weighted_sum

    def __call__(self, features: Sequence[str]) -> Column:
        """Return the prediction column. The feature columns must not contain nulls."""
        return self._weighted_sum(*[F.col(name).cast("double") for name in features])


def _coalesce_batches(
    batches: Iterable[tuple[pa.Array, ...] | pa.Array],
) -> Iterator[np.ndarray]:
    """Concatenate consecutive Arrow batches until they reach `_ROWS_PER_WALK` rows or the input ends.

    Spark passes a single column as a bare array rather than a tuple.
    """
    buffer, n_rows = [], 0
    for batch in batches:
        columns = [
            column.to_numpy()
            for column in (batch if isinstance(batch, tuple) else [batch])
        ]
        # Replace NaN with -inf, as it never exceeds a threshold.
        buffer.append(np.fmax(columns, -np.inf))
        n_rows += len(columns[0])
        if n_rows >= _ROWS_PER_WALK:
            yield np.hstack(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield np.hstack(buffer)


def _read_grove(
    spark: SparkSession, model_path: str, weights: Sequence[float]
) -> Grove:
    model_df = (
        spark.read.schema(_SAVED_NODES)
        .parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
    )
    sort_keys = ["treeID", "id"]
    nodes_df = model_df.select(
        *sort_keys,
        F.col("split.featureIndex").cast("short").alias("feature"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), "prediction").alias(
            "number"
        ),
        "leftChild",
        "rightChild",
    )
    sorted_nodes = nodes_df.toArrow().sort_by(
        [(name, "ascending") for name in sort_keys]
    )
    return pack_grove(
        weights, *(column.to_numpy() for column in sorted_nodes.columns[1:])
    )


def pack_grove(
    weights: Sequence[float],
    node_id: np.ndarray,
    feature: np.ndarray,
    number: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> Grove:
    """Build a `Grove` from nodes sorted by tree and node ID. `number` is the split threshold or the leaf value."""
    thresholds = {}
    cut = np.zeros(len(node_id), np.int32)
    for split_feature in np.unique(feature[left >= 0]).tolist():
        nodes = np.flatnonzero(feature == split_feature)
        thresholds[split_feature] = np.unique(number[nodes])
        cut[nodes] = thresholds[split_feature].searchsorted(number[nodes])
    bits = (
        max(thresholds, default=0).bit_length(),
        max(map(len, thresholds.values()), default=0).bit_length(),
    )
    tree_bounds = np.flatnonzero(node_id == 0)[1:]
    arrays = [
        np.split(array, tree_bounds)
        for array in (feature.clip(0), cut, number, np.column_stack([left, right]))
    ]
    return Grove(
        thresholds,
        *bits,
        [_pack_tree(*tree, *bits) for tree in zip(weights, *arrays, strict=True)],
    )


def _pack_tree(
    weight: float,
    feature: np.ndarray,
    cut: np.ndarray,
    number: np.ndarray,
    children: np.ndarray,
    feature_bits: int,
    rank_bits: int,
) -> Tree:
    """Bit-pack a tree, reordering its nodes so that siblings are adjacent."""
    ids = np.arange(len(children))
    is_split = children[:, 0] >= 0
    order = np.append(0, children[is_split])
    packed_idx = np.empty_like(ids)
    packed_idx[order] = ids
    left, right = np.where(is_split, children.T, ids)
    headroom = (2**rank_bits - 1 - cut) * is_split
    words = (packed_idx[left] << rank_bits | headroom) << feature_bits | feature
    if len(ids) << (rank_bits + feature_bits) <= 2**32:
        words = words.astype(np.uint32)
    top_levels, level = [], ids[:1]
    while not top_levels or (len(top_levels) < _CROWN_DEPTH and is_split[level].any()):
        top_levels.append(
            (feature[level], cut[level, None].astype(_min_unsigned_dtype(rank_bits)))
        )
        level = np.append(left[level], right[level])
    return Tree(top_levels, packed_idx[level], words[order], weight * number[order])


def _min_unsigned_dtype(n_bits: int) -> np.dtype:
    return np.min_scalar_type(2**n_bits - 1)
