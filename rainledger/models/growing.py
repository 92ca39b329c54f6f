"""Distributed tree training on binned rows.

Large nodes are split using histograms aggregated across partitions, without shuffling their rows. Deeper levels have
so many nodes that the histograms would be larger than the data. So once a node's rows fit in one task, they are
shuffled to a task that builds the whole subtree locally. In both cases a split is chosen using all of the node's rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD

from rainledger.models.binning import BLOCK_STORAGE, Block
from rainledger.models.splits import (
    NODE,
    TreeParams,
    accumulate_histogram,
    attach_branches,
    grow_branch,
    mean_target,
    take_unchecked,
    rows_by_leaf,
    split_leaves,
)

# Above this many partitions, histograms are partially aggregated on the executors with treeReduce.
_PARTITIONS_PER_REDUCE = 32
# Every task returns a histogram per node, so trees beyond this many nodes are deferred to the next pass.
_NODES_PER_PASS = 1024
_TREES_PER_CHECKPOINT = 20
# Approximate row limit for a bundle of subtrees. A task decompresses one bundle at a time.
_ROWS_PER_BUNDLE = 4_000_000


class Trunk(NamedTuple):
    """The top levels of a tree. `buds` lists the leaves that still need to be expanded into subtrees."""

    tree: np.ndarray
    buds: list[int]


class _CompressedRows:
    """A block's compressed rows for a bundle of subtrees. Each row is stored once, with a bitmask per subtree."""

    def __init__(self, block: Block, rows_by_subtree: dict[int, np.ndarray]) -> None:
        def build_mask(*row_lists: np.ndarray) -> np.ndarray:
            mask = np.zeros(len(block.target), bool)
            for rows in row_lists:
                mask[rows.astype(np.intp)] = True
            return mask

        selected = np.flatnonzero(build_mask(*rows_by_subtree.values()))
        self.block_no = block.number
        self._buds = list(rows_by_subtree)
        self._bins = _compress_array(block.bins.take(selected, axis=1, mode="wrap"))
        self._target = _compress_array(take_unchecked(block.target, selected))
        self._bits = _compress_array(
            np.array(
                [
                    np.packbits(take_unchecked(build_mask(rows), selected))
                    for rows in rows_by_subtree.values()
                ]
            )
        )

    def rows_of(
        self, subtree_ids: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bins and targets for each subtree, or empty arrays if it has no rows in this block."""
        target = _decompress_array(self._target, np.float64)
        bins = _decompress_array(self._bins, np.uint8).reshape(-1, len(target))
        bitmasks = dict(
            zip(
                self._buds,
                _decompress_array(self._bits, np.uint8).reshape(len(self._buds), -1),
                strict=True,
            )
        )
        for subtree_id in subtree_ids:
            rows = np.flatnonzero(
                np.unpackbits(bitmasks[subtree_id]).view(bool)
                if subtree_id in bitmasks
                else []
            )
            yield bins.take(rows, axis=1, mode="wrap"), take_unchecked(target, rows)


def grow_trunks(
    blocks: RDD[Block],
    subforests: Sequence[tuple[int, TreeParams]],
    max_subtree_rows: int,
) -> list[list[Trunk]]:
    """Build the top levels of the trees in each sub-forest, given as a (tree count, parameters) pair.

    Splits the roots and every node with more than `max_subtree_rows` rows. All sub-forests share each level's scan.
    """
    origins = [
        (params, tree_id)
        for n_trees, params in subforests
        for tree_id in range(n_trees)
    ]
    trunks = [Trunk(np.zeros(1, NODE), []) for _ in origins]
    pending_nodes = {trunk_id: np.zeros(1, np.intp) for trunk_id in range(len(trunks))}
    while pending_nodes:
        level, n_nodes = {}, 0
        while pending_nodes and n_nodes < _NODES_PER_PASS:
            trunk_id = next(iter(pending_nodes))
            nodes, (params, tree_id) = pending_nodes.pop(trunk_id), origins[trunk_id]
            level[trunk_id] = (
                trunks[trunk_id].tree,
                nodes,
                params.candidates(len(nodes), tree_id, int(nodes[0])),
            )
            n_nodes += len(nodes)
        for trunk_id, histograms in _level_sums(blocks, level, origins).items():
            params, _ = origins[trunk_id]
            tree = split_leaves(*level[trunk_id], histograms, params)
            children = np.arange(len(trunks[trunk_id].tree), len(tree))
            children = children[params.may_split(tree[children])]
            is_large = tree["sum"][children].imag > max_subtree_rows
            trunks[trunk_id] = Trunk(
                tree, trunks[trunk_id].buds + children[~is_large].tolist()
            )
            if is_large.any():
                pending_nodes[trunk_id] = children[is_large]
    trunk_iter = iter(trunks)
    return [list(islice(trunk_iter, n_trees)) for n_trees, _ in subforests]


def _level_sums(
    blocks: RDD[Block],
    level: dict[int, tuple],
    origins: Sequence[tuple[TreeParams, int]],
) -> dict[int, np.ndarray]:
    """Compute each trunk's target histograms, indexed by node, candidate feature and bin.

    Per trunk, `level` holds (tree, nodes, candidate features) and `origins` holds (parameters, tree ID in its sub-forest).
    """

    def compute_histograms(
        partition: Iterable[Block],
    ) -> Iterator[dict[int, np.ndarray]]:
        histograms = {
            i: np.zeros((*features.shape, origins[i][0].n_bins), complex)
            for i, (_, _, features) in level.items()
        }
        for block in partition:
            target_and_count = block.target + 1j
            for trunk_id, (tree, nodes, candidates) in level.items():
                params, tree_id = origins[trunk_id]
                node_index = {node: idx for idx, node in enumerate(nodes.tolist())}
                sampled_rows = params.drawn_rows(
                    tree_id, block.number, len(target_and_count)
                )
                for node, rows in rows_by_leaf(
                    tree, node_index, block.bins, sampled_rows
                ):
                    columns, targets = [
                        block.bins[feature] for feature in candidates[node_index[node]]
                    ], target_and_count
                    if len(rows) < len(target_and_count):
                        columns, targets = [
                            take_unchecked(column, rows) for column in columns
                        ], take_unchecked(target_and_count, rows)
                    accumulate_histogram(
                        histograms[trunk_id][node_index[node]], columns, targets
                    )
        yield histograms

    def merge_histograms(
        left: dict[int, np.ndarray], right: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        return {
            trunk_id: histograms + right[trunk_id]
            for trunk_id, histograms in left.items()
        }

    partials = blocks.mapPartitions(compute_histograms)
    return (
        partials.treeReduce(merge_histograms)
        if partials.getNumPartitions() > _PARTITIONS_PER_REDUCE
        else partials.reduce(merge_histograms)
    )


def grow_branches(
    blocks: RDD[Block], trunks: list[Trunk], params: TreeParams, n_tasks: int
) -> RDD:
    """Build the remaining subtrees and return the completed trees as (tree ID, tree) pairs.

    Rows are grouped by bundle of subtrees, and the subtrees are then grouped by tree. Rows shared by subtrees of
    different trees are shuffled only once per bundle.
    """
    row_counts = {
        (i, root): trunk.tree["sum"][root].imag
        for i, trunk in enumerate(trunks)
        for root in trunk.buds
    }
    # Subtrees are assigned round-robin to bundles, and bundles to partitions, so sorting by size balances the tasks.
    subtree_roots = sorted(row_counts, key=row_counts.get, reverse=True)
    subtree_id_by_root = {
        root: subtree_id for subtree_id, root in enumerate(subtree_roots)
    }
    n_bundles = n_tasks * math.ceil(
        sum(row_counts.values()) / (n_tasks * _ROWS_PER_BUNDLE)
    )

    def assign_to_bundles(block: Block) -> Iterator[tuple[int, _CompressedRows]]:
        bundles = defaultdict(dict)
        for tree_id, trunk in enumerate(trunks):
            sampled_rows = params.drawn_rows(tree_id, block.number, len(block.target))
            for root, rows in rows_by_leaf(*trunk, block.bins, sampled_rows):
                subtree_id = subtree_id_by_root[tree_id, root]
                bundles[subtree_id % n_bundles][subtree_id] = rows.astype(np.uint32)
        for bundle_id, rows_by_subtree in bundles.items():
            yield bundle_id, _CompressedRows(block, rows_by_subtree)

    def build_subtrees(
        group: tuple[int, Iterable[_CompressedRows]],
    ) -> Iterator[tuple[int, list]]:
        bundle_id, batches = group
        subtree_ids = range(bundle_id, len(subtree_roots), n_bundles)
        rows_by_block = [
            batch.rows_of(subtree_ids)
            for batch in sorted(batches, key=lambda batch: batch.block_no)
        ]
        for subtree_id, *chunks in zip(subtree_ids, *rows_by_block, strict=True):
            tree_id, root = subtree_roots[subtree_id]
            bins, target = map(np.hstack, zip(*chunks, strict=True))
            yield tree_id, [
                (
                    root,
                    grow_branch(
                        trunks[tree_id].tree[[root]],
                        bins,
                        target,
                        params,
                        (tree_id, root),
                    ),
                )
            ]

    def attach_subtrees(group: tuple[int, list]) -> tuple[int, np.ndarray]:
        tree_id, subtrees = group
        return tree_id, attach_branches(trunks[tree_id].tree, sorted(subtrees))

    subtrees = (
        blocks.flatMap(assign_to_bundles).groupByKey(n_tasks).flatMap(build_subtrees)
    )
    trees = subtrees.reduceByKey(list.__add__, min(n_tasks, len(trunks))).map(
        attach_subtrees
    )
    complete_trees = [
        (tree_id, trunk.tree) for tree_id, trunk in enumerate(trunks) if not trunk.buds
    ]
    return (
        trees.union(blocks.context.parallelize(complete_trees, 1))
        if complete_trees
        else trees
    )


def boost(
    blocks: RDD[Block], weights: list[float], params: TreeParams
) -> list[np.ndarray]:
    """Fit one tree per weight: the first on the target, the rest on the negative squared-loss gradient (2 * residual)."""
    trees = [_grow_on_all_features(blocks, params)]
    with ExitStack() as stack:
        current = blocks
        for weight in weights[:-1]:
            update_residuals = partial(
                _update_residuals,
                tree=trees[-1],
                weight=weight,
                scale=2 if current is blocks else 1,
            )
            previous, current = current, current.map(update_residuals).persist(
                BLOCK_STORAGE
            )
            stack.callback(current.unpersist)
            if len(trees) % _TREES_PER_CHECKPOINT == 0:
                current.checkpoint()
            trees.append(_grow_on_all_features(current, params))
            if previous is not blocks:
                previous.unpersist()
    return trees


def _grow_on_all_features(blocks: RDD[Block], params: TreeParams) -> np.ndarray:
    """Build a tree without feature subsampling, using one pass over the blocks per level.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the other is derived from the parent.
    """

    def get_candidate_features(nodes: np.ndarray) -> np.ndarray:
        return np.tile(np.arange(params.n_features), (len(nodes), 1))

    def compute_histograms(nodes: np.ndarray) -> np.ndarray:
        return _level_sums(
            blocks, {0: (tree, nodes, get_candidate_features(nodes))}, [(params, 0)]
        )[0]

    tree, nodes = np.zeros(1, NODE), np.zeros(1, np.intp)
    histograms = compute_histograms(nodes)
    while True:
        first_child = len(tree)
        tree = split_leaves(
            tree, nodes, get_candidate_features(nodes), histograms, params
        )
        children = np.arange(first_child, len(tree))
        if not params.may_split(tree[children]).any():
            return tree
        left, right = children[::2], children[1::2]
        smaller = np.where(
            tree["sum"][left].imag <= tree["sum"][right].imag, left, right
        )
        smaller_histograms = compute_histograms(smaller)
        histograms = (histograms[tree["left"][nodes] > 0] - smaller_histograms).repeat(
            2, axis=0
        )
        histograms[smaller - first_child] = smaller_histograms
        # Clear any floating-point error that the subtraction left in empty bins.
        histograms[histograms.imag == 0] = 0
        nodes = children


def _update_residuals(
    block: Block, tree: np.ndarray, weight: float, scale: int
) -> Block:
    """Return the block with its target replaced by `scale * target - 2 * weight * prediction`."""
    target = scale * block.target
    updates = 2 * weight * mean_target(tree)
    leaves = np.flatnonzero(tree["left"] == 0).tolist()
    for leaf, rows in rows_by_leaf(tree, leaves, block.bins, np.arange(len(target))):
        target[rows] -= updates[leaf]
    return block._replace(target=target)


def _compress_array(array: np.ndarray) -> tuple[bytes, int]:
    return pa.compress(array.tobytes(), "zstd", asbytes=True), array.nbytes


def _decompress_array(compressed: tuple[bytes, int], dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(*compressed, "zstd", asbytes=True), dtype)
