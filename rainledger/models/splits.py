"""NumPy routines for regression tree training: build target histograms and find splits that minimize squared error.

A tree is an array of `NODE`. Target sums are stored as complex numbers with the row count in the imaginary part,
so a single addition updates both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Rows with a bin above `cut` go to node `left + 1`. Leaves have `left == 0`. `gain` is the reduction in squared error.
NODE = np.dtype(
    [
        ("sum", "c16"),
        ("gain", "f8"),
        ("left", "i4"),
        ("feature", "i2"),
        ("cut", "u1"),
        ("depth", "u1"),
    ],
    align=True,
)
# Relative tolerance for split scores. Smaller differences are floating-point error from summation order.
_ROUNDING = 1e-12
# Nodes per split search, sized so that their histograms fit in the CPU cache.
_NODES_PER_SEARCH = 64
# Rows per batch, sized so that the rows and their intermediate arrays fit in the CPU cache.
_ROWS_PER_BATCH = 16_384
# Nodes with at least this many rows are worth processing individually rather than in shared batches.
_LARGE_NODE_ROWS = 2048
# Minimum rows per cell for a joint histogram of two features to be worthwhile.
_ROWS_PER_JOINT_CELL = 2


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. Each tree samples `row_share` of the rows and each node samples `n_candidates` features."""

    n_features: int
    n_candidates: int
    n_bins: int
    max_depth: int
    min_leaf_rows: int
    row_share: float
    seed: int

    def drawn_rows(self, tree_idx: int, block_idx: int, n_rows: int) -> np.ndarray:
        """Return the indices of a tree's training sample within a block. Sampling is deterministic."""
        if self.row_share == 1:
            return np.arange(n_rows)
        return np.flatnonzero(
            self._random(0, tree_idx, block_idx).random(n_rows, np.float32)
            < self.row_share
        )

    def candidates(self, n_nodes: int, *key: int) -> np.ndarray:
        """Sample candidate features independently for each node and return them in ascending order."""
        shuffled = (
            self._random(1, *key).random((n_nodes, self.n_features)).argsort(axis=1)
        )
        return np.sort(shuffled[:, : self.n_candidates], axis=1)

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["depth"] < self.max_depth) & (
            nodes["sum"].imag >= 2 * self.min_leaf_rows
        )

    def _random(self, *key: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed % 2**64, spawn_key=key)
        )


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather values at flat indices known to be in bounds. Wrap mode avoids NumPy's slower bounds check."""
    return values.take(indices, mode="wrap", out=out)


def mean_target(nodes: np.ndarray) -> np.ndarray:
    return nodes["sum"].real / np.maximum(nodes["sum"].imag, 1)


def accumulate_histogram(
    hist: np.ndarray, columns: Sequence[np.ndarray], counted: np.ndarray
) -> None:
    """Add one node's targets to its (candidate, bin) histogram, given a binned column per candidate feature.

    With enough rows, candidates are processed in pairs: the marginals of their joint histogram give both results.
    """
    n_bins = hist.shape[1]
    n_paired = (
        len(columns) // 2 * 2 if len(counted) >= _ROWS_PER_JOINT_CELL * n_bins**2 else 0
    )
    for i in range(0, n_paired, 2):
        joint_hist = np.zeros((n_bins, n_bins), complex)
        cells = columns[i] * np.uint16(n_bins) + columns[i + 1]
        np.add.at(joint_hist.ravel(), cells.astype(np.intp), counted)
        hist[i] += joint_hist.sum(axis=1)
        hist[i + 1] += joint_hist.sum(axis=0)
    for j in range(n_paired, len(columns)):
        np.add.at(hist[j], columns[j].astype(np.intp), counted)


def split_leaves(
    tree: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    hist: np.ndarray,
    params: TreeParams,
) -> np.ndarray:
    """Return the tree with the given leaves split where their histograms show a gain and `max_depth` allows it.

    Children are appended in parent order. Ties are broken in favor of the first split.
    """
    starts = range(0, len(nodes), _NODES_PER_SEARCH)
    splits = [
        _find_best_splits(hist[start : start + _NODES_PER_SEARCH], params.min_leaf_rows)
        for start in starts
    ]
    best_cell, gain, left, total = map(np.concatenate, zip(*splits, strict=True))
    split_idx = np.flatnonzero((gain > 0) & (tree["depth"][nodes] < params.max_depth))
    parents = nodes[split_idx]
    best_cell = best_cell[split_idx]
    first_child = len(tree)

    tree = np.concatenate([tree, np.zeros(2 * len(parents), NODE)])
    tree["sum"][nodes] = total
    tree["gain"][parents] = gain[split_idx]
    tree["left"][parents] = np.arange(first_child, len(tree), 2)
    tree["feature"][parents] = candidates[split_idx, best_cell // params.n_bins]
    tree["cut"][parents] = best_cell % params.n_bins
    tree["sum"][first_child:] = np.column_stack([left, total - left])[split_idx].ravel()
    tree["depth"][first_child:] = tree["depth"][parents].repeat(2) + 1
    return tree


def _find_best_splits(hist: np.ndarray, min_leaf_rows: int) -> tuple[np.ndarray, ...]:
    """Return each node's best histogram cell to split after, gain (0 if none), left sum and total sum."""
    left = hist.cumsum(axis=2).reshape(len(hist), -1)
    total = left[:, -1].copy()
    right = total[:, None] - left
    scores = left.real**2 / np.maximum(left.imag, 1) + right.real**2 / np.maximum(
        right.imag, 1
    )
    scores *= np.minimum(left.imag, right.imag) >= min_leaf_rows
    best_score = scores.max(axis=1)
    best_cell = (scores >= (best_score * (1 - _ROUNDING))[:, None]).argmax(axis=1)
    gain = best_score - total.real**2 / np.maximum(total.imag, 1)
    return (
        best_cell,
        gain * (gain > best_score * _ROUNDING),
        left[np.arange(len(hist)), best_cell],
        total,
    )


def rows_by_leaf(
    tree: np.ndarray, leaves: Iterable[int], bins: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route rows through the tree and yield (leaf, row indices) for each requested leaf that they reach."""
    left, feature, cut = (tree[name].tolist() for name in ("left", "feature", "cut"))
    path_nodes = set(leaves)
    for node in reversed(range(len(tree))):
        if left[node] and (left[node] in path_nodes or left[node] + 1 in path_nodes):
            path_nodes.add(node)
    stack = [(0, rows)] if path_nodes else []
    while stack:
        node, rows = stack.pop()
        if left[node]:
            goes_right = take_unchecked(bins[feature[node]], rows) > cut[node]
            children = ((left[node], ~goes_right), (left[node] + 1, goes_right))
            partitions = [
                (child, np.flatnonzero(mask))
                for child, mask in children
                if child in path_nodes
            ]
            stack += [
                (child, take_unchecked(rows, indices))
                for child, indices in partitions
                if len(indices)
            ]
        else:
            yield node, rows


def grow_branch(
    root: np.ndarray,
    bins: np.ndarray,
    target: np.ndarray,
    params: TreeParams,
    key: tuple[int, ...],
) -> np.ndarray:
    """Grow a subtree level by level from a single-node tree whose rows are all in memory.

    Large nodes keep their own row indices. Rows of small nodes share batches and look up their node's features.
    """
    tree, nodes, counted, bins_by_row = (
        root,
        np.zeros(1, np.intp),
        target + 1j,
        bins.T.copy(),
    )
    large_nodes, batches = {0: np.arange(len(target))}, []
    slots = np.ones(1, np.intp)
    while True:
        candidates = params.candidates(len(nodes), *key, len(tree))
        features = np.zeros((params.n_candidates, 1 + len(nodes)), np.intp)
        features[:, 1:] = candidates.T
        hist = np.zeros((*features.shape, params.n_bins), complex)
        for node, rows in large_nodes.items():
            columns = [
                take_unchecked(bins[feature], rows)
                for feature in features[:, slots[node]].tolist()
            ]
            accumulate_histogram(
                hist[:, slots[node]], columns, take_unchecked(counted, rows)
            )
        for batch in batches:
            batch.add_to(hist, features)
        first_child = len(tree)
        tree = split_leaves(tree, nodes, candidates, hist[:, 1:].swapaxes(0, 1), params)
        parents = tree.take(nodes)
        nodes = first_child + np.flatnonzero(params.may_split(tree[first_child:]))
        if not len(nodes):
            return tree

        slots = np.zeros(len(tree), np.intp)
        slots[nodes] = 1 + np.arange(len(nodes))
        routing_table = _build_routing_table(parents, slots, params.n_bins)
        for batch in batches:
            batch.descend(*routing_table)
        children = {
            child: rows
            for child, rows in _partition_rows_by_child(tree, large_nodes, bins)
            if slots[child]
        }
        large_nodes = {
            child: rows
            for child, rows in children.items()
            if len(rows) >= _LARGE_NODE_ROWS
        }
        small_nodes = {
            slots[child]: rows
            for child, rows in children.items()
            if child not in large_nodes
        }
        batches = [batch for batch in batches if len(batch.place)] + _build_batches(
            small_nodes, bins_by_row, counted, params.n_bins
        )


def _partition_rows_by_child(
    tree: np.ndarray, node_rows: dict[int, np.ndarray], bins: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition each split node's rows between its children, yielding (child, row indices)."""
    splits = tree[list(node_rows)][["left", "feature", "cut"]].tolist()
    for (left, feature, cut), rows in zip(splits, node_rows.values(), strict=True):
        if left:
            goes_right = take_unchecked(bins[feature], rows) > cut
            yield left, take_unchecked(rows, (~goes_right).nonzero()[0])
            yield left + 1, take_unchecked(rows, goes_right.nonzero()[0])


def _build_routing_table(
    parents: np.ndarray, slots: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two lookup arrays indexed by parent slot: the split feature, and the child slot for each bin."""
    left = parents["left"][:, None]
    child_by_cell = np.zeros((1 + len(parents), n_bins), np.intp)
    child_by_cell[1:] = left + (
        (left > 0) & (np.arange(n_bins) > parents["cut"][:, None])
    )
    return np.append(0, parents["feature"]), take_unchecked(slots, child_by_cell)


def _build_batches(
    slot_rows: dict[int, np.ndarray],
    bins_by_row: np.ndarray,
    counted: np.ndarray,
    n_bins: int,
) -> list[_Batch]:
    """Copy the rows of the given node slots into batches of at most `_ROWS_PER_BATCH` rows."""
    if not slot_rows:
        return []
    rows = np.concatenate(list(slot_rows.values()))
    slot = np.repeat(list(slot_rows), list(map(len, slot_rows.values())))
    spans = [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    ]
    return [
        _Batch(
            bins_by_row.take(rows[span], axis=0),
            take_unchecked(counted, rows[span]),
            slot[span],
            n_bins,
        )
        for span in spans
    ]


class _Batch:
    """A batch of rows from small nodes.

    `place` holds each row's slot: the 1-based index of its node within the level, or 0 once it reaches a leaf.
    """

    def __init__(
        self, bins: np.ndarray, counted: np.ndarray, slot: np.ndarray, n_bins: int
    ) -> None:
        self.bins = bins
        self.counted = counted
        self.place = slot
        self.n_bins = n_bins
        self.row_starts = np.arange(0, bins.size, bins.shape[1])

    def add_to(self, hist: np.ndarray, features: np.ndarray) -> None:
        """Add the batch's targets to the (candidate, slot, bin) histogram in place."""
        slot_offsets = self.place * self.n_bins
        for candidate_hist, feature in zip(hist, features, strict=True):
            np.add.at(
                candidate_hist.ravel(), self._cells(slot_offsets, feature), self.counted
            )

    def descend(self, feature: np.ndarray, slot_by_cell: np.ndarray) -> None:
        """Route each row to its child node. Drop rows in leaves once there are enough to justify the copy."""
        self.place = take_unchecked(
            slot_by_cell, self._cells(self.place * self.n_bins, feature)
        )
        if np.count_nonzero(self.place) < 0.75 * len(self.place):
            active_idx = np.flatnonzero(self.place > 0)
            self.place, self.counted = take_unchecked(
                self.place, active_idx
            ), take_unchecked(self.counted, active_idx)
            self.bins, self.row_starts = (
                self.bins.take(active_idx, axis=0),
                self.row_starts[: len(active_idx)],
            )

    def _cells(self, slot_offsets: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Return each row's flat cell index: its slot offset plus its bin in the feature given for that slot."""
        index = take_unchecked(feature, self.place)
        index += self.row_starts
        index[:] = take_unchecked(self.bins, index)
        index += slot_offsets
        return index


def attach_branches(
    base_tree: np.ndarray, subtrees: Iterable[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Return a copy of the base tree with each given leaf replaced by the subtree grown from it."""
    parts = [base_tree.copy()]
    n_nodes = len(base_tree)
    for leaf, subtree in subtrees:
        reindexed = subtree.copy()
        reindexed["left"][reindexed["left"] > 0] += n_nodes - 1
        parts[0][leaf] = reindexed[0]
        parts.append(reindexed[1:])
        n_nodes += len(reindexed) - 1
    return np.concatenate(parts)
