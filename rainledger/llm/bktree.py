"""BK-trees over 64-bit fingerprints, stored in flat arrays to vectorize building and searching across many trees.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a search only needs to
follow edges whose key is within the search radius of the probe's distance to the node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rainledger.llm.arrays import expand_ranges

_N_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 16


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per segment of distinct fingerprints, level by level, and return each node's parent edge.

    An edge is encoded as the parent's index within the segment times 65, plus the distance to the parent.
    The first node of each segment is the root and has edge -1.
    """
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    edges = np.full(len(fingerprints), -1, np.int32)
    pending_nodes = np.flatnonzero(roots != np.arange(len(roots)))
    parents = roots[pending_nodes]
    while len(pending_nodes):
        edge_keys = parents * _N_DISTANCES + np.bitwise_count(
            fingerprints[pending_nodes] ^ fingerprints[parents]
        )
        unique_keys, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending_nodes[first_idx]
        edges[children] = unique_keys - roots[children] * _N_DISTANCES
        still_pending = pending_nodes != children[inverse_idx]
        pending_nodes = pending_nodes[still_pending]
        parents = children[inverse_idx][still_pending]
    return edges


def search_trees(
    fingerprints: np.ndarray,
    edges: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    probe_offsets: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree with its segment of probes, yielding the probe and node indexes of matches within `radius`."""
    children = np.flatnonzero(edges >= 0)
    edge_keys = (edges + np.repeat(offsets[:-1], np.diff(offsets)) * _N_DISTANCES)[
        children
    ]
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]
    stack = [(np.arange(len(probes)), np.repeat(offsets[:-1], np.diff(probe_offsets)))]
    while stack:
        probe_idx, node_idx = stack.pop()
        distances = np.bitwise_count(probes[probe_idx] ^ fingerprints[node_idx]).astype(
            np.int64
        )
        yield probe_idx[distances <= radius], node_idx[distances <= radius]
        start_keys = node_idx * _N_DISTANCES + np.maximum(distances - radius, 0)
        end_keys = node_idx * _N_DISTANCES + np.minimum(
            distances + radius + 1, _N_DISTANCES
        )
        visit_idx, edge_idx = expand_ranges(
            np.searchsorted(edge_keys, start_keys), np.searchsorted(edge_keys, end_keys)
        )
        for start in range(0, len(edge_idx), _VISIT_BATCH_SIZE):
            batch = slice(start, start + _VISIT_BATCH_SIZE)
            stack.append((probe_idx[visit_idx[batch]], children[edge_idx[batch]]))
