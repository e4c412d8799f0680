"""Batched BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A tree is stored as its fingerprints, root first, and the parent index of each. A child's key is
its Hamming distance to its parent, and siblings have distinct keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from martflow.llm.arrays import (
    Batches,
    list_array,
    list_sizes,
    sizes_to_offsets,
    parent_indices,
    ranges,
    slice_by_weight,
    connected_component_roots,
)

N_DISTANCES = 65
NO_PARENT = -1
# Maximum (probe, node) pairs a search holds in memory, unless a single tree needs more.
MAX_VISITS = 1 << 20


def build_trees(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return parent indices for consecutive trees of the given sizes, built one level per pass."""
    roots = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    is_root = np.arange(len(values)) == roots
    parents = roots.copy()
    pending = np.flatnonzero(~is_root)
    while len(pending):
        edges = _encode_edges(values, pending, parents[pending])
        _, first_idx, edge_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        child = pending[first_idx][edge_idx]
        parents[pending[child != pending]] = child[child != pending]
        pending = pending[child != pending]
    return np.where(is_root, NO_PARENT, parents - roots).astype(np.int32)


def search_trees(
    values: np.ndarray,
    parents: np.ndarray,
    sizes: np.ndarray,
    probes: np.ndarray,
    probe_trees: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's tree, yielding probe and value indices within ``radius`` per level.

    By the triangle inequality, a probe at distance d from a node can only match in the subtrees
    whose keys lie in [d - radius, d + radius].
    """
    roots = sizes_to_offsets(sizes)[:-1]
    children = np.flatnonzero(parents != NO_PARENT)
    edges = _encode_edges(
        values, children, (parents + np.repeat(roots, sizes))[children]
    )
    order = np.argsort(edges)
    edges, children = edges[order], children[order]

    probe_idx = np.arange(len(probes))
    node_idx = roots[probe_trees]
    while len(probe_idx):
        distance = _hamming_distance(probes[probe_idx], values[node_idx])
        yield probe_idx[distance <= radius], node_idx[distance <= radius]
        min_edge = node_idx * N_DISTANCES + np.maximum(distance - radius, 0)
        max_edge = node_idx * N_DISTANCES + np.minimum(
            distance + radius, N_DISTANCES - 1
        )
        starts = edges.searchsorted(min_edge)
        n_children = edges.searchsorted(max_edge, "right") - starts
        probe_idx = np.repeat(probe_idx, n_children)
        node_idx = children[ranges(starts, n_children)]


def add_parents(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Build a BK-tree from each row's ``members`` and append it as the ``parents`` column."""
    for batch in batches:
        sizes = list_sizes(batch["members"])
        parents = build_trees(batch["members"].flatten().to_numpy(), sizes)
        yield batch.append_column(
            "parents", list_array(parents, sizes_to_offsets(sizes))
        )


def link_probes(radius: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Search each row's tree for its ``probes`` and yield a spanning forest of the matches.

    The forest has the same connected components as all matching pairs, with one edge per
    non-root fingerprint.
    """
    for batch in batches:
        sizes = list_sizes(batch["members"])
        n_probes = list_sizes(batch["probes"])
        for chunk in slice_by_weight(sizes * n_probes, MAX_VISITS):
            values, parents, probes = (
                batch[name][chunk].flatten().to_numpy()
                for name in ("members", "parents", "probes")
            )
            probe_trees = parent_indices(n_probes[chunk])
            matches = search_trees(
                values, parents, sizes[chunk], probes, probe_trees, radius
            )
            probe_idx, match_idx = map(np.concatenate, zip(*matches))
            nodes, node_idx = np.unique(
                np.concatenate([values, probes]), return_inverse=True
            )
            endpoints = node_idx[match_idx], node_idx[len(values) + probe_idx]
            roots = nodes[connected_component_roots(len(nodes), *endpoints)]
            yield pa.record_batch(
                {"a": roots[roots != nodes], "b": nodes[roots != nodes]}
            )


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _encode_edges(
    values: np.ndarray, children: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Pack the parent index and key into one integer, so that a node's edges sort together."""
    return parents * N_DISTANCES + _hamming_distance(values[children], values[parents])
