"""NumPy routines for fitting isolation trees and scoring batches of rows inside a task.

Operations are vectorized across trees, one level at a time. Node ``i`` has children ``2i + 1`` and
``2i + 2``, so a forest is stored as three arrays of shape (trees, nodes).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = -1

_EULER_GAMMA = 0.5772156649

# Number of (row, tree) traversals per batch; small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 12_000

# Per-byte lookup tables: the popcount, and the bit positions ordered with set bits first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BIT_COUNTS = _BYTE_TO_BITS.sum(axis=1)
_SET_BITS = np.argsort(1 - _BYTE_TO_BITS, kind="stable")


class Forest(NamedTuple):
    """Split feature (or LEAF), threshold and sample count, each indexed by tree and node."""

    feature: np.ndarray
    threshold: np.ndarray
    size: np.ndarray


def allocate_forest(trees: int, rows_per_tree: int) -> Forest:
    """Allocate an empty forest with the standard depth limit, ``ceil(log2(rows_per_tree))``."""
    shape = (trees, 2 ** ((rows_per_tree - 1).bit_length() + 1) - 1)
    return Forest(
        np.full(shape, LEAF, np.int8), np.full(shape, np.inf), np.zeros(shape, np.int32)
    )


def node_depth(node: np.ndarray) -> np.ndarray:
    """Return the depth of each node index; the root has depth 0."""
    return np.frexp(node + 1)[1] - 1


def expected_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected number of splits needed to isolate one of ``size`` rows."""
    n = np.maximum(size, 3)
    estimate = 2 * (np.log(n - 1) + _EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(size > 2, estimate, size == 2)


def draw_samples(rows: int, trees: int, rows_per_tree: int, seed: int) -> np.ndarray:
    """Draw a uniform sample from all ``rows`` for each tree, as indices into a random row order.

    Rows sampled by any tree are renumbered consecutively from 0. Since the order is random, this
    preserves the distribution, and only a prefix of the rows has to be fetched.
    """
    if rows <= rows_per_tree:
        return np.tile(np.arange(rows), (trees, 1))
    rng = np.random.default_rng([seed, 0])
    samples = np.array(
        [rng.choice(rows, rows_per_tree, replace=False) for _ in range(trees)]
    )
    return np.unique(samples, return_inverse=True)[1].reshape(samples.shape)


def grow_forest(
    pool: np.ndarray,
    trees: int,
    rows_per_tree: int,
    seed: int,
    rows: int = 0,
    tree_slice: slice = slice(None),
) -> Forest:
    """Grow each tree on its own sample, splitting each node on a random non-constant feature.

    ``pool`` is a prefix of ``rows`` randomly ordered rows, or the full dataset if ``rows`` is 0. Each
    tree is identical whether it is grown with the whole forest or as part of a ``tree_slice``.
    """
    samples = draw_samples(rows or len(pool), trees, rows_per_tree, seed)[tree_slice]
    forest = allocate_forest(*samples.shape)
    max_nodes = forest.size.shape[1]
    feature_draws, threshold_draws = np.random.default_rng([seed, 1]).random(
        (2, trees, max_nodes)
    )[:, tree_slice]
    (trees, sample_size), row_idx = samples.shape, samples.ravel()
    columns = np.ascontiguousarray(pool.T)
    nodes = np.arange(trees) * max_nodes
    sizes = np.full(trees, sample_size)
    forest.size.put(nodes, sizes)
    # With a small pool every tree uses the same rows, so precompute their pairwise differences.
    pairwise_diffs = (
        _feature_diff_mask(columns[:, :, None], columns[:, None])
        if len(pool) <= rows_per_tree
        else None
    )

    # ``row_idx`` lists the sampled rows in the active ``nodes``, grouped by node with counts in ``sizes``.
    for _ in range(node_depth(max_nodes - 1)):
        starts = sizes.cumsum() - sizes
        if pairwise_diffs is None:
            points = columns.take(row_idx, axis=1)
            adjacent_diffs = _feature_diff_mask(points[:, 1:], points[:, :-1])
        else:
            adjacent_diffs = pairwise_diffs.take(row_idx[1:] * len(pool) + row_idx[:-1])
        feature = _choose_split_feature(
            adjacent_diffs, starts, feature_draws.take(nodes)
        )
        values = columns.take((feature * len(pool)).repeat(sizes) + row_idx)
        low = np.minimum.reduceat(values, starts)
        high = np.maximum.reduceat(values, starts)
        threshold = np.fmin(
            low + threshold_draws.take(nodes) * (high - low),
            np.nextafter(high, -np.inf),
        )
        can_split = high > low
        forest.feature.put(nodes[can_split], feature[can_split])
        forest.threshold.put(nodes[can_split], threshold[can_split])

        goes_right = values > threshold.repeat(sizes)
        right_sizes = np.add.reduceat(goes_right, starts)
        left_child = nodes + nodes % max_nodes + 1
        row_idx = np.concatenate(
            [row_idx.compress(~goes_right), row_idx.compress(goes_right)]
        )
        nodes = np.append(left_child, left_child + 1)
        sizes = np.append(sizes - right_sizes, right_sizes)
        node_exists = np.tile(can_split, 2)
        forest.size.put(nodes[node_exists], sizes[node_exists])
        is_active = node_exists & (sizes > 1)
        row_idx = row_idx.compress(is_active.repeat(sizes))
        nodes = nodes[is_active]
        sizes = sizes[is_active]
    return forest


def _feature_diff_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a bitmask of the features that differ between points. Axis 0 holds up to eight features."""
    return sum(
        (a != b).view(np.uint8) << bit for bit, (a, b) in enumerate(zip(left, right))
    )


def _choose_split_feature(
    steps: np.ndarray, starts: np.ndarray, random_draws: np.ndarray
) -> np.ndarray:
    """Choose a random non-constant feature for each node's points, or 0 if all features are constant.

    ``steps`` holds the :func:`_feature_diff_mask` of each pair of adjacent points.
    """
    diff_masks = np.append(np.uint8(0), steps)
    diff_masks[starts] = 0
    varying_mask = np.bitwise_or.reduceat(diff_masks, starts)
    choice = (random_draws * _BIT_COUNTS[varying_mask]).astype(np.intp)
    return _SET_BITS[varying_mask, choice]


def mean_path_lengths(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Return each row's path length averaged over the trees. Short paths indicate anomalies."""
    if len(rows) > _TRAVERSAL_BATCH_SIZE:
        batches = np.array_split(rows, len(rows) // _TRAVERSAL_BATCH_SIZE + 1)
        return np.concatenate([mean_path_lengths(forest, batch) for batch in batches])
    trees, max_nodes = forest.size.shape
    node = np.arange(max_nodes)
    is_leaf = forest.feature == LEAF
    roots = np.arange(trees)[:, None] * max_nodes
    # Leaves point to themselves so that all rows can take the same number of steps.
    left_child = roots + node + ~is_leaf * (node + 1)
    feature = np.maximum(forest.feature, 0).astype(np.intp)
    path_lengths = node_depth(node) + expected_path_length(
        np.arange(forest.size.max() + 1)
    ).take(forest.size)
    values = rows.ravel()
    row_starts = np.arange(len(rows)) * rows.shape[1]

    total_lengths = np.zeros(len(rows))
    trees_per_batch = max(1, _TRAVERSAL_BATCH_SIZE // max(1, len(rows)))
    for first_tree in range(0, trees, trees_per_batch):
        current_node = roots[first_tree : first_tree + trees_per_batch]
        for _ in range(node_depth(max_nodes - 1)):
            value = values.take(
                row_starts + feature.take(current_node, mode="wrap"), mode="wrap"
            )
            goes_right = value > forest.threshold.take(current_node, mode="wrap")
            current_node = left_child.take(current_node, mode="wrap") + goes_right
        # Sum one tree at a time so floating-point rounding does not depend on the batch size.
        for tree_lengths in path_lengths.take(current_node):
            total_lengths += tree_lengths
    return total_lengths / trees


def anomaly_scores(forest: Forest, path_lengths: np.ndarray) -> np.ndarray:
    """Convert mean path lengths to scores from 0 to 1, where 0.5 is typical and values near 1 are outliers."""
    expected_length = expected_path_length(forest.size[0, 0])
    return (
        np.exp2(-path_lengths / expected_length)
        if expected_length
        else np.full(len(path_lengths), 0.5)
    )
