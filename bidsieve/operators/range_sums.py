"""Vectorized range-sum queries that include only the rows that had arrived by a given time.

The rows form a segment tree. At each level, a node's rows are sorted by arrival and prefix-summed, so a
range query takes two binary searches per level. Prefix sums are never subtracted from each other, so a
very large amount outside a range cannot cause precision loss within it.
"""

from __future__ import annotations

import numpy as np


def compute_range_sums_as_of(
    arrival: np.ndarray,
    amount: np.ndarray,
    flagged: np.ndarray,
    reference_row: np.ndarray,
    max_arrival: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Compute four sums per query over rows ``bounds[0]`` to ``bounds[1] - 1`` that arrived by ``max_arrival``.

    Returns the row count, the flagged row count, and the sum and sum of squares of the amounts' offsets
    from the amount at ``reference_row``.
    """
    padding = (0, (1 << (len(arrival) - 1).bit_length()) - len(arrival))
    sentinel = max_arrival.max(initial=0) + 1
    arrival = np.pad(np.minimum(arrival, sentinel), padding, constant_values=sentinel)
    amount = np.pad(amount, padding)
    flagged = np.pad(flagged, padding)
    (low, high), sums = bounds, np.zeros((4, len(max_arrival)))
    order, width = np.arange(len(arrival)), 1
    while (active := low < high).any():
        keys = order // width * (sentinel + 1) + arrival[order]
        sort_indices = np.argsort(keys, kind="stable")
        order = order[sort_indices]
        keys = keys[sort_indices]
        nodes = order.reshape(-1, width)
        offsets = amount[nodes] - amount[nodes[:, :1]]
        prefix_sums = np.cumsum([flagged[nodes], offsets, offsets**2], axis=2)
        for bound, node in ((low, low), (high, high - 1)):
            queries = np.flatnonzero(active & (bound % 2 == 1))
            last_key = node[queries] * (sentinel + 1) + max_arrival[queries]
            row_count = np.searchsorted(keys, last_key, "right") - node[queries] * width
            queries = queries[row_count > 0]
            row_count = row_count[row_count > 0]
            flagged_count, offset_sum, sum_squares = prefix_sums[
                :, node[queries], row_count - 1
            ]
            shift = amount[nodes[node[queries], 0]] - amount[reference_row[queries]]
            shifted_sum = offset_sum + row_count * shift
            sums[:, queries] += [
                row_count,
                flagged_count,
                shifted_sum,
                sum_squares + shift * (offset_sum + shifted_sum),
            ]
        low = (low + 1) // 2
        high = high // 2
        width = 2 * width
    return sums
