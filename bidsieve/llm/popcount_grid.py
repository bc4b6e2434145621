"""Link 64-bit fingerprints within a Hamming distance using a grid range join on segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its 32 two-bit segments.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints. Points are packed into 64-bit words with
unary-encoded coordinates, so Manhattan distance takes a single ``bit_count``.

The axes are distributed across ``max_distance // 2 + 1`` grids of unit cells. Two points within the
threshold are at most one step apart in at least one grid. Each point is therefore assigned to one
*home* cell per grid and *replicated* to the next cell along each axis. Within a cell, home points are
compared with each other and with the replicas, first by the Manhattan bound and then by exact distance.

Skewed cells are split into tiles that are distributed across tasks. Each task emits a spanning forest
instead of all matching pairs, so the output stays linear in the size of a near-duplicate group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.operators.lookup import build_lookup
from bidsieve.operators.sizing import get_cpu_bound_partition_count
from bidsieve.sources.scratch import materialize

SEGMENTS = 32
TILE_POINTS = 1024
LINKS_IN_MEMORY = 1 << 20

_LOW_BITS = 0x5555555555555555
_EDGE_SCHEMA = "one long, other long"


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Return edges (``one``, ``other``) between the distinct values of a materialized ``fingerprint`` column.

    Two fingerprints are connected if and only if there is a path between them on which consecutive
    fingerprints differ by at most ``max_distance`` bits.
    """
    if not 0 <= max_distance < 2 * SEGMENTS:
        raise ValueError("distance must be from 0 to 63")

    def join_within_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _build_spanning_forests(
            edges
            for tiles in _rebatch_by_tile(batches)
            for edges in _find_close_pairs(tiles, max_distance)
        )

    def merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_spanning_forests(
            np.stack([batch["one"], batch["other"]]) for batch in batches
        )

    tiled_df = _assign_tiles(fingerprints, max_distance // 2 + 1, tile_points)
    partitioned_df = tiled_df.repartition(
        get_cpu_bound_partition_count(tiled_df), "tile"
    ).sortWithinPartitions("tile", F.desc("at_home"))
    edges_df = materialize(partitioned_df.mapInArrow(join_within_tiles, _EDGE_SCHEMA))
    # Many cells produce the same edges. Merging their forests shortens the remaining paths.
    return edges_df.coalesce(ceil(edges_df.count() / LINKS_IN_MEMORY) or 1).mapInArrow(
        merge_forests, _EDGE_SCHEMA
    )


def _grid_point(fingerprint: Column) -> Column:
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftright(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cell_id(cell: Column) -> Column:
    """Hash a cell to an id. Collisions only add candidate pairs, which are verified later."""
    return F.xxhash64("axes", cell)


def _explode_to_neighbour_cells(home_cells_df: DataFrame) -> DataFrame:
    """Explode each row to its ``home`` cell and the next cell on each axis, adding ``cell`` and ``at_home``."""
    home, segment = F.col("home"), F.col("segment")
    # Unary increment: set the low bit if the segment's count is 0, or the high bit if it is 1.
    step = (
        F.shiftleft(home, 1)
        .bitwiseOR(_LOW_BITS)
        .bitwiseAND(F.bitwise_not(home))
        .bitwiseAND(segment)
    )
    segment_masks = F.array(
        F.lit(0).cast("long"), *(_axis_mask([axis]) for axis in range(SEGMENTS))
    )
    return (
        home_cells_df.withColumn("segment", F.explode(segment_masks))
        .filter((segment == 0) | (step.bitwiseAND(F.col("axes")) != 0))
        .withColumns({"cell": _cell_id(home.bitwiseOR(step)), "at_home": segment == 0})
    )


def _axis_mask(axes: Iterable[int]) -> Column:
    bits = sum(3 << 2 * axis for axis in axes)
    return F.lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("long")


def _assign_tiles(
    fingerprints: DataFrame, num_grids: int, tile_points: int
) -> DataFrame:
    """Return ``tile``, ``at_home`` and ``fingerprint`` for each tile a fingerprint must be compared in."""
    axes = F.explode(
        F.array(
            *(_axis_mask(range(grid, SEGMENTS, num_grids)) for grid in range(num_grids))
        )
    )
    home_cells_df = fingerprints.select("fingerprint", axes.alias("axes"))
    home_cells_df = home_cells_df.withColumn(
        "home", _grid_point(F.col("fingerprint")).bitwiseAND(F.col("axes"))
    )
    skewed_cells_df = (
        home_cells_df.groupBy("axes", "home")
        .count()
        .filter(F.col("count") > tile_points)
    )
    cell_counts_df = (
        _explode_to_neighbour_cells(skewed_cells_df)
        .groupBy("cell")
        .agg(
            F.sum("count").alias("points"),
            F.sum(F.when(F.col("at_home"), F.col("count"))).alias("residents"),
        )
    )
    entries_df = build_lookup(cell_counts_df, ["cell"], "points")(
        _explode_to_neighbour_cells(home_cells_df).select(
            "cell", "at_home", "fingerprint"
        )
    )

    # Split each skewed cell into a matrix of tiles. A home point is assigned to every tile in one row, and
    # every point is replicated down one column. Two home points need comparing only in the earlier row.
    num_rows, num_cols = (
        F.coalesce(F.ceil(F.col(name) / tile_points), F.lit(1))
        for name in ("residents", "points")
    )
    tile_row = F.pmod(F.xxhash64("fingerprint"), num_rows)
    tile_col = F.pmod(F.hash("fingerprint"), num_cols)
    num_home_copies = F.when(F.col("at_home"), num_cols).otherwise(0)
    num_replicas = F.when(F.col("at_home"), tile_row).otherwise(num_rows)
    copy_idx = F.col("copy")
    tile_idx = F.when(copy_idx < 0, tile_row * num_cols - copy_idx - 1).otherwise(
        copy_idx * num_cols + tile_col
    )
    return entries_df.withColumn(
        "copy", F.explode(F.sequence(-num_home_copies, num_replicas - 1))
    ).select(
        F.xxhash64("cell", tile_idx).alias("tile"),
        (copy_idx < 0).alias("at_home"),
        "fingerprint",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans two batches. The input must be sorted by tile."""
    buffer = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffer, batch])
        last_tile_start = np.searchsorted(
            combined["tile"], combined["tile"][-1].as_py()
        )
        yield combined.slice(0, last_tile_start)
        buffer = [combined.slice(last_tile_start)]
    yield from buffer


def _find_close_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Compare each home point with every later row in its tile, vectorised across tiles, and yield matches."""
    tile_ids, is_home, fingerprints = (
        column.to_numpy(zero_copy_only=False) for column in tiles.columns
    )
    bits = fingerprints.view(np.uint64)
    low = bits & _LOW_BITS
    high = bits >> 1 & _LOW_BITS
    points = low | high | (low & high) << 1
    left = np.flatnonzero(is_home)
    tile_end = np.searchsorted(tile_ids, tile_ids[left], "right")
    right = left + 1
    while (in_tile := right < tile_end).any():
        left = left[in_tile]
        right = right[in_tile]
        tile_end = tile_end[in_tile]
        candidates = np.flatnonzero(
            np.bitwise_count(points[left] ^ points[right]) <= max_distance
        )
        matches = candidates[
            np.bitwise_count(bits[left[candidates]] ^ bits[right[candidates]])
            <= max_distance
        ]
        if len(matches):
            yield fingerprints[np.stack([left[matches], right[matches]])]
        right += 1


def _build_spanning_forests(
    edge_batches: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Reduce edge arrays of shape (2, n) to star graphs with the same connected components."""
    buffer = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for edges in edge_batches:
        buffer.append(edges)
        num_buffered += edges.shape[1]
        if num_buffered > LINKS_IN_MEMORY:
            star_edges = _to_star_edges(np.hstack(buffer))
            if star_edges.shape[1] > LINKS_IN_MEMORY // 2:
                yield pa.record_batch(list(star_edges), ["one", "other"])
                star_edges = star_edges[:, :0]
            buffer = [star_edges]
            num_buffered = star_edges.shape[1]
    yield pa.record_batch(list(_to_star_edges(np.hstack(buffer))), ["one", "other"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Connect each node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[np.stack([non_roots, root[non_roots]])]
