"""Exact top-k inner-product search on an impact-ordered, score-at-a-time index.

See Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts", SIGIR 2006. Each dimension
is a term, and a vector's component in it, quantized to one of a few levels, is its *impact*. A
*segment* is the posting list for one impact in one dimension. A search adds segments to its
accumulators in descending order of absolute impact.

A vector's residual is the part not covered by the segments processed so far. By Cauchy-Schwarz, the
true score differs from the accumulator by at most the query norm times the residual norm. A vector
whose upper bound is below the lower bounds of k others can be safely pruned. A query terminates early
once only a few candidates remain, and those are rescored exactly.

The index is split into shards and the queries into blocks, and a task searches one block in one shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsieve.operators.sizing import get_cpu_bound_partition_count
from bidsieve.sources.scratch import materialize

IMPACT_LEVELS = 32

# Prune after each of these impact levels. A query terminates at _RESCORED_PER_RESULT * k candidates or fewer.
_PROOF_LEVELS = (3, 2, 1)
_RESCORED_PER_RESULT = 64
_QUERY_BATCH_SIZE = 512

_SHARD_SCHEMA = (
    "shard int, vec_ids array<long>, vectors array<long>, "
    "dimensions array<long>, impacts array<long>, segment_ends array<long>, postings array<int>, step long"
)
_HIT_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class ImpactIndex:
    """A materialized DataFrame with one row per shard, and the number of shards."""

    shards: DataFrame
    count: int


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each ``embedding`` component x to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(components, lambda x: F.floor(x * scale))
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & all_finite)
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def build_impact_index(vectors: DataFrame, shard_vectors: int = 4096) -> ImpactIndex:
    """Index the output of :func:`quantize_embeddings` in shards of about ``shard_vectors`` vectors.

    Rows are sharded by a hash of the id, so identical vectors spread across shards. Duplicate ids
    keep the lexicographically greatest vector. Other columns are ignored.
    """
    num_shards = ceil(vectors.count() / shard_vectors) or 1
    sharded = _deduplicate_by_id(vectors).select(
        _hash_bucket(num_shards).alias("shard"), "vec_id", "vector"
    )
    by_shard = sharded.repartitionById(
        min(num_shards, get_cpu_bound_partition_count(vectors)), "shard"
    ).groupBy("shard")
    return ImpactIndex(
        materialize(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)), num_shards
    )


def search_top_k(
    index: ImpactIndex, queries: DataFrame, k: int, block_queries: int = 16_384
) -> DataFrame:
    """Return each query's top k inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries come from :func:`quantize_embeddings` and are deduplicated by id as in the index. A query
    never matches its own id, and gets fewer than k rows if there are not enough other vectors. Ties
    go to the smaller id. Shorter vectors are zero-padded. Without queries or vectors the result is
    empty. If a score could overflow 64 bits, the job fails rather than return an incorrect result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(shard_table) and len(query_block):
            shard, (ids, matrix) = _Shard(shard_table), _to_sorted_matrix(query_block)
            for start in range(0, len(ids), _QUERY_BATCH_SIZE):
                batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
                hits.append(shard.top_k(ids[batch_slice], matrix[batch_slice], k))
        return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

    def group_by_task(rows: DataFrame) -> DataFrame:
        task = F.col("block").cast("long") * index.count + F.col("shard")
        num_tasks = min(
            num_blocks * index.count, get_cpu_bound_partition_count(queries)
        )
        with_task = rows.withColumn("task", F.pmod(task, F.lit(num_tasks)).cast("int"))
        return with_task.repartitionById(num_tasks, "task").groupBy(
            "task", "shard", "block"
        )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    num_blocks = ceil(queries.count() / block_queries) or 1
    replicated_queries = _deduplicate_by_id(queries).select(
        "vec_id",
        "vector",
        _hash_bucket(num_blocks).alias("block"),
        explode_range(index.count).alias("shard"),
    )
    replicated_shards = index.shards.withColumn("block", explode_range(num_blocks))
    hits = (
        group_by_task(replicated_shards)
        .cogroup(group_by_task(replicated_queries))
        .applyInArrow(search_shard, _HIT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the greatest vector per id. Map-side aggregation stops duplicates from skewing a shard or block."""
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _to_sorted_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    ids = rows["vec_id"].to_numpy()
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    order = np.argsort(ids)
    return ids[order], matrix[order]


def _build_shard(rows: pa.Table) -> pa.Table:
    ids, vectors = _to_sorted_matrix(rows)
    step = ceil(np.abs(vectors, dtype=float).max() / IMPACT_LEVELS) or 1
    levels = np.rint(vectors / step).astype(np.int64)
    postings, dimensions = np.nonzero(levels)
    impacts = levels[postings, dimensions]
    order = np.lexsort([impacts, dimensions, -np.abs(impacts)])
    postings = postings[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    last_indices = np.flatnonzero(
        np.diff(dimensions, append=-1) | np.diff(impacts, append=0)
    )
    arrays = {
        "vec_ids": ids,
        "vectors": vectors.ravel(),
        "dimensions": dimensions[last_indices],
        "impacts": impacts[last_indices],
        "segment_ends": last_indices + 1,
        "postings": postings.astype(np.int32),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **list_columns, "step": [step]})


class _Shard:
    """A searchable in-memory shard, loaded from one row of the index."""

    def __init__(self, row: pa.Table) -> None:
        def get_array(name: str) -> np.ndarray:
            return row[name][0].values.to_numpy()

        self.ids = get_array("vec_ids")
        self.step = row["step"][0].as_py()
        self.vectors = get_array("vectors").reshape(len(self.ids), -1)
        postings = get_array("postings").astype(np.intp)
        bounds = pairwise([0, *get_array("segment_ends")])
        posting_lists = (postings[start:end] for start, end in bounds)
        self.segments = list(
            zip(
                get_array("impacts").tolist(),
                get_array("dimensions").tolist(),
                posting_lists,
            )
        )

    def top_k(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top k in this shard as three rows: query ids, vector ids and exact scores."""
        width = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :width], [(0, 0), (0, max(width - queries.shape[1], 0))]
        )
        hits = []
        candidate_masks = self.possible_members(query_ids, queries, k)
        for query_id, query, candidate_mask in zip(query_ids, queries, candidate_masks):
            candidates = np.flatnonzero(candidate_mask)
            scores = self.vectors[candidates] @ query
            top_indices = np.argsort(-scores, kind="stable")[:k]
            hits.append(
                [
                    np.full(len(top_indices), query_id),
                    self.ids[candidates[top_indices]],
                    scores[top_indices],
                ]
            )
        return np.hstack(hits)

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a query-by-vector boolean mask of the top-k candidates that remain after pruning."""
        residuals = self.vectors.astype(float)
        query_norms = np.linalg.norm(queries, axis=1)
        # Rounding a component to its impact at most doubles it.
        score_bound = (
            2 * max(query_norms.max(), 1) * np.linalg.norm(residuals, axis=1).max()
        )
        if score_bound >= 2**63:
            raise OverflowError(
                "Inner products of these vectors may not fit 64 bits; use a smaller scale"
            )
        weights = queries.T.astype(
            np.int32 if score_bound < 2**31 else np.int64, order="C"
        )
        accumulators = np.zeros((len(self.ids), len(queries)), weights.dtype)
        candidate_masks = query_ids[:, None] != self.ids
        active_queries = np.arange(len(queries))
        segment_idx = 0
        for level in _PROOF_LEVELS if len(self.ids) > k else ():
            while (
                segment_idx < len(self.segments)
                and abs(self.segments[segment_idx][0]) >= level
            ):
                impact, dimension, postings = self.segments[segment_idx]
                accumulators[postings] += impact * self.step * weights[dimension]
                residuals[postings, dimension] -= impact * self.step
                segment_idx += 1
            # The last term covers floating-point error in the bounds themselves.
            error_bounds = (
                np.outer(query_norms[active_queries], np.linalg.norm(residuals, axis=1))
                + score_bound * 1e-12
            )
            lower_bounds = np.where(
                candidate_masks[active_queries], accumulators.T - error_bounds, -np.inf
            )
            candidate_masks[active_queries] &= (
                accumulators.T + error_bounds
                >= np.partition(lower_bounds, -k, axis=1)[:, [-k]]
            )
            still_active = (
                candidate_masks[active_queries].sum(axis=1) > _RESCORED_PER_RESULT * k
            )
            if not still_active.any():
                break
            active_queries = active_queries[still_active]
            accumulators = accumulators.compress(still_active, axis=1)
            weights = weights.compress(still_active, axis=1)
        return candidate_masks
