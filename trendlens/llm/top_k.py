"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

A block of vectors is stored as one sorted list per dimension. The lists are scanned sequentially,
from both ends since weights can have either sign. An unread component lies between the values at
the two cursors, which gives each vector a lower and an upper score bound. A query stops once no
upper bound outside its top k reaches its k-th lower bound, and only the top k are scored exactly.

Queries and vectors are partitioned into shards, and each shard pair forms a tile for one task. A
tile is searched block by block, using the scores found so far to prune later candidates. The
per-tile results are then merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.batches import (
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    to_spark_schema,
    build_arrow_table,
)
from trendlens.session import shuffle_partitions
from trendlens.sources.scratch import ScratchSpace

# Approximate limits on the number of vectors and components in a multi-block shard.
SHARD_VECTORS = 2**16
SHARD_COMPONENTS = 2**21

_QUERIES_PER_BATCH = 64
_TOP_K_SCHEMA = pa.schema(
    dict.fromkeys(["query_row", "query_id", "vec_id", "score"], pa.int64())
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component `x` to `floor(scale * x)`.

    The result is null if the vector is null, has a null or non-finite component, or has a norm so
    large that an inner product could overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    # A null, NaN or infinite component propagates to the sum, which then fails the limit check.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return F.when(
        squared_norm_bound < 2.0**63, F.transform(scaled, lambda x: F.floor(x))
    )


def top_k_search(
    vectors: DataFrame, is_query: Column, k: int, block_vectors: int = 4096
) -> DataFrame:
    """For each query, find the `k` other rows with the highest inner product, or all if fewer exist.

    `vectors` has `vec_id` and an integer `vector`, as produced by `quantize`, and `is_query` selects
    the query rows. Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Ties go to the
    smaller `vec_id`. Rows with a null id, vector or component are dropped. Duplicate rows are
    treated as separate queries and candidates. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    ).select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        is_query.alias("asks"),
    )
    rows = ScratchSpace(vectors.sparkSession, "vectors").save_numbered(
        valid_vectors, "row"
    )
    *counts, n_dims = rows.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("vector"))
    ).first()
    rows_per_shard = shard_size(
        *counts, n_dims or 1, shuffle_partitions(rows.sparkSession), block_vectors
    )
    n_vector_shards, n_query_shards = (
        max(1, math.ceil(count / rows_per_shard)) for count in counts
    )

    def replicate_to_tiles(
        df: DataFrame,
        shard_col: str,
        n_shards: int,
        other_col: str,
        n_other_shards: int,
    ) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int").alias(shard_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_other_shards - 1))).alias(other_col),
            F.lit(shard_col == "query_shard").alias("is_query"),
            "row",
            "vec_id",
            "vector",
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, block_vectors)

    candidates = replicate_to_tiles(
        rows, "vector_shard", n_vector_shards, "query_shard", n_query_shards
    )
    query_rows = rows.filter("asks")
    queries = replicate_to_tiles(
        query_rows, "query_shard", n_query_shards, "vector_shard", n_vector_shards
    )
    rank_window = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.unionByName(queries)
        .groupBy("query_shard", "vector_shard")
        .applyInArrow(search, to_spark_schema(_TOP_K_SCHEMA))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def shard_size(
    n_vectors: int, n_queries: int, n_dims: int, n_tasks: int, block_vectors: int
) -> int:
    """Return the largest number of rows per shard that fits in memory and gives each task a tile.

    Each row is shuffled once per shard of the other side, so larger shards reduce shuffle volume.
    """
    balanced_size = math.isqrt(n_vectors * n_queries // n_tasks)
    return max(
        block_vectors, min(balanced_size, SHARD_VECTORS, SHARD_COMPONENTS // n_dims)
    )


class SortedLists:
    """A block of vectors stored as one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._holders = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._holders, axis=0)

    def read(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper bounds for every component after each scan step.

        Each step reads three quarters of the remaining entries. The final bounds are exact.
        """
        known_values = np.zeros_like(self._values)
        is_read = np.zeros(self._values.shape, bool)
        start, end = 0, len(self._values)
        while start < end:
            step = math.ceil((end - start) * 3 / 8)
            for entries in (slice(start, start + step), slice(end - step, end)):
                np.put_along_axis(
                    known_values, self._holders[entries], self._values[entries], axis=0
                )
                np.put_along_axis(is_read, self._holders[entries], True, axis=0)
            start, end = start + step, end - step
            low = self._values[start - 1]
            high = self._values[end]
            yield np.where(is_read, known_values, low), np.where(
                is_read, known_values, high
            )


def nra_top_k(
    sorted_lists: SortedLists,
    queries: np.ndarray,
    self_indices: np.ndarray,
    k: int,
    thresholds: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and vector indices for each query's top `k` vectors, excluding `self_indices`.

    Ties go to the smaller vector index, which is encoded in the bounds. A vector is pruned as soon
    as its score is known not to exceed the query's entry in `thresholds`.
    """
    batches = None
    for low, high in sorted_lists.read():
        n_vectors = len(low)
        if batches is None:
            starts = range(_QUERIES_PER_BATCH, len(queries), _QUERIES_PER_BATCH)
            batches = [
                (batch, np.arange(n_vectors))
                for batch in np.split(np.arange(len(queries)), starts)
            ]
        midpoints = (low + high) * n_vectors
        widths = (high - low) * n_vectors
        pending = []
        for query_indices, candidates in batches:
            estimate = queries[query_indices] @ midpoints[candidates].T - candidates
            margin = np.abs(queries[query_indices]) @ widths[candidates].T
            is_not_self = candidates != self_indices[query_indices, None]
            lower = np.where(is_not_self, estimate - margin, -np.inf)
            upper = estimate + margin
            kth_index = max(len(candidates) - k, 0)
            is_viable = is_not_self & (
                upper >= np.partition(lower, kth_index)[:, [kth_index]]
            )
            if thresholds is not None:
                is_viable &= upper > 2 * n_vectors * thresholds[query_indices, None]

            is_done = is_viable.sum(axis=1) <= k
            query_positions, candidate_positions = is_viable[is_done].nonzero()
            yield query_indices[is_done][query_positions], candidates[
                candidate_positions
            ]
            if not is_done.all():
                pending.append(
                    (
                        query_indices[~is_done],
                        candidates[is_viable[~is_done].any(axis=0)],
                    )
                )
        if not (batches := pending):
            return


def _search_tile(tile: pa.Table, k: int, block_vectors: int) -> pa.Table:
    tile = tile.sort_by([("is_query", "ascending"), ("vec_id", "ascending")])
    n_vectors = len(tile) - tile["is_query"].combine_chunks().true_count
    if n_vectors in (0, len(tile)):
        return _TOP_K_SCHEMA.empty_table()
    row_ids = tile["row"].to_numpy()
    vec_ids = tile["vec_id"].to_numpy()
    matrix = _to_matrix(tile["vector"])
    index_by_row_id = {
        row_id: index for index, row_id in enumerate(row_ids[:n_vectors].tolist())
    }
    self_indices = np.array(
        [index_by_row_id.get(row_id, -1) for row_id in row_ids[n_vectors:].tolist()]
    )

    # float64 is fast, and exact as long as every bound fits in its 53-bit significand.
    max_bound = (
        5 * block_vectors * matrix.shape[1] * int(np.abs(matrix).max(initial=0)) ** 2
    )
    values = matrix.astype(np.float64 if max_bound < 2**53 else object)
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(self_indices), -np.inf, values.dtype)
    for start in range(0, n_vectors, block_vectors):
        sorted_lists = SortedLists(
            values[start : min(start + block_vectors, n_vectors)]
        )
        results = [top_k]
        for query_indices, vector_indices in nra_top_k(
            sorted_lists, values[n_vectors:], self_indices - start, k, thresholds
        ):
            scores = np.einsum(
                "ij,ij->i",
                matrix[n_vectors + query_indices],
                matrix[start + vector_indices],
            )
            results.append(np.stack([start + vector_indices, -scores, query_indices]))
        top_k = np.concatenate(results, axis=1)
        top_k = top_k[:, np.lexsort(top_k)]
        rank = concat_ranges(1, find_runs(top_k[2])[1])
        # Later blocks never have smaller ids, so their vectors must strictly exceed the k-th score.
        thresholds[top_k[2, rank == k]] = -top_k[1, rank == k]
        top_k = top_k[:, rank <= k]
    vector_indices = top_k[0]
    scores = -top_k[1]
    query_indices = n_vectors + top_k[2]
    return build_arrow_table(
        _TOP_K_SCHEMA,
        query_row=row_ids[query_indices],
        query_id=vec_ids[query_indices],
        vec_id=vec_ids[vector_indices],
        score=scores,
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[sizes_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
