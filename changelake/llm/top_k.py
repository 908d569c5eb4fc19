"""Exact top-k inner product search using columnar branch and bound (de Vries et al., 2002).

Candidates are stored by dimension, and scores are accumulated one block of dimensions at a time. By Cauchy-Schwarz,
the remaining blocks can add at most the product of the remaining norms. Pairs that can no longer beat a query's
k-th best score are pruned, and the rest are compacted so that later blocks only process those pairs.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from changelake.llm.tasks import init_executors, get_shuffle_partitions

# A task holds a block of queries and a shard of candidates of about this many components each.
BLOCK_COMPONENTS = 1 << 21
BLOCK_DIMENSIONS = 8
TILE_QUERIES = 128
STRIPE_CANDIDATES = 1024
# While more than this fraction of a tile's pairs is unpruned, a dense matrix product is faster than gathering them.
COMPACTION_THRESHOLD = 1 / 32
NO_SCORE = np.iinfo(np.int64).min + 1
SCORE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Null and non-finite components become null."""
    doubles = col(vector).cast("array<double>")
    return transform(doubles, lambda x: when(F.abs(x) < math.inf, floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``key`` and an integer array ``vector``; other columns are ignored. Ties go to the
    smaller key. A query never matches its own key, and gets all candidates if there are fewer than ``k``. Rows with a
    null key, vector or component are dropped, as are vectors whose squared norm overflows a long. Shorter vectors
    are zero-padded. Rows are deduplicated by key, keeping the lexicographically smallest vector.

    Both inputs are hash-partitioned by key, so identical vectors do not cause skew, and every query block is
    cogrouped with every candidate shard. Nothing is broadcast.
    """
    spark = queries.sparkSession
    init_executors(spark)
    queries = _filter_valid_vectors(queries, key, vector)
    candidates = _filter_valid_vectors(candidates, key, vector)
    n_shards = _count_blocks(candidates, block_components)
    n_blocks = max(
        _count_blocks(queries, block_components),
        math.ceil(2 * spark.sparkContext.defaultParallelism / n_shards),
    )
    n_partitions = max(get_shuffle_partitions(spark), math.isqrt(n_blocks * n_shards))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    query_blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).repartition(n_partitions, "block", "shard")
    candidate_shards = _partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).repartition(n_partitions, "block", "shard")
    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    scored = cogrouped.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed = df.select(
        col(key).cast("long").alias("key"),
        col(vector).cast("array<long>").alias("vector"),
    )
    return typed.filter(col("key").isNotNull() & forall("vector", isnotnull))


def _count_blocks(df: DataFrame, block_components: int) -> int:
    return (df.agg(F.sum(size("vector") + 1)).first()[0] or 0) // block_components + 1


def _partition_and_replicate(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    bucketed = df.withColumn(
        bucket_col, pmod(xxhash64("key"), lit(n_buckets)).cast("int")
    )
    return bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )


@dataclass(frozen=True)
class _ColumnarVectors:
    """Vectors sorted by key, stored as ``values[block, dimension, vector]``, with the norm left after each block."""

    keys: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, matrix: np.ndarray, dtype: type) -> Self:
        shape = (matrix.shape[1] // BLOCK_DIMENSIONS, BLOCK_DIMENSIONS, len(keys))
        values = np.ascontiguousarray(matrix.T, dtype).reshape(shape)
        squared_norms = np.square(values, dtype=float).sum(axis=1)
        remaining_norms = np.zeros_like(squared_norms)
        remaining_norms[:-1] = np.sqrt(np.cumsum(squared_norms[:0:-1], axis=0))[::-1]
        return cls(keys, values, remaining_norms)

    def __getitem__(self, index: slice) -> Self:
        return type(self)(
            self.keys[index], self.values[:, :, index], self.remaining[:, index]
        )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates in a shard for each query in a block."""
    if not len(block) or not len(shard):
        return SCORE_SCHEMA.empty_table()
    max_dims = max(
        side["vector"].combine_chunks().value_lengths().to_numpy().max()
        for side in (block, shard)
    )
    width = BLOCK_DIMENSIONS * max(1, math.ceil(max_dims / BLOCK_DIMENSIONS))
    sides = [_to_padded_matrix(side, width) for side in (block, shard)]
    max_squared_norm = max(
        np.square(matrix, dtype=float).sum(axis=1).max(initial=0) for _, matrix in sides
    )
    # Doubles are faster, and exact for sums below 2**52. The bounds are always doubles, so they need a tolerance.
    queries, candidates = (
        _ColumnarVectors.of(*side, np.float64 if max_squared_norm < 2**52 else np.int64)
        for side in sides
    )
    tolerance = max_squared_norm * 2**-40

    results = [SCORE_SCHEMA.empty_table()]
    for tile_start in range(0, len(queries.keys), TILE_QUERIES):
        tile = queries[tile_start : tile_start + TILE_QUERIES]
        scores = np.full((len(tile.keys), k), NO_SCORE)
        keys = np.zeros((len(tile.keys), k), np.int64)
        start = 0
        while start < len(candidates.keys):
            end = start + min(max(start, 2 * k), STRIPE_CANDIDATES)
            # Keys increase across stripes and ties go to the smaller key, so later candidates must score higher.
            scored_pairs = _score_with_pruning(
                tile, candidates[start:end], scores[:, -1] + 0.5 - tolerance
            )
            scores, keys = _merged(scores, keys, *scored_pairs)
            start = end
        filled = scores != NO_SCORE
        results.append(
            pa.table(
                [
                    np.repeat(tile.keys, filled.sum(axis=1)),
                    keys[filled],
                    scores[filled],
                ],
                SCORE_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _to_padded_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and their zero-padded vectors, dropping any whose squared norm overflows a long."""
    keys = table["key"].to_numpy()
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(keys), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    valid_rows = np.flatnonzero(np.square(matrix, dtype=float).sum(axis=1) < 2**63)
    if len(np.unique(keys)) < len(keys):
        valid_rows = valid_rows[np.lexsort(matrix[valid_rows].T[::-1])]
    distinct_keys, first_idx = np.unique(keys[valid_rows], return_index=True)
    return distinct_keys, matrix[valid_rows[first_idx]]


def _score_with_pruning(
    queries: _ColumnarVectors, stripe: _ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate key and score of each unpruned pair, excluding self-matches.

    A pair is kept only if its upper bound stays above the query's threshold through every block.
    """
    blocks = iter(range(len(queries.values)))
    partial_scores = np.zeros(
        (len(queries.keys), len(stripe.keys)), queries.values.dtype
    )
    for block in blocks:
        partial_scores += queries.values[block].T @ stripe.values[block]
        active = (
            np.outer(queries.remaining[block], stripe.remaining[block]) + partial_scores
            > thresholds[:, None]
        )
        if np.count_nonzero(active) <= COMPACTION_THRESHOLD * active.size:
            break

    query, candidate = np.divmod(np.flatnonzero(active), len(stripe.keys))
    scores = partial_scores[query, candidate]
    for block in blocks:
        scores += np.einsum(
            "dp,dp->p",
            queries.values[block][:, query],
            stripe.values[block][:, candidate],
        )
        active = (
            scores
            + queries.remaining[block, query] * stripe.remaining[block, candidate]
            > thresholds[query]
        )
        query = query[active]
        candidate = candidate[active]
        scores = scores[active]
    keys_differ = queries.keys[query] != stripe.keys[candidate]
    return (
        query[keys_differ],
        stripe.keys[candidate[keys_differ]],
        scores[keys_differ].astype(np.int64),
    )


def _merged(
    scores: np.ndarray,
    keys: np.ndarray,
    query: np.ndarray,
    new_keys: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new entries into each query's current top k. The sort is stable, so ties stay in key order."""
    n_queries, k = scores.shape
    query = np.concatenate([np.repeat(np.arange(n_queries), k), query])
    scores = np.append(scores, new_scores)
    keys = np.append(keys, new_keys)
    order = np.lexsort((-scores, query))
    top_idx = order[
        np.searchsorted(query[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return scores[top_idx], keys[top_idx]
