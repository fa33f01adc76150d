"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each task runs a tiled matrix multiplication
of one block and one shard, keeping the top k candidates per query. The per-shard results are then combined with a
tree merge. Nothing is broadcast, so both inputs can be arbitrarily large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from scoreloom.llm.groups import get_shuffle_partitions
from scoreloom.sources.scratch import materialize_to_scratch

_MAX_COMPONENTS_PER_PARTITION = 2**22
_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_LEAST_LONG, _GREATEST_LONG = -(2**63), 2**63 - 1


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` candidates per query with the highest inner product, breaking ties by ascending id.

    The output has ``query_id``, a 1-based ``rank``, the candidate id and ``score``. Integer vectors get exact bigint
    scores, clamped on 64-bit overflow; other vectors get double scores. Rows with a null id or vector, or a null or
    non-finite component, are excluded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Shorter vectors are treated as zero-padded. Other columns are ignored, and the output is empty if either input is.
    """
    if k < 1 or shard_rows < 1 or fan_in < 2:
        raise ValueError("k and shard_rows must be positive, and fan_in at least 2")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (
        materialize_to_scratch(
            _get_valid_vectors(df, id_column, vector_column, element_type)
        )
        for df in inputs
    )
    n_blocks, n_shards = (
        _compute_num_partitions(df, shard_rows) for df in (queries, candidates)
    )
    n_shards = max(
        n_shards, math.ceil(get_shuffle_partitions(queries.sparkSession) / n_blocks)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("id"), k + skip_own_id)

    shard_results = (
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", n_shards, "block", n_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            search,
            f"query_id long, shard long, ids array<long>, scores array<{element_type}>",
        )
    )
    # Invert the scores so that an ascending sort on (score, id) gives rank order.
    invert_score = F.bitwise_not if is_integral else F.negative
    hits = F.zip_with(
        "scores",
        "ids",
        lambda score, hit_id: F.struct(
            invert_score(score).alias("reversed"), hit_id.alias("id")
        ),
    )
    if skip_own_id:
        hits = F.filter(hits, lambda hit: hit["id"] != F.col("query_id"))
    top_hits = _tree_merge(
        shard_results.select("query_id", "shard", F.slice(hits, 1, k).alias("hits")),
        n_shards,
        k,
        fan_in,
    )
    return top_hits.select("query_id", F.posexplode("hits")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias(id_column),
        invert_score("col.reversed").alias("score"),
    )


def _get_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long"),
        F.col(vector_column).cast(f"array<{element_type}>"),
    )
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_vectors = vectors.toDF("id", "vector").filter(
        F.col("id").isNotNull() & is_finite
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _compute_num_partitions(vectors: DataFrame, max_rows: int) -> int:
    """Compute the partition count needed to stay within ``max_rows`` and, for high-dimensional vectors, within memory."""
    n_rows, n_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(
        1,
        math.ceil(n_rows / max_rows),
        math.ceil(n_rows * (n_dims or 0) / _MAX_COMPONENTS_PER_PARTITION),
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_column: str,
    n_partitions: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition one input by id and replicate its rows for each partition of the other input."""
    partitioned = vectors.withColumn(
        partition_column, F.pmod(F.xxhash64("id"), n_partitions)
    )
    return partitioned.withColumn(
        replica_column,
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1).cast("long"))),
    )


def _tree_merge(hit_lists: DataFrame, n_lists: int, k: int, fan_in: int) -> DataFrame:
    """Merge each query's top-k lists, at most ``fan_in`` at a time, until one remains."""
    merged_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
    while n_lists > 1:
        parents = hit_lists.withColumn("shard", F.floor(F.col("shard") / fan_in))
        hit_lists = parents.groupBy("query_id", "shard").agg(merged_hits.alias("hits"))
        n_lists = math.ceil(n_lists / fan_in)
    return hit_lists


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates in a shard, in rank order. The shard must be sorted by id."""
    queries = _to_matrix(block)
    candidates = _to_matrix(shard)
    ids = shard["id"].to_numpy()
    n_dims = min(queries.shape[1], candidates.shape[1])
    k = min(k, len(ids))
    best_scores = np.empty((len(queries), k), queries.dtype)
    best_ids = np.empty((len(queries), k), np.int64)
    for query_start in range(0, len(queries), _TILE_QUERIES):
        rows = slice(query_start, query_start + _TILE_QUERIES)
        scores = best_scores[rows, :0]
        hit_ids = best_ids[rows, :0]
        for candidate_start in range(0, len(ids), _TILE_CANDIDATES):
            columns = slice(candidate_start, candidate_start + _TILE_CANDIDATES)
            tile_scores = _compute_inner_products(
                queries[rows, :n_dims], candidates[columns, :n_dims]
            )
            tile_ids = np.broadcast_to(ids[columns], tile_scores.shape)
            scores, hit_ids = _select_top_k(
                np.hstack([scores, tile_scores]), np.hstack([hit_ids, tile_ids]), k
            )
        order = np.lexsort([~hit_ids, scores])[:, ::-1]
        best_scores[rows], best_ids[rows] = np.take_along_axis(
            scores, order, 1
        ), np.take_along_axis(hit_ids, order, 1)
    offsets = np.arange(len(queries) + 1) * k
    return pa.table(
        {
            "query_id": block["id"],
            "shard": block["shard"],
            "ids": pa.ListArray.from_arrays(offsets, best_ids.ravel()),
            "scores": pa.ListArray.from_arrays(offsets, best_scores.ravel()),
        }
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    components = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute a tile's pairwise inner products. Integer inputs use the faster float64 path only when it is exact."""
    if queries.dtype == np.float64:
        return np.nan_to_num(queries @ candidates.T, nan=-np.inf)
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ candidates.astype(object).T)
        .clip(_LEAST_LONG, _GREATEST_LONG)
        .astype(np.int64)
    )


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's top ``k`` scores and ids without sorting, preserving order and preferring the leftmost ties."""
    if scores.shape[1] <= k:
        return scores, ids
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above_cutoff = scores > cutoff
    at_cutoff = scores == cutoff
    top_k_mask = above_cutoff | (
        at_cutoff
        & (
            at_cutoff.cumsum(axis=1, dtype=np.int32)
            <= k - above_cutoff.sum(axis=1, keepdims=True)
        )
    )
    return scores[top_k_mask].reshape(-1, k), ids[top_k_mask].reshape(-1, k)
