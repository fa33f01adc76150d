"""Tests for top-k vector search against a brute-force reference."""

from __future__ import annotations

import math
import random

import duckdb
import pyarrow as pa
import pytest

from scoreloom.llm import queries, top_k
from tests.comparing import assert_same_rows, assert_same_table, make_df
from tests.llm.texts import with_clashes


def brute_force_top_k(
    query_vectors: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in query_vectors:
        scored = [
            (sum(map(math.prod, zip(query, vector))), hit_id)
            for hit_id, vector in candidates
            if hit_id != query_id
        ]
        top_hits = sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k]
        hits += [
            (query_id, rank, hit_id, score)
            for rank, (score, hit_id) in enumerate(top_hits, start=1)
        ]
    return hits


@pytest.mark.parametrize("number, data_type", [(int, "int"), (float, "float")])
def test_breaks_ties_consistently_across_blocks_shards_and_merge_levels(
    spark, number, data_type
):
    rng = random.Random(1)
    vectors = [
        (7 * i - 90, [number(rng.randint(-2, 2)) for _ in range(3)]) for i in range(150)
    ]
    input_dfs = [
        make_df(spark, rows, f"vec_id long, embedding array<{data_type}>")
        for rows in (vectors[::3], vectors)
    ]
    actual_df = top_k.top_k_search(
        *map(with_clashes, input_dfs), k=7, shard_rows=20, fan_in=2
    )
    assert_same_rows(actual_df.collect(), brute_force_top_k(vectors[::3], vectors, 7))


def test_multi_tile_shard_breaks_ties_by_smallest_id():
    rng = random.Random(2)
    vectors = [(i, [rng.randint(-3, 3) for _ in range(2)]) for i in range(9000)]
    query_vectors = [(-1 - vec_id, vector) for vec_id, vector in vectors[:260]]
    block, shard = (
        pa.table({"id": ids, "vector": embeddings, "shard": ids})
        for ids, embeddings in (zip(*query_vectors), zip(*vectors))
    )
    actual = (
        top_k._search_shard(block, shard, 200)["ids"]
        .combine_chunks()
        .flatten()
        .to_pylist()
    )
    assert actual == [
        hit_id for _, _, hit_id, _ in brute_force_top_k(query_vectors, vectors, 200)
    ]


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1]),
        (4, []),
        (5, [-1, 0, 9]),
    ]
    invalid_rows = [
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
        valid_rows[0],
        (5, [4, 4]),
    ]
    vectors_df = make_df(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<long>"
    )
    assert_same_rows(
        top_k.top_k_search(vectors_df, vectors_df).collect(),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )
    overflow_df = make_df(
        spark, [(1, [2**62]), (2, [-(2**62)])], "vec_id long, embedding array<long>"
    )
    assert {
        row.score
        for row in top_k.top_k_search(
            overflow_df, overflow_df, skip_own_id=False
        ).collect()
    } == {2**63 - 1, -(2**63)}


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = make_df(
        spark, [(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<double>"
    )
    assert top_k.top_k_search(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_k.top_k_search(vectors_df, vectors_df.limit(0)).isEmpty()


def test_query_floors_components_and_skips_non_finite_vectors(spark, folder):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 1.0]),
        (2, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
        (4, [0.0, 1e30]),
    ]
    (folder / "embeddings.parquet").write(
        make_df(spark, [*rows, (100, None)], "vec_id long, embedding array<float>")
    )
    actual = queries.nearest_vectors(spark, folder.path).collect()
    assert_same_rows(actual, [(0, 1, 1, 1024 * 512 - 1024), (0, 2, 4, 1 - 2**63)])


def test_query_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{tiny_dir}/embeddings.parquet'"
        )
        assert_same_table(
            queries.nearest_vectors(spark, tiny_dir),
            pa.table(conn.sql(queries.NEAREST_VECTORS_SQL)),
        )
