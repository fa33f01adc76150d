"""Tests for SimHash, anchor search and connected components against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from scoreloom.llm import queries
from scoreloom.llm.components import EDGE_SCHEMA, connected_components
from scoreloom.llm.covering import (
    AnchorIndex,
    agreement_masks,
    find_near_duplicate_edges,
)
from scoreloom.llm.groups import HotKeys
from scoreloom.llm.simhash import drop_near_duplicates, group_near_duplicates
from scoreloom.session import session_settings
from tests.comparing import assert_same_rows, make_df
from tests.llm.texts import documents, prose


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        components.update(
            dict.fromkeys(merged := components[left] | components[right], merged)
        )
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_probe_exactly_the_anchors_within_radius_plus_threshold():
    anchors = AnchorIndex(3)
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    distances = np.bitwise_count(
        (fingerprints >> 41 & 2**23 - 1)[:, None] ^ anchors.words
    )
    assert (distances[np.arange(500), anchors.homes(fingerprints)] <= 3).all()
    row_indices, anchor_indices = (distances <= 6).nonzero()
    assert sorted(zip(*anchors.visits(fingerprints))) == sorted(
        zip(anchor_indices, fingerprints[row_indices])
    )


@pytest.mark.parametrize(
    "n_rows, max_distance, n_masks",
    [(0, 0, 1), (100, 3, 4), (2**22, 3, 10), (2**28, 3, 20)],
)
def test_masks_scale_with_tile_size_and_cover_all_near_duplicate_pairs(
    n_rows, max_distance, n_masks
):
    masks = agreement_masks(n_rows, n_rows, max_distance).view(np.uint64)
    bit_flips = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(64), max_distance)
        ],
        np.uint64,
    )
    assert len(masks) == n_masks and (bit_flips[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize("max_distance, tile_rows", [(3, 1000), (3, 12), (5, 40)])
def test_edge_connectivity_matches_brute_force_even_with_split_anchors(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(300):
        bits = rng.sample(
            range(rng.choice([0, 41]), 64), rng.randint(1, max_distance + 1)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints = [value - 2**63 for value in set(fingerprints)]
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    edges = find_near_duplicate_edges(
        make_df(spark, zip(fingerprints), "fingerprint long"), max_distance, tile_rows
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_finds_chain_and_star_components_spanning_multiple_tasks(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(800, 1000)),
        (5000, 5000),
    ]
    small_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_task_conf):
        roots = connected_components(
            make_df(spark, edges, EDGE_SCHEMA), task_links=10
        ).collect()
    assert sorted(roots) == [
        *((node, 0) for node in range(1, 200)),
        *((node, 800) for node in range(801, 1001)),
    ]


def test_query_matches_brute_force(spark, tiny_dir):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(fingerprints, near_pairs)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, tiny_dir).collect(), expected)


def test_deduplicates_hot_keys_early_and_keeps_first_row_per_group(spark):
    docs_df = documents(
        spark, [(1, "a b"), (1, "a b"), *[(2, "a b")] * 5000, *[(3, "c d")] * 5000]
    )
    assert sorted(
        row.doc_id for row in HotKeys.of(docs_df, "doc_id").thin(docs_df).collect()
    ) == [1, 1, 2, 3]
    assert sorted(drop_near_duplicates(docs_df).select("doc_id", "text").collect()) == [
        (1, "a b"),
        (3, "c d"),
    ]


def test_handles_edge_case_rows_and_very_long_text(sliced):
    long_text = prose(1, 40_000)
    rows = [
        (9, None),
        (8, " \x0b\n"),
        (7, "Two\tWÖRDS"),
        (6, "two wÖrds"),
        (5, "two\xa0wörds"),
        (None, long_text),
    ]
    rows += [(4, f"{long_text} more"), (4, f"{long_text} more"), (None, "alone")]
    docs_df = documents(sliced, rows)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in group_near_duplicates(docs_df).collect()
    ]
    component_ids = [8, 8, 6, 6, 5, 4, 4, 4, None]
    assert_same_rows(
        actual,
        [
            (doc_id, reference_simhash(text), component_id)
            for (doc_id, text), component_id in zip(rows, component_ids)
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id").collect(), [(8,), (6,), (5,), (4,), (None,)]
    )
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()
