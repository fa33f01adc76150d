"""Hamming distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2014).

The anchors are the 4,096 codewords of the binary Golay code, matched against a fingerprint's top 23 bits. The
code has covering radius 3, so every fingerprint has a home anchor within 3 bits, and any neighbour within ``d``
bits is within ``3 + d`` bits of that anchor. Each fingerprint is assigned to its home anchor (the build side,
flagged ``resident``) and replicated to all anchors within ``3 + d`` bits (the probe side, or ``visitors``;
71 anchors on average for d = 3). Comparing the two sides at each anchor produces no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import (
    chunk_by_size,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from scoreloom.llm.components import (
    EDGE_SCHEMA,
    EMPTY_EDGES,
    edges_to_record_batch,
    compute_star_edges,
)
from scoreloom.llm.tasks import CachedBroadcast

# Parameters of the (23, 12) Golay code, with generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
CODE_BITS, CHECK_BITS, COVERING_RADIUS = 23, 11, 3
N_ANCHORS = 2 ** (CODE_BITS - CHECK_BITS)

# Effective number of random bits. Below 64 because fingerprints that share an anchor have similar prefixes.
_INFORMATIVE_BITS = 54
# Approximate cost of sorting and looking up one fingerprint, measured in pairwise comparisons.
_PAIRS_PER_SORTED_ROW = 8

_MIN_SPLIT_ROWS = 2**14
_PAIR_BATCH_SIZE = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINGERPRINT_BATCH_SCHEMA = "anchor long, resident boolean, part long, other_parts long, fingerprints array<long>"


class AnchorIndex:
    """Lookup of the anchors near a fingerprint. The code is linear, so one list per syndrome is sufficient."""

    def __init__(self, max_distance: int):
        messages = np.arange(N_ANCHORS, dtype=np.int32) << CHECK_BITS
        remainders = messages.copy()
        for bit in reversed(range(CHECK_BITS, CODE_BITS)):
            remainders ^= (remainders >> bit & 1) * (
                GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
            )
        self.words = messages | remainders
        distances = np.bitwise_count(
            np.arange(2**CHECK_BITS, dtype=np.int32)[:, None] ^ self.words
        )
        in_radius = distances <= COVERING_RADIUS + max_distance
        self._home_steps = distances.argmin(axis=1)
        self._steps = in_radius.nonzero()[1]
        self._offsets = lengths_to_offsets(in_radius.sum(axis=1))

    def homes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the unique anchor within the covering radius of each fingerprint."""
        messages, syndromes = self._decode(fingerprints)
        return messages ^ self._home_steps[syndromes]

    def visits(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (anchor, fingerprint) pairs within ``COVERING_RADIUS + max_distance`` bits, as parallel arrays."""
        messages, syndromes = self._decode(fingerprints)
        counts = np.diff(self._offsets)[syndromes]
        xor_masks = self._steps[concat_ranges(self._offsets[syndromes], counts)]
        return np.repeat(messages, counts) ^ xor_masks, np.repeat(fingerprints, counts)

    def _decode(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = (fingerprints.view(np.uint64) >> (64 - CODE_BITS)).astype(np.int64)
        messages = prefixes >> CHECK_BITS
        return messages, prefixes ^ self.words[messages]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges that connect all fingerprints within Hamming distance ``max_distance``.

    The input must be materialized and have distinct ``fingerprint`` values, which are packed into arrays for the
    shuffle. To limit skew, an anchor is split into a grid of tiles if either side exceeds ``tile_rows`` or several
    times the median size, as happens around large near-duplicate clusters. Each tile emits only a spanning forest
    of its matches.
    """
    anchor_index = CachedBroadcast(fingerprints.sparkSession, AnchorIndex(max_distance))
    counts = _count_fingerprints_per_anchor(fingerprints, anchor_index)
    skew_threshold = np.maximum(
        4 * np.median(counts, axis=1, keepdims=True), _MIN_SPLIT_ROWS
    )
    n_build_parts, n_probe_parts = np.ceil(
        counts / np.minimum(skew_threshold, tile_rows)
    ).astype(np.int64)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            yield _pack_fingerprints(
                anchor_index.get().homes(values),
                values,
                True,
                n_build_parts,
                n_probe_parts,
            )
            yield _pack_fingerprints(
                *anchor_index.get().visits(values), False, n_probe_parts, n_build_parts
            )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        packed = tile["fingerprints"].combine_chunks()
        values = packed.flatten().to_numpy()
        is_build = np.repeat(tile["resident"].to_numpy(), np.diff(packed.offsets))
        return pa.Table.from_batches(
            [
                edges_to_record_batch(
                    _find_spanning_edges(
                        values[is_build], values[~is_build], max_distance
                    )
                )
            ]
        )

    tile_key = F.when(F.col("resident"), F.array("part", "other")).otherwise(
        F.array("other", "part")
    )
    return (
        fingerprints.mapInArrow(pack_batches, _FINGERPRINT_BATCH_SCHEMA)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
        .select("anchor", tile_key.alias("tile"), "resident", "fingerprints")
        .groupBy("anchor", "tile")
        .applyInArrow(find_tile_edges, EDGE_SCHEMA)
    )


def _count_fingerprints_per_anchor(
    fingerprints: DataFrame, anchor_index: CachedBroadcast
) -> np.ndarray:
    """Return the build-side and probe-side counts per anchor as a ``(2, N_ANCHORS)`` array."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_counts, probe_counts = np.zeros((2, N_ANCHORS), np.int64)
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            build_counts += np.bincount(
                anchor_index.get().homes(values), minlength=N_ANCHORS
            )
            probe_counts += np.bincount(
                anchor_index.get().visits(values)[0], minlength=N_ANCHORS
            )
        yield pa.record_batch(
            {
                "anchor": np.arange(N_ANCHORS),
                "residents": build_counts,
                "visitors": probe_counts,
            }
        )

    partial_counts = fingerprints.mapInArrow(
        count_partition, "anchor long, residents long, visitors long"
    )
    totals = np.zeros((2, N_ANCHORS), np.int64)
    for anchor, *side_counts in (
        partial_counts.groupBy("anchor").sum("residents", "visitors").collect()
    ):
        totals[:, anchor] = side_counts
    return totals


def _pack_fingerprints(
    anchors: np.ndarray,
    values: np.ndarray,
    is_build: bool,
    n_parts: np.ndarray,
    n_other_parts: np.ndarray,
) -> pa.RecordBatch:
    """Pack one join side into a row per anchor and hash partition, skipping anchors whose other side is empty."""
    has_other_side = n_other_parts[anchors] > 0
    anchors = anchors[has_other_side]
    values = values[has_other_side]
    part_ids = (values.view(np.uint64) * _HASH_MULTIPLIER >> 32).astype(
        np.int64
    ) % n_parts[anchors]
    group_keys = part_ids * N_ANCHORS + anchors
    order = np.argsort(group_keys)
    offsets = run_offsets(group_keys[order])
    first_indices = order[offsets[:-1]]
    return pa.record_batch(
        {
            "anchor": anchors[first_indices],
            "resident": np.full(len(first_indices), is_build),
            "part": part_ids[first_indices],
            "other_parts": n_other_parts[anchors[first_indices]],
            "fingerprints": pa.ListArray.from_arrays(offsets, values[order]),
        }
    )


def agreement_masks(n_build: int, n_probe: int, max_distance: int) -> np.ndarray:
    """Return bit masks such that any two fingerprints within ``max_distance`` bits are equal under at least one.

    With the bits split into disjoint blocks, a matching pair differs in at most ``max_distance`` blocks
    (Manku et al., 2007). More blocks require more sorts, but give wider masks with fewer random collisions.
    The block count with the lowest estimated cost is used.
    """

    def estimate_cost(n_blocks: int) -> float:
        expected_collisions = (
            n_build * n_probe / 2 ** (_INFORMATIVE_BITS * (1 - max_distance / n_blocks))
        )
        return math.comb(n_blocks, max_distance) * (
            _PAIRS_PER_SORTED_ROW * (n_build + n_probe) + expected_collisions
        )

    n_blocks = min(range(max_distance + 1, 65), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return np.array(
        list(map(sum, combinations(blocks, n_blocks - max_distance))), np.uint64
    ).view(np.int64)


def _find_spanning_edges(
    build: np.ndarray, probe: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a spanning forest of a tile's matches, using ``agreement_masks`` to generate candidate pairs."""
    edges = EMPTY_EDGES
    for mask in agreement_masks(len(build), len(probe), max_distance):
        build, probe = (side[np.argsort(side & mask)] for side in (build, probe))
        starts = np.searchsorted(probe & mask, build & mask)
        counts = np.searchsorted(probe & mask, build & mask, "right") - starts
        for chunk in chunk_by_size(counts, _PAIR_BATCH_SIZE):
            low = np.repeat(build[chunk], counts[chunk])
            high = probe[concat_ranges(starts[chunk], counts[chunk])]
            # Each pair appears at both fingerprints' home anchors, so emit it only from that of the smaller value.
            is_match = (low < high) & (
                np.bitwise_count((low ^ high).view(np.uint64)) <= max_distance
            )
            if is_match.any():
                edges = compute_star_edges(
                    np.concatenate(
                        [edges, np.column_stack([high[is_match], low[is_match]])]
                    )
                )
    return edges
