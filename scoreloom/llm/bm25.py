"""BM25 inverted index with exact threshold retrieval using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from scoreloom.llm.arrays import chunk_by_size, concat_ranges, run_offsets

# Standard BM25 defaults for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
BLOCK_ENTRIES = 32

_SPAN_BATCH_SIZE = 2**20
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CollectionStats:
    """Collection-wide BM25 statistics: entry count, mean length, sorted terms and their document frequencies."""

    n_entries: int
    mean_length: float
    terms: np.ndarray
    holders: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF) of the given terms, which must be in the collection."""
        doc_freqs = self.holders[np.searchsorted(self.terms, terms)]
        return np.log1p((self.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Bm25Index:
    """Inverted index over integer terms, with posting lists sorted by entry.

    Scores are normalised by each entry's score against itself, so one threshold works for entries of any length.
    Posting lists are split into spans at shared block boundaries, and the maximum weight of each span is stored.
    """

    def __init__(self, entries: np.ndarray, terms: np.ndarray, stats: CollectionStats):
        """Index (entry, term) occurrences for all or part of a collection. Requires at least one occurrence."""
        lengths = np.bincount(entries)
        n_entries = len(lengths)
        self._terms, term_indices = np.unique(terms, return_inverse=True)
        posting_keys, term_freqs = np.unique(
            term_indices * n_entries + entries, return_counts=True
        )
        list_ids, self._entries = np.divmod(posting_keys, n_entries)

        idf = stats.rarity(self._terms)
        length_norm = K1 * (1 - B + B * lengths / stats.mean_length)
        weights = (
            idf[list_ids]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[self._entries])
        )
        self._weights = weights / np.bincount(self._entries, weights)[self._entries]

        self._n_blocks = n_entries // BLOCK_ENTRIES + 1
        self._span_offsets = run_offsets(
            list_ids * self._n_blocks + self._entries // BLOCK_ENTRIES
        )
        starts = self._span_offsets[:-1]
        self._span_maxima = np.maximum.reduceat(self._weights, starts)
        self._list_offsets = run_offsets(list_ids[starts])
        self._list_maxima = np.maximum.reduceat(
            self._span_maxima, self._list_offsets[:-1]
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list ID, or -1 if the term is not indexed."""
        indices = np.searchsorted(self._terms, terms).clip(max=len(self._terms) - 1)
        return np.where(self._terms[indices] == terms, indices, -1)

    def search(
        self, queries: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) that meets the threshold, given (query, posting list ID) pairs.

        Score upper bounds are computed in batch across queries, first from list maxima and then from block maxima.
        Only blocks that could reach the threshold are scanned.
        """
        threshold -= _ROUNDING_TOLERANCE
        queries, list_ids = np.divmod(
            np.unique(queries * len(self._terms) + list_ids), len(self._terms)
        )
        is_candidate = (
            np.bincount(queries, self._list_maxima[list_ids])[queries] >= threshold
        )
        queries = queries[is_candidate]
        list_ids = list_ids[is_candidate]
        n_spans = self._list_offsets[list_ids + 1] - self._list_offsets[list_ids]
        offsets = run_offsets(queries)
        for chunk in chunk_by_size(
            np.add.reduceat(n_spans, offsets[:-1]), _SPAN_BATCH_SIZE
        ):
            pairs = slice(offsets[chunk.start], offsets[chunk.stop])
            spans = concat_ranges(self._list_offsets[list_ids[pairs]], n_spans[pairs])
            for query, block in self._open_blocks(
                np.repeat(queries[pairs], n_spans[pairs]), spans, threshold
            ):
                yield from (
                    (query, entry, score)
                    for entry, score in self._walk(block, threshold)
                )

    def best_score(self, list_ids: np.ndarray, entries: range) -> float:
        """Return a query's highest score over ``entries``, with no threshold. ``list_ids`` must be distinct."""
        starts, ends = (
            self._span_offsets[self._list_offsets[list_ids + step]] for step in (0, 1)
        )
        postings = concat_ranges(starts, ends - starts)
        postings = postings[
            (self._entries[postings] >= entries.start)
            & (self._entries[postings] < entries.stop)
        ]
        return float(
            np.bincount(
                self._entries[postings] - entries.start,
                self._weights[postings],
                minlength=1,
            ).max()
        )

    def _open_blocks(
        self, queries: np.ndarray, spans: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Yield (query, spans) for each block whose score upper bound meets the threshold."""
        keys = (
            queries * self._n_blocks
            + self._entries[self._span_offsets[spans]] // BLOCK_ENTRIES
        )
        order = np.argsort(keys)
        queries = queries[order]
        spans = spans[order]
        offsets = run_offsets(keys[order])
        for group in np.flatnonzero(
            np.add.reduceat(self._span_maxima[spans], offsets[:-1]) >= threshold
        ):
            yield int(queries[offsets[group]]), spans[
                offsets[group] : offsets[group + 1]
            ]

    def _walk(self, spans: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """Run WAND within a block. The pivot is the first entry whose cumulative upper bound meets the threshold."""
        entries = self._entries.data
        columns = (
            self._span_offsets[spans],
            self._span_offsets[spans + 1],
            self._span_maxima[spans],
        )
        cursors = list(zip(*(column.tolist() for column in columns)))
        while cursors := sorted(
            (entries[pos], pos, end, bound) for pos, end, bound in cursors if pos < end
        ):
            cumulative_bounds = accumulate(bound for *_, bound in cursors)
            pivot = next(
                (
                    cursor[0]
                    for cursor, bound in zip(cursors, cumulative_bounds)
                    if bound >= threshold
                ),
                None,
            )
            if pivot is None:
                return
            if cursors[0][0] == pivot:
                score = float(
                    sum(
                        self._weights[pos]
                        for entry, pos, *_ in cursors
                        if entry == pivot
                    )
                )
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            cursors = [
                (bisect_left(entries, pivot, pos, end), end, bound)
                for _, pos, end, bound in cursors
            ]
