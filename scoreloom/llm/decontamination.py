"""Benchmark decontamination: BM25 retrieval over training passages, followed by n-gram overlap verification.

Texts are compared as lowercased words without punctuation. Index terms are word bigrams, whose posting lists are
much shorter than those of unigrams. Benchmark items are indexed as entries of at most ``ENTRY_WORDS`` words.
Documents are split into passages of twice that length with 50% overlap, so a copied entry is always fully
contained in some passage. A verbatim excerpt of a long item may score too low to be retrieved, so excerpts are
also matched by hash.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from scoreloom.llm.bm25 import Bm25Index, CollectionStats
from scoreloom.llm.tasks import CachedBroadcast, make_text_udf, sanitize_text
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.scratch import materialize_to_scratch

ENTRY_WORDS = 48
PHRASE_WORDS = 3
INDEX_BYTES = 2**22
LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"

# Per shard and term: document frequency (holders), total occurrences, and entries starting with the term (openings).
_TERM_COUNTS_SCHEMA = (
    "shard long, term long, holders long, occurrences long, openings long"
)
_PAIR_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item is retrieved if a passage's BM25 score, relative to a verbatim copy, reaches ``min_score``. Question and
    answer overlap are the fractions of their words covered by matching trigrams near that passage. The item is a
    leak if either overlap reaches ``min_overlap`` and at least ``min_shared_words`` words match (all words, for a
    shorter item). A contiguous match of ``min_shared_words`` words is a leak regardless of score and overlap.
    Items with fewer than ``min_item_words`` words are ignored because they could match by chance.
    """

    min_score: float = 0.25
    min_overlap: float = 0.5
    min_shared_words: int = 13
    min_item_words: int = 4


def split_benchmark_items(
    benchmark_df: DataFrame, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """Split single-text benchmark items into ``item_id``, ``question`` and ``answer`` columns.

    The answer is the text after the last question mark, or else the last sentence. A single sentence is a question.
    """
    text = sanitize_text(text_column)
    prefixes = [
        F.nullif(F.regexp_extract(text, rf"(?s)^(.*{end}\s)\s*+\S", 1), F.lit(""))
        for end in (r"\?", r"[.!:]")
    ]
    question = F.coalesce(*prefixes, text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark_df.select(id_column, question, answer).toDF(
        "item_id", "question", "answer"
    )


def mark_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with the score and overlaps of each benchmark item found anywhere in the text.

    ``items`` has columns ``item_id``, ``question`` and ``answer``. If they total at most ``index_bytes``, a single
    index is broadcast and the documents are not shuffled. A larger benchmark is split into shards of about that
    size. Each shard costs one scan of the documents, and the matches are joined back. BM25 statistics are computed
    over all items, so scores do not depend on the shard count.

    Null texts, questions and answers are treated as empty, and an empty question or answer has a null overlap.
    Items are deduplicated, keeping the lowest id. Identical texts get identical results. An empty benchmark
    produces no leaks, and empty ``docs`` produces no rows.
    """
    sanitized_df = items.select(
        F.col("item_id").cast("long"),
        sanitize_text("question"),
        sanitize_text("answer"),
    )
    sanitized_df = sanitized_df.toDF("item_id", "question", "answer")
    items = materialize_to_scratch(
        sanitized_df.groupBy("question", "answer").agg(
            F.min("item_id").alias("item_id")
        )
    )
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / index_bytes)
    text = sanitize_text(text_column)
    detectors = build_leak_detectors(items, rule, n_shards)

    def detect_leaks(detector: LeakDetector) -> Column:
        broadcast_detector = CachedBroadcast(docs.sparkSession, detector)
        return make_text_udf(
            lambda texts: broadcast_detector.get().find(texts),
            LEAKS_SCHEMA,
            stay_put=True,
        )(text)

    if n_shards == 1:
        return docs.withColumn("leaks", detect_leaks(next(detectors)))
    digest = F.unhex(F.md5(text)).alias("digest")
    shard_dfs = (
        materialize_to_scratch(
            docs.select(digest, F.explode(detect_leaks(detector)).alias("leak"))
        )
        for detector in detectors
    )
    leaks_df = (
        reduce(DataFrame.union, shard_dfs)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
    joined_df = lookup_join(
        docs.select(digest, F.struct("*").alias("row")),
        materialize_to_scratch(leaks_df),
        ["digest"],
    )
    return joined_df.select(
        F.col("row").withField("leaks", F.coalesce("leaks", F.array())).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop documents in which ``mark_leaks`` finds a leak, leaving the other rows unchanged."""
    wrapped_df = docs.select(
        F.col(text_column).alias("text"), F.struct("*").alias("row")
    )
    return (
        mark_leaks(wrapped_df, items, rule=rule, index_bytes=index_bytes)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def build_leak_detectors(
    items: DataFrame, rule: LeakRule, n_shards: int
) -> Iterator[LeakDetector]:
    """Shard the items by hash and lazily build one detector per shard, using global BM25 statistics.

    ``items`` must be materialized and have no null questions or answers.
    """
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64("question", "answer"), n_shards)
    )

    def count_terms(shard: pa.Table) -> pa.Table:
        counts = TokenizedItems(shard, rule).term_counts()
        return counts.append_column("shard", pa.repeat(shard["shard"][0], len(counts)))

    counts_df = items.groupBy("shard").applyInArrow(count_terms, _TERM_COUNTS_SCHEMA)
    counts_df = materialize_to_scratch(
        counts_df.withColumn(
            "holders", F.sum("holders").over(Window.partitionBy("term"))
        )
    )
    n_entries, mean_length = counts_df.agg(
        F.sum("openings"), F.sum("occurrences") / F.sum("openings")
    ).first()
    for shard in range(n_shards):
        shard_items_df, shard_counts_df = (
            df.filter(F.col("shard") == shard) for df in (items, counts_df)
        )
        columns = (
            shard_counts_df.select("term", "holders").toArrow().sort_by("term").columns
        )
        stats = CollectionStats(
            n_entries, mean_length, *(column.to_numpy() for column in columns)
        )
        yield LeakDetector(shard_items_df.toArrow(), rule, stats)


class TokenizedItems:
    """Dictionary-encoded benchmark items, with methods to derive their index entries and terms."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        items = items.sort_by(
            [(name, "ascending") for name in ("item_id", "question", "answer")]
        )
        self.ids = items["item_id"].to_pylist()
        self._rule = rule
        self._words = extract_normalized_words(
            pa.concat_arrays(
                [items[part].combine_chunks() for part in ("question", "answer")]
            )
        )
        vocabulary = self._words.distinct.cast(pa.binary()).to_pylist()
        self._hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

    def codes_of(self, words: EncodedWords) -> np.ndarray:
        """Map each word to its code in the item vocabulary, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(words.distinct, self._words.distinct)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )

    def parts_of(self, item: int) -> list[np.ndarray]:
        """Return the word codes of an item's question and answer as separate arrays."""
        offsets = self._words.offsets
        return [
            self._words.codes[offsets[part] : offsets[part + 1]]
            for part in (item, len(self.ids) + item)
        ]

    def terms_of(self, left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
        """Return bigram hashes for pairs of codes. Hashes are based on the words, so they match across shards."""
        return (
            self._hashes[left_codes] * _PAIR_HASH_MULTIPLIER + self._hashes[right_codes]
        ).view(np.int64)

    def excerpts_in(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and hash of each n-gram of ``min_shared_words`` in-vocabulary words."""
        ngram_size = max(1, self._rule.min_shared_words)
        oov_cumsum = lengths_to_offsets(codes < 0)
        starts = np.flatnonzero(oov_cumsum[ngram_size:] == oov_cumsum[:-ngram_size])
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + ngram_size <= offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(ngram_size):
            hashes = hashes * _PAIR_HASH_MULTIPLIER + self._hashes[codes[starts + i]]
        return rows, starts - offsets[rows], hashes.view(np.int64)

    def excerpts(self) -> np.ndarray:
        """Return the sorted excerpt hashes of all items and the corresponding item indices."""
        item_codes = [
            np.concatenate(self.parts_of(item)) for item in range(len(self.ids))
        ]
        lengths = np.array(list(map(len, item_codes)), np.int64)
        items, _, hashes = self.excerpts_in(
            np.concatenate([np.empty(0, np.int64), *item_codes]),
            lengths_to_offsets(lengths),
        )
        meets_min_length = lengths[items] >= max(2, self._rule.min_item_words)
        return np.unique(
            np.column_stack([hashes, items])[meets_min_length], axis=0
        ).T.copy()

    def entries(self) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return the item index of each entry, the entry offsets, and the flattened terms."""
        entries = [
            (item, codes)
            for item in range(len(self.ids))
            for codes in self._entries_of(item)
        ]
        terms = [self.terms_of(codes[:-1], codes[1:]) for _, codes in entries]
        offsets = lengths_to_offsets(list(map(len, terms)))
        return (
            [item for item, _ in entries],
            offsets,
            np.concatenate([np.empty(0, np.int64), *terms]),
        )

    def term_counts(self) -> pa.Table:
        """Count each term's ``occurrences`` and the entries that contain (``holders``) or start with it (``openings``)."""
        _, offsets, terms = self.entries()
        entries = offsets_to_parent_indices(offsets)
        occurrences = pa.table(
            {"term": terms, "entry": entries, "opens": np.diff(entries, prepend=-1)}
        )
        counts = occurrences.group_by("term").aggregate(
            [("entry", "count_distinct"), ("entry", "count"), ("opens", "sum")]
        )
        column_names = {
            "entry_count_distinct": "holders",
            "entry_count": "occurrences",
            "opens_sum": "openings",
        }
        return counts.rename_columns(column_names)

    def _entries_of(self, item: int) -> list[np.ndarray]:
        """Split the full item, and each part long enough to be a leak on its own, into evenly sized chunks."""
        parts = self.parts_of(item)
        item_codes = np.concatenate(parts)
        if len(item_codes) < max(2, self._rule.min_item_words):
            return []
        texts = [
            item_codes,
            *(
                part
                for part in parts
                if max(2, self._rule.min_shared_words) <= len(part) < len(item_codes)
            ),
        ]
        return [
            chunk
            for text in texts
            for chunk in np.array_split(text, math.ceil(len(text) / ENTRY_WORDS))
        ]


class LeakDetector:
    """Retrieves candidate leaks from an index of benchmark items and verifies them by word overlap."""

    def __init__(self, items: pa.Table, rule: LeakRule, stats: CollectionStats):
        self._rule = rule
        self._items = TokenizedItems(items, rule)
        self._entry_items, offsets, terms = self._items.entries()
        self._index = (
            Bm25Index(offsets_to_parent_indices(offsets), terms, stats)
            if len(terms)
            else None
        )
        self._excerpt_hashes, self._excerpt_items = self._items.excerpts()

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaks in each text, with metrics from the passage that shares the most words with the item."""
        best_leaks: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        if self._index is not None:
            words = extract_normalized_words(texts)
            codes = self._items.codes_of(words)
            passage_offsets, passages, posting_lists = self._passage_queries(
                codes, words.offsets
            )
            for passage, entry, score in self._index.search(
                passages, posting_lists, self._rule.min_score
            ):
                row, item = (
                    np.searchsorted(passage_offsets, passage, "right") - 1,
                    self._entry_items[entry],
                )
                doc_codes = codes[words.offsets[row] : words.offsets[row + 1]]
                if leak := self._verify(
                    item,
                    score,
                    doc_codes,
                    (passage - passage_offsets[row]) * ENTRY_WORDS,
                ):
                    best_leaks[row][item] = max(leak, best_leaks[row].get(item, leak))
            excerpt_only_hits = [
                hit
                for hit in self._excerpt_hits(codes, words.offsets)
                if hit[1] not in best_leaks[hit[0]]
            ]
            for row, item, start in excerpt_only_hits:
                doc_codes = codes[words.offsets[row] : words.offsets[row + 1]]
                leak = self._measure(
                    item, self._score(item, doc_codes, start), doc_codes, start
                )
                best_leaks[row][item] = max(leak, best_leaks[row].get(item, leak))
        return [
            [(self._items.ids[item], *leak[1:]) for item, leak in sorted(leaks.items())]
            for leaks in best_leaks
        ]

    def _excerpt_hits(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text index, item index, passage start) for each passage in which a verbatim excerpt begins."""
        rows, positions, hashes = self._items.excerpts_in(codes, offsets)
        lower, upper = (
            np.searchsorted(self._excerpt_hashes, hashes, side)
            for side in ("left", "right")
        )
        rows, starts = (
            np.repeat(values, upper - lower)
            for values in (rows, positions - positions % ENTRY_WORDS)
        )
        return set(
            zip(
                rows.tolist(),
                self._excerpt_items[concat_ranges(lower, upper - lower)].tolist(),
                starts.tolist(),
            )
        )

    def _score(self, item: int, codes: np.ndarray, start: int) -> float:
        """Return the highest score among the item's entries for the passage at ``start``."""
        passage = codes[start : start + 2 * ENTRY_WORDS + 1]
        *_, posting_lists = self._passage_queries(
            passage, lengths_to_offsets([len(passage)])
        )
        entries = range(
            bisect_left(self._entry_items, item),
            bisect_left(self._entry_items, item + 1),
        )
        return self._index.best_score(np.unique(posting_lists), entries)

    def _passage_queries(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's passage offset and parallel (passage, posting list) arrays for all indexed terms."""
        passage_offsets = lengths_to_offsets(np.diff(offsets) // ENTRY_WORDS + 1)
        positions = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        posting_lists = self._index.lists_of(
            self._items.terms_of(codes[positions], codes[positions + 1])
        )
        rows = np.searchsorted(offsets, positions, "right") - 1
        is_indexed = (posting_lists >= 0) & (positions + 1 < offsets[rows + 1])
        positions = positions[is_indexed]
        posting_lists = posting_lists[is_indexed]
        rows = rows[is_indexed]
        passages = passage_offsets[rows] + (positions - offsets[rows]) // ENTRY_WORDS
        in_overlap = passages > passage_offsets[rows]
        return (
            passage_offsets,
            np.concatenate([passages, passages[in_overlap] - 1]),
            np.concatenate([posting_lists, posting_lists[in_overlap]]),
        )

    def _verify(
        self, item: int, score: float, codes: np.ndarray, start: int
    ) -> tuple | None:
        """Return a retrieved item's metrics if they meet the leak thresholds, otherwise None."""
        n_shared, _, *overlaps = leak = self._measure(item, score, codes, start)
        has_enough_words = n_shared >= min(
            self._rule.min_shared_words, sum(map(len, self._items.parts_of(item)))
        )
        return (
            leak
            if has_enough_words
            and max(overlap or 0 for overlap in overlaps) >= self._rule.min_overlap
            else None
        )

    def _measure(self, item: int, score: float, codes: np.ndarray, start: int) -> tuple:
        """Return an item's shared word count, score and overlaps around the passage at ``start``."""
        parts = [part.tolist() for part in self._items.parts_of(item)]
        n_words = sum(map(len, parts))
        context = codes[
            max(0, start - n_words) : start + 2 * ENTRY_WORDS + n_words
        ].tolist()
        shared_counts = [_count_overlapping_words(part, context) for part in parts]
        overlaps = [
            count / len(part) if part else None
            for count, part in zip(shared_counts, parts)
        ]
        return sum(shared_counts), min(round(score, 9), 1.0), *overlaps


def extract_normalized_words(texts: pa.Array) -> EncodedWords:
    """Tokenize into lowercased, NFKC-normalized alphanumeric words. Each Han or kana character is its own word."""
    tokens = EncodedWords.of(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(tokens.distinct, "NFKC"))
    normalized = pc.replace_substring_regex(
        normalized, r"[^\pL\pM\pN]+|([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
    )
    subtokens = EncodedWords.of(normalized)
    codes, offsets = tokens.expand(subtokens.codes, subtokens.offsets)
    return EncodedWords(subtokens.distinct, codes, offsets[tokens.offsets])


def _count_overlapping_words(part: Sequence[int], context: Sequence[int]) -> int:
    """Count the words in ``part`` covered by n-grams that also occur in ``context``."""
    ngram_size = min(PHRASE_WORDS, len(part))
    context_ngrams = set(zip(*(context[i:] for i in range(ngram_size))))
    part_ngrams = enumerate(zip(*(part[i:] for i in range(ngram_size))))
    return len(
        {
            start + i
            for start, ngram in part_ngrams
            if ngram in context_ngrams
            for i in range(ngram_size)
        }
    )
