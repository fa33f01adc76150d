"""A quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

A single insult or spam term can make a long text low quality, but carries little weight in a hash bucket shared with
harmless words. Markers (word hashes found almost only in low-quality examples) therefore also get dedicated features.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scoreloom.functions.draws import random_bits
from scoreloom.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from scoreloom.llm.factorisation import (
    SPARSE_ROW_SCHEMA,
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorisation_machine,
)
from scoreloom.llm.tasks import CachedBroadcast, make_text_udf, sanitize_text
from scoreloom.operators.sampling import sample_exact
from scoreloom.sources.scratch import materialize_to_scratch

# Word shapes whose relative frequencies in a text are used as features.
WORD_SHAPE_PATTERNS = {
    "plain": r"^\pL[\p{Ll}\p{Lo}\pM]*[.,;:!?]?$",
    "capitals": r"\p{Lu}{2}",
    "without letters": r"^\PL+$",
    "with digits": r"\pN",
    "with a run of symbols": r"[\pP\pS]{2}",
    "ending a sentence": r"[.!?]$",
}

# Feature indices are laid out in these three ranges, in order, followed by the marker features.
WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10
STRUCTURE_FEATURES = 2**9
MARKER_FEATURE_OFFSET = WORD_BUCKETS + METADATA_BUCKETS + STRUCTURE_FEATURES
_BINS = 16

MAX_MARKERS = 2**12
# Minimum fraction of low-quality examples among those containing a marker.
MARKER_PURITY = 0.95
# A word passes the marker threshold by chance with probability of about 1 / (_MARKER_ODDS * n_examples).
_MARKER_ODDS = 50
# Few training steps see a given marker. A value above 1 lets those updates outweigh an otherwise good text.
MARKER_VALUE = 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine, its sorted marker hashes, and the metadata columns used alongside the text."""

    machine: FactorisationMachine
    markers: np.ndarray
    metadata: Sequence[str]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata: Sequence[str] = (),
    max_training_rows: int = 20_000,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the full text of at most ``max_training_rows`` labelled documents, sampled by id hash.

    The limit also bounds the ids broadcast to filter the document scan. Null ids and labels other than 0 and 1
    are ignored. Conflicting labels resolve to 0, and rows are deduplicated by id.
    """
    id_labels = labels.select(
        F.col(id_column).alias("id"),
        F.col(label_column).try_cast("double").alias("label"),
    )
    id_labels = (
        id_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    inputs = docs.select(
        id_column, sanitize_text(text_column), _hash_metadata_features(docs, metadata)
    )
    inputs = inputs.toDF("id", "text", "metadata")
    matched_labels = materialize_to_scratch(
        id_labels.join(inputs.select("id").distinct(), "id")
    )
    sampled_labels = sample_exact(matched_labels, "id", max_training_rows, config.seed)
    sample = inputs.join(
        F.broadcast(
            sampled_labels.withColumn("draw", random_bits("id", config.seed, "order"))
        ),
        "id",
    )
    min_row = F.min(F.struct("text", "metadata")).alias("row")
    sample = materialize_to_scratch(
        sample.groupBy("draw", "label").agg(min_row).select("draw", "label", "row.*")
    )

    markers = _select_markers(sample)
    features_udf = make_text_udf(
        lambda texts, buckets: describe(texts, buckets, markers).to_arrow(),
        SPARSE_ROW_SCHEMA,
    )
    examples = sample.withColumn("row", features_udf("text", "metadata")).select(
        "draw", "label", "row.*"
    )
    return QualityModel(
        fit_factorisation_machine(
            materialize_to_scratch(examples),
            MARKER_FEATURE_OFFSET + len(markers),
            config,
        ),
        markers,
        tuple(metadata),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, computed from the full text without a shuffle.

    Null or blank texts score 0. Null metadata is treated as its own category. A model fitted on no data predicts 0.5.
    Rows with the same text and metadata get the same score, and empty input returns an empty DataFrame.
    """
    return docs.withColumn("quality_score", _score(docs, model, text_column))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, with columns unchanged."""
    return docs.filter(_score(docs, model, text_column) >= min_score)


def describe(
    texts: pa.Array, metadata: pa.ListArray, markers: np.ndarray
) -> SparseRows:
    """Extract sparse feature vectors from a batch of texts.

    A word bucket's value is the square root of its relative frequency in the text. Structure ratios are numeric
    features, alongside a constant for the intercept. Ratios and sizes are also discretized into ``_BINS`` bins, so
    each bin has its own latent factors. Marker features equal ``MARKER_VALUE`` regardless of text length.
    """
    n_texts = len(texts)
    words = EncodedWords.of(texts)
    buckets = _hashes(words.distinct) % WORD_BUCKETS
    flat_indices, counts = np.unique(
        offsets_to_parent_indices(words.offsets) * WORD_BUCKETS + buckets[words.codes],
        return_counts=True,
    )
    word_rows, word_features = np.divmod(flat_indices, WORD_BUCKETS)
    term_frequencies = counts / np.diff(words.offsets)[word_rows]
    marker_rows, marker_indices = _match_markers(words, markers)

    ratios, sizes = _extract_structure_features(
        texts, words, word_rows, term_frequencies
    )
    bins = (
        np.hstack([np.sqrt(ratios) * _BINS, np.log2(1 + sizes)])
        .astype(np.int64)
        .clip(0, _BINS - 1)
    )
    bin_offset = WORD_BUCKETS + METADATA_BUCKETS
    numeric_offset = bin_offset + bins.shape[1] * _BINS
    numeric_values = np.column_stack([np.ones(n_texts), ratios])
    indicators = np.hstack(
        [
            WORD_BUCKETS + metadata.flatten().to_numpy().reshape(n_texts, -1),
            bin_offset + np.arange(bins.shape[1]) * _BINS + bins,
        ]
    )
    features = np.hstack(
        [
            indicators,
            np.broadcast_to(
                numeric_offset + np.arange(numeric_values.shape[1]),
                numeric_values.shape,
            ),
        ]
    )
    values = np.hstack(
        [np.full(indicators.shape, indicators.shape[1] ** -0.5), numeric_values]
    )

    rows = np.concatenate(
        [word_rows, np.repeat(np.arange(n_texts), features.shape[1]), marker_rows]
    )
    features = np.concatenate(
        [word_features, features.ravel(), MARKER_FEATURE_OFFSET + marker_indices]
    )
    values = np.concatenate(
        [
            np.sqrt(term_frequencies),
            values.ravel(),
            np.full(len(marker_rows), MARKER_VALUE),
        ]
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)),
        features.astype(np.int32)[order],
        values.astype(np.float32)[order],
    )


def _hashes(words: pa.Array) -> np.ndarray:
    """Return a 32-bit hash of each lowercased word."""
    lowercased = pc.utf8_lower(words).cast(pa.binary()).to_pylist()
    return np.fromiter(
        map(xxhash.xxh32_intdigest, lowercased), np.int64, len(lowercased)
    )


def _hash_stripped_words(words: EncodedWords) -> np.ndarray:
    """Hash each distinct word for marker lookup, stripping leading and trailing punctuation."""
    return _hashes(pc.utf8_trim(words.distinct, string.punctuation))


def _match_markers(
    words: EncodedWords, markers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, marker index) matches as two parallel arrays."""
    hashes = _hash_stripped_words(words)
    is_marker = np.isin(hashes, markers)[words.codes]
    marker_indices = np.searchsorted(markers, hashes[words.codes[is_marker]])
    return np.divmod(
        np.unique(
            offsets_to_parent_indices(words.offsets)[is_marker] * MAX_MARKERS
            + marker_indices
        ),
        MAX_MARKERS,
    )


def _distinct_word_hashes(texts: pa.Array) -> pa.ListArray:
    """Return the distinct word hashes of each text."""
    words = EncodedWords.of(texts)
    rows, hashes = np.divmod(
        np.unique(
            offsets_to_parent_indices(words.offsets) << 32
            | _hash_stripped_words(words)[words.codes]
        ),
        2**32,
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))), hashes
    )


def _select_markers(sample: DataFrame) -> np.ndarray:
    """Select up to ``MAX_MARKERS`` markers from a materialized sample by highest log-likelihood ratio (Dunning, 1993)."""
    count_exprs = F.count("*").alias("n"), F.count_if(F.col("label") == 0).alias(
        "n_bad"
    )
    n_examples, n_bad = sample.agg(*count_exprs).first()
    if n_bad in (0, n_examples):
        return np.empty(0, np.int64)

    def compute_llr_term(count: Column, base_rate: float) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)) / (F.col("n") * base_rate))

    llr = compute_llr_term(F.col("n_bad"), n_bad / n_examples) + compute_llr_term(
        F.expr("n - n_bad"), 1 - n_bad / n_examples
    )
    word_hashes_udf = make_text_udf(_distinct_word_hashes, "array<long>", stay_put=True)
    occurrences = sample.select(
        "label", word_hashes_udf("text").alias("words")
    ).withColumn("word", F.explode("words"))
    candidates = (
        occurrences.groupBy("word")
        .agg(*count_exprs)
        .filter(F.col("n_bad") >= MARKER_PURITY * F.col("n"))
    )
    top_markers = (
        candidates.filter(llr >= math.log(_MARKER_ODDS * n_examples))
        .orderBy(llr.desc(), "word")
        .limit(MAX_MARKERS)
    )
    return np.array(sorted(row.word for row in top_markers.collect()), np.int64)


def _extract_structure_features(
    texts: pa.Array,
    words: EncodedWords,
    word_rows: np.ndarray,
    term_frequencies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of ratios in [0, 1] and a matrix of size statistics, each with one row per text."""
    n_texts = len(texts)
    n_words = np.diff(words.offsets).clip(min=1)
    text_indices = offsets_to_parent_indices(words.offsets)
    lines_by_text = [
        [line for line in text.split("\n") if line] or [""]
        for text in texts.to_pylist()
    ]
    n_lines = np.array([len(lines) for lines in lines_by_text])
    repeats_previous_word = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    masks = [*map(words.matching, WORD_SHAPE_PATTERNS.values()), repeats_previous_word]

    match_ratios = [
        np.bincount(text_indices[mask], minlength=n_texts) / n_words for mask in masks
    ]
    lexical_diversity = np.bincount(word_rows, minlength=n_texts) / n_words
    concentration = np.sqrt(
        np.bincount(word_rows, term_frequencies**2, minlength=n_texts)
    )
    duplicate_line_ratio = (
        1 - np.array([len(set(lines)) for lines in lines_by_text]) / n_lines
    )
    sizes = [n_words, n_words / n_lines, pc.utf8_length(texts).to_numpy() / n_words]
    return np.column_stack(
        [*match_ratios, lexical_diversity, concentration, duplicate_line_ratio]
    ), np.column_stack(sizes)


def _hash_metadata_features(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each column's name and value into a bucket, using the order of magnitude for numeric values."""

    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(1 + F.abs(value.cast("double"))))
        return F.pmod(F.xxhash64(F.lit(name), value), METADATA_BUCKETS)

    return F.array(*map(hash_column, metadata)).cast("array<long>")


def _score(docs: DataFrame, model: QualityModel, text_column: str) -> Column:
    broadcast_model = CachedBroadcast(docs.sparkSession, model.machine)
    markers = model.markers

    def score_batch(texts: pa.Array, metadata: pa.ListArray) -> np.ndarray:
        has_words = pc.binary_length(pc.utf8_trim_whitespace(texts)).to_numpy() > 0
        return (
            broadcast_model.get().probabilities(describe(texts, metadata, markers))
            * has_words
        )

    score_udf = make_text_udf(score_batch, "double", stay_put=True)
    return score_udf(
        sanitize_text(text_column), _hash_metadata_features(docs, model.metadata)
    )
