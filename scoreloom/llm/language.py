"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import lengths_to_offsets, run_offsets
from scoreloom.llm.tasks import (
    CachedBroadcast,
    chunk_texts,
    make_text_udf,
    sanitize_text,
)
from scoreloom.operators.sizing import collect_at_most

UNDETERMINED = "und"
LONGEST_NGRAM = 3

# Together these cap the broadcast matrix at 64 MB. A bucket and a text's index in its chunk are packed into 32 bits.
MAX_LANGUAGES = 256
BUCKET_BITS = 16
N_BUCKETS = 2**BUCKET_BITS

_CHARACTER_BATCH_SIZE = 2**17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes classifier with a log prior and a row of n-gram bucket log probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return the most likely language and its posterior probability for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        for rows, buckets, counts in count_ngrams(texts):
            starts = run_offsets(rows)[:-1]
            for language_index, log_probabilities in enumerate(self.log_probabilities):
                log_joint[rows[starts], language_index] += np.add.reduceat(
                    log_probabilities[buckets] * counts, starts
                )
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            (
                (self.languages[best_index], posterior)
                if has_letter
                else (UNDETERMINED, 0.0)
            )
            for best_index, posterior, has_letter in zip(
                log_joint.argmax(axis=1), posteriors, letter_mask
            )
        ]


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on n-gram counts from documents with a non-null language. Rows are not deduplicated.

    Each task aggregates its counts into one matrix and only these partial sums are shuffled, so a dominant language
    does not become a hot key. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs.select(
        sanitize_text(text_column), F.col(language_column).cast("string")
    ).toDF("text", "language")
    labelled_df = labelled_df.filter("language IS NOT NULL")
    doc_counts = dict(
        sorted(
            collect_at_most(
                labelled_df.groupBy("language").count(), MAX_LANGUAGES, "languages"
            )
        )
    )
    languages = list(doc_counts)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * N_BUCKETS, np.int64)
        for batch in batches:
            language_indices = pc.index_in(
                batch["language"], pa.array(languages, pa.string())
            ).to_numpy()
            for chunk in chunk_texts(batch["text"]):
                for rows, buckets, counts in count_ngrams(batch["text"][chunk]):
                    np.add.at(
                        totals,
                        language_indices[chunk][rows] * N_BUCKETS + buckets,
                        counts,
                    )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    ngram_counts = (
        labelled_df.mapInArrow(count_partition_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    smoothed_counts = np.full((len(languages), N_BUCKETS), smoothing, np.float64)
    smoothed_counts.flat[ngram_counts["cell"].to_numpy()] += ngram_counts[
        "n"
    ].to_numpy()
    priors = np.array(
        [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
    )
    probabilities = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, np.log(priors), np.log(probabilities).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``lang_score``, computed from the full text without a shuffle.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Identical texts get identical results. Empty input produces no rows.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.get().predict(texts),
        "language string, score double",
    )
    prediction = predict_udf(sanitize_text(text_column))
    return docs.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


def count_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, buckets, counts) batches that sum to the sparse n-gram count matrix for a chunk of texts."""
    code_points, offsets = _normalize_code_points(texts)
    for start in range(0, len(code_points), _CHARACTER_BATCH_SIZE):
        window = code_points[start : start + _CHARACTER_BATCH_SIZE + LONGEST_NGRAM - 1]
        rows = np.repeat(
            np.arange(len(texts), dtype=np.uint32),
            np.diff(offsets.clip(start, start + len(window))),
        )
        hashes, keys = np.zeros_like(window), []
        for shift in range(min(LONGEST_NGRAM, len(window))):
            n = min(len(window) - shift, _CHARACTER_BATCH_SIZE)
            hashes = (
                (hashes ^ hashes >> 15)[:n] + window[shift : shift + n]
            ) * _HASH_MULTIPLIER
            in_same_text = rows[:n] == rows[shift : shift + n]
            keys.append(
                (rows[:n] << BUCKET_BITS | hashes >> (32 - BUCKET_BITS))[in_same_text]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield *np.divmod(unique_keys.astype(np.int64), N_BUCKETS), counts


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text offsets, with each run of letters and marks delimited by single spaces."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    translation_table = np.zeros(unique_points[-1] + 1, np.uint32)
    translation_table[unique_points] = [
        point if unicodedata.category(chr(point))[0] in "LM" else _SPACE
        for point in unique_points
    ]
    code_points = translation_table[code_points]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[starts] = True
    return code_points[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int32)
    )
