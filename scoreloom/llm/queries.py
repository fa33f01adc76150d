"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full corpus table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.corpus import (
    FIXED_URL_RULES,
    MAX_BIT_DISTANCE,
    MIN_QUALITY_SCORE,
    DEFAULT_PACKING_CONFIG,
    SHINGLE_WORDS,
    Corpus,
    is_held_out,
    repartition_if_small,
    resolve_tokenizer_path,
)
from scoreloom.llm.decontamination import mark_leaks
from scoreloom.llm.html_extraction import extract_main_text
from scoreloom.llm.language import fit_language_model, identify_languages
from scoreloom.llm.line_dedup import remove_repeated_runs
from scoreloom.llm.packing import pack_documents
from scoreloom.llm.quality import score_quality
from scoreloom.llm.simhash import group_near_duplicates
from scoreloom.llm.top_k import top_k_search
from scoreloom.llm.url_filter import classify_urls, mine_url_rules

# DuckDB equivalent of ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH components AS (
    SELECT vec_id, unnest(range(len(embedding))) AS axis, CAST(unnest(embedding) AS DOUBLE) AS x FROM embeddings
), whole AS (
    SELECT vec_id, axis, TRY_CAST(floor(1024 * x) AS BIGINT) AS x FROM components
    WHERE vec_id NOT IN (SELECT vec_id FROM components WHERE x IS NULL OR NOT isfinite(x))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(sum(q.x * c.x) AS BIGINT) AS score
    FROM whole q JOIN whole c ON q.axis = c.axis AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0 GROUP BY q.vec_id, c.vec_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank FROM scores
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 10
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for each embedding whose id is a multiple of 100, excluding self-matches.

    Components are quantized to integer units of 1/1024, so scores are exact and reproducible across machines.
    """

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < math.inf, F.floor(component.cast("double") * 1024)
        )

    vectors = (
        Corpus(spark, data_dir)
        .read("embeddings")
        .withColumn("embedding", F.transform("embedding", quantize))
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate boilerplate and runs of at least three lines or fifty words, keeping the first occurrence."""
    documents = Corpus(spark, data_dir).read("documents").select("doc_id", "text")
    cleaned = remove_repeated_runs(documents, boilerplate=True)
    return cleaned.select(
        "doc_id",
        "text",
        "removed_lines",
        F.size("removed_lines").alias("n_removed_lines"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    scored = score_quality(
        repartition_if_small(corpus.read("documents")), corpus.quality_model()
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its tokens."""
    documents = Corpus(spark, data_dir).read("documents")
    return with_checksums(
        pack_documents(
            documents, resolve_tokenizer_path(tokenizer_dir), DEFAULT_PACKING_CONFIG
        )
    ).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the fixed rules, falling back to rules mined from labelled pages."""
    corpus = Corpus(spark, data_dir)
    pages = corpus.read("pages").select("page_id", "url")
    classified = classify_urls(
        pages, mine_url_rules(corpus.labelled_urls()), FIXED_URL_RULES
    )
    mined_rule = F.array_join("mined_rule", " ").alias("mined_rule")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", mined_rule, "confidence"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matching item ids and maximum overlap scores."""
    corpus = Corpus(spark, data_dir)
    return mark_leaks(
        repartition_if_small(corpus.read("documents")), corpus.test_items()
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        *(
            F.array_max(f"leaks.{name}").alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    pages = extract_main_text(
        repartition_if_small(Corpus(spark, data_dir).read("pages"))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", n_chars, "container_path", "by_consensus"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained on all documents that are not held out."""
    documents = repartition_if_small(Corpus(spark, data_dir).read("documents"))
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    documents = repartition_if_small(Corpus(spark, data_dir).read("documents"))
    groups = group_near_duplicates(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
