"""Tests for the quality and language classifiers: brute-force numerical checks and held-out accuracy."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoreloom.llm import language, quality, queries
from scoreloom.llm.corpus import Corpus, is_held_out
from scoreloom.llm.factorisation import (
    SPARSE_ROW_SCHEMA,
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorisation_machine,
)
from tests.comparing import assert_same_table, make_df
from tests.llm.texts import documents, prose, with_clashes

ROWS = SparseRows(
    np.array([0, 3, 7]),
    np.array([0, 2, 5, 1, 2, 3, 4]),
    np.array([1, 0.5, -2, 1, 1, 0.3, 2]),
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.4, (4, 6))


def test_sum_of_squares_identity_matches_pairwise_sum():
    expected = []
    for row in (ROWS.take(np.array([i])) for i in range(2)):
        terms = [
            PARAMETERS[:, feature] * value
            for feature, value in zip(row.features, row.values)
        ]
        margin = sum(term[0] for term in terms) + sum(
            a[1:] @ b[1:] for a, b in combinations(terms, 2)
        )
        expected.append(1 / (1 + np.exp(-margin)))
    assert FactorisationMachine(PARAMETERS).probabilities(ROWS) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    def loss(parameters: np.ndarray) -> float:
        first, second = FactorisationMachine(parameters).probabilities(ROWS)
        return -np.log(first * (1 - second)) / 2

    deltas = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = [
        (loss(PARAMETERS + delta) - loss(PARAMETERS - delta)) / 2e-6 for delta in deltas
    ]
    _, gradient = FactorisationMachine(PARAMETERS).gradient(ROWS, np.array([1, 0]))
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-7)


def test_sharded_training_learns_nonlinear_xor(spark):
    cases = [([a, 2 + b], [1.0, 1.0], float(a ^ b)) for a in (0, 1) for b in (0, 1)]
    rows = [(*cases[draw % 4], draw) for draw in range(96)]
    examples = make_df(spark, rows, f"{SPARSE_ROW_SCHEMA}, label double, draw long")
    model = fit_factorisation_machine(
        examples, 4, TrainingConfig(shard_rows=32, factor_rate=0.2)
    )
    assert model.probabilities(
        SparseRows.from_arrow(examples.toArrow()[:4])
    ) == pytest.approx([0, 1, 1, 0], abs=0.1)


def test_quality_model_handles_edge_cases(spark):
    # Synthetic low-quality text: uppercase words with exclamation marks.
    rows = [
        (i, prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!! "))
        for i in range(40)
    ]
    edge_cases = [(50, None), (51, " \n"), (None, prose(1, 300_000)), rows[1]]
    docs = documents(spark, rows + edge_cases).withColumn(
        "size", F.when(F.col("doc_id") > 3, F.length("text"))
    )
    label_rows = [
        *((i, i % 2) for i in range(30)),
        (1, 1),
        (50, None),
        (None, 1),
        (77, 1),
        (51, 5),
    ]
    labels = with_clashes(make_df(spark, label_rows, "doc_id long, quality int"))
    model = quality.fit_quality_model(
        docs, labels, metadata=["size", "key"], max_training_rows=25
    )
    scores = (
        quality.score_quality(docs, model).select("doc_id", "quality_score").collect()
    )
    assert (
        len(scores) == 44
        and len(set(scores)) == 43
        and dict(scores)[50] == dict(scores)[51] == 0
    )
    assert {doc_id for doc_id, score in scores if score > 0.5} == {
        None,
        *range(1, 40, 2),
    }
    assert quality.drop_low_quality(docs, model, 0.5).columns == docs.columns

    untrained_model = quality.fit_quality_model(docs.limit(0), labels)
    assert {
        row.quality_score
        for row in quality.score_quality(docs, untrained_model).collect()
    } == {0, 0.5}
    assert quality.score_quality(docs.limit(0), model).isEmpty()


def test_single_marker_word_rejects_text_of_any_length(spark):
    # Synthetic data: low-quality texts differ from the others only by one made-up insult.
    rows = [(i, prose(i, 300) + " zorblax" * (i % 5 == 0)) for i in range(300)]
    labels = make_df(
        spark, [(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int"
    )
    model = quality.fit_quality_model(documents(spark, rows), labels)
    unseen = [prose(1000 + n_words, n_words) for n_words in (200, 400, 50_000)]
    docs = documents(
        spark, enumerate([*unseen, *(f"{text} Zorblax! ka lo." for text in unseen)])
    )
    assert len(model.markers) == 1
    assert {
        row.doc_id for row in quality.drop_low_quality(docs, model, 0.3).collect()
    } == {0, 1, 2}


def test_reject_toxic_drops_toxic_text_and_keeps_clean_text(spark, sample_dir):
    corpus = Corpus(spark, sample_dir)
    held_out = (
        corpus.read("documents")
        .join(corpus.read("labels"), "doc_id")
        .filter(is_held_out())
        .filter("quality = 1")
    )
    scored = quality.score_quality(held_out, corpus.quality_model(reject_toxic=True))
    rejection_rates = dict(
        scored.groupBy("toxic")
        .agg(F.avg((F.col("quality_score") < 0.3).cast("int")))
        .collect()
    )
    assert rejection_rates[0] < 0.02 and rejection_rates[1] > 0.7


def test_ngram_counts_cover_whole_texts_across_windows():
    texts = ["", "Ab, 1 ab!", "ba " * 100_000, "é"]
    actual = [Counter() for _ in texts]
    for chunk in language.count_ngrams(pa.array(texts)):
        for row, bucket, count in zip(*chunk):
            actual[row][bucket] += count
    for counts, normalized in zip(
        actual, [" ", " ab ab ", " " + "ba " * 100_000, " é "]
    ):
        expected = Counter(
            normalized[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(normalized) - size + 1)
        )
        assert sorted(counts.values()) == sorted(expected.values())


def test_language_identification_handles_edge_cases(spark):
    greek = "θα λο μυ ρεν"
    train_rows = [
        (prose(1, 200), "xx"),
        (prose(2, 200, greek), "yy"),
        (prose(3, 900, greek), None),
        (None, "xx"),
    ]
    examples = with_clashes(make_df(spark, train_rows, "text string, lang string"))
    mostly_greek = f"{prose(4, 20_000)} {prose(5, 300_000, greek)}"
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ?!"),
            (4, "KALO"),
            (4, "KALO"),
            (None, mostly_greek),
        ],
    )
    predictions = language.identify_languages(
        docs, language.fit_language_model(examples)
    ).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        1: "und",
        2: "und",
        3: "und",
        4: "xx",
        None: "yy",
    }
    assert len(predictions) == 6 and all(
        0 <= row.lang_score <= 1 for row in predictions
    )

    untrained_model = language.fit_language_model(examples.limit(0))
    assert {
        row.lang_pred
        for row in language.identify_languages(docs, untrained_model).collect()
    } == {"und"}
    assert language.identify_languages(docs.limit(0), untrained_model).isEmpty()
    tied_model = language.fit_language_model(
        make_df(spark, [("ab", "b"), ("ab", "a")], "text string, lang string")
    )
    assert tied_model.predict(pa.array(["ab"])) == [("a", 0.5)]


@pytest.mark.parametrize(
    "query, table, is_right",
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_accuracy_is_high_without_label_leakage(
    spark, sample_dir, folder, query, table, is_right
):
    corpus = Corpus(spark, sample_dir)
    predictions = query(spark, sample_dir)
    labeled = predictions.filter("held_out").join(corpus.read(table), "doc_id")
    assert labeled.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] > 0.96

    wrong_language = F.when(is_held_out(), "zz").otherwise(F.col("lang"))
    wrong_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    corrupted_docs = corpus.read("documents").withColumns(
        {"lang": wrong_language, "source": F.lit("other")}
    )
    (folder / "documents.parquet").write(corrupted_docs.repartition(3))
    (folder / "labels.parquet").write(
        corpus.read("labels").withColumn("quality", wrong_quality)
    )
    assert_same_table(query(spark, folder.path), predictions)
