"""Tests for block-max WAND against exhaustive BM25, and for leak detection on injected benchmark items."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoreloom.llm import queries
from scoreloom.llm.bm25 import K1, B, Bm25Index, CollectionStats
from scoreloom.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    build_leak_detectors,
    mark_leaks,
    split_benchmark_items,
)
from tests.comparing import assert_same_rows, make_df
from tests.llm.texts import documents, prose, with_clashes

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.1, 0.45, 0.9])
def test_search_matches_exhaustive_bm25(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 12)) % 200 for _ in range(150)]
    query_terms = [rng.zipf(1.3, 25) % 230 for _ in range(40)]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def score(terms, entry) -> float:
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        term_freqs = Counter(entry)
        idf = {
            term: math.log(1 + (150 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            for term in set(terms)
        }
        return sum(
            weight * term_freqs[term] * (K1 + 1) / (term_freqs[term] + length_norm)
            for term, weight in idf.items()
        )

    scores = [
        (i, j, score(query, entry) / score(entry, entry))
        for i, query in enumerate(query_terms)
        for j, entry in enumerate(entries)
    ]
    stats = CollectionStats(150, mean_length, *np.array(sorted(doc_freqs.items())).T)
    index = Bm25Index(
        np.repeat(np.arange(150), list(map(len, entries))),
        np.concatenate(entries),
        stats,
    )
    posting_list_ids = index.lists_of(np.concatenate(query_terms))
    actual = list(
        index.search(
            np.repeat(np.arange(40), 25)[posting_list_ids >= 0],
            posting_list_ids[posting_list_ids >= 0],
            threshold,
        )
    )
    assert actual
    assert_same_rows(actual, [hit for hit in scores if hit[2] >= threshold])


def test_detects_item_at_every_document_offset(spark):
    items = [(size, prose(size, size), "") for size in (4, 13, 48, 49, 300)]
    (detector,), filler = (
        build_leak_detectors(
            make_df(spark, items, ITEM_SCHEMA), LeakRule(), n_shards=1
        ),
        prose(0, 200).split(),
    )
    for item_id, question, _ in items:
        texts = [
            " ".join([*filler[:offset], question, *filler[offset : 2 * offset]])
            for offset in range(100)
        ]
        assert detector.find(pa.array(texts)) == [[(item_id, 1.0, 1.0, None)]] * 100


def test_flags_every_13_word_excerpt_of_long_item(spark):
    words = [f"w{i}" for i in range(340)]
    items_df = make_df(
        spark,
        [(7, " ".join(words[:300]), " ".join(words[300:])), (3, prose(1, 60), "")],
        ITEM_SCHEMA,
    )
    (detector,) = build_leak_detectors(items_df, LeakRule(), n_shards=1)

    def find_excerpt_leaks(width: int) -> list[list[tuple]]:
        texts = [
            " ".join([prose(0, start), *words[start : start + width], "end"])
            for start in range(341 - width)
        ]
        return detector.find(pa.array(texts))

    for leaks in (*find_excerpt_leaks(13), *find_excerpt_leaks(149)):
        assert [leak[0] for leak in leaks] == [7] and 0 < leaks[0][1] <= 1
    assert find_excerpt_leaks(13)[0][0][2:] == (13 / 300, 0.0) and not any(
        find_excerpt_leaks(12)
    )
    assert detector.find(pa.array([" ".join(words[:7]), " ".join(words[7:14])])) == [
        [],
        [],
    ]


def test_partial_match_uses_global_bm25_stats_regardless_of_sharding(spark):
    shared_words = [f"shared{i}" for i in range(10)]
    questions = [
        [*shared_words, *(f"own{item_id}x{i}" for i in range(10))]
        for item_id in range(12)
    ]
    items_df = make_df(
        spark,
        [(item_id, " ".join(words), "") for item_id, words in enumerate(questions)],
        ITEM_SCHEMA,
    )
    docs_df = documents(
        spark,
        [(item_id, " ".join(words[:16])) for item_id, words in enumerate(questions)],
    )
    common_idf = math.log(1 + 0.5 / 12.5)
    rare_idf = math.log(1 + 11.5 / 1.5)
    expected_score = pytest.approx(
        (9 * common_idf + 6 * rare_idf) / (9 * common_idf + 10 * rare_idf)
    )
    for index_bytes in (10**6, 700):
        actual = (
            mark_leaks(docs_df, items_df, index_bytes=index_bytes)
            .orderBy("doc_id")
            .collect()
        )
        assert [row.leaks for row in actual] == [
            [(item_id, expected_score, 0.8, None)] for item_id in range(12)
        ]


@pytest.mark.parametrize("index_bytes", [10**6, 200])
def test_flags_copies_but_not_vocabulary_overlap(sliced, index_bytes):
    question = prose(1, 30)
    answer = prose(2, 8)
    filler = prose(3, 100)
    items = [
        (1, question, answer),
        (9, question, answer),
        (2, None, None),
        (3, "ka", "lo"),
        (4, "今天的天气怎么样", "很好"),
    ]
    edited = " ".join(
        "other" if i % 10 == 4 else word
        for i, word in enumerate(f"{question} {answer}".split())
    )
    contaminated = [
        (1, f"{filler} ({question.upper()})\n{answer}"),
        (2, f"{question} {filler}"),
        (3, edited),
    ]
    contaminated += [
        (None, f"{prose(4, 200_000)} {question} {answer}"),
        (4, "他问：今天的天气怎么样？很好。"),
        contaminated[0],
    ]
    clean = [
        (5, " ".join(sorted(question.split()))),
        (6, f"{answer} ka lo {filler}"),
        (7, None),
        (8, ""),
    ]
    benchmark_df = with_clashes(make_df(sliced, items, ITEM_SCHEMA))
    rows = mark_leaks(
        documents(sliced, contaminated + clean), benchmark_df, index_bytes=index_bytes
    ).collect()
    leaks_by_doc = {row.doc_id: row.leaks for row in rows}
    expected = {1: [1], 2: [1], 3: [1], None: [1], 4: [4], 5: [], 6: [], 7: [], 8: []}
    assert (
        len(rows) == 10
        and {
            doc_id: [leak.item_id for leak in leaks]
            for doc_id, leaks in leaks_by_doc.items()
        }
        == expected
    )
    assert leaks_by_doc[1][0][2:] == (1.0, 1.0) and leaks_by_doc[2][0][2:] == (1.0, 0.0)


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "a b c d e")])
    items_df = make_df(spark, [(1, "a b c d", "e")], ITEM_SCHEMA)
    assert drop_contaminated(docs_df, items_df.limit(0)).collect() == docs_df.collect()
    assert (
        drop_contaminated(docs_df, items_df).isEmpty()
        and drop_contaminated(docs_df.limit(0), items_df).isEmpty()
    )


def test_splits_item_text_into_question_and_answer(spark):
    texts = ["Why? So. Thus.", "One.\nTwo. Three. ", "Whole.", None]
    actual = split_benchmark_items(
        make_df(spark, enumerate(texts), "item_id long, text string")
    ).collect()
    assert sorted(actual) == [
        (0, "Why? ", "So. Thus."),
        (1, "One.\nTwo. ", "Three. "),
        (2, "Whole.", ""),
        (3, "", ""),
    ]


def test_query_flags_exactly_the_documents_containing_an_item(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc["doc_id"]: [
            item["item_id"] for item in items if item["text"] in doc["text"]
        ]
        for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_leaks(spark, sample_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )
