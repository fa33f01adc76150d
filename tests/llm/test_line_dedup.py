"""Tests for line deduplication against a brute-force search over all runs of consecutive lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scoreloom.llm import queries
from scoreloom.llm.line_dedup import remove_repeated_runs, winnow
from tests.comparing import assert_same_rows, make_df
from tests.llm.texts import documents, prose


def brute_force_dedup_lines(
    docs: list[tuple], min_lines: int, min_words: int
) -> list[tuple]:
    seen_runs, deduped_docs = set(), []
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        boundaries = [*(i for i, line in enumerate(lines) if line.split()), len(lines)]
        removed_indices = set()
        for start in range(len(boundaries) - 1):
            for end in range(start + 1, len(boundaries)):
                run = tuple(tuple(lines[i].split()) for i in boundaries[start:end])
                if run in seen_runs and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    removed_indices.update(range(boundaries[start], boundaries[end]))
                seen_runs.add(run)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        deduped_docs.append(
            (doc_id, "\n".join(remaining_lines), sorted(removed_indices))
        )
    return deduped_docs


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 12), (5, 1000)])
def test_dedup_matches_brute_force_when_all_lines_are_frequent(
    sliced, min_lines, min_words
):
    rng = random.Random(min_lines)
    line_pool = ["", " a  b", "a b", "c", prose(1, 7), prose(2, 13)]
    docs = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(0, 14))))
        for doc_id in range(-5, 60)
    ]
    deduped_df = remove_repeated_runs(
        documents(sliced, docs), min_lines=min_lines, min_words=min_words
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines").collect(),
        brute_force_dedup_lines(docs, min_lines, min_words),
    )


def test_removes_short_boilerplate_and_keeps_coincidental_duplicates(either, folder):
    # Synthetic data: a footer, a sentence shared by two documents, and one-word lines that are boilerplate only as a pair.
    doc_ids_by_run = {
        "All rights reserved.": range(30),
        prose(1, 20): (3, 50),
        "Back\nTop": range(60, 72),
    }
    rows, expected = [], []
    for doc_id in range(200):
        body_lines = [f"word{doc_id % 20}", prose(100 + doc_id, 60)]
        text = "\n".join(
            [
                *body_lines,
                *(run for run, ids in doc_ids_by_run.items() if doc_id in ids),
            ]
        )
        rows.append((doc_id, text, len(text)))
        expected.append(
            (
                doc_id,
                "\n".join(
                    [
                        *body_lines,
                        *(
                            run
                            for run, ids in doc_ids_by_run.items()
                            if doc_id == ids[0]
                        ),
                    ]
                ),
            )
        )
    docs_df = make_df(either, rows, "doc_id long, text string, n_chars long")
    (folder / "documents.parquet").write(docs_df)
    pipeline_df = corpus_pipeline.deduplicate_lines(either, docs_df, folder.path)
    for deduped_df in (queries.deduplicated_lines(either, folder.path), pipeline_df):
        assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_winnowing_is_sparse_and_covers_every_window():
    hashes = random.Random(0).sample(range(10**9), 3000)
    selected = set(winnow(hashes, range(3001), min_lines=9, min_words=1000))
    assert all(selected.intersection(range(start, start + 9)) for start in range(2992))
    assert len(selected) == pytest.approx(3000 * 2 / 10, rel=0.1)


def test_hot_key_rows_are_all_cleaned_and_spread_across_partitions(spark):
    passage = "one\ntwo\nthree"
    docs_df = documents(
        spark,
        [(1, passage), (2, f"{passage}\nend"), *[(None, f"own\n{passage}")] * 6000],
    )
    actual = (
        remove_repeated_runs(docs_df)
        .select("doc_id", "text", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in actual], [(1, passage), (2, "end"), *[(None, "own")] * 6000]
    )
    assert len({row.task for row in actual if row.doc_id is None}) > 1


def test_handles_edge_case_rows_and_very_long_text(spark):
    passage = "one\ntwo\nthree"
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    rows = [
        (1, passage),
        (1, passage),
        (None, f"own\n{passage}"),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, f"{long_text}\nend"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = remove_repeated_runs(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_lines"]
    expected = [
        (1, passage),
        (1, passage),
        (None, "own"),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, "end"),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)
    assert remove_repeated_runs(docs_df.limit(0)).isEmpty()
