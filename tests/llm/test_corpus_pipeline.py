"""Tests for the corpus pipeline: edge cases for each stage, and end-to-end runs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scoreloom.llm.__main__ import main
from scoreloom.llm.corpus import Corpus
from tests.comparing import make_df
from tests.llm.texts import prose, with_clashes

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, tiny_dir, stage):
    dup_row = (3, prose(1, 90), "en", "a", 1)
    rows = [
        (None,) * 5,
        (1, None, "en", "a", 0),
        (2, "", None, None, None),
        dup_row,
        dup_row,
        (4, prose(2, 100_000)),
    ]
    docs = with_clashes(make_df(spark, rows, DOCUMENT_SCHEMA)).selectExpr(
        "*", "1 AS leaks", "2 AS removed_lines"
    )
    result = stage(spark, docs, tiny_dir)
    assert {3, 4} <= {row.doc_id for row in result.collect()}
    assert stage is corpus_pipeline.pack or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), tiny_dir).isEmpty()


def test_packed_sequences_reflect_every_cleaning_stage(spark, tiny_dir, folder):
    benchmark_text = pq.read_table(f"{tiny_dir}/benchmark.parquet")["text"][0].as_py()
    passage, long_text = prose(1, 70), prose(2, 5000)
    # Synthetic cases: low-quality text, a repeated passage, exact and near duplicates, and benchmark contamination.
    injected_texts = {
        9000: prose(3, 200).upper().replace(" ", "!! "),
        9001: f"{prose(4, 90)}\n{passage}",
        9002: f"{passage}\nka lo.",
        9003: f"{prose(4, 90)}\n{passage}",
        9004: long_text,
        9005: f"{long_text} more",
        9006: f"{prose(5, 90)} {benchmark_text}",
    }
    corpus = Corpus(spark, tiny_dir)
    injected_docs = make_df(
        spark,
        [
            (doc_id, text, "en", "a", len(text))
            for doc_id, text in injected_texts.items()
        ],
        DOCUMENT_SCHEMA,
    )
    (folder / "documents.parquet").write(corpus.read("documents").union(injected_docs))
    for name in ("labels", "benchmark"):
        (folder / f"{name}.parquet").write(corpus.read(name))
    token_counts = dict(
        corpus_pipeline.run(spark, folder.path).select("doc_id", "doc_tokens").collect()
    )
    assert token_counts.keys() & injected_texts.keys() == {9001, 9002, 9004}
    assert token_counts[9002] == 4 and len(token_counts) > 120


def test_interrupted_run_resumes_after_last_completed_stage(spark, tiny_dir, folder):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        (folder / name).write(make_df(spark, [(7, "ka lo.")], DOCUMENT_SCHEMA))
    packed = corpus_pipeline.run(spark, tiny_dir, folder.path)
    assert (
        packed.select("doc_id", "length").collect() == [(7, 4)]
        and (folder / "packing").exists()
    )


def test_cli_runs_query(spark, tiny_dir, folder):
    main(["benchmark_leaks", "--tables", tiny_dir, "--output", folder.path], spark)
    assert folder.read().count() == Corpus(spark, tiny_dir).read("documents").count()
