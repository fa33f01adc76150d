"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All stages
except the last preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.corpus import (
    MAX_BIT_DISTANCE,
    MIN_QUALITY_SCORE,
    DEFAULT_PACKING_CONFIG,
    SHINGLE_WORDS,
    Corpus,
    repartition_if_small,
    resolve_tokenizer_path,
)
from scoreloom.llm.decontamination import drop_contaminated
from scoreloom.llm.line_dedup import remove_repeated_runs
from scoreloom.llm.packing import pack_documents
from scoreloom.llm.quality import drop_low_quality
from scoreloom.llm.queries import with_checksums
from scoreloom.llm.simhash import drop_near_duplicates
from scoreloom.session import build_session
from scoreloom.sources.folders import Folder
from scoreloom.sources.scratch import materialize_to_scratch, releasing_pins


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier, including null and blank texts. Duplicate rows get the same result.

    Toxic text is also unsuitable for training, so the classifier is trained to reject it along with low-quality text.
    """
    model = Corpus(spark, sf_dir).quality_model(reject_toxic=True)
    return drop_low_quality(repartition_if_small(docs), model, MIN_QUALITY_SCORE)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate and repeats of earlier line sequences, and update ``n_chars``.

    Null and empty texts are unchanged. All rows are preserved, including duplicates. Documents left without any text
    form a single duplicate group in the next stage.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    n_chars = F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    row = F.col("others").withField("n_chars", n_chars).withField("text", F.col("text"))
    return remove_repeated_runs(nested_df, boilerplate=True).select(
        [row[name].alias(name) for name in docs.columns]
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. Null and blank texts form a single group."""
    return drop_near_duplicates(
        repartition_if_small(docs),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept. Duplicate rows get the same result."""
    return drop_contaminated(
        repartition_if_small(docs), Corpus(spark, sf_dir).test_items()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence segments with their tokens. Every row is packed; null text is treated as empty."""
    return with_checksums(
        pack_documents(docs, resolve_tokenizer_path(), DEFAULT_PACKING_CONFIG)
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage reads the previous stage's Parquet output.

    If ``out_dir`` is set, each output is saved there under the stage name, and an interrupted run resumes after
    the last completed stage. Otherwise outputs are written to the shared scratch directory.
    """
    docs = Corpus(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        if out_dir is None:
            docs = materialize_to_scratch(stage(spark, docs, sf_dir))
        else:
            table = Folder(spark, out_dir) / name
            with releasing_pins():
                docs = (
                    table.read()
                    if (table / "_SUCCESS").exists()
                    else table.write(stage(spark, docs, sf_dir))
                )
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; a used one resumes its run",
    )
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)


if __name__ == "__main__":
    main()
