"""Run a predefined query over a folder of corpus tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scoreloom.llm import queries
from scoreloom.session import build_session
from scoreloom.sources.folders import Folder

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.url_verdicts,
        queries.document_languages,
        queries.quality_scores,
        queries.deduplicated_lines,
        queries.near_duplicates,
        queries.benchmark_leaks,
        queries.packed_pieces,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="scoreloom.llm", description=__doc__)
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument(
        "--tables", required=True, help="folder that holds the tables as NAME.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    Folder(spark, args.output).write(QUERIES[args.query](spark, args.tables)).show(
        truncate=40
    )


if __name__ == "__main__":
    main()
