"""Test helpers for generating synthetic text and DataFrames with conflicting column names."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import make_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "row row_key id key first hash place part range root fingerprint removed digest others _salt a.b".split()


def prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sa vi don pe gar"
) -> str:
    """Generate sentences of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_clashes(rows: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return rows.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` pairs, with the conflicting columns added."""
    return with_clashes(make_df(spark, rows, "doc_id long, text string")).repartition(3)
