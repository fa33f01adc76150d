"""Text corpus tables, each stored as ``<name>.parquet`` in one folder, and the corpus build settings."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.decontamination import split_benchmark_items
from scoreloom.llm.packing import PackingConfig
from scoreloom.llm.quality import QualityModel, fit_quality_model
from scoreloom.llm.url_filter import ALLOW, BLOCK, FixedRule
from scoreloom.llm.urls import extract_path
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.sizing import estimate_input_bytes
from scoreloom.sources.folders import Folder

MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
# Smaller powers of two would reduce padding further, but give tokens too little context.
DEFAULT_PACKING_CONFIG = PackingConfig(
    end_id=1, window=2048, short_lengths=(1024, 512, 256)
)
TOKENIZER_FILENAME = "word_bpe_49k.json"
FIXED_URL_RULES = (
    FixedRule(BLOCK, "net", "/"),
    FixedRule(ALLOW, "example.net", "/en/"),
    FixedRule(BLOCK, "example.com", "/de/"),
    FixedRule(ALLOW, "org", "/fr/"),
)

# Tables below this size per core often have one row group, which would be read by a single task.
_REPARTITION_BYTES_PER_CORE = 2**22


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null IDs are always held out."""
    return F.coalesce(
        F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path under ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores. Large tables are already read in parallel."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_input_bytes(df) < cores * _REPARTITION_BYTES_PER_CORE
        else df
    )


@dataclass(frozen=True)
class Corpus:
    """Read-only access to ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations``."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a corpus table by name."""
        return (Folder(self.spark, self.data_dir) / f"{name}.parquet").read()

    def test_items(self) -> DataFrame:
        """Return the benchmark items split into questions and answers."""
        return split_benchmark_items(self.read("benchmark"))

    def quality_model(self, reject_toxic: bool = False) -> QualityModel:
        """Fit a quality classifier on labels outside the holdout set, using ``n_chars`` as a metadata feature.

        With ``reject_toxic``, documents labelled toxic are negative examples regardless of their quality label.
        """
        labels = self.read("labels").filter(~is_held_out())
        if reject_toxic:
            labels = labels.withColumn(
                "quality", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality"))
            )
        return fit_quality_model(self.read("documents"), labels, metadata=["n_chars"])

    def labelled_urls(self) -> DataFrame:
        """Return each page's ``url`` with an ``unwanted`` flag for toxic or low-quality documents.

        The join key ``doc_id`` is the last number in the URL path. ``unwanted`` is null for unlabelled documents.
        """
        doc_id = F.regexp_extract(
            extract_path("url"), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
        ).try_cast("long")
        is_unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
        labels = self.read("labels").select("doc_id", is_unwanted.alias("unwanted"))
        return lookup_join(
            self.read("pages").select("url", doc_id.alias("doc_id")), labels, ["doc_id"]
        )
