"""Ingest applications into the raw dataset from the source database or a seeded generator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.functions.draws import normal
from scoreloom.functions.numeric import (
    clip,
    is_outside,
    round_half_even,
    round_to_whole,
)
from scoreloom.operators.ranking import compute_exact_quantiles, label_above_cutoff
from scoreloom.operators.summary import compute_label_rates
from scoreloom.operators.synthesis import synthesize
from scoreloom.sources.csv_files import write_csv
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import conform_to_schema

SYNTHESIS_SEED = 42


def ingest(applications: DataFrame, raw_csv: Folder) -> DataFrame:
    """Write every application, uncleaned, as raw CSV. Returns counts and approval rates, overall and per gender."""
    raw_df = conform_to_schema(applications, loans.RAW_RECORD_SCHEMA)
    write_csv(raw_df, raw_csv)
    overall_df = compute_label_rates(raw_df, [], loans.LABEL_COL).withColumn(
        "scope", F.lit("all")
    )
    by_gender_df = compute_label_rates(
        raw_df.dropna(subset=[loans.SENSITIVE_COL]),
        [loans.SENSITIVE_COL],
        loans.LABEL_COL,
    )
    return overall_df.unionByName(
        by_gender_df.withColumn("scope", F.lit("gender")), allowMissingColumns=True
    ).selectExpr(
        "scope",
        loans.SENSITIVE_COL,
        "n_rows",
        "n_labelled AS n_decided",
        "rate AS approval_rate",
    )


def clip_to_raw_ranges(applications: DataFrame) -> DataFrame:
    """Clip and round values to the raw record's bounds and precision. ``n_clipped`` counts out-of-range values."""
    clipped_cols = {}
    for name, bounds in loans.VALUE_BOUNDS.items():
        clipped = clip(F.col(name), *bounds)
        places = loans.DECIMAL_PLACES[name]
        clipped_cols[name] = (
            round_half_even(clipped, places) if places else round_to_whole(clipped)
        )
    n_clipped = sum(
        is_outside(F.col(name), *bounds).cast("int")
        for name, bounds in loans.VALUE_BOUNDS.items()
    )
    return applications.withColumns({**clipped_cols, "n_clipped": n_clipped})


def generate_synthetic_applications(
    spark: SparkSession, n_rows: int, seed: int = SYNTHESIS_SEED
) -> DataFrame:
    """Generate applications whose labels reflect historical bias, for audits to detect.

    Applications with the highest biased scorecard score plus noise are approved. The output is
    independent of partitioning.
    """
    scored_df = loans.with_scorecard(
        synthesize(
            spark, n_rows, loans.APPLICANT_ID_COL, loans.POPULATION_DISTRIBUTIONS, seed
        )
    )
    noise = normal(loans.APPLICANT_ID_COL, seed, "decision") * loans.DECISION_NOISE
    noisy_df = scored_df.withColumn("judgement", F.col("adjusted_score") + noise)
    cutoff = compute_exact_quantiles(noisy_df, ["judgement"], loans.REJECTION_RATE)[
        "judgement"
    ]
    labelled_df = label_above_cutoff(noisy_df, "judgement", cutoff).withColumnRenamed(
        "label", loans.LABEL_COL
    )
    return conform_to_schema(clip_to_raw_ranges(labelled_df), loans.RAW_RECORD_SCHEMA)
