"""Underwriting scorecard, labels derived from it, and synthetic or perturbed datasets for stress tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.jobs.ingest import SYNTHESIS_SEED, generate_synthetic_applications
from scoreloom.operators.ranking import (
    estimate_quantile,
    compute_exact_quantiles,
    label_above_cutoff,
)
from scoreloom.operators.synthesis import shift_columns
from scoreloom.tables import Tables


def linear_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the scorecard to every application, with and without the historical gender penalty."""
    return _load_scored_applications(spark, data_dir).select(
        "application_id", "score", "adjusted_score"
    )


def quantile_label(
    spark: SparkSession, data_dir: str, refused: float = loans.REJECTION_RATE
) -> DataFrame:
    """Label applications by whether their score exceeds the exact quantile at the rejection rate ``refused``."""
    scores = (
        _load_scored_applications(spark, data_dir)
        .select("application_id", "score")
        .dropna()
    )
    return label_above_cutoff(
        scores, "score", compute_exact_quantiles(scores, ["score"], refused)["score"]
    )


def quantile_label_approx(
    spark: SparkSession,
    data_dir: str,
    refused: float = loans.REJECTION_RATE,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Label applications as in ``quantile_label``, estimating the cutoff with a single-pass quantile sketch."""
    scores = (
        _load_scored_applications(spark, data_dir)
        .select("application_id", "score")
        .dropna()
    )
    return label_above_cutoff(
        scores, "score", estimate_quantile(scores, "score", refused, rank_error)
    )


def group_offset_impact(
    spark: SparkSession, data_dir: str, refused: float = loans.REJECTION_RATE
) -> DataFrame:
    """Report approvals lost and gained per gender due to the penalty, at a fixed overall approval rate."""
    scores = _load_scored_applications(spark, data_dir).dropna(subset=["score"])
    cutoffs = compute_exact_quantiles(scores, ["score", "adjusted_score"], refused)
    baseline_approved, adjusted_approved = (
        F.col(name) > F.lit(cutoff) for name, cutoff in cutoffs.items()
    )
    return scores.groupBy(loans.SENSITIVE_COL).agg(
        F.count("*").alias("n_rows"),
        F.avg(baseline_approved.cast("int")).alias("rate_plain"),
        F.avg(adjusted_approved.cast("int")).alias("rate_adjusted"),
        F.count_if(baseline_approved & ~adjusted_approved).alias("n_lost"),
        F.count_if(adjusted_approved & ~baseline_approved).alias("n_gained"),
    )


def synthesize_table(
    spark: SparkSession, data_dir: str, seed: int = SYNTHESIS_SEED
) -> DataFrame:
    """Generate seeded synthetic applications with a known bias and the same row count as the source table."""
    return generate_synthetic_applications(
        spark, Tables(spark, data_dir).read("loan_applications").count(), seed
    )


def perturb_columns(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Perturb applications with downturn shifts and seeded noise to stress test models and drift monitors."""
    shifted = shift_columns(
        Tables(spark, data_dir).read("loan_applications"),
        loans.DOWNTURN_SHIFTS,
        "application_id",
        seed,
    )
    return shifted.select("application_id", *loans.DOWNTURN_SHIFTS, "loan_amount")


def _load_scored_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.with_scorecard(Tables(spark, data_dir).read("loan_applications"))
