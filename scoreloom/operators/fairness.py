"""Metrics per sensitive group and the gaps between groups (Hardt, Price and Srebro, 2016)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.totals import with_group_ranges

# A demographic parity or equalized odds gap above this threshold flags a model for bias.
GAP_LIMIT = 0.10

# Groups with fewer served decisions are too noisy to count towards a parity gap.
MIN_SERVED = 30

# An aggregate over a label column and a prediction column. A prediction is 0 or 1, or the positive-class
# probability, in which case the metrics are expected values.
Metric = Callable[[Column, Column], Column]

GROUP_METRICS: Mapping[str, Metric] = {
    "accuracy": lambda label, probability: F.avg(
        F.when(label == 1, probability).otherwise(1 - probability)
    ),
    "selection_rate": lambda label, probability: F.avg(probability),
    "tpr": lambda label, probability: F.avg(F.when(label == 1, probability)),
    "fpr": lambda label, probability: F.avg(F.when(label == 0, probability)),
}

BIAS_COLUMNS = ("parity_diff", "odds_diff", "bias_flagged")

_GAP_METRICS = {"parity_diff": "selection_rate", "tpr_diff": "tpr", "fpr_diff": "fpr"}


def compute_group_metrics(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    prediction: Column,
    extra_metrics: Mapping[str, Metric] | None = None,
) -> DataFrame:
    """Compute ``n_rows``, the ``GROUP_METRICS`` (null where undefined) and any extra metrics per group."""
    true_label = F.col(label)
    probability = prediction.cast("double")
    metrics = {**GROUP_METRICS, **(extra_metrics or {})}
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        *(
            metric(true_label, probability).alias(name)
            for name, metric in metrics.items()
        ),
    )


def compute_fairness_gaps(
    group_metrics: DataFrame, by: Sequence[str], limit: float = GAP_LIMIT
) -> DataFrame:
    """Aggregate group metrics to one row per ``by`` key, with ``n_groups``, the gaps and ``bias_flagged``.

    A gap is the maximum rate minus the minimum rate. Groups with an undefined rate are excluded.
    """
    gap_exprs = [
        (F.max(rate) - F.min(rate)).alias(gap) for gap, rate in _GAP_METRICS.items()
    ]
    return _with_bias_flag(
        group_metrics.groupBy(*by).agg(F.count("*").alias("n_groups"), *gap_exprs),
        limit,
    )


def with_fairness_gaps(
    group_metrics: DataFrame, by: Sequence[str], limit: float = GAP_LIMIT
) -> DataFrame:
    """Add ``parity_diff``, ``odds_diff`` and ``bias_flagged``, computed per ``by`` key, to group metrics."""
    gaps_df = with_group_ranges(
        group_metrics, by, {gap: F.col(rate) for gap, rate in _GAP_METRICS.items()}
    )
    return _with_bias_flag(gaps_df, limit).drop("tpr_diff", "fpr_diff")


def count_served_decisions(
    decisions: DataFrame, by: Sequence[str], approved_col: str
) -> DataFrame:
    """Return ``n_served`` and ``n_approved`` for each group of decisions."""
    return decisions.groupBy(*by).agg(
        F.count("*").alias("n_served"), F.count_if(approved_col).alias("n_approved")
    )


def with_served_parity(
    counts: DataFrame,
    by: Sequence[str],
    sensitive_col: str,
    min_served: int = MIN_SERVED,
    limit: float = GAP_LIMIT,
) -> DataFrame:
    """Add ``selection_rate``, ``parity_diff`` and ``bias_flagged`` to served decision counts.

    Labels are not required. Only non-null groups with at least ``min_served`` decisions count towards the gap.
    """
    rates = counts.withColumn("selection_rate", F.expr("n_approved / n_served"))
    eligible_rate = F.when(
        F.col(sensitive_col).isNotNull() & (F.col("n_served") >= min_served),
        F.col("selection_rate"),
    )
    return with_group_ranges(rates, by, {"parity_diff": eligible_rate}).withColumn(
        "bias_flagged", _exceeds_limit(F.col("parity_diff"), limit)
    )


def _with_bias_flag(gaps_df: DataFrame, limit: float) -> DataFrame:
    gaps_df = gaps_df.withColumn("odds_diff", F.greatest("tpr_diff", "fpr_diff"))
    return gaps_df.withColumn(
        "bias_flagged", _exceeds_limit(F.greatest("parity_diff", "odds_diff"), limit)
    )


def _exceeds_limit(gap: Column, limit: float) -> Column:
    return F.coalesce(gap > limit, F.lit(False))
