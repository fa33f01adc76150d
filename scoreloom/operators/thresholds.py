"""Bias mitigation by per-group decision thresholds (Hardt, Price and Srebro, 2016).

Randomizing between two thresholds can achieve any point between their operating points, so each group's
optimum lies on the upper convex hull of its ROC curve. The hulls are compared on a grid of rates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.draws import uniform
from scoreloom.operators.evaluation import DECISION_THRESHOLD, compute_roc_points
from scoreloom.operators.hull import upper_hull
from scoreloom.operators.joins import lookup_join
from scoreloom.sources.scratch import materialize_to_scratch

GRID_STEPS = 1000

# Accuracies within this tolerance are treated as tied; ties go to the lowest rate.
ACCURACY_TOLERANCE = 1e-12


def find_hull_thresholds(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Return the thresholds on the ROC convex hull of each group that has both labels.

    Candidates are infinity, the midpoints of adjacent scores and negative infinity. Each vertex includes
    ``tp``, ``fp``, ``n_selected`` and ``n_correct``, and the group's ``n_positive``, ``n_negative`` and
    ``n_rows``. The accuracy vs. selection rate curve is a shear of the ROC curve, so their hulls share vertices.
    """
    roc_df = compute_roc_points(df, group_cols, score_col, label_col).filter(
        "n_positive > 0 AND n_negative > 0"
    )
    upper, lower = F.col("score"), F.col("next_score")
    midpoint = upper / 2 + lower / 2
    # The midpoint of adjacent doubles can round up to the upper score, which must stay above the threshold.
    threshold = (
        F.when(lower.isNull(), -math.inf)
        .when(midpoint < upper, midpoint)
        .otherwise(lower)
    )
    point = F.struct(threshold.alias("threshold"), "tp", "fp")
    origin = F.struct(
        F.lit(math.inf).alias("threshold"), F.expr("0L AS tp"), F.expr("0L AS fp")
    )
    roc_df = roc_df.select(
        *group_cols,
        "n_positive",
        "n_negative",
        F.inline(
            F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
                F.array(point)
            )
        ),
    )
    hull_df = upper_hull(
        roc_df.withColumn("n_selected", F.expr("tp + fp")),
        group_cols,
        "n_selected",
        "tp",
    )
    return hull_df.selectExpr(
        "*", "tp + n_negative - fp AS n_correct", "n_positive + n_negative AS n_rows"
    )


def fit_parity_rules(
    df: DataFrame,
    by: Sequence[str],
    sensitive_col: str,
    score_col: str,
    label_col: str,
    n_steps: int = GRID_STEPS,
) -> DataFrame:
    """Fit threshold rules that maximize overall accuracy subject to demographic parity.

    Returns, per ``by`` and sensitive group, the shared ``target_rate`` and ``expected_accuracy``, and a rule: use
    threshold ``t0`` with probability ``p0`` and ``t1`` otherwise. Groups with only one label get no rule.
    """
    group_cols = [*by, sensitive_col]
    grid_df = _align_to_grid(
        materialize_to_scratch(
            find_hull_thresholds(df, group_cols, score_col, label_col)
        ),
        group_cols,
        "n_selected",
        "n_rows",
        n_steps,
    )
    accuracy = F.sum(_interpolate_count("n_correct")) / F.sum("n_rows")
    best_step_df = _best_step(
        grid_df.groupBy(*by, "step").agg(accuracy.alias("expected_accuracy")), by
    )
    return grid_df.join(best_step_df, [*by, "step"]).select(
        *group_cols,
        (F.col("step") / n_steps).alias("target_rate"),
        "expected_accuracy",
        *_threshold_mixture_columns(),
    )


def fit_equalized_odds(
    df: DataFrame,
    by: Sequence[str],
    sensitive_col: str,
    score_col: str,
    label_col: str,
    n_steps: int = GRID_STEPS,
) -> DataFrame:
    """Fit threshold rules that maximize accuracy with equal false and true positive rates across sensitive groups.

    Returns, per ``by`` and sensitive group, ``target_fpr``, ``target_tpr``, ``expected_accuracy`` and ``group_tpr``,
    the TPR the group alone could achieve at that FPR by using ``t0`` with probability ``p0`` and ``t1`` otherwise.
    To lower its TPR to the shared target, the rule ignores the score with probability ``p_ignore``.
    """
    group_cols = [*by, sensitive_col]
    grid_df = _align_to_grid(
        materialize_to_scratch(
            find_hull_thresholds(df, group_cols, score_col, label_col)
        ),
        group_cols,
        "fp",
        "n_negative",
        n_steps,
    )
    grid_df = grid_df.withColumn(
        "group_tpr", _interpolate_count("tp") / F.col("n_positive")
    )
    fpr = F.col("step") / n_steps
    tpr = F.min("group_tpr")
    accuracy = (F.sum("n_positive") * tpr + F.sum("n_negative") * (1 - fpr)) / F.sum(
        "n_rows"
    )
    targets_df = grid_df.groupBy(*by, "step").agg(
        tpr.alias("target_tpr"), accuracy.alias("expected_accuracy")
    )
    excess_tpr = F.col("group_tpr") - F.col("target_tpr")
    return grid_df.join(_best_step(targets_df, by), [*by, "step"]).select(
        *group_cols,
        fpr.alias("target_fpr"),
        "target_tpr",
        "expected_accuracy",
        "group_tpr",
        *_threshold_mixture_columns(),
        F.when(excess_tpr < ACCURACY_TOLERANCE, 0.0)
        .otherwise(excess_tpr / (F.col("group_tpr") - fpr))
        .alias("p_ignore"),
    )


def with_approval_probability(
    df: DataFrame, rules_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Add ``has_rule`` and ``approve_chance``. Groups without a rule fall back to the default decision threshold.

    When an equalized odds rule ignores the score, it approves at the shared false positive rate.
    """
    score, p0 = F.col(score_col), F.col("p0")
    above_t0 = score > F.coalesce("t0", F.lit(DECISION_THRESHOLD))
    above_t1 = score > F.coalesce("t1", F.lit(DECISION_THRESHOLD))
    probability = (
        F.when(above_t0 & above_t1, 1.0).when(above_t0, p0).when(above_t1, 1 - p0)
    )
    probability = probability.otherwise(0.0)
    rule_cols = ["t0", "t1", "p0"]
    if "p_ignore" in rules_df.columns:
        p_ignore = F.col("p_ignore")
        rule_cols = [*rule_cols, "p_ignore", "target_fpr"]
        probability = F.coalesce(
            p_ignore * F.col("target_fpr") + (1 - p_ignore) * probability, probability
        )
    return (
        lookup_join(df, rules_df.select(*group_cols, *rule_cols), group_cols)
        .withColumns({"has_rule": p0.isNotNull(), "approve_chance": probability})
        .drop(*rule_cols)
    )


def sample_approval(key_col: str, seed: int) -> Column:
    """Return true with probability ``approve_chance``. The same key gets the same random value in every run."""
    return uniform(key_col, seed, "mitigation") < F.col("approve_chance")


def _align_to_grid(
    hull_df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    total_col: str,
    n_steps: int,
) -> DataFrame:
    """For each ``step``, return the last hull vertex whose ``count_col / total_col`` is at most ``step / n_steps``.

    Each row includes the ``next`` vertex and its own interpolation ``weight``. Rates are compared using
    integer arithmetic, so a vertex that lies on a grid point is detected exactly.
    """
    next_vertex = F.lead(F.struct("threshold", "tp", "fp", "n_selected", "n_correct"))
    first_step = f"({n_steps} * {count_col} + {total_col} - 1) DIV {total_col}"
    last_step = f"coalesce(({n_steps} * next.{count_col} + {total_col} - 1) DIV {total_col} - 1, {n_steps})"
    weight = f"({n_steps} * next.{count_col} - step * {total_col}) / ({n_steps} * (next.{count_col} - {count_col}))"
    return (
        hull_df.withColumn(
            "next",
            next_vertex.over(Window.partitionBy(*group_cols).orderBy("n_selected")),
        )
        .filter(f"{first_step} <= {last_step}")
        .selectExpr("*", f"explode(sequence({first_step}, {last_step})) AS step")
        .selectExpr("*", f"step * {total_col} = {n_steps} * {count_col} AS on_corner")
        .selectExpr("*", f"if(on_corner, 1D, {weight}) AS weight")
    )


def _threshold_mixture_columns() -> list[Column]:
    second_threshold = F.expr("if(on_corner, threshold, next.threshold)")
    return [
        F.col("threshold").alias("t0"),
        second_threshold.alias("t1"),
        F.col("weight").alias("p0"),
    ]


def _interpolate_count(count_col: str) -> Column:
    return F.expr(
        f"if(on_corner, {count_col}, next.{count_col} - weight * (next.{count_col} - {count_col}))"
    )


def _best_step(accuracy_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the lowest step with the highest ``expected_accuracy``. Expects one row per step in each ``by`` group."""
    group_window = Window.partitionBy(*by)
    accuracy = F.col("expected_accuracy")
    return (
        accuracy_df.withColumn(
            "_is_best",
            accuracy >= F.max(accuracy).over(group_window) - ACCURACY_TOLERANCE,
        )
        .withColumn(
            "_best_step",
            F.min(F.when(F.col("_is_best"), F.col("step"))).over(group_window),
        )
        .filter("step = _best_step")
        .drop("_is_best", "_best_step")
    )
