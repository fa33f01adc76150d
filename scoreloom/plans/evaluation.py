"""Model evaluation for experiment candidates, registered versions and versions in production."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.functions.times import period_start
from scoreloom.jobs.workspace import Workspace
from scoreloom.loans import APPLICANT_ID_COL, LABEL_COL, SENSITIVE_COL
from scoreloom.models.ensemble import GRADIENT_BOOSTING, RANDOM_FOREST
from scoreloom.models.registry import CHAMPION
from scoreloom.models.scoring import is_approved, score_with_versions
from scoreloom.operators import evaluation
from scoreloom.operators.fairness import (
    BIAS_COLUMNS,
    compute_fairness_gaps,
    compute_group_metrics,
)
from scoreloom.operators.joins import as_of_join
from scoreloom.operators.sizing import materialize_if_large
from scoreloom.sources.scratch import resolve_output_folder, materialize_to_scratch
from scoreloom.tables import Tables


def compare_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's accuracy, F1 and exact ROC AUC on the held-out split, and flag the best."""
    metrics_df = evaluation.evaluate(
        Tables(spark, data_dir).held_out_scores(), ["candidate"], "score", LABEL_COL
    )
    return evaluation.mark_best(
        metrics_df, "candidate", "roc_auc", preferred=[RANDOM_FOREST, GRADIENT_BOOSTING]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's full ROC curve on the held-out split, with one point per distinct score."""
    points_df = evaluation.compute_roc_points(
        Tables(spark, data_dir).held_out_scores(), ["candidate"], "score", LABEL_COL
    )
    return points_df.selectExpr(
        "candidate",
        "point_no",
        "score AS threshold",
        "tp",
        "fp",
        "try_divide(tp, n_positive) AS tpr",
        "try_divide(fp, n_negative) AS fpr",
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's ROC AUC on both splits in one pass, as a cheap check for overfitting."""
    return evaluation.approximate_auc(
        Tables(spark, data_dir).judged_scores(),
        ["candidate", "is_test"],
        "score",
        LABEL_COL,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selection rate, accuracy, F1 and parity gap at each threshold from 0% to 100%."""
    scores_df = Tables(spark, data_dir).held_out_scores()
    gender_counts_df = evaluation.sweep_thresholds(
        scores_df, ["candidate", SENSITIVE_COL], "score", LABEL_COL, steps=100
    )
    selection_rate = F.expr("(tp + fp) / (tp + fp + tn + fn)")
    known_gender_rate = F.when(F.col(SENSITIVE_COL).isNotNull(), selection_rate)
    counts_df = gender_counts_df.groupBy("candidate", "step").agg(
        (F.max(known_gender_rate) - F.min(known_gender_rate)).alias("parity_diff"),
        *(F.sum(name).alias(name) for name in ("tp", "fp", "tn", "fn")),
    )
    return evaluation.with_classification_metrics(counts_df).select(
        "candidate",
        F.col("step").alias("threshold_percent"),
        F.expr("tp + fp AS n_selected"),
        selection_rate.alias("selection_rate"),
        "accuracy",
        "f1_score",
        "parity_diff",
    )


def backtest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical applications with every registered version and compute metrics per quarter."""
    tables = Tables(spark, data_dir)
    applications_df = loans.filter_trainable(tables.read("loan_applications")).dropna(
        subset=["applied_at"]
    )
    with_quarter_df = applications_df.withColumn(
        "quarter", period_start("applied_at", "quarter")
    )
    scored_df = score_with_versions(
        with_quarter_df, tables.registry, ["quarter", LABEL_COL]
    )
    return evaluation.evaluate(
        scored_df, ["model_version", "quarter"], "probability", LABEL_COL
    ).drop("tp", "fp", "tn", "fn")


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every version with the champion; promotion requires a higher ROC AUC and no bias flag."""
    tables = Tables(spark, data_dir)
    version_col = "model_version"
    is_champion = F.col(version_col) == tables.registry.require(CHAMPION)
    applications_df = loans.filter_trainable(tables.read("loan_applications"))
    scored_df = materialize_to_scratch(
        score_with_versions(
            applications_df, tables.registry, [SENSITIVE_COL, LABEL_COL]
        )
    )
    metrics_df = materialize_to_scratch(
        evaluation.evaluate(scored_df, [version_col], "probability", LABEL_COL)
    )
    fairness_df = compute_fairness_gaps(
        compute_group_metrics(
            scored_df,
            [version_col, SENSITIVE_COL],
            LABEL_COL,
            is_approved("probability"),
        ),
        [version_col],
    )

    champion_auc = metrics_df.filter(is_champion).select("roc_auc").scalar()
    is_better = F.col("roc_auc") > champion_auc
    is_biased = F.col("bias_flagged")
    verdict = (
        F.when(is_champion, "champion")
        .when(is_better & is_biased, "biased")
        .when(is_better, "eligible")
    )
    return (
        tables.read("model_versions")
        .select(version_col)
        .join(metrics_df, version_col, "left")
        .join(fairness_df, version_col, "left")
        .fillna({"bias_flagged": False})
        .select(
            version_col,
            "roc_auc",
            *BIAS_COLUMNS,
            verdict.otherwise("not_better").alias("verdict"),
        )
    )


def live_performance(
    spark: SparkSession, data_dir: str, wait: timedelta = timedelta(days=30)
) -> DataFrame:
    """Evaluate each served version, labelling predictions with the next underwriting decision within ``wait``."""
    tables = Tables(spark, data_dir)
    predictions_df = tables.read_once("served_predictions").selectExpr(
        "prediction_id",
        APPLICANT_ID_COL,
        "served_at",
        "model_version",
        "approved AS predicted",
    )
    decisions_df = tables.read("loan_applications").filter("approved IN (0, 1)")
    labels_df = decisions_df.select(
        APPLICANT_ID_COL, "application_id", "applied_at", LABEL_COL
    )
    labelled_df = as_of_join(
        materialize_if_large(predictions_df),
        labels_df,
        APPLICANT_ID_COL,
        "served_at",
        "applied_at",
        "application_id",
        within=wait,
        forward=True,
    )
    return evaluation.with_classification_metrics(
        labelled_df.groupBy("model_version").agg(
            F.count("*").alias("n_served"),
            F.count(LABEL_COL).alias("n_labelled"),
            *evaluation.confusion_counts(F.col("predicted"), F.col(LABEL_COL)),
        )
    )


def run_metrics_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each candidate's evaluation to the run log and return all logged parameters and metrics."""
    tables = Tables(spark, data_dir)
    run_log = (
        Workspace(resolve_output_folder(spark, out_dir))
        .start_from(tables, "training_runs")
        .runs
    )
    training_counts_df = (
        tables.read("candidate_scores")
        .groupBy("candidate")
        .agg(F.expr("count_if(NOT is_test) AS training_rows"))
    )
    runs_df = (
        evaluation.evaluate(tables.held_out_scores(), ["candidate"], "score", LABEL_COL)
        .join(training_counts_df, "candidate")
        .selectExpr(
            "*",
            "'eval-' || candidate AS run_id",
            "candidate AS run_name",
            "candidate AS model_type",
        )
    )
    run_log.log_table(
        run_log.next_cycle_id(),
        runs_df,
        ["model_type", "training_rows"],
        ["accuracy", "f1_score", "roc_auc"],
    )
    return run_log.entries()
