"""Audit a registered model version for gender bias, before and after threshold mitigation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.jobs.journal import RetrainingCycle
from scoreloom.jobs.train import split
from scoreloom.jobs.workspace import Workspace
from scoreloom.models.fitting import Scorer
from scoreloom.models.registry import CHAMPION
from scoreloom.models.runs import Run
from scoreloom.models.scoring import is_approved
from scoreloom.operators.fairness import compute_group_metrics, with_fairness_gaps
from scoreloom.operators.sizing import collect_at_most
from scoreloom.operators.thresholds import (
    sample_approval,
    fit_parity_rules,
    with_approval_probability,
)
from scoreloom.sources.csv_files import write_csv
from scoreloom.sources.folders import Folder
from scoreloom.sources.scratch import materialize_to_scratch

AUDIT_RUN = "bias_audit"
MITIGATION_SEED = 42
STAGES = ("before", "after")


@dataclass(frozen=True)
class AuditResult:
    """The stored ``report`` with one row per stage and gender, and its ``summary`` metrics."""

    report: DataFrame
    summary: dict[str, Any]


def audit(
    applications: DataFrame,
    key: str,
    cycle: RetrainingCycle,
    version: int | None = None,
) -> AuditResult:
    """Audit a model version (the champion by default) on the test set held out during training.

    The mitigation rules are fitted on the training set only and saved with the version. Both group
    reports are written as CSV, and the fairness gaps are logged as a run of the cycle.
    """
    workspace = cycle.workspace
    version = workspace.registry.require(CHAMPION) if version is None else version
    scored_df = score_applications(
        loans.filter_trainable(applications),
        workspace.registry.load(version),
        version,
        key,
    )
    split_df = split(materialize_to_scratch(scored_df), key)
    rules = fit_and_save_rules(split_df.filter("NOT is_test"), workspace, version)

    is_test = F.col("is_test")
    decisions_df = explode_by_stage(
        with_approval_probability(
            split_df, rules, [loans.SENSITIVE_COL], "probability"
        ),
        [loans.SENSITIVE_COL],
        before=F.when(is_test, is_approved("probability")),
        after=F.when(is_test, sample_approval(key, MITIGATION_SEED)),
    )
    extra_metrics = {"n_test": lambda label, probability: F.count(probability)}
    metrics_df = compute_group_metrics(
        decisions_df,
        ["stage", loans.SENSITIVE_COL],
        loans.LABEL_COL,
        F.col("chance"),
        extra_metrics,
    )
    metrics_df = metrics_df.select(
        "stage",
        loans.SENSITIVE_COL,
        "n_rows",
        "n_test",
        "accuracy",
        "selection_rate",
        "tpr",
        "fpr",
    )
    folder = cycle.folder / "fairness" / f"version-{version}"
    report = write_stage_reports(with_fairness_gaps(metrics_df, ["stage"]), folder)

    summary = _summarize(report)
    params = {
        "model_version": version,
        **{f"report_{stage}": (folder / stage).uri() for stage in STAGES},
    }
    # Metric names used for audits in the run log.
    metrics = {
        "demographic_parity_diff_before": summary["parity_diff_before"],
        "equalized_odds_diff_before": summary["odds_diff_before"],
        "demographic_parity_diff_after": summary["parity_diff_after"],
        "equalized_odds_diff_after": summary["odds_diff_after"],
        "bias_flagged": summary["bias_flagged"],
    }
    workspace.runs.log(
        cycle.number,
        [Run(cycle.run_id(f"{AUDIT_RUN}-{version}"), AUDIT_RUN, params, metrics)],
    )
    return AuditResult(report, summary)


def score_applications(
    df: DataFrame, model: Scorer, version: int, *keep_cols: str
) -> DataFrame:
    """Score labelled applications, returning ``keep_cols``, ``model_version``, gender, label and ``probability``."""
    model_version = F.lit(version).cast("long").alias("model_version")
    return model.score(df).select(
        *keep_cols, model_version, loans.SENSITIVE_COL, loans.LABEL_COL, "probability"
    )


def fit_and_save_rules(
    scored_df: DataFrame, workspace: Workspace, version: int
) -> DataFrame:
    """Fit parity rules on the output of ``score_applications`` and save them with the model version."""
    rules = fit_parity_rules(
        scored_df,
        ["model_version"],
        loans.SENSITIVE_COL,
        "probability",
        loans.LABEL_COL,
    )
    return workspace.rules_folder(version).write(rules)


def explode_by_stage(
    df: DataFrame, keep_cols: Sequence[str], before: Column, after: Column
) -> DataFrame:
    """Unpivot each labelled row into one row per ``stage``, with its approval probability in ``chance``."""
    probabilities = [
        probability.cast("double").alias(stage)
        for stage, probability in zip(STAGES, (before, after))
    ]
    return df.select(*keep_cols, loans.LABEL_COL, *probabilities).unpivot(
        [*keep_cols, loans.LABEL_COL], list(STAGES), "stage", "chance"
    )


def write_stage_reports(report: DataFrame, folder: Folder) -> DataFrame:
    """Write a report as a table and as one CSV per stage, and return the stored table."""
    stored_df = (folder / "report").write(report)
    for stage in STAGES:
        write_csv(
            stored_df.filter(F.col("stage") == stage).drop("stage"), folder / stage
        )
    return stored_df


def _summarize(report: DataFrame) -> dict[str, Any]:
    agg_exprs = [
        F.max(name).alias(name) for name in ("parity_diff", "odds_diff", "bias_flagged")
    ]
    totals_df = report.groupBy("stage").agg(F.sum("n_test").alias("n_test"), *agg_exprs)
    metrics_by_stage = {
        row.stage: row.asDict()
        for row in collect_at_most(totals_df, len(STAGES), "stages")
    }
    before, after = (metrics_by_stage.get(stage, {}) for stage in STAGES)
    return {
        "test_rows": before.get("n_test", 0),
        "parity_diff_before": before.get("parity_diff"),
        "odds_diff_before": before.get("odds_diff"),
        "parity_diff_after": after.get("parity_diff"),
        "odds_diff_after": after.get("odds_diff"),
        "bias_flagged": before.get("bias_flagged", False),
    }
