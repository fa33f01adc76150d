"""End-to-end retraining and release pipelines. Each modifies its own copy of the input stores and logs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.jobs import cycles
from scoreloom.jobs.audit import AUDIT_RUN, AuditResult
from scoreloom.jobs.cycles import Retraining
from scoreloom.jobs.journal import RetrainingCycle, StageFailed
from scoreloom.jobs.monitor import get_training_baseline
from scoreloom.jobs.workspace import Workspace
from scoreloom.models.runs import FINISHED
from scoreloom.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    records_to_dataframe,
    record,
)
from scoreloom.sources.scratch import resolve_output_folder
from scoreloom.tables import EXPORTED_AT, MODEL_LOGS, Tables

AT_EXPORT = Retraining(as_of=EXPORTED_AT)

CYCLE_RESULT = record(
    **dict.fromkeys(
        ["feature_rows", "snapshot_rows", "training_rows", "test_rows"], BIGINT
    ),
    model_version=BIGINT,
    serving_version=BIGINT,
    model_type=STRING,
    **dict.fromkeys(
        ["roc_auc", "parity_diff_before", "odds_diff_before", "parity_diff_after"],
        DOUBLE,
    ),
    bias_flagged=BOOLEAN,
)
STAGE_RESULT = record(stage_no=INT, stage=STRING, status=STRING, result=BIGINT)
ATTEMPT_RESULT = record(
    attempt=INT,
    status=STRING,
    **dict.fromkeys(
        [
            "newest_version",
            "serving_version",
            "audits_logged",
            "feature_rows",
            "snapshot_rows",
        ],
        BIGINT,
    ),
)
GATE_RESULT = record(
    n_drifted=BIGINT,
    drifted_columns=STRING,
    drift_share=DOUBLE,
    retrained=BOOLEAN,
    champion_before=BIGINT,
    champion_after=BIGINT,
    roc_auc=DOUBLE,
)


def retrain_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    how: Retraining = AT_EXPORT,
) -> DataFrame:
    """Retrain from the raw CSV deliveries: prepare, materialize, train, register, audit, then promote to serving."""
    tables = Tables(spark, data_dir)
    cycle = RetrainingCycle.new(_init_workspace(tables, out_dir, how))
    return records_to_dataframe(
        spark,
        [cycles.retrain(tables.read("application_lines"), cycle, how)],
        CYCLE_RESULT,
    )


def release_and_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    how: Retraining = AT_EXPORT,
) -> DataFrame:
    """Run the seven release stages, from source table ingestion to drift check, and return one metric per stage."""
    tables = Tables(spark, data_dir)
    cycle = RetrainingCycle.new(
        Workspace(resolve_output_folder(spark, out_dir)).start_from(
            tables, *MODEL_LOGS, take_over=how.take_over
        )
    )
    results = cycles.release(
        tables.read("loan_applications"),
        tables.read_once("incoming_applications"),
        cycle,
        how,
    )
    stages = [
        {
            "stage_no": stage_no,
            "stage": stage,
            "status": cycle.journal.record(stage)["status"],
            "result": result,
        }
        for stage_no, (stage, result) in enumerate(results.items(), start=1)
    ]
    return records_to_dataframe(spark, stages, STAGE_RESULT)


def retrain_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    how: Retraining = AT_EXPORT,
) -> DataFrame:
    """Simulate failure recovery: fail a cycle at the audit stage, resume it, rerun it, then run a new cycle.

    Returns the persisted state after each attempt, showing that retries do not duplicate versions or audits
    and that the previous version keeps serving until the new one is audited.
    """
    tables = Tables(spark, data_dir)
    workspace = _init_workspace(tables, out_dir, how)
    lines = tables.read("application_lines")
    initial_audit_count = _count_finished_audits(workspace)
    first_id = RetrainingCycle.new(workspace).name
    second_id = RetrainingCycle.new(workspace).name

    rows = []
    attempts = [
        (first_id, replace(how, auditor=_simulate_audit_failure)),
        (first_id, how),
        (first_id, how),
        (second_id, how),
    ]
    for attempt, (cycle_id, config) in enumerate(attempts, start=1):
        cycle = RetrainingCycle(workspace, cycle_id)
        try:
            status = cycles.retrain(lines, cycle, config)["status"]
        except StageFailed as exc:
            if not isinstance(exc.__cause__, InterruptedError):
                raise
            status = "failed"
        rows.append(
            {
                "attempt": attempt,
                "status": status,
                "newest_version": workspace.registry.newest_version(),
                "serving_version": workspace.serving_version(),
                "audits_logged": _count_finished_audits(workspace)
                - initial_audit_count,
                "feature_rows": (cycle.folder / "features").read().count(),
                "snapshot_rows": workspace.store.read().count(),
            }
        )
    return records_to_dataframe(spark, rows, ATTEMPT_RESULT)


def drift_gated_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    how: Retraining = AT_EXPORT,
) -> DataFrame:
    """Check incoming applications for dataset drift and retrain from the raw deliveries only if it is detected."""
    tables = Tables(spark, data_dir)
    baseline = get_training_baseline(tables.read("loan_applications"))
    current = tables.read_once("incoming_applications")
    lines = tables.read("application_lines")
    decision = cycles.retrain_on_drift(
        baseline, current, lines, _init_workspace(tables, out_dir, how), how
    )
    return records_to_dataframe(spark, [decision], GATE_RESULT)


def _init_workspace(tables: Tables, out_dir: str | None, how: Retraining) -> Workspace:
    workspace = Workspace(resolve_output_folder(tables.spark, out_dir))
    return workspace.start_from(
        tables, "online_features", *MODEL_LOGS, take_over=how.take_over
    )


def _simulate_audit_failure(
    applications: DataFrame, key: str, cycle: RetrainingCycle, version: int
) -> AuditResult:
    raise InterruptedError(
        f"the audit of version {version} was stopped to rehearse a restart"
    )


def _count_finished_audits(workspace: Workspace) -> int:
    return (
        workspace.runs.read()
        .filter((F.col("run_name") == AUDIT_RUN) & (F.col("status") == FINISHED))
        .count()
    )
