"""CLI command implementations. All input and output locations are passed as arguments."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.times import to_utc, utc_now
from scoreloom.jobs import audit as audit_job
from scoreloom.jobs import cycles
from scoreloom.jobs import ingest as ingest_job
from scoreloom.jobs import monitor as monitor_job
from scoreloom.jobs import onboard as onboard_job
from scoreloom.jobs import prepare as prepare_job
from scoreloom.jobs import serve as serve_job
from scoreloom.jobs import train as train_job
from scoreloom.jobs.journal import RetrainingCycle
from scoreloom.jobs.prepare import LINE_ID
from scoreloom.jobs.workspace import Workspace
from scoreloom.models.fitting import default_candidates
from scoreloom.models.registry import CHAMPION, DEFAULT_MODEL
from scoreloom.operators.cleaning import deduplicate
from scoreloom.plans.catalog import discover_plans
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import conform_to_schema
from scoreloom.sources.snapshots import SnapshotTable
from scoreloom.streaming import features as feature_streams
from scoreloom.streaming import loop, monitors, scoring
from scoreloom.streaming.landing import read_landing_stream
from scoreloom.streaming.runner import StreamConfig
from scoreloom.tables import MODEL_LOGS, SCHEMAS, Tables


def query(name: str, tables: Folder, output: Folder) -> DataFrame:
    """Run a predefined query over a directory of tables and write the result to OUTPUT/result."""
    plan = discover_plans()[name]
    output_kwargs = (
        {"out_dir": output.path} if "out_dir" in plan.__annotations__ else {}
    )
    return (output / "result").write(plan(tables.spark, tables.path, **output_kwargs))


def init(tables: Folder, workspace: Folder) -> dict[str, Any]:
    """Initialize a workspace from the online store, registry and run log in a directory of tables."""
    Workspace(workspace).start_from(
        Tables(tables.spark, tables.path), "online_features", *MODEL_LOGS
    )
    return status(workspace)


def status(workspace: Folder, model: str = DEFAULT_MODEL) -> dict[str, Any]:
    """Report the serving, champion and latest model versions."""
    ws = Workspace(workspace, model)
    return {
        "serving_version": ws.serving_version(),
        "champion": ws.registry.resolve(CHAMPION),
        "newest_version": ws.registry.newest_version(),
    }


def synthesize(
    raw_csv: Folder, rows: int = 6000, seed: int = ingest_job.SYNTHESIS_SEED
) -> DataFrame:
    """Generate seeded synthetic applications with a known bias and write them as the raw CSV dataset."""
    return ingest_job.ingest(
        ingest_job.generate_synthetic_applications(raw_csv.spark, rows, seed), raw_csv
    )


def ingest(source: Folder, raw_csv: Folder) -> DataFrame:
    """Write a Parquet table of applications as the raw CSV dataset."""
    return ingest_job.ingest(source.read(), raw_csv)


def prepare(
    source: Folder,
    features: Folder,
    from_lines: bool = False,
    split_files: bool = False,
    as_of: datetime | None = None,
) -> dict[str, Any]:
    """Build the feature table from CSV files or a table of raw CSV lines."""
    if from_lines:
        records = prepare_job.parse_delivery_records(
            _read_table(source, "application_lines")
        )
    else:
        records = prepare_job.read_ingested_records(source, multiline=not split_files)
    prepare_job.prepare(records, features, _resolve_run_time(as_of))
    return prepare_job.summarize_feature_table(features)


def materialize(
    history: Folder,
    workspace: Folder,
    row_id: str = LINE_ID,
    since: datetime | None = None,
    as_of: datetime | None = None,
) -> dict[str, Any]:
    """Upsert a feature table into the online store, resuming from the last load's high-water mark by default."""
    store = Workspace(workspace).store
    store.load(
        history.read(), row_id, _resolve_run_time(as_of), since and to_utc(since)
    )
    return {"rows": store.read().count(), **store.table.notes()}


def onboard(
    source: Folder,
    output: Folder,
    entity_key: str,
    time_field: str,
    row_id: str,
    split_files: bool = False,
    as_of: datetime | None = None,
) -> dict[str, Any]:
    """Create a typed table, feature view and snapshot from CSV files with no declared schema."""
    key_columns = (entity_key, time_field, row_id)
    store = onboard_job.onboard(
        source,
        output,
        *key_columns,
        _resolve_run_time(as_of),
        multiline=not split_files,
    )
    return {"rows": store.read().count(), **store.table.notes()}


def train(
    features: Folder,
    workspace: Folder,
    key: str = LINE_ID,
    cycle: str | None = None,
    trees: int | None = None,
    model: str = DEFAULT_MODEL,
    experiment: str | None = None,
    tags: str = "",
    max_training_rows: int | None = None,
) -> list[dict[str, Any]]:
    """Train candidate models on a feature table and register the best as champion."""
    parsed_tags = dict(tag.partition("=")[::2] for tag in tags.split(",") if tag)
    run = _resolve_cycle(workspace, cycle, model, experiment)
    candidates = default_candidates(trees)
    results = train_job.train(
        features.read(), key, run, candidates, CHAMPION, parsed_tags, max_training_rows
    )
    return [
        {name: value for name, value in result.items() if name != "params"}
        for result in results
    ]


def audit(
    features: Folder,
    workspace: Folder,
    key: str = LINE_ID,
    cycle: str | None = None,
    version: int | None = None,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Audit a model version (default: the champion) for gender bias before and after mitigation."""
    return audit_job.audit(
        features.read(), key, _resolve_cycle(workspace, cycle, model), version
    ).report


def deploy(
    workspace: Folder, version: int | None = None, model: str = DEFAULT_MODEL
) -> dict[str, Any]:
    """Deploy the champion, or promote or roll back to the given version."""
    ws = Workspace(workspace, model)
    ws.deploy(ws.registry.require(CHAMPION) if version is None else version)
    return status(workspace, model)


def rollback(
    workspace: Folder,
    cycle: str | None = None,
    model: str = DEFAULT_MODEL,
    take_over: bool = False,
) -> dict[str, int]:
    """Roll back serving to the previous champion. Idempotent for a given --cycle."""
    return cycles.roll_back(_resolve_cycle(workspace, cycle, model), take_over)


def serve(
    requests: Folder,
    workspace: Folder,
    responses: Folder,
    model: str = DEFAULT_MODEL,
    mitigated: bool = False,
) -> DataFrame:
    """Score a table of JSON requests with the serving version and count the responses by status."""
    ws = Workspace(workspace, model)
    requests_df = _read_table(requests, "prediction_requests")
    version = ws.require_serving()
    rules = ws.fairness_rules(version) if mitigated else None
    responses_df = serve_job.serve(
        requests_df, ws.store.read, ws.registry, responses, version, rules
    )
    return responses_df.groupBy("status", "model_version").count()


def monitor(
    baseline: Folder, current: Folder, report: Folder, copy_key: str | None = None
) -> DataFrame:
    """Check a table for drift against a baseline, deduplicating on --copy-key if given."""
    current_df = deduplicate(current.read(), copy_key) if copy_key else current.read()
    return monitor_job.monitor(baseline.read(), current_df, report)


def retrain(
    lines: Folder,
    workspace: Folder,
    cycle: str | None = None,
    as_of: datetime | None = None,
    trees: int | None = None,
    hold_if_biased: bool = False,
    take_over: bool = False,
    max_training_rows: int | None = None,
) -> dict[str, Any]:
    """Run a full retraining cycle from raw CSV lines. Pass --cycle to resume an interrupted cycle."""
    config = _build_retraining_config(
        as_of, trees, hold_if_biased, take_over, max_training_rows
    )
    return cycles.retrain(
        _read_table(lines, "application_lines"),
        _resolve_cycle(workspace, cycle),
        config,
    )


def retrain_on_drift(
    baseline: Folder,
    current: Folder,
    lines: Folder,
    workspace: Folder,
    as_of: datetime | None = None,
    trees: int | None = None,
    hold_if_biased: bool = False,
    take_over: bool = False,
    max_training_rows: int | None = None,
) -> dict[str, Any]:
    """Check new applications for drift and retrain from raw CSV lines only if drift is detected."""
    config = _build_retraining_config(
        as_of, trees, hold_if_biased, take_over, max_training_rows
    )
    current_df = deduplicate(current.read(), "application_id")
    lines_df = _read_table(lines, "application_lines")
    return cycles.retrain_on_drift(
        baseline.read(), current_df, lines_df, Workspace(workspace), config
    )


def release(
    source: Folder,
    current: Folder,
    workspace: Folder,
    cycle: str | None = None,
    as_of: datetime | None = None,
    trees: int | None = None,
    hold_if_biased: bool = False,
    take_over: bool = False,
    max_training_rows: int | None = None,
    split_files: bool = False,
) -> dict[str, int]:
    """Run all stages from the source table to deployment, then check new applications for drift."""
    config = _build_retraining_config(
        as_of, trees, hold_if_biased, take_over, max_training_rows
    )
    current_df = deduplicate(current.read(), "application_id")
    return cycles.release(
        source.read(),
        current_df,
        _resolve_cycle(workspace, cycle),
        config,
        multiline=not split_files,
    )


def stream_prepare(
    lines: Folder, history: Folder, checkpoint: Folder, every: str | None = None
) -> StreamingQuery:
    """Clean a stream of raw CSV lines and append their features to the feature history."""
    return feature_streams.prepare_stream(
        _read_landing_stream(lines, "application_lines"),
        history,
        StreamConfig(checkpoint, every),
    )


def stream_materialize(
    history: Folder, workspace: Folder, checkpoint: Folder, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of feature rows into the online store."""
    features_df = _read_landing_stream(history, "feature_history")
    store = Workspace(workspace).store
    return feature_streams.materialize_stream(
        features_df, "feature_row_id", store, StreamConfig(checkpoint, every)
    )


def stream_serve(
    requests: Folder,
    workspace: Folder,
    responses: Folder,
    checkpoint: Folder,
    every: str | None = None,
    model: str = DEFAULT_MODEL,
    mitigated: bool = False,
) -> StreamingQuery:
    """Score a stream of requests, picking up newly deployed versions without a restart."""
    requests_df = _read_landing_stream(requests, "prediction_requests")
    return scoring.serve_stream(
        requests_df,
        Workspace(workspace, model),
        responses,
        StreamConfig(checkpoint, every),
        mitigated,
    )


def stream_drift(
    applications: Folder,
    baseline: Folder,
    report: Folder,
    checkpoint: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a daily drift report from a stream of applications."""
    applications_df = _read_landing_stream(applications, "incoming_applications")
    return monitors.monitor_drift(
        applications_df,
        baseline.read(),
        SnapshotTable(report),
        StreamConfig(checkpoint, every),
    )


def stream_parity(
    predictions: Folder,
    workspace: Folder,
    report: Folder,
    checkpoint: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Track approval rates by model version and gender from a stream of served predictions."""
    predictions_df = _read_landing_stream(predictions, "served_predictions")
    store = Workspace(workspace).store
    return monitors.monitor_parity(
        predictions_df,
        store.read,
        SnapshotTable(report),
        StreamConfig(checkpoint, every),
    )


def stream_loop(
    requests: Folder,
    applications: Folder,
    lines: Folder,
    baseline: Folder,
    workspace: Folder,
    checkpoint: Folder,
    every: str | None = None,
    trees: int | None = None,
    hold_if_biased: bool = False,
    min_judged: int = loop.MIN_DRIFT_SAMPLES,
    max_training_rows: int | None = None,
) -> StreamingQuery | DataFrame:
    """Run the retraining loop: serve requests, monitor drift, retrain on drift and update the baseline."""
    events_df = loop.union_events(
        _read_landing_stream(requests, "prediction_requests"),
        _read_landing_stream(applications, "incoming_applications"),
        _read_landing_stream(lines, "application_lines"),
    )
    config = _build_retraining_config(
        None, trees, hold_if_biased, False, max_training_rows
    )
    retraining_loop = loop.RetrainingLoop(
        Workspace(workspace), baseline.read(), config, min_judged=min_judged
    )
    return (retraining_loop.start if every else retraining_loop.catch_up)(
        events_df, StreamConfig(checkpoint, every)
    )


ALL_COMMANDS = (
    query,
    init,
    status,
    synthesize,
    ingest,
    prepare,
    materialize,
    onboard,
    train,
    audit,
    deploy,
    rollback,
    serve,
    monitor,
    retrain,
    retrain_on_drift,
    release,
    stream_prepare,
    stream_materialize,
    stream_serve,
    stream_drift,
    stream_parity,
    stream_loop,
)

OPTION_HELP = {
    "applications": "folder in which new applications land",
    "as_of": "the run time, in ISO form (default: now, in UTC)",
    "baseline": "Parquet table that counts as normal, such as the feature table",
    "checkpoint": "folder for the stream's progress",
    "copy_key": "column whose equal values mark copies of one row",
    "current": "Parquet table of new applications",
    "cycle": "name of the retraining; a used name resumes it (default: a new one)",
    "every": "keep running and start a batch at this interval, such as '1 minute'",
    "entity_key": "header of the column that names the entity",
    "experiment": "name under which the runs are logged (default: that of the model)",
    "features": "the Parquet feature table",
    "from_lines": "the source is a Parquet table of delivered lines",
    "history": "Parquet table of feature rows over time",
    "hold_if_biased": "keep a version that the audit flags from serving",
    "key": "column that is unique in the feature table",
    "lines": "Parquet table of delivered CSV lines",
    "max_training_rows": "fit on a stratified sample of at most so many rows (default: on all)",
    "min_judged": "applications that must gather before they are judged for drift; a run that ends judges the rest",
    "mitigated": "decide by the fairness rules that the audit of the serving version has saved",
    "model": "name of the model, if the workspace holds several",
    "output": "folder for the result and for all else that the query writes",
    "predictions": "folder in which served predictions land",
    "raw_csv": "folder of the raw CSV data set",
    "report": "folder of the report",
    "requests": "Parquet table of JSON requests",
    "responses": "folder of the response table",
    "row_id": "column whose highest value wins among rows with one key and time",
    "rows": "number of applications",
    "seed": "seed of the draws",
    "since": "start of the range to load, in ISO form",
    "source": "the input",
    "split_files": "no record spans lines, so a large file may be read by many tasks",
    "tables": "folder that holds the tables as NAME.parquet",
    "tags": "free tags of the new version, as in owner=retail,ticket=17",
    "take_over": "claim the workspace from a run that was killed",
    "time_field": "header of the column that tells when a row held",
    "trees": "trees per candidate (default: 200 for the forest, 150 for boosting)",
    "version": "a registered version (default: the champion)",
    "workspace": "folder of the online store, registry, run log and reports",
}


def _read_table(location: Folder, name: str) -> DataFrame:
    return conform_to_schema(location.read(), SCHEMAS[name])


def _read_landing_stream(location: Folder, name: str) -> DataFrame:
    return read_landing_stream(location, SCHEMAS[name])


def _resolve_cycle(
    workspace: Folder,
    name: str | None,
    model: str = DEFAULT_MODEL,
    experiment: str | None = None,
) -> RetrainingCycle:
    ws = Workspace(workspace, model, experiment)
    return RetrainingCycle(ws, name) if name else RetrainingCycle.new(ws)


def _build_retraining_config(
    as_of: datetime | None,
    trees: int | None,
    hold_if_biased: bool,
    take_over: bool,
    max_rows: int | None,
) -> cycles.Retraining:
    as_of = as_of and to_utc(as_of)
    candidates = default_candidates(trees)
    return cycles.Retraining(
        as_of,
        candidates,
        hold_if_biased,
        take_over=take_over,
        max_training_rows=max_rows,
    )


def _resolve_run_time(as_of: datetime | None) -> datetime:
    return to_utc(as_of) if as_of else utc_now()
