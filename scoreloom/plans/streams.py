"""Run the streaming jobs as backfills: process a stored feed in micro-batches and return the final table.

Feeds are read in place from ``feed_dir`` if given, otherwise from ``data_dir``. Rerunning a backfill with the
same ``out_dir`` resumes from its checkpoint and processes the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreloom import loans
from scoreloom.jobs.cycles import Retraining
from scoreloom.jobs.monitor import get_training_baseline
from scoreloom.jobs.workspace import Workspace
from scoreloom.plans.lifecycle import AT_EXPORT
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import BIGINT, TIMESTAMP, record
from scoreloom.sources.scratch import resolve_output_folder
from scoreloom.sources.snapshots import SnapshotTable
from scoreloom.streaming import features, loop, monitors, scoring
from scoreloom.streaming.landing import read_landing_stream
from scoreloom.streaming.runner import StreamConfig
from scoreloom.tables import MODEL_LOGS, SCHEMAS, Tables

BATCHES = 3
LOOP_FEEDS = ("prediction_requests", "incoming_applications", "application_lines")


def stream_prepare_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Clean incoming CSV records and append their features to the offline feature history."""
    lines_df = _read_feed_stream(
        spark, feed_dir or data_dir, "application_lines", batches
    )
    out = resolve_output_folder(spark, out_dir)
    features.prepare_stream(
        lines_df, out / "features", _build_stream_config(out)
    ).awaitTermination()
    return features.read_prepared(out / "features")


def stream_materialize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert incoming feature rows into the online store; a late-arriving row never overwrites a newer one."""
    history_df = _read_feed_stream(
        spark, feed_dir or data_dir, "feature_history", batches
    )
    out = resolve_output_folder(spark, out_dir)
    store = Workspace(out).store
    store_schema = record(
        applicant_id=BIGINT,
        feature_row_id=BIGINT,
        event_timestamp=TIMESTAMP,
        **loans.PROFILE_FIELDS,
    )
    store.table.adopt(Tables(spark, data_dir).location("online_features"), store_schema)
    features.materialize_stream(
        history_df, "feature_row_id", store, _build_stream_config(out)
    ).awaitTermination()
    store.table.compact()
    return store.table.read().select(*store_schema.names)


def stream_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Score incoming requests using online store features and the champion model loaded at startup."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    requests_df = _read_feed_stream(
        spark, feed_dir or data_dir, "prediction_requests", batches
    )
    features_df = tables.read("online_features")
    responses_folder = out / "responses"
    scoring.score_stream(
        requests_df,
        lambda batch: features_df,
        tables.registry,
        responses_folder,
        _build_stream_config(out),
    ).awaitTermination()
    return scoring.read_responses(responses_folder)


def stream_model_swap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Score requests while hot-swapping the champion model, recording the version used in each response."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    requests_df = _read_feed_stream(
        spark, feed_dir or data_dir, "prediction_requests", batches
    )
    features_df = tables.read("online_features")
    responses_folder = out / "responses"
    query = scoring.score_stream_with_swaps(
        requests_df,
        lambda batch: features_df,
        tables.registry,
        responses_folder,
        _build_stream_config(out),
    )
    query.awaitTermination()
    return scoring.read_responses(responses_folder)


def stream_drift_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Detect drift in daily windows of incoming applications, updating a window when late data arrives."""
    incoming_df = _read_feed_stream(
        spark, feed_dir or data_dir, "incoming_applications", batches
    )
    out = resolve_output_folder(spark, out_dir)
    baseline_df = Tables(spark, data_dir).read("loan_applications")
    report_table = SnapshotTable(out / "daily_drift")
    monitors.monitor_drift(
        incoming_df, baseline_df, report_table, _build_stream_config(out)
    ).awaitTermination()
    return report_table.read()


def stream_parity_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track running approval rates of served predictions by model version and gender, flagging large parity gaps."""
    predictions_df = _read_feed_stream(
        spark, feed_dir or data_dir, "served_predictions", batches
    )
    out = resolve_output_folder(spark, out_dir)
    features_df = Tables(spark, data_dir).read("online_features")
    report_table = SnapshotTable(out / "parity")
    monitors.monitor_parity(
        predictions_df,
        lambda batch: features_df,
        report_table,
        _build_stream_config(out),
    ).awaitTermination()
    return report_table.read()


def continuous_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    batches: int = BATCHES,
    how: Retraining = AT_EXPORT,
    min_judged: int = loop.MIN_DRIFT_SAMPLES,
) -> DataFrame:
    """Run the retraining loop over the request, application and CSV feeds, and return its log.

    Drift detection runs once ``min_judged`` applications have accumulated, and on the remainder when the feeds
    are exhausted.
    """
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    events_df = loop.union_events(
        *(
            _read_feed_stream(spark, feed_dir or data_dir, name, batches)
            for name in LOOP_FEEDS
        )
    )
    workspace = Workspace(out).start_from(tables, "online_features", *MODEL_LOGS)
    baseline_df = get_training_baseline(tables.read("loan_applications"))
    return loop.RetrainingLoop(
        workspace, baseline_df, how, min_judged=min_judged
    ).catch_up(events_df, _build_stream_config(out))


def _read_feed_stream(
    spark: SparkSession, feed_dir: str, name: str, batches: int
) -> DataFrame:
    return read_landing_stream(
        Tables(spark, feed_dir).location(name), SCHEMAS[name], batches
    )


def _build_stream_config(out: Folder) -> StreamConfig:
    return StreamConfig(out / "checkpoint")
