"""Tests for streaming queries across different micro-batch boundaries, failures and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scoreloom import loans
from scoreloom.functions.times import utc_now
from scoreloom.jobs.ingest import generate_synthetic_applications
from scoreloom.jobs.workspace import Workspace
from scoreloom.models.fitting import default_candidates
from scoreloom.models.registry import CHAMPION
from scoreloom.plans import streams
from scoreloom.sources.schemas import records_to_dataframe
from scoreloom.streaming import scoring
from scoreloom.streaming.landing import read_landing_stream
from scoreloom.streaming.runner import StreamConfig, deduplicate_stream
from scoreloom.tables import MODEL_LOGS, SCHEMAS, Tables
from tests.comparing import assert_same_table, run_sql, get_reference_sql

REQUEST_SCHEMA = SCHEMAS["prediction_requests"]
FEEDS = {
    streams.stream_prepare_features: "application_lines",
    streams.stream_materialize: "feature_history",
    streams.stream_score: "prediction_requests",
    streams.stream_model_swap: "prediction_requests",
    streams.stream_drift_windows: "incoming_applications",
    streams.stream_parity_monitor: "served_predictions",
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def workspace(spark, odd_dir, folder):
    return Workspace(folder / "workspace").start_from(
        Tables(spark, odd_dir), "online_features", *MODEL_LOGS
    )


@pytest.fixture
def run(folder):
    return StreamConfig(folder / "checkpoint")


@pytest.fixture
def ask(spark, folder, workspace):
    """Provide a function that writes a request for a scorable applicant and returns the stream of all requests."""
    applicant_id = (
        workspace.store.read()
        .filter(loans.MODEL_INPUTS.scorable())
        .first()
        .applicant_id
    )

    def write_request(request_id: int, requested_at: datetime):
        request = {
            "request_id": request_id,
            "requested_at": requested_at,
            "body": f'{{"applicant_id": {applicant_id}}}',
        }
        records_to_dataframe(spark, [request], REQUEST_SCHEMA).write.mode(
            "append"
        ).parquet((folder / "landing").path)
        return read_landing_stream(folder / "landing", REQUEST_SCHEMA)

    return write_request


def fail_before_batch_commit(monkeypatch, failing_batch_id: int) -> None:
    """Make streams fail after the given micro-batch is processed but before Spark commits it."""
    original_for_each_batch = StreamConfig.for_each_batch

    def failing_for_each_batch(self, stream, handler, mode="append"):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InterruptedError("stopped by the test")

        return original_for_each_batch(self, stream, process_then_fail, mode)

    monkeypatch.setattr(StreamConfig, "for_each_batch", failing_for_each_batch)


def get_versions_by_request(responses_folder) -> list[tuple]:
    return sorted(
        scoring.read_responses(responses_folder)
        .select("request_id", "model_version")
        .collect()
    )


def deliver(data_dir: str, name: str, landing: Path, parts: range) -> str:
    """Split a table into four parts, write the selected ones to the landing directory and return its path."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    (landing / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    for part in parts:
        pq.write_table(table[part::4], landing / f"{name}.parquet" / f"{part}.parquet")
    return str(landing)


@pytest.mark.parametrize("plan", FEEDS)
def test_stream_ingests_new_files_across_restarts(
    spark, odd_dir, tmp_path, monkeypatch, plan
):
    write_parts = partial(deliver, odd_dir, FEEDS[plan], tmp_path / "feeds")
    out_dir = str(tmp_path / "out")
    plan(spark, odd_dir, out_dir, write_parts(range(1)))
    feed_dir = write_parts(range(1, 3))
    if plan is not streams.stream_prepare_features:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            fail_before_batch_commit(patch, 1)
            plan(spark, odd_dir, out_dir, feed_dir)
    resumed_df = plan(spark, odd_dir, out_dir, write_parts(range(3, 4)), batches=1)
    assert_same_table(resumed_df, run_sql(get_reference_sql(plan), odd_dir))
    assert (
        "RocksDBStateStoreProvider"
        in Path(out_dir, "checkpoint", "offsets", "0").read_text()
    )


def test_partitioned_source_keeps_partition_column_as_files_arrive(
    spark, odd_dir, folder
):
    served_df = Tables(spark, odd_dir).read("served_predictions")
    plan = streams.stream_parity_monitor
    for predicate in ("prediction_id < 300", "prediction_id >= 300"):
        served_df.filter(predicate).write.parquet(
            f"{folder.path}/feeds/served_predictions.parquet", "append", "model_version"
        )
        report = plan(
            spark, odd_dir, f"{folder.path}/out", f"{folder.path}/feeds", batches=2
        )
    assert_same_table(report, run_sql(get_reference_sql(plan), odd_dir))
    assert Path(folder.path, "out", "checkpoint", "commits", "2").exists()


def test_deduplicate_stream_avoids_python_udfs(spark, odd_dir, folder, run):
    requests = read_landing_stream(
        Tables(spark, odd_dir).location("prediction_requests"), REQUEST_SCHEMA
    )
    query = run.start(
        deduplicate_stream(requests, "request_id").writeStream.format("noop")
    )
    query.awaitTermination()
    assert "Arrow" not in query._jsq.explainInternal(False)


def test_feature_sink_is_idempotent_on_batch_replay(spark, odd_dir, folder):
    streams.stream_prepare_features(spark, odd_dir, folder.path)
    commits_dir = Path(folder.path, "checkpoint", "commits")
    last_commit = max(path.name for path in commits_dir.glob("[0-9]*"))
    for path in (commits_dir / last_commit, commits_dir / f".{last_commit}.crc"):
        path.unlink()
    resumed_df = streams.stream_prepare_features(spark, odd_dir, folder.path)
    assert_same_table(
        resumed_df, run_sql(get_reference_sql(streams.stream_prepare_features), odd_dir)
    )


def test_running_stream_picks_up_promotions_and_rollbacks(folder, workspace, ask):
    registry = workspace.registry
    responses_folder = folder / "responses"
    config = StreamConfig(folder / "checkpoint", "0 seconds")
    query = scoring.score_stream_with_swaps(
        ask(0, utc_now()), workspace.store.read, registry, responses_folder, config
    )
    try:
        for request_id, version in ((1, 4), (2, 1)):
            query.processAllAvailable()
            registry.move_alias(CHAMPION, version)
            ask(request_id, utc_now())
        ask(3, datetime(2024, 6, 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_versions_by_request(responses_folder) == [
        (0, "2"),
        (1, "4"),
        (2, "1"),
        (3, "3"),
    ]


def test_replayed_batch_uses_original_model_versions(
    folder, workspace, ask, run, monkeypatch
):
    requests = ask(0, utc_now() + timedelta(days=1))
    responses_folder = folder / "responses"
    args = (requests, workspace.store.read, workspace.registry, responses_folder, run)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(scoring, "append_responses")
        scoring.score_stream_with_swaps(*args).awaitTermination()
    workspace.registry.move_alias(CHAMPION, 4)
    scoring.score_stream_with_swaps(*args).awaitTermination()
    assert get_versions_by_request(responses_folder) == [(0, "2")]


def test_stream_reads_new_file_with_old_modification_time(folder, workspace, ask, run):
    scoring.serve_stream(
        ask(0, utc_now()), workspace, folder / "responses", run
    ).awaitTermination()
    requests = ask(1, utc_now())
    for path in Path(folder.path, "landing").glob("*.parquet"):
        os.utime(path, (0, 0))
    scoring.serve_stream(
        requests, workspace, folder / "responses", run
    ).awaitTermination()
    assert get_versions_by_request(folder / "responses") == [(0, "2"), (1, "2")]


def test_serving_uses_deployed_version_instead_of_champion_alias(
    folder, workspace, ask, run
):
    move_alias = partial(workspace.registry.move_alias, CHAMPION)
    for request_id, (action, version) in enumerate(
        [(workspace.deploy, 3), (move_alias, 4), (workspace.deploy, 4)]
    ):
        action(version)
        scoring.serve_stream(
            ask(request_id, utc_now()), workspace, folder / "responses", run
        ).awaitTermination()
    assert get_versions_by_request(folder / "responses") == [
        (0, "3"),
        (1, "3"),
        (2, "4"),
    ]
