"""CLI tests that run each stage separately on the previous stage's output."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scoreloom.cli import main
from scoreloom.jobs.workspace import Workspace
from scoreloom.plans import preparation_sql
from scoreloom.sources.snapshots import SnapshotTable
from tests.comparing import assert_same_table, run_sql


@pytest.fixture
def cli(spark, tmp_path, tiny_dir, capsys):
    """Provide a CLI runner that expands @ to the temp directory and % to the tables directory, and returns stdout."""

    def run(command: str, exit_code: int = 0) -> str:
        argv = [
            arg.replace("@", f"{tmp_path}/").replace("%", f"{tiny_dir}/")
            for arg in command.split()
        ]
        assert main(argv, spark) == exit_code
        return capsys.readouterr().out

    return run


def test_pipeline_runs_end_to_end(cli, folder):
    assert "Female" in cli("synthesize --raw-csv @raw --rows 12000")
    assert (
        json.loads(cli("prepare --source @raw --features @features"))["rows"] == 12000
    )
    assert (
        json.loads(cli("materialize --history @features --workspace @space"))["rows"]
        == 12000
    )
    cli("audit --features @features --workspace @space", exit_code=1)
    training_results = json.loads(
        cli("train --features @features --workspace @space --trees 2")
    )
    assert {result["model_version"] for result in training_results} == {1, None}
    cli(
        "serve --requests %prediction_requests.parquet --workspace @space --responses @responses",
        exit_code=1,
    )
    assert "after" in cli("audit --features @features --workspace @space")
    assert json.loads(cli("deploy --workspace @space"))["serving_version"] == 1
    cli(
        "serve --requests %prediction_requests.parquet --workspace @space --responses @responses"
    )
    assert (folder / "responses").read().filter(
        "status = 'ok' AND model_version = '1'"
    ).count() > 500
    # Save a rule that always rejects one gender to verify that serving loads the rules instead of refitting them.
    rules_dir = Workspace(folder / "space").rules_folder(1)
    reject_rules_df = (
        rules_dir.read()
        .filter("gender = 'Male'")
        .withColumns({"t0": F.lit(2.0), "t1": F.lit(2.0)})
    )
    rules_dir.write((folder / "strict").write(reject_rules_df))
    cli(
        "serve --requests %prediction_requests.parquet --workspace @space --responses @fair --mitigated"
    )
    approved_df = (
        (folder / "fair")
        .read()
        .filter("approved")
        .join((folder / "features").read(), "applicant_id")
    )
    assert approved_df.select("gender").distinct().collect() == [("Female",)]
    cli(
        "monitor --baseline @features --current @features --report @features",
        exit_code=1,
    )
    cli("monitor --baseline @features --current @features --report @drift")
    assert (folder / "drift").read().filter("NOT drifted").count() == 8


def test_rejects_input_with_mismatched_schema(cli, caplog):
    cli("ingest --source %served_predictions.parquet --raw-csv @raw", exit_code=1)
    cli(
        "monitor --baseline %loan_applications.parquet --current %candidate_scores.parquet --report @r",
        exit_code=1,
    )
    assert "gender is missing" in caplog.text
    assert "the current data lacks the numeric columns annual_income" in caplog.text


def test_queries_are_listed_and_run_by_name(cli, folder, tiny_dir):
    assert "bias_audit: Audit the champion" in cli("queries")
    for name in ("prepare_features", "table_summary"):
        cli(f"query {name} --tables % --output @{name}")
        assert_same_table(
            (folder / name / "result").read(),
            run_sql(getattr(preparation_sql, name.upper()), tiny_dir),
        )
    assert (folder / "prepare_features" / "features").exists()


def test_workspace_init_retrain_rollback_and_monitoring(cli, folder, tiny_dir):
    assert json.loads(cli("init --tables % --workspace @space"))["serving_version"] == 9
    command = "retrain --lines %application_lines.parquet --workspace @space --cycle weekly --trees 2"
    assert [json.loads(cli(command))["status"] for _ in range(2)] == [
        "finished",
        "already_finished",
    ]
    assert json.loads(cli("rollback --workspace @space")) == {
        "version_before": 11,
        "version_after": 9,
    }
    cli(
        "serve --requests %prediction_requests.parquet --workspace @space --responses @r --mitigated",
        exit_code=1,
    )
    assert json.loads(cli("deploy --workspace @space --version 9")) == {
        "serving_version": 9,
        "champion": 9,
        "newest_version": 11,
    }

    Path(folder.path, "landing").mkdir()
    shutil.copy(f"{tiny_dir}/served_predictions.parquet", Path(folder.path, "landing"))
    cli(
        "stream-parity --predictions @landing --workspace @space --report @parity --checkpoint @checkpoint"
    )
    cli(
        "stream-parity --predictions @landing --workspace @space --report @parity --checkpoint @other",
        exit_code=1,
    )
    assert (
        SnapshotTable(folder / "parity").read().groupBy().sum("n_served").first()[0]
        == 700
    )
