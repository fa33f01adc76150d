"""Tests for randomized and approximate queries against their statistical properties and error bounds."""

from __future__ import annotations

import csv
import json
import math
from collections import defaultdict
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from scoreloom import loans
from scoreloom.jobs.ingest import generate_synthetic_applications
from scoreloom.jobs.train import split
from scoreloom.jobs.workspace import Workspace
from scoreloom.operators.drift import drift_report
from scoreloom.operators.sampling import sample_exact
from scoreloom.operators.synthesis import shift_columns
from scoreloom.plans import (
    drift,
    drift_sql,
    evaluation,
    fairness,
    fairness_sql,
    preparation,
    scorecards,
    serving,
    serving_sql,
    steps,
)
from scoreloom.plans import shared_sql as sql
from scoreloom.tables import Tables
from tests.comparing import assert_same_rows, assert_same_table, run_sql, fetch_sql_rows


@pytest.fixture(
    params=[("spark", "sample_dir"), ("sliced", "odd_dir")], ids=["sample", "odd"]
)
def setting(request):
    return tuple(map(request.getfixturevalue, request.param))


def run_sql_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def read_csv_records(csv_dir: str) -> list[dict]:
    records = []
    for path in Path(csv_dir).glob("*.csv"):
        with path.open(newline="") as file:
            records += csv.DictReader(file)
    return records


def test_stratified_split_has_exact_sizes_and_no_id_order_bias(setting):
    split_pdf = (
        preparation.stratified_split(*setting)
        .toArrow()
        .to_pandas()
        .sort_values("application_id")
    )
    n = fetch_sql_rows(
        "SELECT count(approved) AS n FROM loan_applications", setting[1]
    )[0]["n"]
    assert len(
        split_pdf
    ) == split_pdf.application_id.nunique() == n and split_pdf.is_test.sum() == math.ceil(
        n / 5
    )
    is_test_by_label = split_pdf.groupby("approved").is_test
    assert (
        abs(is_test_by_label.sum() - is_test_by_label.size() * math.ceil(n / 5) / n) < 1
    ).all()
    assert abs(split_pdf.is_test[: n // 2].mean() - 0.2) <= 2 / math.sqrt(n)


def test_sample_exact_draws_unmodified_rows_uniformly(spark, sample_dir):
    sample = preparation.sample_exact(spark, sample_dir).toArrow()
    ids = sample["application_id"].to_pylist()
    assert len(ids) == 1500
    assert_same_table(
        sample,
        run_sql(
            f"SELECT * FROM loan_applications WHERE application_id IN {ids}", sample_dir
        ),
    )
    quartile_sql = "SELECT application_id, ntile(4) OVER (ORDER BY application_id) AS quarter FROM loan_applications"
    sampled_pdf = (
        run_sql_to_pandas(quartile_sql, sample_dir).set_index("application_id").loc[ids]
    )
    assert sampled_pdf.quarter.value_counts().between(300, 450).all()


def test_approx_quantile_cutoff_is_within_rank_error(setting):
    labeled_pdf = scorecards.quantile_label_approx(*setting).toArrow().to_pandas()
    (cutoff,), n = labeled_pdf.cutoff.unique(), len(labeled_pdf)
    assert (labeled_pdf.score < cutoff).sum() <= 0.421 * n + 1 and (
        labeled_pdf.score <= cutoff
    ).sum() >= 0.419 * n - 1
    assert (labeled_pdf.label == (labeled_pdf.score > cutoff)).all()


def test_synthetic_table_matches_specified_distributions(spark, sliced, sample_dir):
    table = scorecards.synthesize_table(spark, sample_dir).toArrow()
    assert_same_table(scorecards.synthesize_table(sliced, sample_dir), table)
    pdf = table.to_pandas()
    n, tolerance = len(pdf), 2.5 / math.sqrt(len(pdf))
    assert sorted(pdf.applicant_id) == list(range(1, n + 1)) and pdf.notna().all(
        axis=None
    )
    expected_cdfs = {
        "age": lambda x: (x - 20) / 44,
        "employment_years": lambda x: (x + 1) / 35,
        "gender": {"Female": 0.45}.get,
        "previous_defaults": {0: 0.82, 1: 0.96}.get,
        "approved": {0: 0.42}.get,
        "annual_income": NormalDist(58000, 22000).cdf,
        "credit_score": NormalDist(679.5, 65).cdf,
        "loan_amount": NormalDist(18000, 9000).cdf,
        "debt_to_income": NormalDist(0.3195, 0.12).cdf,
    }
    for column, expected_cdf in expected_cdfs.items():
        empirical_cdf = (
            pdf[column].value_counts(normalize=True).sort_index().cumsum().iloc[:-1]
        )
        assert (
            max(
                abs(prob - expected_cdf(value)) for value, prob in empirical_cdf.items()
            )
            <= tolerance
        ), column
    assert all(
        pdf[column].between(*bounds).all()
        for column, bounds in loans.VALUE_BOUNDS.items()
    )
    approval_rates = pdf.groupby("gender").approved.mean()
    assert approval_rates["Male"] - approval_rates["Female"] > 0.15


def test_downturn_causes_drift_only_in_shifted_columns(spark):
    baseline = loans.with_derived_features(generate_synthetic_applications(spark, 6000))
    current = shift_columns(
        sample_exact(baseline, loans.APPLICANT_ID_COL, 1500, 7),
        loans.DOWNTURN_SHIFTS,
        loans.APPLICANT_ID_COL,
        7,
    )
    report = drift_report(baseline, current, loans.MONITORED_COLS).collect()
    assert {row.column_name for row in report if row.drifted} == set(
        loans.DOWNTURN_SHIFTS
    )


def test_perturb_columns_adds_scaled_noise_and_preserves_nulls(setting):
    def sort_by_id(table):
        return table.sort_by("application_id")

    after = sort_by_id(scorecards.perturb_columns(*setting).toArrow())
    before = sort_by_id(run_sql("SELECT * FROM loan_applications", setting[1]))
    np.testing.assert_array_equal(after["loan_amount"], before["loan_amount"])
    for column, shift in loans.DOWNTURN_SHIFTS.items():
        assert after[column].is_null() == before[column].is_null()
        actual = after[column].to_numpy()
        noiseless = before[column].to_numpy() * shift.scale + shift.offset
        is_deterministic = ~np.isfinite(noiseless) | (shift.noise == 0)
        np.testing.assert_array_equal(
            actual[is_deterministic],
            noiseless[is_deterministic].clip(shift.low, shift.high),
        )
        if shift.noise:
            is_unclipped = (noiseless > shift.low + 5 * shift.noise) & (
                noiseless < shift.high - 5 * shift.noise
            )
            noise = (actual[is_unclipped] - noiseless[is_unclipped]) / shift.noise
            assert max(abs(noise.mean()), abs(noise.std() - 1)) <= 5 / math.sqrt(
                len(noise)
            )


def test_approx_auc_is_close_to_exact_auc(setting):
    exact_rows = fetch_sql_rows(
        f"SELECT * FROM {sql.evaluate_scores(sql.EVALUABLE_SCORES, 'candidate, is_test')}",
        setting[1],
    )
    actual = {row[:2]: row[2:] for row in evaluation.roc_auc_approx(*setting).collect()}
    assert len(actual) == len(exact_rows)
    for row in exact_rows:
        expected = (row["tp"] + row["fn"], row["fp"] + row["tn"], row["roc_auc"])
        assert actual[row["candidate"], row["is_test"]] == pytest.approx(
            expected, abs=0.002
        )


def test_approx_daily_drift_is_close_to_exact_drift(setting):
    daily_sql = drift_sql.compare_by_period(drift_sql.BASELINE, "day")
    exact_rows = fetch_sql_rows(
        f"SELECT period, column_name, m, scaled FROM {daily_sql} WHERE n > 0 AND m > 0",
        setting[1],
    )
    actual = {row[:2]: row for row in drift.daily_drift_approx(*setting).collect()}
    assert len(actual) == len(exact_rows)
    for row in exact_rows:
        estimate = actual[row["period"], row["column_name"]]
        assert estimate.n_current == row["m"] and estimate.drifted == (
            estimate.score >= 0.1
        )
        assert abs(estimate.score - row["scaled"]) <= 0.008 + 0.0025 * row["scaled"]


def test_approx_feature_profile_is_within_error_bounds(setting):
    history_sql = sql.derived(sql.once("feature_history"))
    values_sql = sql.unpivot_finite_values(
        history_sql, "date_trunc('month', event_timestamp)::DATE AS month,"
    )
    groups = dict(
        list(
            run_sql_to_pandas(f"SELECT * FROM {values_sql}", setting[1])
            .groupby(["month", "column_name"])
            .value
        )
    )
    profile = drift.feature_profile_approx(*setting).collect()
    assert len(profile) == len(groups)
    for row in profile:
        values = groups[row.month, row.column_name]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert abs(row.n_distinct - values.nunique()) <= max(2, 0.05 * values.nunique())
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_response_encoding_round_trips(setting):
    expected_sql = f"""SELECT score_id, applicant_id, {sql.DECISION_COLUMNS}, candidate AS model_version
        FROM (SELECT *, score AS probability FROM candidate_scores)
        WHERE isfinite(score) AND applicant_id IS NOT NULL"""
    expected = {
        row.pop("score_id"): row for row in fetch_sql_rows(expected_sql, setting[1])
    }
    encoded = serving.response_encoding(*setting).collect()
    assert {row.score_id: json.loads(row.response) for row in encoded} == expected
    assert all(
        "\n" not in row.response
        and row[1:4] == tuple(expected[row.score_id].values())[:3]
        for row in encoded
    )


def test_score_json_requests_returns_expected_responses(setting):
    expected_by_id = {
        row.pop("request_id"): row
        for row in fetch_sql_rows(serving_sql.SERVE_PREDICTIONS, setting[1])
    }
    for row in steps.score_json_requests(*setting).collect():
        expected = expected_by_id.pop(row.request_id)
        assert row.status == expected.pop("status")
        assert json.loads(row.response or "null") == (
            expected if row.status == "ok" else None
        )
    assert not expected_by_id


def test_fair_thresholds_are_applied_with_unbiased_randomization(setting):
    expected_sql = """SELECT score_id, candidate, coalesce(gender IN ('Male', 'Female'), false) AS has_rule,
        CASE WHEN gender = 'Female' THEN ((score > 0.55e0)::INT + (score > 0.45e0)::INT) / 2
             ELSE (score > 0.5)::INT END AS approve_chance FROM candidate_scores WHERE isfinite(score)"""
    decisions = fairness.fair_thresholds_apply(*setting).toArrow()
    assert_same_table(
        decisions.drop_columns("prediction"), run_sql(expected_sql, setting[1])
    )
    for (_, probability), predictions in (
        decisions.to_pandas().groupby(["candidate", "approve_chance"]).prediction
    ):
        assert abs(predictions.mean() - probability) <= (
            2.5 / math.sqrt(len(predictions)) if probability == 0.5 else 0
        )


def build_champion_scores_sql(is_test_expr: str) -> str:
    """Build a CTE that shadows candidate_scores with the champion's scores for trainable applications."""
    scores_sql = sql.probabilities(
        sql.TRAINABLE_APPLICATIONS, "application_id", f"model_version = {sql.CHAMPION}"
    )
    return f"""WITH candidate_scores AS MATERIALIZED (
        SELECT 'champion' AS candidate, {is_test_expr} AS is_test, gender, approved, probability AS score
        FROM {scores_sql} JOIN loan_applications USING (application_id))"""


def test_mitigated_serving_applies_fitted_rules_consistently_per_applicant(
    setting, folder
):
    scores_sql = sql.probabilities(
        sql.derived("online_features"),
        "applicant_id",
        f"model_version = {sql.CHAMPION}",
    )
    expected_sql = f"""{build_champion_scores_sql("false")}
        SELECT request_id, applicant_id, gender, probability,
            coalesce(p0 * (probability > t0)::INT + (1 - p0) * (probability > t1)::INT, (probability > 0.5)::INT)
                AS approve_chance
        FROM {sql.DECODED_REQUESTS} JOIN {scores_sql} USING (applicant_id) JOIN online_features USING (applicant_id)
        LEFT JOIN ({fairness_sql.FAIR_THRESHOLDS_FIT}) USING (gender)"""
    responses = fairness.serve_mitigated(*setting, folder.path).toArrow()
    assert_same_table(
        responses.drop_columns("approved"), run_sql(expected_sql, setting[1])
    )

    applicants = responses.to_pandas().drop_duplicates(["applicant_id", "approved"])
    is_random = applicants.approve_chance.between(0, 1, inclusive="neither")
    assert (
        applicants.applicant_id.is_unique
        and (applicants.approved == applicants.approve_chance)[~is_random].all()
    )
    assert abs(
        (applicants.approved - applicants.approve_chance).sum()
    ) <= 2.5 * math.sqrt(is_random.sum())
    (rules_path,) = Path(folder.path, "fairness_rules").iterdir()
    assert (
        rules_path.name
        == f"version-{pd.read_parquet(rules_path).model_version.unique().item()}"
    )


def test_bias_audit_reports_held_out_metrics_and_logs_run(setting, folder):
    session, data_dir = setting
    rows_by_stage = defaultdict(list)
    for row in fairness.bias_audit(session, data_dir, folder.path).collect():
        rows_by_stage[row.stage].append(row)

    split_df = split(
        loans.filter_trainable(Tables(session, data_dir).read("loan_applications")),
        "application_id",
    )
    held_out_ids = [row.application_id for row in split_df.where("is_test").collect()]
    scores_cte = build_champion_scores_sql(f"application_id IN {held_out_ids}")
    expected = run_sql(
        f"{scores_cte} {fairness_sql.METRICS_BY_GROUP}", data_dir
    ).drop_columns("candidate")
    metrics_before = [
        (row.gender, *row[3:8]) for row in rows_by_stage["before"] if row.n_test
    ]
    assert_same_rows(metrics_before, zip(*expected.to_pydict().values()))
    assert sum(row.n_rows for row in rows_by_stage["after"]) == split_df.count()

    target_rate = fetch_sql_rows(
        f"{scores_cte} SELECT * FROM ({fairness_sql.FAIR_THRESHOLDS_FIT})", data_dir
    )[0]["target_rate"]
    for row in rows_by_stage["after"]:
        assert row.n_test < 100 or abs(
            row.selection_rate - target_rate
        ) <= 2.5 / math.sqrt(row.n_test)
    n_correct = {
        stage: sum(row.accuracy * row.n_test for row in rows if row.n_test)
        for stage, rows in rows_by_stage.items()
    }
    assert len(held_out_ids) < 500 or n_correct["before"] - n_correct[
        "after"
    ] <= 0.05 * len(held_out_ids)

    run = Workspace(folder).runs.read().orderBy("cycle_id", ascending=False).first()
    metrics = dict(run.metrics)
    params = dict(run.params)
    assert (
        run.run_name == "bias_audit"
        and metrics["bias_flagged"] == rows_by_stage["before"][0].bias_flagged
    )
    for stage, rows in rows_by_stage.items():
        assert metrics[f"demographic_parity_diff_{stage}"] == rows[0].parity_diff
        csv_records = read_csv_records(params[f"report_{stage}"].removeprefix("file:"))
        assert sorted(entry["gender"] for entry in csv_records) == sorted(
            row.gender for row in rows
        )


def test_rejected_input_is_quarantined(spark, odd_dir, folder):
    lines = preparation.application_csv_scan(spark, odd_dir, (folder / "lines").path)
    quarantined = (folder / "lines" / "quarantine").read()
    assert quarantined.columns == ["line_id", "file_name", "line_no", "raw_line"]
    assert_same_table(
        quarantined.select("line_id"), lines.where("malformed").select("line_id")
    )

    invalid = serving.request_validation(
        spark, odd_dir, (folder / "requests").path
    ).where("verdict != 'ok'")
    expected = (
        Tables(spark, odd_dir)
        .read_once("prediction_requests")
        .join(invalid.drop("applicant_id"), "request_id")
    )
    assert_same_table((folder / "requests" / "quarantine").read(), expected)

    inputs = preparation.model_input_table(spark, odd_dir, (folder / "inputs").path)
    rejected = (folder / "inputs" / "rejected").read().where("size(inputs) > 0")
    assert (
        inputs.count() + rejected.count()
        == Tables(spark, odd_dir).read_once("incoming_applications").count()
    )
