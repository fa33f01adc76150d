"""Tests for cleaning, loading and serving on small synthetic datasets with hand-checked expected results."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from scoreloom import loans
from scoreloom.jobs import prepare, serve, train
from scoreloom.jobs.workspace import Workspace
from scoreloom.models.ensemble import TreeEnsemble
from scoreloom.operators.encoding import fit_ordinal_encoder
from scoreloom.operators.sampling import stratified_sample, with_folds
from scoreloom.plans import fairness, serving
from scoreloom.sources.csv_files import write_csv
from scoreloom.sources.schemas import records_to_dataframe
from scoreloom.tables import SCHEMAS, Tables
from tests import odd_tables
from tests.comparing import assert_same_rows, assert_same_table, make_df

NOW = datetime(2025, 2, 1)
PROFILE = dict(
    zip(loans.PROFILE_FIELDS, (30, "Female", 50_000.0, 700, 15_000.0, 5, 0.3, 0))
)


def test_prepare_drops_incomplete_records_and_out_of_range_ages(spark, folder):
    applicants = [
        (30, "NA"),
        (30, ""),
        (30, "null"),
        (30, "M"),
        (17, "M"),
        (18, "M"),
        (100, "M"),
        (101, "M"),
    ]
    lines = [
        {
            "line_id": line_no,
            "line_no": line_no,
            "raw_line": f"1,{age},{gender},1,600,3,1,0.1,0,1",
        }
        for line_no, (age, gender) in enumerate(applicants, start=2)
    ]
    records_df = prepare.parse_delivery_records(
        records_to_dataframe(spark, lines, SCHEMAS["application_lines"])
    )
    for _ in range(2):
        features_df = prepare.prepare(records_df, folder / "features", NOW)
    actual = features_df.select(
        "age", loans.INCOME_TO_LOAN_COL, loans.CREDIT_BUCKET_COL, loans.EVENT_TIME_COL
    ).collect()
    assert sorted(actual) == [(age, 0.333, "fair", NOW) for age in (18, 30, 100)]
    assert prepare.summarize_feature_table(folder / "features") == {
        "rows": 3,
        "columns": dict(features_df.dtypes),
    }


def test_training_bucket_order_matches_fitted_ordinal_encoder(spark):
    encoder = fit_ordinal_encoder(
        make_df(
            spark, [(bucket,) for bucket in loans.CREDIT_BUCKET_LABELS], "bucket string"
        ),
        ["bucket"],
    )
    order = tuple(row.category for row in encoder.orderBy("code").collect())
    assert (
        order
        == loans.MODEL_INPUTS.bucket_order
        == ("excellent", "fair", "good", "poor")
    )


def test_upsert_breaks_ties_by_highest_row_id_and_ignores_stale_rows(spark, folder):
    store = Workspace(folder).store

    def upsert(*rows):
        history = [
            {
                **PROFILE,
                "applicant_id": 1,
                "feature_row_id": row_id,
                "event_timestamp": datetime(2025, 1, day),
                "age": row_id,
            }
            for row_id, day in rows
        ]
        merged_df = store.load(
            records_to_dataframe(spark, history, SCHEMAS["feature_history"]),
            "feature_row_id",
            NOW,
            datetime.min,
        )
        return merged_df.first().action, store.read().first().age

    assert upsert((21, 10), (22, 10)) == ("inserted", 22)
    assert upsert((23, 9)) == ("kept", 22)
    assert upsert((20, 10)) == ("updated", 20)


def test_serve_returns_status_per_request(spark, folder):
    overrides = [
        {"applicant_id": 1},
        {"applicant_id": 2, "annual_income": None},
        {"applicant_id": 3, "loan_amount": 0.0},
    ]
    features_df = records_to_dataframe(
        spark,
        [{**PROFILE, "event_timestamp": NOW, **row} for row in overrides],
        SCHEMAS["online_features"],
    )
    bodies = [
        f'{{"applicant_id": {applicant_id}}}'
        for applicant_id in (1, '"1"', 99, 2, 3, "one")
    ]
    requests = [
        {"request_id": request_id, "requested_at": NOW, "body": body}
        for request_id, body in enumerate(bodies)
    ]
    registry = Workspace(folder).registry
    leaf = {"tree_no": 0, "node_no": 0, "feature": None, "leaf_value": 0.50004}
    registry.publish(
        TreeEnsemble("random_forest", loans.MODEL_INPUTS, 0.0, [leaf]), "run", "test"
    )

    requests = records_to_dataframe(spark, requests, SCHEMAS["prediction_requests"])
    responses_df = serve.serve(
        requests, lambda requested_df: features_df, registry, folder / "out"
    )
    assert [row[1:] for row in sorted(responses_df.collect())] == [
        (1, "ok", True, 0.5, "1"),
        (1, "ok", True, 0.5, "1"),
        (99, "not_found", None, None, None),
        (2, "not_found", None, None, None),
        (3, "unscorable", None, None, None),
        (None, "invalid", None, None, None),
    ]


def test_split_and_snapshot_are_independent_of_raw_file_count(spark, odd_dir, folder):
    records_df = (
        Tables(spark, odd_dir)
        .read("loan_applications")
        .select(*loans.RAW_RECORD_SCHEMA.names)
    )
    splits, snapshots = [], []
    for n_files in (1, 5):
        run_dir = folder / str(n_files)
        write_csv(records_df.union(records_df).repartition(n_files), run_dir / "raw")
        features_df = prepare.prepare(
            prepare.read_ingested_records(run_dir / "raw"), run_dir / "features", NOW
        )
        splits.append(train.split(features_df, prepare.LINE_ID))
        snapshots.append(
            Workspace(run_dir).store.load(features_df, prepare.LINE_ID, NOW)
        )
    assert (
        features_df.select(prepare.LINE_ID).distinct().count()
        == features_df.count()
        > 500
    )
    assert_same_table(*splits)
    assert_same_table(*snapshots)


@pytest.mark.parametrize("n_rows", [2, 23])
def test_folds_are_balanced_and_samples_are_stratified(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id", "int(id % 3 = 0) AS label")
    fold_rows = with_folds(df, "id", "label", 4, seed=1).collect()
    for labels in ({0}, {1}, {0, 1}):
        sizes = [
            sum(row.fold_no == fold and row.label in labels for row in fold_rows)
            for fold in (1, 2, 3, 4)
        ]
        assert max(sizes) - min(sizes) <= 1
    assert sum(sizes) == n_rows
    sampled_labels = sorted(
        row.label for row in stratified_sample(df, "id", "label", 6, seed=1).collect()
    )
    assert sampled_labels == ([0, 1] if n_rows == 2 else [0, 0, 0, 0, 1, 1])


def test_rollback_skips_superseded_alias_change_and_is_idempotent(
    spark, folder, tmp_path_factory
):
    def make_model_version(version: int, probability: float) -> dict:
        leaf = {"tree_no": 0, "node_no": 0, "leaf_value": probability}
        return {
            "model_version": version,
            "model_type": "random_forest",
            "bucket_order": loans.CREDIT_BUCKET_LABELS,
            "nodes": [leaf],
        }

    alias_changes = [
        (1, "champion", 1, datetime(2024, 1, 1)),
        (2, "champion", 2, NOW),
        (3, "champion", 3, NOW),
    ]
    tables = {
        "model_versions": [
            make_model_version(1, 0.25),
            make_model_version(2, 0.5),
            make_model_version(3, 0.75),
        ],
        "alias_changes": [
            dict(zip(SCHEMAS["alias_changes"].names, change))
            for change in alias_changes
        ],
        "online_features": [{**PROFILE, "applicant_id": 1, "event_timestamp": NOW}],
        "prediction_requests": [
            {"request_id": key, "body": f'{{"applicant_id": {key}}}'}
            for key in (1, 1, 2)
        ],
    }
    data_dir = odd_tables.write(tmp_path_factory.mktemp("tables"), tables)
    for _ in range(2):
        responses = sorted(
            serving.rollback_release(spark, data_dir, folder.path).collect()
        )
        assert responses == [
            (1, 1, "ok", 3, 1, True, False, 0.75, 0.25, True),
            (2, 2, "not_found", 3, 1, *[None] * 5),
        ]
    assert Workspace(folder).registry.moves.read().count() == 4

    del tables["alias_changes"][0]
    single_release_dir = odd_tables.write(tmp_path_factory.mktemp("tables"), tables)
    assert min(serving.rollback_release(spark, single_release_dir).collect()) == (
        1,
        1,
        "ok",
        3,
        3,
        True,
        True,
        0.75,
        0.75,
        False,
    )


def test_equalized_odds_lowers_better_performing_group_to_common_rates(spark, tmp_path):
    # Group a is ranked perfectly. With no false positives, group b only reaches a true positive rate of 0.5.
    cases = [
        ("a", 1, 0.75),
        ("a", 0, 0.25),
        ("b", 1, 0.75),
        ("b", 1, 0.25),
        ("b", 0, 0.25),
        ("b", 0, 0.25),
    ]
    scores = [
        {
            "candidate": "c",
            "gender": gender,
            "approved": label,
            "score": score,
            "is_test": is_test,
        }
        for gender, label, score in cases
        for is_test in (False, True)
    ]
    no_rule_row = {
        "candidate": "c",
        "gender": "d",
        "approved": 1,
        "score": 0.9,
        "is_test": False,
    }
    data_dir = odd_tables.write(
        tmp_path,
        {"candidate_scores": [*scores, no_rule_row, no_rule_row | {"score": math.nan}]},
    )
    expected = [
        ("c", "a", 0.5, 0.5, 1.0, 0.5, 2, 0.5, 0.0, 0.75, 0.0),
        ("c", "b", 0.5, 0.5, 1.0, 0.0, 4, 0.5, 0.0, 0.75, 0.0),
        ("c", "d", None, None, None, None, 0, None, None, None, 0.0),
    ]
    assert_same_rows(fairness.equalized_odds_apply(spark, data_dir).collect(), expected)
