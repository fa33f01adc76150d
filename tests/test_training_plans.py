"""Tests for training queries using held-out metrics. Models use fewer trees than the default to save time."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from scoreloom.jobs.workspace import Workspace
from scoreloom.models.fitting import (
    FittedModel,
    default_candidates,
    gradient_boosting,
    random_forest,
)
from scoreloom.models.registry import CHAMPION
from scoreloom.plans import feature_store_sql, serving_sql, training
from scoreloom.plans import shared_sql as sql
from scoreloom.sources.folders import Folder
from tests import odd_tables
from tests.comparing import assert_same_table, run_sql

NUM_TREES = 15


def compute_held_out_metrics(pdf: pd.DataFrame) -> tuple[float, float]:
    """Return ROC AUC (computed by pairwise comparison) and accuracy on the held-out rows."""
    assert pdf.is_test.sum() == math.ceil(len(pdf) / 5)
    assert (
        pdf.probability.between(0, 1).all()
        and (pdf.prediction == (pdf.probability > 0.5)).all()
    )
    held_out = pdf[pdf.is_test]
    pos_scores, neg_scores = (
        held_out.probability[held_out.approved == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    return auc, (held_out.prediction == held_out.approved).mean()


@pytest.mark.parametrize(
    ("plan", "estimator"),
    [
        (training.train_random_forest, random_forest),
        (training.train_gradient_boosting, gradient_boosting),
    ],
)
def test_model_meets_held_out_metric_thresholds(spark, sample_dir, plan, estimator):
    scored = plan(spark, sample_dir, estimator=estimator(NUM_TREES)).toArrow()
    trainable_sql = f"SELECT application_id, approved FROM {sql.TRAINABLE_APPLICATIONS}"
    assert_same_table(scored.select([0, 1]), run_sql(trainable_sql, sample_dir))
    auc, accuracy = compute_held_out_metrics(scored.to_pandas())
    assert auc >= 0.85 and accuracy >= 0.76


def test_held_out_rows_and_gender_do_not_leak_into_training(spark, odd_dir, tmp_path):
    original_df = training.train_random_forest(
        spark, odd_dir, estimator=random_forest(3)
    )
    held_out_ids = {
        row.application_id for row in original_df.where("is_test").collect()
    }
    tables = odd_tables.build_tables()
    for row in tables["loan_applications"]:
        row["gender"] = None if row["gender"] is None else "the same for all"
        if row["application_id"] in held_out_ids:
            row |= {"credit_score": 400, "annual_income": 1.0}
    modified_df = training.train_random_forest(
        spark, odd_tables.write(tmp_path, tables), estimator=random_forest(3)
    )
    assert_same_table(
        modified_df.where("NOT is_test"), original_df.where("NOT is_test")
    )


def test_training_from_history_uses_point_in_time_features(spark, sample_dir):
    scored = training.train_point_in_time(
        spark, sample_dir, estimator=gradient_boosting(NUM_TREES)
    ).toArrow()
    expected_sql = f"""SELECT application_id, feature_row_id, approved
        FROM {sql.derived(f"({feature_store_sql.POINT_IN_TIME_JOIN})")} WHERE approved IN (0, 1) AND {sql.IS_SCORABLE}"""
    assert_same_table(scored.select([0, 1, 2]), run_sql(expected_sql, sample_dir))
    pdf = scored.to_pandas()
    assert (
        compute_held_out_metrics(pdf)[0] >= 0.80
        and pdf.groupby("feature_row_id").probability.nunique().max() == 1
    )


def test_loss_curve_ends_at_full_model_log_loss(spark, odd_dir):
    curve = training.boosting_loss_curve(spark, odd_dir, gradient_boosting(6)).collect()
    pdf = (
        training.train_gradient_boosting(spark, odd_dir, estimator=gradient_boosting(6))
        .toArrow()
        .to_pandas()
    )
    losses = (-np.log(abs(1 - pdf.approved - pdf.probability))).groupby(pdf.is_test)
    assert [point.round_no for point in curve] == [1, 2, 3, 4, 5, 6]
    assert curve[-1][1:5] == pytest.approx((*losses.size(), *losses.mean()))
    assert all(
        curr.train_loss < prev.train_loss for prev, curr in itertools.pairwise(curve)
    )
    assert [point for point in curve if point.is_best] == [
        min(curve, key=lambda point: point.test_loss)
    ]


def test_best_candidate_is_logged_saved_and_registered(spark, sample_dir, folder):
    results = training.train_and_register(
        spark, sample_dir, folder.path, default_candidates(NUM_TREES)
    )
    runner_up, champion = sorted(results.collect(), key=lambda row: row.roc_auc)
    assert [(row.is_champion, row.model_version) for row in (runner_up, champion)] == [
        (False, None),
        (True, 11),
    ]

    workspace = Workspace(folder)
    runs = {
        run.run_name: run
        for run in workspace.runs.read().where("cycle_id = 121").collect()
    }
    for row in (runner_up, champion):
        assert (
            row.tp + row.fp + row.tn + row.fn
            == row.test_rows
            == math.ceil((row.training_rows + row.test_rows) / 5)
        )
        assert (
            row.roc_auc >= 0.85
            and row.accuracy == (row.tp + row.tn) / row.test_rows >= 0.76
        )
        params = dict(runs[row.candidate].params)
        metrics = dict(runs[row.candidate].metrics)
        assert (params["training_rows"], metrics["roc_auc"]) == (
            str(row.training_rows),
            row.roc_auc,
        )
        saved_model = FittedModel.load(Folder(spark, params["model_path"]))
        assert saved_model.inputs.bucket_order == ("excellent", "fair", "good", "poor")
    version = workspace.registry.versions.read().where("model_version = 11").first()
    assert (version.source_run_id, version.promoted_by) == (
        runs[champion.candidate].run_id,
        "training_job",
    )
    assert (workspace.registry.resolve(CHAMPION), workspace.serving_version()) == (
        11,
        9,
    )


def test_published_model_reproduces_fitted_model_scores(spark, sample_dir):
    pdf = (
        training.publish_model(
            spark, sample_dir, estimator=gradient_boosting(NUM_TREES)
        )
        .toArrow()
        .to_pandas()
    )
    predictions_pdf = run_sql(serving_sql.PREDICT_TABLE, sample_dir).to_pandas()
    previous_scores = predictions_pdf.set_index("application_id").probability.dropna()
    assert sorted(pdf.application_id) == sorted(previous_scores.index)
    assert set(zip(pdf.model_version, pdf.previous_champion)) == {(11, 9)}
    assert (pdf.probability_fitted - pdf.probability_loaded).abs().max() <= 1e-12
    assert (
        pdf.set_index("application_id").probability_loaded.corr(previous_scores) >= 0.85
    )


def test_custom_candidates_reproduce_reported_auc_and_best_is_registered(
    spark, sample_dir
):
    pdf = training.train_custom_candidates(spark, sample_dir).toArrow().to_pandas()
    tree_pdf, regression_pdf = (
        group.assign(prediction=group.probability > 0.5)
        for _, group in pdf.groupby("candidate")
    )
    for group, min_auc in ((tree_pdf, 0.80), (regression_pdf, 0.85)):
        assert (
            compute_held_out_metrics(group)[0] == pytest.approx(group.roc_auc.iloc[0])
            and group.roc_auc.min() >= min_auc
        )
    assert tree_pdf.probability.nunique() <= 32 and tree_pdf.model_version.isna().all()
    assert regression_pdf.is_champion.all() and set(regression_pdf.model_version) == {
        11
    }


def test_trains_one_model_per_segment_alongside_general_model(spark, sample_dir):
    scored = training.train_named_models(
        spark, sample_dir, candidates=default_candidates(trees=8)
    )
    model_metadata = (
        scored.select("model_name", "model_version", "owner", "n_runs")
        .distinct()
        .collect()
    )
    n_runs = run_sql("SELECT run_id FROM training_runs", sample_dir).num_rows
    expected = [
        ("general", 9, None, n_runs),
        ("large_loans", 1, "underwriting", 2),
        ("small_loans", 1, "retail", 2),
    ]
    assert sorted(model_metadata) == expected
    general_df = scored.where("model_name = 'general'").select(
        "application_id", "probability"
    )
    expected_sql = f"SELECT application_id, probability FROM ({serving_sql.PREDICT_TABLE}) WHERE scorable"
    assert_same_table(general_df, run_sql(expected_sql, sample_dir))
    pivot_pdf = (
        scored.toArrow()
        .to_pandas()
        .pivot(index="application_id", columns="model_name", values="probability")
    )
    assert (
        pivot_pdf.count(axis=1) == 2
    ).all() and pivot_pdf.corr().general.min() >= 0.85


def test_tuning_refits_best_cross_validated_hyperparameters(spark, sample_dir, folder):
    param_grid = [
        ("random_forest", 1, 1),
        ("random_forest", 10, 6),
        ("gradient_boosting", 2, 1),
    ]
    pdf = (
        training.tune_and_register(spark, sample_dir, folder.path, param_grid)
        .toArrow()
        .to_pandas()
    )
    assert (
        len(pdf) == 9
        and np.ptp(pdf.fold_rows) <= 1
        and pdf.fold_rows.sum() == 3 * pdf.training_rows[0]
    )
    assert list(pdf.mean_auc) == pytest.approx(
        list(pdf.groupby("n_trees").fold_auc.transform("mean"))
    )
    for best_mask in (pdf.is_best, pdf.test_auc >= 0.85, pdf.model_version == 11):
        assert list(best_mask) == list(pdf.n_trees == 10)
    workspace = Workspace(folder)
    assert (
        len(
            {
                node["tree_no"]
                for node in workspace.registry.load(
                    workspace.registry.require(CHAMPION)
                ).nodes
            }
        )
        == 10
    )
    assert (
        workspace.runs.read()
        .where(f"cycle_id = {workspace.runs.next_cycle_id() - 1}")
        .count()
        == 4
    )
