"""Tests for the training queries on the packed-row path used for large tables. The models have very few trees."""

from __future__ import annotations

import pytest
from scoreloom.models import fitting
from scoreloom.plans import training

pytestmark = pytest.mark.usefixtures("no_row_caches")


def test_tuning_fits_every_fold_and_registers_best_model(packing, odd_dir):
    param_grid = [
        ("random_forest", 3, 1),
        ("random_forest", 3, 2),
        ("gradient_boosting", 2, 2),
    ]
    rows = training.tune_and_register(
        packing, odd_dir, settings=param_grid, folds=2
    ).collect()
    assert (
        len(rows) == 6
        and sum(row.fold_rows for row in rows) == 3 * rows[0].training_rows
    )
    best = max(rows, key=lambda row: row.mean_auc)
    assert best.is_best and best.model_version == 5 and best.test_auc > 0.6


def test_training_evaluates_both_candidates_and_registers_only_best(packing, odd_dir):
    results = training.train_and_register(
        packing, odd_dir, candidates=fitting.default_candidates(trees=2)
    ).collect()
    worst, best = sorted(results, key=lambda row: row.roc_auc)
    assert (worst.model_version, best.model_version) == (
        None,
        5,
    ) and worst.roc_auc > 0.6


def test_random_forest_meets_holdout_accuracy_threshold(packing, sample_dir):
    scored_df = training.train_random_forest(
        packing, sample_dir, estimator=fitting.random_forest(15)
    )
    assert (
        scored_df.filter("is_test")
        .selectExpr("avg(int(prediction = approved))")
        .first()[0]
        >= 0.76
    )


def test_training_loss_decreases_with_each_tree(packing, odd_dir):
    curve = training.boosting_loss_curve(
        packing, odd_dir, fitting.gradient_boosting(7)
    ).collect()
    assert len(curve) == 7 and all(
        curr.train_loss < prev.train_loss for prev, curr in zip(curve, curve[1:])
    )


def test_published_model_scores_match_fitted_model(packing, odd_dir):
    scored_df = training.publish_model(
        packing, odd_dir, estimator=fitting.gradient_boosting(2)
    )
    max_diff, score_stddev = scored_df.selectExpr(
        "max(abs(probability_fitted - probability_loaded))",
        "stddev(probability_loaded)",
    ).first()
    assert max_diff <= 1e-12 and score_stddev > 0.1
