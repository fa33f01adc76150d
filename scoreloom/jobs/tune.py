"""Hyperparameter tuning with cross-validation, so the test set is used only once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from statistics import fmean
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.jobs import train
from scoreloom.jobs.journal import RetrainingCycle
from scoreloom.models.fitting import fit_models
from scoreloom.models.runs import Run
from scoreloom.operators.sampling import with_folds
from scoreloom.session import run_concurrently
from scoreloom.sources.scratch import materialize_to_scratch


def tune(
    applications: DataFrame,
    key: str,
    cycle: RetrainingCycle,
    estimators: Mapping[str, Estimator],
    n_folds: int = 3,
    max_training_rows: int | None = None,
) -> list[dict[str, Any]]:
    """Cross-validate the estimators on the training split, then refit, evaluate and register the best one.

    Returns one record per ``setting`` and ``fold_no``. The estimator with the highest mean ROC AUC is selected,
    with ties broken by input order. Only its records have a ``test_auc`` and a ``model_version``.
    Completed folds are skipped when an interrupted cycle resumes.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    train_df = train.split(loans.filter_trainable(applications), key).filter(
        "NOT is_test"
    )
    train_df = materialize_to_scratch(
        train_df.select(key, loans.LABEL_COL, *loans.MODEL_INPUTS.columns)
    )
    folds_df = with_folds(train_df, key, loans.LABEL_COL, n_folds, train.SPLIT_SEED)

    def evaluate_fold(fold_no: int) -> dict[str, dict[str, Any]]:
        in_fold = F.col("fold_no") == fold_no
        models = fit_models(
            folds_df.filter(~in_fold),
            key,
            loans.LABEL_COL,
            loans.MODEL_INPUTS,
            estimators,
            max_training_rows,
        )
        model_dir = cycle.folder / "folds" / str(fold_no)
        saved_models = {
            name: train.save_model(model, model_dir, name)
            for name, model in models.items()
        }
        return train.evaluate_candidates(folds_df.filter(in_fold), saved_models)

    fold_nos = range(1, n_folds + 1)
    stages = [
        partial(cycle.journal.once, f"fold-{fold_no}", partial(evaluate_fold, fold_no))
        for fold_no in fold_nos
    ]
    fold_metrics = run_concurrently(applications.sparkSession, stages)
    aucs = {
        name: [metrics.get(name, {}).get("roc_auc") for metrics in fold_metrics]
        for name in estimators
    }
    mean_aucs = {
        name: _mean_ignoring_nulls(fold_aucs) for name, fold_aucs in aucs.items()
    }
    runs = [
        Run(
            cycle.run_id(f"{name}-folds"),
            f"{name}_cross_validation",
            {**train.get_estimator_params(estimator), "folds": n_folds},
            {
                "mean_auc": mean_aucs[name],
                **{
                    f"fold_{fold_no}_auc": auc
                    for fold_no, auc in zip(fold_nos, aucs[name])
                },
            },
        )
        for name, estimator in estimators.items()
    ]
    cycle.workspace.runs.log(cycle.number, runs)

    best = max(estimators, key=lambda name: mean_aucs[name] or 0)
    (refit,) = train.train(
        applications,
        key,
        cycle,
        {best: estimators[best]},
        max_training_rows=max_training_rows,
    )
    return [
        {
            "setting": name,
            "fold_no": fold_no,
            "training_rows": refit["training_rows"],
            "test_rows": refit["test_rows"],
            "fold_rows": metrics.get(name, {}).get("n_rows", 0),
            "fold_auc": auc,
            "mean_auc": mean_aucs[name],
            "is_best": name == best,
            "test_auc": refit["roc_auc"] if name == best else None,
            "model_version": refit["model_version"] if name == best else None,
        }
        for name in estimators
        for fold_no, metrics, auc in zip(fold_nos, fold_metrics, aucs[name])
    ]


def _mean_ignoring_nulls(values: list[float | None]) -> float | None:
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None
