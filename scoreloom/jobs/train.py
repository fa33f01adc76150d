"""Train candidate models on a shared train/test split and register the best one."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.jobs.journal import RetrainingCycle
from scoreloom.models.fitting import (
    FittedModel,
    default_candidates,
    fit_models,
    load_model,
)
from scoreloom.models.registry import CHAMPION
from scoreloom.models.runs import Run
from scoreloom.models.scoring import stack_model_results
from scoreloom.operators.evaluation import evaluate
from scoreloom.operators.sampling import stratified_split
from scoreloom.operators.sizing import collect_at_most
from scoreloom.sources.folders import Folder

TEST_FRACTION = 0.2
SPLIT_SEED = 42
PROMOTED_BY = "training_job"

_LOGGED_METRICS = ("accuracy", "f1_score", "roc_auc")


def split(df: DataFrame, key: str) -> DataFrame:
    """Flag test rows with ``is_test``. The training and audit jobs share this stratified split."""
    return stratified_split(df, key, loans.LABEL_COL, TEST_FRACTION, SPLIT_SEED)


def fit_approval_model(df: DataFrame, key: str, estimator: Estimator) -> FittedModel:
    """Fit a single approval model on all input rows."""
    return fit_models(
        df, key, loans.LABEL_COL, loans.MODEL_INPUTS, {"model": estimator}
    )["model"]


def save_model(model: FittedModel, models_folder: Folder, name: str) -> Folder:
    """Save the model in a unique subfolder of ``models_folder`` to avoid overwriting earlier models."""
    folder = models_folder / f"{name}-{uuid.uuid4().hex[:12]}"
    model.save(folder)
    return folder


def train(
    applications: DataFrame,
    key: str,
    cycle: RetrainingCycle,
    candidates: Mapping[str, Estimator] | None = None,
    alias: str = CHAMPION,
    tags: Mapping[str, str] | None = None,
    max_training_rows: int | None = None,
) -> list[dict[str, Any]]:
    """Fit, evaluate, save and log the candidates, then register the one with the best test ROC AUC.

    A candidate is any MLlib classifier or pipeline that outputs probabilities. ``max_training_rows`` caps the
    training set; the full test set is still evaluated. Returns one record per candidate, with ``is_champion``
    and ``model_version`` set for the best one. Every step is idempotent, so a resumed cycle does not
    fit or register a model twice.
    """
    candidates, models_folder = (
        candidates or default_candidates(),
        cycle.folder / "models",
    )
    results = cycle.journal.once(
        "fit",
        lambda: _fit_and_evaluate(
            applications, key, models_folder, candidates, max_training_rows
        ),
    )
    runs = [
        Run(
            cycle.run_id(result["candidate"]),
            result["candidate"],
            result["params"],
            {name: result[name] for name in _LOGGED_METRICS},
        )
        for result in results
    ]
    cycle.workspace.runs.log(cycle.number, runs)

    champion = get_champion(results)
    model = load_model(Folder(cycle.folder.spark, champion["params"]["model_path"]))
    # Pin the serving version, because the alias is updated before the new model is audited.
    cycle.workspace.hold_serving()
    version = cycle.workspace.registry.publish(
        model, cycle.run_id(champion["candidate"]), PROMOTED_BY, alias, tags
    )
    return [
        {**result, "model_version": version if result is champion else None}
        for result in results
    ]


def get_champion(results: list[dict[str, Any]]) -> dict[str, Any]:
    """Return the champion's record from the training results."""
    return next(result for result in results if result["is_champion"])


def evaluate_candidates(
    df: DataFrame, saved_models: Mapping[str, Folder]
) -> dict[str, dict[str, Any]]:
    """Evaluate each candidate on labelled data, using the saved artifact that would be served."""
    score_specs = [
        {"candidate": F.lit(name), "probability": load_model(folder)}
        for name, folder in saved_models.items()
    ]
    metrics_df = evaluate(
        stack_model_results(df, [loans.LABEL_COL], score_specs),
        ["candidate"],
        "probability",
        loans.LABEL_COL,
    )
    return {
        row.candidate: row.asDict()
        for row in collect_at_most(metrics_df, len(saved_models), "candidates")
    }


def get_estimator_params(estimator: Estimator) -> dict[str, str]:
    """Return the estimator's parameters as strings for logging."""
    return {
        param.name: str(value) for param, value in estimator.extractParamMap().items()
    }


def _fit_and_evaluate(
    applications: DataFrame,
    key: str,
    models_folder: Folder,
    candidates: Mapping[str, Estimator],
    max_rows: int | None,
) -> list[dict[str, Any]]:
    split_df = split(loans.filter_trainable(applications), key)
    train_df = split_df.filter("NOT is_test")
    fitted_models = fit_models(
        train_df, key, loans.LABEL_COL, loans.MODEL_INPUTS, candidates, max_rows
    )
    saved_models = {
        name: save_model(model, models_folder, name)
        for name, model in fitted_models.items()
    }
    metrics = evaluate_candidates(split_df.filter("is_test"), saved_models)
    # The first candidate is chosen on a tie, or when AUC is undefined because the test set has only one class.
    champion_name = max(candidates, key=lambda name: metrics[name]["roc_auc"] or 0)

    n_training_rows = min(train_df.count(), max_rows or math.inf)
    return [
        {
            "training_rows": n_training_rows,
            "test_rows": metrics[name].pop("n_rows"),
            **metrics[name],
            "is_champion": name == champion_name,
            "params": {
                "model_type": name,
                **get_estimator_params(estimator),
                "feature_columns": list(loans.MODEL_INPUTS.columns),
                "training_rows": n_training_rows,
                "model_path": saved_models[name].uri(),
            },
        }
        for name, estimator in candidates.items()
    ]
