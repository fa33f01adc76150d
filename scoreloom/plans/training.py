"""Train, compare and publish loan approval models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.jobs import train
from scoreloom.jobs.journal import RetrainingCycle
from scoreloom.jobs.tune import tune
from scoreloom.jobs.workspace import Workspace
from scoreloom.models.ensemble import GRADIENT_BOOSTING, RANDOM_FOREST
from scoreloom.models.fitting import (
    TRAINING_SEED,
    gradient_boosting,
    random_forest,
    load_model,
)
from scoreloom.models.registry import CHAMPION, DEFAULT_MODEL
from scoreloom.models.runs import Run
from scoreloom.models.scoring import is_approved, stack_model_results
from scoreloom.operators.sizing import materialize_if_large
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    records_to_dataframe,
    record,
)
from scoreloom.sources.scratch import resolve_output_folder, materialize_to_scratch
from scoreloom.tables import MODEL_LOGS, Tables

KEY = "application_id"

CANDIDATE_RESULT = record(
    candidate=STRING,
    **dict.fromkeys(["training_rows", "test_rows", "tp", "fp", "tn", "fn"], BIGINT),
    **dict.fromkeys(["accuracy", "f1_score", "roc_auc"], DOUBLE),
    is_champion=BOOLEAN,
    model_version=BIGINT,
)
LOSS_POINT = record(
    round_no=INT,
    training_rows=BIGINT,
    test_rows=BIGINT,
    train_loss=DOUBLE,
    test_loss=DOUBLE,
    is_best=BOOLEAN,
)
FOLD_RESULT = record(
    model_type=STRING,
    **dict.fromkeys(["n_trees", "max_depth", "fold_no"], INT),
    **dict.fromkeys(["training_rows", "test_rows", "fold_rows"], BIGINT),
    **dict.fromkeys(["fold_auc", "mean_auc"], DOUBLE),
    is_best=BOOLEAN,
    test_auc=DOUBLE,
    model_version=BIGINT,
)

# Hyperparameter grid: (model type, number of trees, max depth).
TUNED_SETTINGS = (
    (RANDOM_FOREST, 200, 4),
    (RANDOM_FOREST, 200, 8),
    (GRADIENT_BOOSTING, 50, 3),
    (GRADIENT_BOOSTING, 150, 3),
)

# Segments with a dedicated model: name -> (application filter, model owner).
SEGMENTS = {
    "small_loans": ("loan_amount <= 18000", "retail"),
    "large_loans": ("loan_amount > 18000", "underwriting"),
}


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Fit a random forest on the training split, save it, and score all labeled applications."""
    split_df = train.split(_read_trainable_applications(spark, data_dir), KEY)
    return _fit_and_score(
        split_df, estimator or random_forest(), resolve_output_folder(spark, out_dir)
    )


def train_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Fit a gradient boosting model on the training split, save it, and score all labeled applications."""
    split_df = train.split(_read_trainable_applications(spark, data_dir), KEY)
    return _fit_and_score(
        split_df,
        estimator or gradient_boosting(),
        resolve_output_folder(spark, out_dir),
    )


def train_point_in_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Fit and save a gradient boosting model on features as of each application's time, to avoid data leakage."""
    tables = Tables(spark, data_dir)
    row_id_col = "feature_row_id"
    labeled_df = tables.read("loan_applications").filter("approved IN (0, 1)")
    features_df = loans.LOAN_FEATURES.historical_features(
        labeled_df.select(KEY, loans.APPLICANT_ID_COL, "applied_at", loans.LABEL_COL),
        "applied_at",
        tables.read("feature_history"),
        row_id_col,
        loans.MODEL_INPUTS.columns,
    )
    split_df = train.split(
        materialize_to_scratch(features_df.filter(loans.MODEL_INPUTS.scorable())), KEY
    )
    return _fit_and_score(
        split_df,
        estimator or gradient_boosting(),
        resolve_output_folder(spark, out_dir),
        row_id_col,
    )


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, estimator: Estimator | None = None
) -> DataFrame:
    """Compute training and test log loss after each boosting round to find the best number of trees."""
    split_df = train.split(_read_trainable_applications(spark, data_dir), KEY)
    train_df = split_df.filter("NOT is_test")
    test_df = split_df.filter("is_test")
    model = train.fit_approval_model(train_df, KEY, estimator or gradient_boosting())
    train_losses, test_losses = (
        model.losses_by_tree(df, loans.LABEL_COL) for df in (train_df, test_df)
    )
    row_counts = {"training_rows": train_df.count(), "test_rows": test_df.count()}
    best_round = test_losses.index(min(test_losses)) + 1
    points = [
        {
            "round_no": round_no,
            **row_counts,
            "train_loss": train_loss,
            "test_loss": test_loss,
            "is_best": round_no == best_round,
        }
        for round_no, (train_loss, test_loss) in enumerate(
            zip(train_losses, test_losses), start=1
        )
    ]
    return records_to_dataframe(spark, points, LOSS_POINT)


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Train the candidates on the same split, log their runs, and register the best as the new champion version."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(resolve_output_folder(spark, out_dir)).start_from(
        tables, *MODEL_LOGS
    )
    results = train.train(
        tables.read("loan_applications"),
        KEY,
        RetrainingCycle.new(workspace),
        candidates,
    )
    return records_to_dataframe(spark, results, CANDIDATE_RESULT)


def train_custom_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Train arbitrary classifiers, register the best, and score all labeled applications with each saved model.

    The default candidates are a shallow decision tree and a logistic regression. The champion is loaded by alias.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(resolve_output_folder(spark, out_dir)).start_from(
        tables, *MODEL_LOGS
    )
    candidates = candidates or {
        "decision_tree": DecisionTreeClassifier(maxDepth=5, seed=TRAINING_SEED),
        "logistic_regression": LogisticRegression(),
    }

    def build_result_columns(result: dict) -> dict:
        if result["is_champion"]:
            model = workspace.registry.load(workspace.registry.require(CHAMPION))
        else:
            model = load_model(Folder(spark, result["params"]["model_path"]))
        literals = {
            name: F.lit(result[name]).cast(CANDIDATE_RESULT[name].dataType)
            for name in summary_cols
        }
        return {**literals, "probability": model}

    summary_cols = ("candidate", "roc_auc", "is_champion", "model_version")
    results = train.train(
        tables.read("loan_applications"),
        KEY,
        RetrainingCycle.new(workspace),
        candidates,
    )
    passthrough_cols = [KEY, loans.LABEL_COL, "is_test"]
    scored_df = stack_model_results(
        train.split(_read_trainable_applications(spark, data_dir), KEY),
        passthrough_cols,
        list(map(build_result_columns, results)),
    )
    return scored_df.select(
        summary_cols[0], *passthrough_cols, "probability", *summary_cols[1:]
    )


def train_named_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Mapping[str, Estimator] | None = None,
    segments: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Train and register one model per segment, each with its own experiment and owner, and score new applications.

    Every scorable application is scored by the default model and by its segment's model. Both are loaded from
    the shared registry by name and alias.
    """
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    Workspace(out).start_from(tables, *MODEL_LOGS)
    conditions = {DEFAULT_MODEL: "true"}
    for name, (condition, owner) in (segments or SEGMENTS).items():
        conditions[name], segment_df = condition, tables.read(
            "loan_applications"
        ).filter(condition)
        train.train(
            segment_df,
            KEY,
            RetrainingCycle.new(Workspace(out, name)),
            candidates,
            tags={"owner": owner},
        )

    incoming_df = loans.with_derived_features(
        tables.read_once("incoming_applications")
    ).filter(loans.MODEL_INPUTS.scorable())
    incoming_df = materialize_if_large(incoming_df)

    def score_with_model(name: str, condition: str) -> DataFrame:
        workspace = Workspace(out, name)
        version = workspace.registry.require(CHAMPION)
        scored_df = workspace.registry.load(version).score(
            incoming_df.filter(condition)
        )
        return scored_df.select(
            KEY,
            F.lit(name).alias("model_name"),
            F.lit(version).cast("long").alias("model_version"),
            F.lit(workspace.registry.tags(version).get("owner"))
            .cast("string")
            .alias("owner"),
            F.lit(workspace.runs.read().count()).cast("long").alias("n_runs"),
            "probability",
        )

    return reduce(
        DataFrame.union, map(score_with_model, conditions, conditions.values())
    )


def tune_and_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Sequence[tuple[str, int, int]] = TUNED_SETTINGS,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate hyperparameters on the training split, then refit, evaluate and register the best model."""
    tables = Tables(spark, data_dir)
    factories = {RANDOM_FOREST: random_forest, GRADIENT_BOOSTING: gradient_boosting}
    workspace = Workspace(resolve_output_folder(spark, out_dir)).start_from(
        tables, *MODEL_LOGS
    )
    param_grid = {
        f"{model_type}_{n_trees}x{depth}": (model_type, n_trees, depth)
        for model_type, n_trees, depth in settings
    }
    estimators = {
        name: factories[model_type](n_trees, depth)
        for name, (model_type, n_trees, depth) in param_grid.items()
    }
    results = tune(
        tables.read("loan_applications"),
        KEY,
        RetrainingCycle.new(workspace),
        estimators,
        folds,
    )
    fold_records = [
        result | dict(zip(FOLD_RESULT.names, param_grid[result["setting"]]))
        for result in results
    ]
    return records_to_dataframe(spark, fold_records, FOLD_RESULT)


def publish_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Fit a model on all labeled applications, publish it as champion, and score new applications.

    Returns scores from both the in-memory model and the champion reloaded from the registry, so the
    save/load round trip can be checked.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(resolve_output_folder(spark, out_dir)).start_from(
        tables, *MODEL_LOGS
    )
    registry = workspace.registry
    previous_champion = workspace.registry.require(CHAMPION)

    fitted_model = train.fit_approval_model(
        _read_trainable_applications(spark, data_dir),
        KEY,
        estimator or gradient_boosting(),
    )
    model_folder = train.save_model(
        fitted_model, workspace.root / "models", "published"
    )
    model = load_model(model_folder)
    run_id = uuid.uuid4().hex
    run = Run(
        run_id,
        model.model_type,
        {"model_type": model.model_type, "model_path": model_folder.uri()},
        {},
    )
    workspace.runs.log(workspace.runs.next_cycle_id(), [run])
    registry.publish(model, run_id, train.PROMOTED_BY)

    version = registry.require(CHAMPION)
    incoming_df = loans.with_derived_features(
        tables.read_once("incoming_applications")
    ).filter(loans.MODEL_INPUTS.scorable())
    scored_df = registry.load(version).score(
        fitted_model.score(incoming_df, "probability_fitted"), "probability_loaded"
    )
    return scored_df.select(
        KEY,
        F.lit(version).cast("long").alias("model_version"),
        F.lit(previous_champion).cast("long").alias("previous_champion"),
        "probability_fitted",
        "probability_loaded",
    )


def _read_trainable_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.filter_trainable(Tables(spark, data_dir).read("loan_applications"))


def _fit_and_score(
    rows: DataFrame, estimator: Estimator, out: Folder, *passthrough_cols: str
) -> DataFrame:
    model_folder = train.save_model(
        train.fit_approval_model(rows.filter("NOT is_test"), KEY, estimator),
        out / "models",
        "model",
    )
    scored_df = (
        load_model(model_folder)
        .score(rows)
        .select(KEY, *passthrough_cols, loans.LABEL_COL, "is_test", "probability")
    )
    return scored_df.withColumn("prediction", is_approved("probability").cast("long"))
