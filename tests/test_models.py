"""Tests for fitting, persisting, registering and scoring models, using much smaller models than the defaults."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.jobs import audit, serve, train
from scoreloom.jobs.ingest import generate_synthetic_applications
from scoreloom.jobs.journal import RetrainingCycle
from scoreloom.jobs.workspace import Workspace
from scoreloom.models import fitting, registry
from scoreloom.models.ensemble import TreeEnsemble
from scoreloom.models.inputs import ModelInputs
from scoreloom.models.registry import CHAMPION, MissingModel
from scoreloom.models.runs import Run
from scoreloom.models.scoring import score_with_versions
from scoreloom.plans import evaluation, serving
from scoreloom.sources.schemas import records_to_dataframe
from scoreloom.tables import MODEL_LOGS, Tables
from tests import odd_tables
from tests.comparing import assert_same_table, make_df, run_sql, get_reference_sql

KEY = "application_id"


def fit(df, estimators):
    return fitting.fit_models(df, KEY, loans.LABEL_COL, loans.MODEL_INPUTS, estimators)


@pytest.fixture(scope="module")
def applications(spark, odd_dir):
    return loans.filter_trainable(Tables(spark, odd_dir).read("loan_applications"))


@pytest.fixture(scope="module")
def fitted(applications):
    return fit(applications, fitting.default_candidates(trees=5))


def test_default_candidates_have_expected_hyperparameters(spark):
    forest, boosting = fitting.default_candidates().values()
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        200,
        8,
        42,
    )
    assert (boosting.getMaxIter(), boosting.getMaxDepth(), boosting.getStepSize()) == (
        150,
        3,
        0.1,
    )


def test_deep_tree_scores_match_reference_traversal(spark):
    rng, n_internal = random.Random(7), 2**9 - 1
    nodes = [
        {
            "tree_no": 0,
            "node_no": n,
            "feature": rng.choice("xyb"),
            "threshold": rng.randrange(3),
        }
        | {"left_no": 2 * n + 1, "right_no": 2 * n + 2}
        for n in range(n_internal)
    ] + [
        {"tree_no": 0, "node_no": n, "feature": None, "leaf_value": rng.random()}
        for n in range(n_internal, 2 * n_internal + 1)
    ]

    def score_by_traversal(x, y, bucket):
        node = nodes[0]
        while node["feature"]:
            value = {"x": x, "y": y, "b": "qrp".index(bucket)}[node["feature"]]
            node = nodes[
                node["left_no"] if value <= node["threshold"] else node["right_no"]
            ]
        return 1 / (1 + math.exp(-(node["leaf_value"] - 0.25)))

    rows = [
        (x / 2, y, bucket) for x in range(-1, 6) for y in range(4) for bucket in "pqr"
    ]
    unscorable = [
        (math.nan, 1, "p"),
        (math.inf, 1, "p"),
        (1.0, None, "p"),
        (1.0, 1, "other"),
        (1.0, 1, None),
    ]
    model = TreeEnsemble(
        "gradient_boosting",
        ModelInputs(("x", "b", "y"), "b", tuple("qrp")),
        -0.25,
        nodes,
    )
    scored_rows = (
        make_df(spark, rows + unscorable, "x double, y long, b string")
        .select(model.probability())
        .collect()
    )
    assert [p for (p,) in scored_rows] == pytest.approx(
        [score_by_traversal(*row) for row in rows] + [None] * len(unscorable)
    )


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting"])
def test_registry_round_trip_preserves_model_scores(applications, fitted, folder, name):
    fitted[name].save(folder / "model")
    model_registry = Workspace(folder).registry
    version = model_registry.publish(
        fitting.load_model(folder / "model"), "run", "test"
    )
    scored_df = fitting.FittedModel.load(folder / "model").score(
        fitted[name].score(applications, "fitted"), "reloaded"
    )
    scored_df = scored_df.withColumn(
        "registered", Workspace(folder).registry.load(version).probability()
    )
    max_diff, score_stddev = scored_df.selectExpr(
        "max(abs(fitted - registered) + abs(fitted - reloaded))", "stddev(fitted)"
    ).first()
    assert version == 1 and max_diff < 1e-12 and score_stddev > 0.1


def test_random_forest_is_independent_of_partitioning_and_row_order(
    applications, fitted, folder
):
    shuffled_df = applications.repartition(5).sortWithinPartitions(F.desc("age"))
    models = [
        fitted["random_forest"],
        fit(shuffled_df, {"again": fitting.random_forest(trees=5)})["again"],
    ]
    for i, model in enumerate(models):
        model.save(folder / str(i))
    assert fitting.load_model(folder / "0") == fitting.load_model(folder / "1")


def test_random_forest_on_large_input_is_independent_of_other_candidates(spark, folder):
    df = loans.filter_trainable(
        generate_synthetic_applications(spark, 30_000)
    ).withColumn(KEY, F.col(loans.APPLICANT_ID_COL))
    df = (folder / "rows").write(df)
    forest = fitting.random_forest(trees=2, depth=3)
    fit(df, {"forest": forest})["forest"].save(folder / "alone")
    models = fit(
        df.repartition(3), {"other": LogisticRegression(maxIter=1), "forest": forest}
    )
    models["forest"].save(folder / "beside")
    assert fitting.load_model(folder / "alone") == fitting.load_model(folder / "beside")


def test_ml_pipeline_is_trained_with_row_limit_then_audited_and_served(
    spark, odd_dir, folder
):
    tables = Tables(spark, odd_dir)
    workspace = Workspace(folder).start_from(tables, *MODEL_LOGS)
    source_df = tables.read("loan_applications")
    scaler = StandardScaler(inputCol="features", outputCol="scaled")
    candidates = {
        "scaled": Pipeline(
            stages=[scaler, LogisticRegression(featuresCol="scaled", maxIter=3)]
        )
    }
    (result,) = train.train(
        source_df,
        KEY,
        RetrainingCycle.new(workspace),
        candidates,
        max_training_rows=100,
    )
    assert (result["training_rows"], result["model_version"]) == (100, 5) and result[
        "roc_auc"
    ] > 0.8
    assert (
        audit.audit(source_df, KEY, RetrainingCycle.new(workspace)).summary["test_rows"]
        == result["test_rows"]
    )

    requests_df = serve.deduplicate_requests(tables.read("prediction_requests"))
    features_df = tables.read("online_features")
    ensemble_df, pipeline_df = (
        serve.answer(requests_df, features_df, workspace.registry.load(n), n)
        for n in (2, 5)
    )
    assert_same_table(
        pipeline_df.select("request_id", "status"),
        ensemble_df.select("request_id", "status"),
    )
    scored_df = score_with_versions(
        loans.filter_trainable(source_df), workspace.registry, []
    )
    assert scored_df.dropna().count() == 5 * loans.filter_trainable(source_df).count()


def test_fit_rejects_non_probabilistic_estimators_and_empty_input(applications):
    with pytest.raises(ValueError, match="svm gives no probabilities"):
        fit(applications, {"linear": LogisticRegression(), "svm": LinearSVC()})
    with pytest.raises(ValueError, match="no rows"):
        fit(applications.filter("false"), {"linear": LogisticRegression()})


def test_named_models_share_tables_but_isolate_versions_aliases_and_runs(
    spark, odd_dir, folder
):
    default_ws = Workspace(folder).start_from(Tables(spark, odd_dir), *MODEL_LOGS)
    named_ws = Workspace(folder, "cars", experiment="trial")
    with pytest.raises(MissingModel, match="cars has no champion"):
        named_ws.registry.require(CHAMPION)
    assert (
        named_ws.registry.publish(
            default_ws.registry.load(3), "run", "test", tags={"owner": "retail"}
        )
        == 1
    )
    named_ws.runs.log(1, [Run("run", "trees", {}, {})])
    default_ws.start_from(Tables(spark, odd_dir), *MODEL_LOGS)
    assert (named_ws.registry.load(1), named_ws.registry.tags(1)) == (
        default_ws.registry.load(3),
        {"owner": "retail"},
    )
    for ws, expected in ((default_ws, (2, 4, 3)), (named_ws, (1, 1, 1))):
        assert (
            ws.registry.require(CHAMPION),
            ws.registry.newest_version(),
            ws.runs.read().count(),
        ) == expected
    assert default_ws.registry.versions.read().count() == 5


def test_publish_is_idempotent_and_updates_alias_last(spark, odd_dir, folder):
    model_registry = (
        Workspace(folder).start_from(Tables(spark, odd_dir), *MODEL_LOGS).registry
    )
    model = model_registry.load(1)
    assert (
        model_registry.register(model, "new run", "test") == 5
        and model_registry.resolve(CHAMPION) == 2
    )
    assert [model_registry.publish(model, "new run", "test") for _ in range(2)] == [
        5,
        5,
    ] and model_registry.resolve(CHAMPION) == 5
    assert (
        model_registry.versions.read().count(),
        model_registry.moves.read().count(),
    ) == (5, 6)
    with pytest.raises(MissingModel):
        model_registry.move_alias(CHAMPION, 6)
    model_registry.move_alias(CHAMPION, 3)
    assert (
        model_registry.publish(model, "new run", "test") == 5
        and model_registry.resolve(CHAMPION) == 3
    )


def test_empty_registry_has_no_champion(folder):
    with pytest.raises(MissingModel, match="no champion"):
        Workspace(folder).registry.require(CHAMPION)


@pytest.mark.parametrize("n_moves", [0, 5, registry.MAX_INLINE_MOVES + 5])
def test_point_in_time_alias_lookup_for_short_and_long_histories(
    spark, folder, n_moves
):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(-1, 80)
    ]
    changes = [
        {
            "change_id": n,
            "alias_name": CHAMPION,
            "model_version": n % 3,
            "changed_at": timestamps[n // 2 + 1],
        }
        for n in range(n_moves)
    ]
    model_registry = Workspace(folder).registry
    model_registry.moves.add(
        records_to_dataframe(spark, changes, model_registry.moves.schema)
    )
    actual_df = model_registry.with_alias_at(
        make_df(spark, [(ts,) for ts in timestamps], "t timestamp_ntz"), "t"
    )
    latest_ids = [
        max(
            (change["change_id"] for change in changes if change["changed_at"] <= ts),
            default=None,
        )
        for ts in timestamps
    ]
    assert sorted(actual_df.collect()) == [
        (ts, n, None if n is None else n % 3) for ts, n in zip(timestamps, latest_ids)
    ]


@pytest.mark.parametrize(
    "plan", [evaluation.backtest_versions, serving.replay_requests]
)
def test_versions_exceeding_node_limit_are_scored_in_multiple_passes(
    spark, odd_dir, monkeypatch, plan
):
    monkeypatch.setattr(registry, "NODES_PER_PASS", 50)
    assert len(list(Tables(spark, odd_dir).registry.load_in_passes())) == 2
    assert_same_table(plan(spark, odd_dir), run_sql(get_reference_sql(plan), odd_dir))


def test_run_log_appends_only_new_evaluations(spark, odd_dir, folder, tmp_path_factory):
    first, second = (
        evaluation.run_metrics_table(spark, odd_dir, folder.path).toArrow()
        for _ in range(2)
    )
    assert_same_table(second, first)
    rescored_dir = odd_tables.write(
        tmp_path_factory.mktemp("rescored"), odd_tables.build_tables(seed=2)
    )
    metrics_df = evaluation.run_metrics_table(spark, rescored_dir, folder.path)
    assert {
        row.cycle_id
        for row in metrics_df.filter("run_id = 'eval-random_forest'").collect()
    } == {9, 10}
