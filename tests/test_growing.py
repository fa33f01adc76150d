"""Tests comparing random forests and boosted trees trained on packed rows with MLlib, using synthetic applications."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from scoreloom import loans
from scoreloom.models import fitting, growing
from scoreloom.sources.scratch import materialize_to_scratch

KEY = "application_id"


def applications(session, n_rows):
    rng = np.random.default_rng(5)
    data = {name: rng.normal(size=n_rows) for name in loans.MODEL_INPUTS.columns}
    data |= {
        "previous_defaults": rng.integers(3, size=n_rows),
        "age": rng.integers(18, 70, size=n_rows),
    }
    latent_score = (
        data["credit_score"]
        - data["debt_to_income"] / 2
        - data["previous_defaults"]
        + data["age"] / 40
    )
    data |= {
        KEY: np.arange(n_rows),
        loans.CREDIT_BUCKET_COL: rng.choice(loans.CREDIT_BUCKET_LABELS, n_rows),
    }
    data[loans.LABEL_COL] = (latent_score > rng.normal(size=n_rows)).astype(int)
    return materialize_to_scratch(session.createDataFrame(pa.table(data)))


def fit(df, estimator):
    return fitting.fit_models(
        df, KEY, loans.LABEL_COL, loans.MODEL_INPUTS, {"model": estimator}
    )["model"]


def probabilities(df, first_model, second_model):
    return (
        second_model.score(first_model.score(df, "first"), "second")
        .select("first", "second")
        .toArrow()
        .to_pandas()
    )


def test_large_table_is_fully_packed_without_leaking_cached_rdds(spark, no_row_caches):
    df = applications(spark, 110_000)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    models = fitting.fit_models(
        df,
        KEY,
        loans.LABEL_COL,
        loans.MODEL_INPUTS,
        fitting.default_candidates(trees=2),
    )
    forest_counts, boosting_counts = (
        [
            tree._java_obj.rootNode().impurityStats().count()
            for tree in fitted.model.trees
        ]
        for fitted in models.values()
    )
    assert boosting_counts == [df.count()] * 2 and forest_counts == pytest.approx(
        boosting_counts, rel=0.02
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize("n_rows", [3_000, 70_000])
def test_packed_boosting_matches_mllib(spark, packing, monkeypatch, n_rows):
    monkeypatch.setattr(growing, "_TREES_PER_CHECKPOINT", 5)
    mllib_model, packed_model = (
        fit(applications(session, n_rows), fitting.gradient_boosting(12))
        for session in (spark, packing)
    )
    scores = probabilities(applications(spark, n_rows), mllib_model, packed_model)
    assert (scores["first"] - scores["second"]).abs().max() < 1e-10


@pytest.mark.parametrize("depth", [1, 5])
def test_packed_boosting_matches_mllib_when_nodes_stop_splitting_early(
    spark, packing, depth
):
    estimator = fitting.gradient_boosting(3, depth).setMinInstancesPerNode(120)
    mllib_model, packed_model = (
        fit(applications(session, 3_000), estimator) for session in (spark, packing)
    )
    scores = probabilities(applications(spark, 3_000), mllib_model, packed_model)
    assert (scores["first"] - scores["second"]).abs().max() < 1e-10


def test_boosting_aggregates_at_most_half_the_rows_per_level_below_root(
    packing, monkeypatch
):
    results = []
    for name in ("reduce", "treeReduce"):

        def record_result(*args, original=getattr(RDD, name)):
            results.append(original(*args))
            return results[-1]

        monkeypatch.setattr(RDD, name, record_result)
    fit(applications(packing, 2_000), fitting.gradient_boosting(trees=1, depth=3))
    root_count, depth1_count, depth2_count = (
        sums[0, 0].sum() for sums in results if isinstance(sums, np.ndarray)
    )
    assert root_count == 2_000 and max(depth1_count, depth2_count) <= 1_000


def test_packed_forest_approximates_mllib(spark, packing):
    mllib_model, packed_model = (
        fit(applications(session, 20_000), fitting.random_forest(60, 6))
        for session in (spark, packing)
    )
    scores = probabilities(applications(spark, 5_000), mllib_model, packed_model)
    assert (
        packed_model.model.getNumTrees,
        max(tree.depth for tree in packed_model.model.trees),
    ) == (60, 6)
    assert (
        scores["first"].corr(scores["second"]) > 0.99
        and (scores["first"] - scores["second"]).abs().mean() < 0.03
    )
    assert (
        np.abs(
            mllib_model.model.featureImportances.toArray()
            - packed_model.model.featureImportances.toArray()
        ).max()
        < 0.06
    )


def test_packed_forest_depends_on_seed_but_not_partitioning_or_batch_size(
    packing, folder
):
    small_batch_session = packing.newSession()
    small_batch_session.conf.set(fitting.PACKED_ROWS_SETTING, "0")
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "77")
    df = applications(packing, 2_000)
    repartitioned_df = applications(small_batch_session, 2_000).repartition(5)
    for name, train_df, seed in (
        ("first", df, 1),
        ("again", repartitioned_df, 1),
        ("reseeded", df, -1),
    ):
        fit(train_df, fitting.random_forest(3, 3, seed)).save(folder / name)
    original, repartitioned, reseeded = (
        fitting.load_model(folder / name) for name in ("first", "again", "reseeded")
    )
    assert original == repartitioned != reseeded


def test_models_sharing_initial_trees_or_levels_match_separate_fits(packing):
    df = applications(packing, 2_000)
    smaller = {
        "shallow": fitting.random_forest(3, 2),
        "short": fitting.gradient_boosting(2),
    }
    larger = {"deep": fitting.random_forest(3, 4), "long": fitting.gradient_boosting(3)}
    models = fitting.fit_models(
        df, KEY, loans.LABEL_COL, loans.MODEL_INPUTS, smaller | larger
    )
    assert list(models) == [*smaller, *larger]
    for name, estimator in (smaller | larger).items():
        assert (
            models[name].model.toDebugString == fit(df, estimator).model.toDebugString
        )


def test_can_grow_rejects_unsupported_estimators(spark):
    unsupported = [
        LogisticRegression(),
        RandomForestClassifier(impurity="entropy"),
        RandomForestClassifier(featureSubsetStrategy="log2"),
        RandomForestClassifier(maxDepth=20),
        GBTClassifier(subsamplingRate=0.5),
        GBTClassifier(featureSubsetStrategy="sqrt"),
        GBTClassifier(weightCol="weight"),
    ]
    assert all(
        map(growing.can_grow, fitting.default_candidates().values())
    ) and not any(map(growing.can_grow, unsupported))
