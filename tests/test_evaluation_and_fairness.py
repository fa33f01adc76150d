"""Tests for evaluation metrics, fairness gaps and threshold mitigation on inputs small enough to verify by hand."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from scoreloom.operators import evaluation, fairness, thresholds
from scoreloom.operators.hull import upper_hull
from tests.comparing import assert_same_rows, make_df

SCORED_SCHEMA = "model string, g string, y long, s double"
TWO_GROUPS = {
    "A": [(1, 0.9), (1, 0.8), (0, 0.6), (0, 0.3)],
    "B": [(1, 0.7), (1, 0.4), (0, 0.5), (0, 0.4)],
}


def scored(spark, groups):
    return make_df(
        spark,
        [
            ("m", group, *sample)
            for group, samples in groups.items()
            for sample in samples
        ],
        SCORED_SCHEMA,
    )


def test_evaluation_metrics_match_known_values(spark):
    metrics_df = evaluation.evaluate(scored(spark, TWO_GROUPS), [], "s", "y")
    assert metrics_df.collect() == [(8, 3, 1, 3, 1, 0.75, 0.75, 0.84375)]


def test_f1_is_computed_for_positive_class(spark):
    assert (
        evaluation.evaluate(scored(spark, {"A": TWO_GROUPS["A"]}), ["g"], "s", "y")
        .first()
        .f1_score
        == 0.8
    )


def test_single_class_auc_is_null_and_undefined_f1_is_zero(spark):
    metrics = evaluation.evaluate(
        scored(spark, {"A": [(0, 0.1), (0, 0.2)]}), ["g"], "s", "y"
    ).first()
    assert (metrics.roc_auc, metrics.f1_score, metrics.accuracy) == (None, 0.0, 1.0)


def test_approximate_auc_stays_within_error_bound_on_edge_case_scores(spark):
    noisy = "y * 0.3 + pmod(xxhash64(id), 100000) / 1e5"
    score_exprs = f"'narrow', 0.5 + ({noisy}) * 1e-9, 'few', round({noisy}), 'flat', 0.5D, 'wide', exp(50 * ({noisy}))"
    df = (
        spark.range(30_000)
        .selectExpr("id", "int(id % 7 = 0) AS y")
        .selectExpr("*", f"stack(4, {score_exprs}) AS (g, s)")
    )
    df = df.withColumn("tiny", F.col("id") < 9)
    exact_auc, approx_auc = (
        {
            (row.g, row.tiny): row.roc_auc
            for row in operator(df, ["g", "tiny"], "s", "y").collect()
        }
        for operator in (evaluation.evaluate, evaluation.approximate_auc)
    )
    assert approx_auc == pytest.approx(exact_auc, abs=0.0012)


def test_mark_best_breaks_ties_by_preference(spark):
    df = make_df(
        spark,
        [("a", 0.9), ("second", 0.9), ("first", 0.9), ("none", None)],
        "name string, auc double",
    )

    def get_best_names(candidates, *preferred):
        return [
            row.name
            for row in evaluation.mark_best(
                candidates, "name", "auc", preferred
            ).collect()
            if row.is_best
        ]

    assert get_best_names(df, "first", "second") == ["first"] and get_best_names(
        df
    ) == ["a"]
    assert get_best_names(df.filter("auc IS NULL")) == []


def test_fairness_gaps_with_custom_metric_match_known_values(spark):
    precision = {
        "precision": lambda label, probability: F.sum(label * probability)
        / F.sum(probability)
    }
    metrics_df = fairness.compute_group_metrics(
        scored(spark, TWO_GROUPS), ["g"], "y", F.col("s") > 0.5, precision
    )
    assert_same_rows(
        metrics_df.collect(),
        [("A", 4, 0.75, 0.75, 1.0, 0.5, 2 / 3), ("B", 4, 0.75, 0.25, 0.5, 0.0, 1.0)],
    )
    assert fairness.compute_fairness_gaps(metrics_df, []).collect() == [
        (2, 0.5, 0.5, 0.5, 0.5, True)
    ]
    assert (
        not fairness.compute_fairness_gaps(metrics_df, [], limit=0.5)
        .first()
        .bias_flagged
    )


def test_parity_rules_match_known_values(spark):
    groups = {
        "A": [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.4), (0, 0.3), (0, 0.2)],
        "B": [(1, 0.8), (0, 0.4), (1, 0.3), (0, 0.1)],
        "one label": [(1, 0.2)],
    }
    rules_df = thresholds.fit_parity_rules(scored(spark, groups), [], "g", "s", "y")
    assert_same_rows(
        rules_df.collect(),
        [("A", 0.5, 0.9, 0.55, 0.55, 1.0), ("B", 0.5, 0.9, 0.6, 0.2, 0.5)],
    )


def test_parity_rules_equalize_selection_rates(either):
    rng = random.Random(4)
    groups = {
        name: [
            (label, round(rng.gauss(mean + 0.2 * label, 0.15), places))
            for label in rng.choices((0, 1), k=size)
        ]
        for name, mean, places, size in (
            ("A", 0.5, 9, 400),
            ("B", 0.3, 1, 150),
            ("C", 0.4, 2, 9),
        )
    }
    groups["neighbours"] = [(1, math.nextafter(0.3, 1)), (0, 0.3)]
    df = scored(either, groups)
    rules_df = thresholds.fit_parity_rules(df, ["model"], "g", "s", "y")
    rates_df = (
        thresholds.with_approval_probability(df, rules_df, ["model", "g"], "s")
        .groupBy("g")
        .avg("approve_chance")
    )
    assert [rate for _, rate in rates_df.collect()] == pytest.approx(
        [rules_df.first().target_rate] * 4
    )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_upper_hull_matches_brute_force_even_when_products_overflow_int64(
    either, scale
):
    rng, points, height = random.Random(5), [], 0
    for x in range(60):
        height += rng.choice([0, 1, 1, 2] if x < 30 else [0, 0, 1])
        points.append((x * scale, height * scale))

    def is_vertex(x, y):
        chords = [(a, b) for a in points for b in points if a[0] < x < b[0]]
        return all(
            (y - a[1]) * (b[0] - a[0]) > (b[1] - a[1]) * (x - a[0]) for a, b in chords
        )

    rows = [(group, *point) for point in points for group in ("a", None)] + [
        ("lone", 3, 4)
    ]
    hull_df = upper_hull(
        make_df(either, rows, "g string, x long, y long").repartition(3),
        ["g"],
        "x",
        "y",
    )
    assert_same_rows(
        hull_df.collect(),
        [row for row in rows if row[0] == "lone" or is_vertex(*row[1:])],
    )
