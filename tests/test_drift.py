"""Tests for drift statistics using hand-computed values and invariants."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from scoreloom.operators import drift
from scoreloom.operators.distances import (
    compare_categories,
    compare_numbers,
    compare_periods,
    scaled_wasserstein,
)
from tests.comparing import assert_same_rows, make_df


def column(spark, values, data_type="double"):
    return make_df(spark, [(value,) for value in values], f"x {data_type}")


def expand_counts(*counts):
    return [value for value, count in enumerate(counts) for _ in range(count)]


def test_numeric_drift_matches_known_values(spark):
    stats_df = compare_numbers(
        column(spark, [1, 2, 3, 4, 5, 6, math.nan]), column(spark, range(3, 9)), ["x"]
    )
    assert stats_df.select(
        "wasserstein", scaled_wasserstein(), "ks"
    ).first() == pytest.approx((2, 1.171080, 1 / 3))


def test_categorical_drift_matches_known_values(spark):
    stats_df = compare_categories(
        column(spark, expand_counts(50, 30, 20)),
        column(spark, expand_counts(30, 30, 40)),
        ["x"],
    )
    actual = stats_df.select(
        "jensen_shannon", "chi_square", drift.chi_square_p_value()
    ).first()
    assert actual == pytest.approx((0.172115, 28, 8.3153e-07), rel=1e-5)


def test_proportion_z_tests_match_known_values(spark):
    conditions = {
        "one": F.col("x") == 1,
        "never": F.col("x") == 9,
        "unknown": F.lit(None).cast("boolean"),
    }
    results_df = drift.run_proportion_tests(
        column(spark, expand_counts(50, 50)),
        column(spark, expand_counts(70, 30)),
        conditions,
    )
    one, never, unknown = results_df.select("z", "p_value", "drifted").collect()
    assert one == pytest.approx((2.886751, 0.003892, True), rel=1e-3)
    assert (never, unknown) == ((0, 1, False), (None, None, False))


def test_identical_inputs_have_zero_drift(sliced):
    df = sliced.range(900).selectExpr("if(id % 3 = 0, 1, sqrt(id)) AS x")
    stats_df = compare_numbers(df, df, ["x"]).select(
        "wasserstein", "ks", "jensen_shannon", "chi_square"
    )
    assert stats_df.first() == (0, 0, 0, 0)


@pytest.mark.parametrize(
    ("n_baseline", "methods"),
    [
        (1000, ["ks", "chi_square", "z_test", "z_test", None, "chi_square"]),
        (
            1001,
            [
                "wasserstein",
                "jensen_shannon",
                "jensen_shannon",
                "jensen_shannon",
                None,
                "jensen_shannon",
            ],
        ),
    ],
)
def test_drift_method_depends_on_sample_size_and_cardinality(
    spark, n_baseline, methods
):
    def build_df(n_rows):
        columns = (
            "id % 6 AS a",
            "id % 5 AS b",
            "id % 2 AS c",
            "1 AS d",
            "double(NULL) AS e",
            "string(id % 9) AS f",
        )
        return spark.range(n_rows).selectExpr(*columns)

    report = sorted(
        drift.drift_report(
            build_df(n_baseline), build_df(900), list("abcde"), ["f"]
        ).collect()
    )
    assert [row.method for row in report] == methods and not any(
        row.drifted for row in report
    )


def test_compare_periods_matches_separate_comparisons(either):
    rng = random.Random(6)

    def make_row(mean, kinds):
        x = rng.choice(
            [round(rng.gauss(mean, 1), 1), rng.gauss(mean, 1), 0.0, math.nan]
        )
        return x, rng.choice(kinds), None

    baseline = [make_row(0, [0, 1, 2]) for _ in range(300)]
    specs = {
        "same": (0, [0, 1, 2], 200),
        "above": (50, [1, 7], 60),
        "below": (-9, [2], 60),
        "one": (0, [0], 1),
    }
    current = [
        (period, *make_row(mean, kinds)[:2], 1.0)
        for period, (mean, kinds, n) in specs.items()
        for _ in range(n)
    ]
    current += [("outside", 1e9, 9, None), (None, 1.0, 1, None)]
    columns = ["x", "kind", "new"]
    schema = "x double, kind long, new double"
    current_df = make_df(either, current, f"period string, {schema}")

    replicated_baseline = [
        (period, *values) for period in [*specs, "outside"] for values in baseline
    ]
    per_period_df = compare_numbers(
        make_df(either, replicated_baseline, f"period string, {schema}"),
        current_df,
        columns,
        ["period"],
    )
    actual_df = compare_periods(
        make_df(either, baseline, schema), current_df, columns, "period"
    ).drop("z")
    expected_df = per_period_df.filter("n_baseline > 0 AND n_current > 0").select(
        *actual_df.columns
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())
