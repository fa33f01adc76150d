"""Tests for numeric expressions, random draws and p-values."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.functions import draws, numeric, tails
from scoreloom.functions.times import timestamp_ntz_literal, period_start
from scoreloom.models.scoring import decision
from tests.comparing import assert_same_rows, make_df, evaluate_expression

NAN, INF = math.nan, math.inf


def test_clip_preserves_null_and_nan(spark):
    clipped = evaluate_expression(
        spark,
        lambda x: numeric.clip(x, 1, 5),
        [0.0, 3.0, 9.0, INF, -INF, None, NAN],
        "double",
    )
    assert_same_rows([clipped], [[1.0, 3.0, 5.0, 5.0, 1.0, None, NAN]])


@pytest.mark.parametrize("places", [0, 2, 3])
def test_round_half_even_matches_numpy_on_midpoints(spark, places):
    midpoints = (np.arange(-1000, 1000) + 0.5) / 10**places
    rounded = evaluate_expression(
        spark,
        lambda x: numeric.round_half_even(x, places),
        midpoints.tolist(),
        "double",
    )
    assert rounded == np.round(midpoints, places).tolist()


def test_ratio_is_null_unless_finite(spark):
    rows = [(1.0, 3.0), (1.0, 0.0), (INF, 1.0), (1.0, NAN), (1e308, 0.5), (-1.0, 1e9)]
    df = make_df(spark, rows, "a double, b double")
    ratios = [value for (value,) in df.select(numeric.ratio(df.a, df.b, 3)).collect()]
    assert ratios == [0.333, None, None, None, None, 0.0]
    assert math.copysign(1, ratios[-1]) == 1


def test_buckets_are_closed_on_the_right(spark):
    scores = [0, 1, 580, 580.1, 670, 671, 740, 741, 850, 851, NAN, None]
    buckets = evaluate_expression(
        spark,
        lambda x: numeric.bucketize(
            x, loans.CREDIT_BUCKET_EDGES, loans.CREDIT_BUCKET_LABELS
        ),
        scores,
        "double",
    )
    assert buckets == [
        None,
        "poor",
        "poor",
        "fair",
        "fair",
        "good",
        "good",
        "excellent",
        "excellent",
        None,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="rise strictly"):
        numeric.bucketize(F.lit(1), [0, 2, 1], ["a", "b"])


def test_unknown_category_is_null_or_raises_in_strict_mode(spark):
    buckets = ["poor", "excellent", None, "Poor"]
    assert evaluate_expression(
        spark,
        lambda x: numeric.ordinal_code(x, loans.CREDIT_BUCKET_LABELS),
        buckets,
        "string",
    ) == [0, 3, None, None]
    with pytest.raises(PySparkException, match="unknown category: Poor"):
        evaluate_expression(
            spark,
            lambda x: numeric.ordinal_code(x, loans.CREDIT_BUCKET_LABELS, strict=True),
            buckets,
            "string",
        )


def test_decision_uses_unrounded_probability(spark):
    decisions_df = make_df(
        spark, [(0.5,), (0.50004,), (NAN,), (None,)], "p double"
    ).select(*decision("p"))
    assert_same_rows(
        decisions_df.collect(), [(False, 0.5), (True, 0.5), (False, NAN), (None, None)]
    )


def test_timestamps_are_independent_of_session_time_zone(sliced):
    dst_gap_ts = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    df = sliced.range(1).select(timestamp_ntz_literal(dst_gap_ts).alias("t"))
    row = df.select(
        "t", *(period_start("t", unit) for unit in ("day", "week", "quarter"))
    ).first()
    assert tuple(row) == (
        datetime(2024, 3, 10, 2, 30),
        date(2024, 3, 10),
        date(2024, 3, 4),
        date(2024, 1, 1),
    )


def test_random_draws_are_independent_and_match_distributions(spark):
    n = 50_000
    uniform_cols = [
        draws.uniform("id", 1, "a"),
        draws.uniform("id", 1, "b"),
        draws.uniform("id", 2, "a"),
    ]
    sample = np.array(
        spark.range(n).select(*uniform_cols, draws.normal("id", 1, "a")).collect()
    )
    assert np.abs(np.sort(sample[:, 0]) - np.arange(n) / n).max() < 2 / math.sqrt(n)
    assert abs(sample[:, 3].mean()) < 4 / math.sqrt(n) and abs(
        sample[:, 3].std() - 1
    ) < 4 / math.sqrt(n)
    assert np.abs(np.corrcoef(sample.T) - np.eye(4)).max() < 4 / math.sqrt(n)


def test_normal_tail(spark):
    z = np.linspace(-6, 6, 121).tolist()
    p_values = evaluate_expression(
        spark, tails.normal_tail, [*z, 6.2, 1e4, None], "double"
    )
    assert p_values[:-3] == pytest.approx(
        [math.erfc(abs(value) / math.sqrt(2)) for value in z], rel=1e-11, abs=0
    )
    assert p_values[-3:] == [0.0, 0.0, None]


def test_kolmogorov_tail(spark):
    def theta_series_tail(x):
        return 1 - math.sqrt(math.tau) / x * sum(
            math.exp(-((k * math.pi / x) ** 2) / 8) for k in range(1, 99, 2)
        )

    points = [0.01, 0.149, 0.151, 0.3, 0.8, 1.3581, 2.5]
    p_values = evaluate_expression(
        spark, tails.kolmogorov_tail, [*points, 0.0, 3.3, None], "double"
    )
    assert p_values[:-3] == pytest.approx(
        [theta_series_tail(x) for x in points], abs=1e-13
    )
    assert p_values[-3:] == [1.0, 0.0, None]


def test_chi_square_tail(spark):
    # Published critical values at the 5% significance level.
    critical_values = [
        (3.841459, 1),
        (5.991465, 2),
        (7.814728, 3),
        (18.307038, 10),
        (124.342113, 100),
        (1074.679449, 1000),
    ]
    df = make_df(
        spark,
        [*critical_values, (0.0, 3), (1e7, 5), (20_000.0, 20_001)],
        "x double, degrees long",
    )
    p_values = [
        p for (p,) in df.select(tails.chi_square_tail(df.x, df.degrees)).collect()
    ]
    assert p_values[:-1] == pytest.approx(
        [0.05] * len(critical_values) + [1, 0], abs=1e-7
    )
    assert p_values[-1] == pytest.approx(0.5, abs=0.002)
