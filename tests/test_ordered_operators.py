"""Brute-force checks of slices, running totals, ranks, splits and encoders, with a third of the rows in one hot group."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreloom.operators.encoding import apply_ordinal_encoder, fit_ordinal_encoder
from scoreloom.operators.ranking import Ranking, compute_exact_quantiles
from scoreloom.operators.sampling import (
    sample_exact,
    allocate_split_quotas,
    stratified_split,
)
from scoreloom.operators.sizing import collect_at_most, is_small
from scoreloom.operators.slices import MAX_SLICES, SLICE, slice_groups
from scoreloom.operators.totals import with_running_totals, with_group_ranges
from tests.comparing import assert_same_rows, make_df


def test_is_small_uses_input_size(spark, sliced):
    assert is_small(spark.range(1000)) and not is_small(
        spark.range(10**9).groupBy().count()
    )
    assert not is_small(sliced.range(1))


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_hot_group_is_split_into_small_ordered_slices(sliced):
    # The hot group's values span a very narrow range, so fixed-width slices would not split it.
    df = sliced.range(6000).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 6) AS g", "0.5 + id * 1e-15 AS v"
    )
    slices = slice_groups(df, ["g"], ["v"])
    slice_stats = (
        slices.rows.groupBy("g", SLICE)
        .agg(F.count("*"), F.min("v"), F.max("v"))
        .orderBy(SLICE)
        .collect()
    )
    hot_slices = [row for row in slice_stats if row.g is None]
    assert len(hot_slices) > 30 and max(row[2] for row in slice_stats) < 100
    assert all(prev[4] < curr[3] for prev, curr in itertools.pairwise(hot_slices))
    assert slices.summarize(F.count("*")).count() <= 2 * len(
        {row[1] for row in slice_stats}
    )


def test_slice_count_is_bounded(sliced):
    ranking = Ranking(
        sliced.range(1_000_000).selectExpr("id % 2 AS g", "id AS v"), "g", ["v"]
    )
    assert [row.v for row in ranking.at({1: [1, 123_456, 500_000]})[1]] == [
        1,
        246_911,
        999_999,
    ]
    max_slice_id = (
        slice_groups(sliced.range(1_000_000), [], ["id"])
        .rows.agg(F.max(SLICE))
        .first()[0]
    )
    assert MAX_SLICES / 2 < max_slice_id < MAX_SLICES


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(either, descending):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "hot", f"g{rng.randrange(40)}"]),
            value / 7,
            rng.randrange(9),
        )
        for value in range(600)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda row: row[1],
            reverse=descending,
        )
        sums = list(itertools.accumulate(row[2] for row in group_rows))
        next_values = [row[1] for row in group_rows[1:]] + [None]
        expected += [
            (*row, next_value, cumsum, sums[-1])
            for row, next_value, cumsum in zip(group_rows, next_values, sums)
        ]
    totals_df = with_running_totals(
        make_df(either, rows, "g string, v double, w long"),
        ["g"],
        "v",
        ["w"],
        descending,
    )
    assert_same_rows(totals_df.collect(), expected)


def test_group_ranges_keep_null_keys_and_ignore_null_values(either):
    df = make_df(
        either,
        [(None, 1.0), (None, 4.0), ("a", None), ("b", 2.0), ("b", None)],
        "g string, v double",
    )
    ranges_df = with_group_ranges(df, ["g"], {"spread": F.col("v")}).select(
        "g", "spread"
    )
    assert_same_rows(
        ranges_df.collect(),
        [(None, 3.0), (None, 3.0), ("a", None), ("b", 0.0), ("b", 0.0)],
    )


@pytest.mark.parametrize("share", [0, 0.42, 1])
def test_exact_quantiles_match_numpy(either, share):
    rng = random.Random(2)
    rows = [
        (rng.gauss(0, 1), rng.choice([0.0, rng.gauss(0, 1), rng.gauss(0, 1)]), None)
        for _ in range(500)
    ]
    df = make_df(
        either,
        [*rows, (math.nan, math.inf, None)],
        "smooth double, tied double, absent double",
    )
    expected = {
        name: np.quantile([row[i] for row in rows], share)
        for i, name in enumerate(("smooth", "tied"))
    }
    assert compute_exact_quantiles(df, df.columns, share) == pytest.approx(
        {**expected, "absent": None}, abs=1e-13
    )


@settings(database=None)
@given(st.dictionaries(st.integers(-3, 9), st.integers(1, 10**13), min_size=1))
def test_split_quotas_are_proportional_and_sum_to_test_size(label_counts):
    quotas = allocate_split_quotas(label_counts, 0.2)
    total = sum(label_counts.values())
    test_size = -(-total // 5)
    assert sum(quotas.values()) == test_size
    assert all(
        0 <= quotas[label] - test_size * count // total <= 1
        for label, count in label_counts.items()
    )


def test_split_quotas_break_ties_by_lowest_label():
    assert allocate_split_quotas({1: 7, 0: 7}, 0.2) == {0: 2, 1: 1}


def test_stratified_split_is_exact_and_independent_of_partitioning(spark, sliced):
    def collect_split(session, n_partitions):
        df = session.range(1001).selectExpr(
            "id", "CASE WHEN id = 0 THEN 9 WHEN id % 10 > 0 THEN id % 3 % 2 END AS y"
        )
        return sorted(
            stratified_split(df.repartition(n_partitions), "id", "y", 0.2, 42).collect()
        )

    split = collect_split(spark, 1)
    assert split == collect_split(sliced, 7) and len(split) == 901
    assert [
        sum(row.is_test for row in split if row.y == label) for label in (0, 1, 9)
    ] == [121, 60, 0]


@pytest.mark.parametrize("size", [0, 150, 900])
def test_sample_is_exact_and_independent_of_partitioning(spark, sliced, size):
    default_sample, sliced_sample = (
        sorted(sample_exact(df.selectExpr("'key ' || id AS k"), "k", size, 7).collect())
        for df in (spark.range(600), sliced.range(600).repartition(5))
    )
    assert default_sample == sliced_sample and len(set(default_sample)) == min(
        size, 600
    )


def test_ordinal_encoder_uses_code_point_order_and_applies_to_new_data(either):
    words = ["", "Z", "a", "é", "Ｍ", "\U0001f600"] + [
        f"shared beginning {i}" for i in range(200)
    ]
    encoder = fit_ordinal_encoder(
        make_df(either, [(word,) for word in [None, *words, "a"]], "word string"),
        ["word"],
    )
    new_df = make_df(
        either,
        [(1, "\U0001f600"), (2, "unseen"), (3, None), (4, "a")],
        "id long, word string",
    )
    assert {row.category: row.code for row in encoder.collect()} == {
        word: i for i, word in enumerate(sorted(words))
    }
    assert [
        row.word_code
        for row in sorted(apply_ordinal_encoder(new_df, encoder, "word").collect())
    ] == [205, None, None, 2]
