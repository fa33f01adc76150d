"""Tests for lookup and as-of joins against brute-force reference results."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from scoreloom.operators.joins import as_of_join, lookup_join
from scoreloom.session import session_settings
from tests.comparing import assert_same_rows, make_df

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def day(number: int) -> datetime:
    return datetime(2024, 3, 1) + timedelta(days=number)


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_as_of_join_tolerance_bounds_are_inclusive(spark):
    history_df = make_df(
        spark, [(1, day(1)), (1, day(10))], "k long, since timestamp_ntz"
    )
    left_df = make_df(
        spark,
        [(1, day(offset)) for offset in (0, 1, 6, 7, 10)],
        "k long, at timestamp_ntz",
    )
    joined_df = as_of_join(
        left_df, history_df, "k", "at", "since", within=timedelta(days=5)
    )
    assert [row.since for row in sorted(joined_df.collect())] == [
        None,
        day(1),
        day(1),
        None,
        day(10),
    ]


@pytest.mark.parametrize(
    ("forward", "within"), [(False, None), (False, 3), (True, None), (True, 3)]
)
def test_as_of_join_matches_brute_force(either, forward, within):
    rng = random.Random(3)

    def draw_key_and_timestamp():
        return rng.choice([None, 0, 0, 0, rng.randrange(30)]), rng.choice(
            [None, *map(day, range(0, 90, 2))]
        )

    history = [
        (*draw_key_and_timestamp(), i, rng.choice([None, "x", "y"])) for i in range(120)
    ]
    # Many rows share one timestamp, so some slices contain no history rows.
    rows = [(i, *draw_key_and_timestamp()) for i in range(300)] + [
        (i, 0, day(41)) for i in range(300, 500)
    ]
    sign = -1 if forward else 1

    def find_expected_match(key, ts):
        if key is None or ts is None:
            return None, None, None
        candidates = [
            (sign * (ts - h[1]).days, -sign * h[2], h[1:])
            for h in history
            if h[0] == key and h[1]
        ]
        return min(
            (c for c in candidates if 0 <= c[0] <= (within or 999)),
            default=(0, 0, (None,) * 3),
        )[2]

    joined_df = as_of_join(
        make_df(either, rows, "id long, k long, at timestamp_ntz"),
        make_df(
            either,
            history + history[:20],
            "k long, since timestamp_ntz, n long, v string",
        ),
        *("k", "at", "since", "n"),
        within=within and timedelta(days=within),
        forward=forward,
    )
    assert_same_rows(
        joined_df.collect(), [(*row, *find_expected_match(*row[1:])) for row in rows]
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_propagates_history_row_across_slices_of_same_key_only(
    sliced, forward
):
    left_df = sliced.range(1600).selectExpr("id % 4 AS k", "id AS at")
    since_by_key = {0: -1, 1: 800, 2: 1600}
    joined_df = as_of_join(
        left_df,
        make_df(sliced, since_by_key.items(), "k long, since long"),
        "k",
        "at",
        "since",
        forward=forward,
    )

    def find_expected_match(ts: int) -> int | None:
        since = since_by_key.get(ts % 4)
        return (
            since
            if since is not None and (since >= ts if forward else since <= ts)
            else None
        )

    assert_same_rows(
        joined_df.collect(),
        [(ts % 4, ts, find_expected_match(ts)) for ts in range(1600)],
    )


def test_as_of_join_distributes_skewed_key_and_timestamp_across_partitions(sliced):
    left_df = sliced.range(4000).selectExpr("id", "1 AS k", "5 AS at")
    duplicate_history_df = sliced.range(3000).selectExpr(
        "1 AS k", "4 AS since", "'only' AS v"
    )
    with session_settings(sliced, NO_COALESCE_SETTINGS):
        joined_df = as_of_join(left_df, duplicate_history_df, "k", "at", "since")
        assert largest_task_share(joined_df) < 0.3
    assert joined_df.groupBy("v").count().collect() == [("only", 4000)]


def test_as_of_join_rejects_conflicting_column_names(spark):
    df = spark.range(1).selectExpr("id AS k", "id AS t")
    with pytest.raises(ValueError, match="columns t"):
        as_of_join(df, df, "k", "t", "t")


def test_lookup_salts_hot_and_null_keys(sliced):
    left_df = sliced.range(6000).selectExpr(
        "id", "CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 20 END AS k"
    )
    with session_settings(sliced, NO_COALESCE_SETTINGS):
        joined_df = lookup_join(
            left_df, sliced.range(0, 6000, 20).selectExpr("id AS k", "-id AS v"), ["k"]
        )
        assert largest_task_share(joined_df) < 0.3
    expected = [
        (row.id, row.k, None if row.k is None or row.k % 20 else -row.k)
        for row in left_df.collect()
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_lookup_matches_int_and_bigint_join_keys(sliced):
    left_df = sliced.range(500).selectExpr("id", "CAST(id % 2 AS int) AS k")
    joined_df = lookup_join(
        left_df, sliced.range(2).selectExpr("id AS k", "id + 10 AS v"), ["k"]
    )
    assert sorted(joined_df.groupBy("v").count().collect(), key=str) == [
        (10, 250),
        (11, 250),
    ]


def test_lookup_prefilters_large_table_with_semi_join(spark):
    lookup_df = spark.range(3_000_000).selectExpr("id AS k", "id * 2 AS v")
    joined_df = lookup_join(
        make_df(spark, [(5,), (5,), (None,), (-1,)], "k int"), lookup_df, ["k"]
    )
    assert "LeftSemi" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(joined_df.collect(), [(5, 10), (5, 10), (None, None), (-1, None)])
