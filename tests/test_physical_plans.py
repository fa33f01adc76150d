"""Tests for the physical plan properties that queries need to scale to large tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.jobs import prepare, serve
from scoreloom.operators.latest import get_latest_per_key
from scoreloom.plans import evaluation, feature_store, preparation, steps
from scoreloom.plans.catalog import discover_plans
from scoreloom.sources.folders import Folder
from scoreloom.tables import Tables
from tests.comparing import FORBIDDEN_PLAN_PATTERN, make_df, get_physical_plan


def test_queries_avoid_cross_joins_collect_aggregates_and_row_wise_udfs(
    spark, tiny_dir
):
    read_only_plans = {
        name: plan
        for name, plan in discover_plans().items()
        if not {"out_dir", "estimator"} & set(plan.__annotations__)
    }
    with ThreadPoolExecutor(4) as pool:
        matches = pool.map(
            lambda plan: FORBIDDEN_PLAN_PATTERN.findall(
                get_physical_plan(plan(spark, tiny_dir))
            ),
            read_only_plans.values(),
        )
    assert {
        name: operators
        for name, operators in zip(read_only_plans, matches)
        if operators
    } == {}


def test_time_filters_and_projections_are_pushed_down(spark, tiny_dir):
    assert "GreaterThanOrEqual(event_timestamp,2015-02-04" in get_physical_plan(
        feature_store.feature_view_scan(spark, tiny_dir)
    )
    assert "ReadSchema: struct<gender:string,approved:bigint>" in get_physical_plan(
        steps.compute_group_approval_rates(spark, tiny_dir)
    )


def test_csv_and_json_are_parsed_once_without_shuffle(spark, tiny_dir):
    tables = Tables(spark, tiny_dir)
    csv_plan = get_physical_plan(
        prepare.feature_rows(
            prepare.parse_delivery_records(tables.read("application_lines"))
        )
    )
    json_plan = get_physical_plan(
        serve.decode_requests(tables.read("prediction_requests")).filter(
            "verdict = 'ok'"
        )
    )
    assert (
        csv_plan.count("from_csv") == 1
        and json_plan.count("not_object") == 1
        and "Exchange" not in csv_plan + json_plan
    )


def test_point_in_time_join_shuffles_once(spark, tiny_dir):
    assert (
        get_physical_plan(feature_store.point_in_time_join(spark, tiny_dir)).count(
            "hashpartitioning"
        )
        == 1
    )


def test_all_versions_are_scored_in_one_pass(spark, tiny_dir):
    assert (
        get_physical_plan(evaluation.backtest_versions(spark, tiny_dir)).count(
            ") ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize("n_applicants", [1000, 1_500_000])
def test_serving_filters_large_feature_store_before_scoring(
    spark, tiny_dir, n_applicants
):
    tables = Tables(spark, tiny_dir)
    profile_exprs = [
        f"CAST(id AS {data_type.simpleString()}) AS {name}"
        for name, data_type in loans.PROFILE_FIELDS.items()
    ]
    features_df = spark.range(10**10).selectExpr(
        "id AS applicant_id", "localtimestamp() AS event_timestamp", *profile_exprs
    )
    latest_features_df = get_latest_per_key(
        features_df, ["applicant_id"], ["event_timestamp"]
    )
    requests_df = spark.range(1_500_000).selectExpr(
        "id AS request_id", f"id % {n_applicants} AS applicant_id"
    )
    plan = get_physical_plan(
        serve.answer(requests_df, latest_features_df, tables.registry.load(1), 1)
    )
    assert plan.index("ArrowEvalPython") < plan.index("LeftSemi")
    assert ("BroadcastHashJoin LeftSemi" in plan) == (n_applicants == 1000)


@pytest.mark.parametrize(
    "plan",
    [
        feature_store.snapshot_upsert,
        preparation.application_csv_scan,
        preparation.model_input_table,
    ],
)
def test_write_query_returns_scan_of_its_output(either, tiny_dir, plan):
    result_df = plan(either, tiny_dir)
    assert "Exchange" not in get_physical_plan(result_df) and not any(
        tiny_dir in file for file in result_df.inputFiles()
    )


def test_as_of_join_prunes_history_by_entity_time_range(either, tiny_dir, folder):
    history_df = (
        Tables(either, tiny_dir)
        .read("feature_history")
        .withColumn("event_date", F.lit(date(2024, 6, 1)))
    )
    history_df = Folder(either, folder.path).write(history_df, "event_date")
    entity_df = make_df(
        either, [(1, datetime(2025, 1, 10))], "applicant_id long, at timestamp_ntz"
    )
    plan = get_physical_plan(
        loans.LOAN_FEATURES.historical_features(
            entity_df, "at", history_df, "feature_row_id", ["age"]
        )
    )
    assert "GreaterThanOrEqual(event_timestamp,2024-01-10" in plan
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2024-01-10", plan)
