"""Tests that every exact query matches its DuckDB reference SQL on sample, edge-case and empty data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from scoreloom.plans.catalog import discover_plans
from tests.comparing import (
    FORBIDDEN_PLAN_PATTERN,
    assert_same_table,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

PLANS_WITH_SQL = {
    name: plan for name, plan in discover_plans().items() if get_reference_sql(plan)
}

# Fixture names for each scenario: (Spark session, data directory).
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "odd": ("sliced", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def check_plan_and_collect(df: DataFrame) -> pa.Table:
    """Assert that this scenario's physical plan has no operators that fail at scale, then collect to Arrow."""
    assert not FORBIDDEN_PLAN_PATTERN.findall(get_physical_plan(df))
    return df.toArrow()


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a Spark result future per selected case. Cases run concurrently as planning dominates at this size."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)

    def submit_query(name: str, setting: str) -> Future:
        session, data_dir = map(request.getfixturevalue, SCENARIOS[setting])
        return pool.submit(
            lambda: check_plan_and_collect(PLANS_WITH_SQL[name](session, data_dir))
        )

    yield {(case["name"], case["setting"]): submit_query(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("setting", SCENARIOS)
def test_query_matches_reference_sql(request, results, name, setting):
    expected = run_sql(
        get_reference_sql(PLANS_WITH_SQL[name]),
        request.getfixturevalue(SCENARIOS[setting][1]),
    )
    assert_same_table(results[name, setting].result(), expected)
