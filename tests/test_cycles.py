"""Tests for retraining and release cycles: metrics, restarts and failures. Each model has two trees."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from scoreloom.jobs.journal import RetrainingCycle
from scoreloom.jobs.workspace import Workspace
from scoreloom.models.fitting import default_candidates
from scoreloom.models.registry import CHAMPION
from scoreloom.plans import shared_sql as sql
from scoreloom.tables import MODEL_LOGS, Tables
from tests.comparing import fetch_sql_rows


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def workspace(tables, folder):
    return Workspace(folder).start_from(tables, "online_features", *MODEL_LOGS)


def count(relation: str, data_dir: str) -> int:
    return fetch_sql_rows(f"SELECT count(*) AS n FROM {relation}", data_dir)[0]["n"]


def test_rejects_path_traversal_in_cycle_name(folder):
    with pytest.raises(ValueError):
        RetrainingCycle(Workspace(folder), "../elsewhere")
