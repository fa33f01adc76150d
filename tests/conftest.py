"""Shared fixtures for Spark sessions and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import SparkSession

from scoreloom.models.fitting import PACKED_ROWS_SETTING
from scoreloom.operators.slices import SLICE_ROWS_SETTING
from scoreloom.session import build_session
from scoreloom.sources.folders import Folder
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sliced(spark: SparkSession) -> SparkSession:
    """A session with auto-broadcast disabled and small slices, so tiny inputs exercise the large-scale code paths.

    Its time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_SETTING, "40")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "sliced"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the ``spark`` and ``sliced`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def packing(spark: SparkSession) -> SparkSession:
    """A session that packs training rows regardless of row count."""
    session = spark.newSession()
    session.conf.set(PACKED_ROWS_SETTING, "0")
    return session


@pytest.fixture
def no_row_caches(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the test if a tree ensemble is fitted on unpacked rows, which would cache objects for every row."""
    for classifier_cls in (RandomForestClassifier, GBTClassifier):
        monkeypatch.setattr(
            classifier_cls, "fit", lambda *_: pytest.fail("the rows were not packed")
        )


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory in which all tables are empty except those of the model registry."""
    tables = odd_tables.build_tables()
    registry = {name: tables[name] for name in ("model_versions", "alias_changes")}
    return odd_tables.write(tmp_path_factory.mktemp("empty"), registry)
