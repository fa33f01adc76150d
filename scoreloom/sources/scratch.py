"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_setup_lock = threading.Lock()
_active_materializations: ContextVar[list[Folder] | None] = ContextVar(
    "open_pins", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``; Spark's checkpoints go there too.

    Only a local session that names none falls back to a temporary folder, which is removed when it ends.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            context.setCheckpointDir(
                configured_dir
                or _register_exit_cleanup(
                    Folder(spark, tempfile.mkdtemp(prefix="scoreloom-"))
                ).path
            )
    return Folder(spark, configured_dir or context.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / "scoreloom" / f"{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if no path is given."""
    folder = Folder(spark, path) if path else new_scratch_folder(spark, "output")
    _log.info("writing to %s", folder.path)
    return folder


def materialize_to_scratch(
    df: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Materialize a DataFrame to a scratch table and read it back, using ``spark`` if given.

    Unlike a cache, the table survives executor loss, supports column pruning, and has a known
    size. It is deleted when the application exits, or earlier by ``releasing_pins``.
    """
    folder = new_scratch_folder(spark or df.sparkSession, "pinned")
    materialized_df = folder.write(df)
    _register_exit_cleanup(folder)
    if (tracked_folders := _active_materializations.get()) is not None:
        tracked_folders.append(folder)
    return materialized_df


@contextmanager
def releasing_pins() -> Iterator[None]:
    """On exit, delete the scratch tables materialized inside the block, e.g. after each micro-batch."""
    tracked_folders: list[Folder] = []
    token = _active_materializations.set(tracked_folders)
    try:
        yield
    finally:
        _active_materializations.reset(token)
        for folder in tracked_folders:
            file_system, path = folder.hadoop()
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Create a temporary folder under the shared folder and delete it when the block exits."""
    folder = new_scratch_folder(spark, purpose)
    file_system, path = folder.hadoop()
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def _register_exit_cleanup(folder: Folder) -> Folder:
    file_system, path = folder.hadoop()
    file_system.deleteOnExit(path)
    return folder
