"""Experiment tracking: a queryable table of parameters and metrics for every training, audit and evaluation run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from scoreloom.functions.times import timestamp_ntz_literal, utc_now
from scoreloom.sources.appends import AppendOnlyTable
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    TIMESTAMP,
    records_to_dataframe,
    record,
)

FINISHED = "FINISHED"

# Stored runs with a null experiment belong to this experiment.
DEFAULT_EXPERIMENT = "general"

TRAINING_RUN_SCHEMA = record(
    run_id=STRING,
    cycle_id=BIGINT,
    run_name=STRING,
    started_at=TIMESTAMP,
    status=STRING,
    params=ArrayType(record(name=STRING, value=STRING)),
    metrics=ArrayType(record(name=STRING, value=DOUBLE)),
)
_EXPERIMENT_RUN_SCHEMA = StructType([*TRAINING_RUN_SCHEMA, *record(experiment=STRING)])


@dataclass(frozen=True)
class Run:
    """A finished run to be logged."""

    run_id: str
    run_name: str
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]


@dataclass(frozen=True)
class RunLog:
    """Run log for one ``experiment``, backed by a table that several experiments may share.

    Logging is idempotent on ``run_id``, so a job can safely be rerun.
    """

    table: AppendOnlyTable
    experiment: str = DEFAULT_EXPERIMENT

    @classmethod
    def at(cls, folder: Folder, experiment: str = DEFAULT_EXPERIMENT) -> RunLog:
        """Open the run log at the given location, which need not exist yet."""
        return cls(
            AppendOnlyTable(folder, _EXPERIMENT_RUN_SCHEMA, ["run_id"]), experiment
        )

    def read(self) -> DataFrame:
        """Return one row per run in this experiment."""
        return self.table.read().filter(
            F.coalesce("experiment", F.lit(DEFAULT_EXPERIMENT)) == self.experiment
        )

    def entries(self) -> DataFrame:
        """Explode each run into one row per named parameter (in ``text_value``) or metric (in ``number_value``)."""
        params = "transform(params, e -> struct('param' AS kind, e.name, e.value AS text, double(NULL) AS number))"
        metrics = "transform(metrics, e -> struct('metric' AS kind, e.name, string(NULL) AS text, e.value AS number))"
        expr = f"inline(flatten(array_compact(array({params}, {metrics})))) AS (kind, name, text_value, number_value)"
        return (
            self.read()
            .selectExpr("cycle_id", "run_id", "run_name", expr)
            .filter("name IS NOT NULL")
        )

    def next_cycle_id(self) -> int:
        """Return the highest logged cycle ID plus 1."""
        return (self.table.highest("cycle_id") or 0) + 1

    def log(self, cycle_id: int, runs: Sequence[Run]) -> None:
        """Append finished runs."""
        records = [
            {
                "run_id": run.run_id,
                "run_name": run.run_name,
                "params": [
                    {"name": name, "value": str(value)}
                    for name, value in run.params.items()
                ],
                "metrics": [
                    {"name": name, "value": None if value is None else float(value)}
                    for name, value in run.metrics.items()
                ],
            }
            for run in runs
        ]
        self.table.add(
            self._finished(
                cycle_id,
                records_to_dataframe(
                    self.table.folder.spark, records, TRAINING_RUN_SCHEMA
                ),
            )
        )

    def log_table(
        self,
        cycle_id: int,
        runs_df: DataFrame,
        params: Sequence[str],
        metrics: Sequence[str],
    ) -> None:
        """Append one finished run per row, from ``run_id``, ``run_name`` and the given parameter and metric columns.

        Runs are deduplicated on ID, parameters and metrics, so an existing ID is logged again only with new values.
        """

        def to_entry_array(columns: Sequence[str], data_type: str) -> Column:
            return F.array(
                *(
                    F.struct(
                        F.lit(name).alias("name"),
                        F.col(name).cast(data_type).alias("value"),
                    )
                    for name in columns
                )
            )

        arrays = {
            "params": to_entry_array(params, "string"),
            "metrics": to_entry_array(metrics, "double"),
        }
        replace(self.table, key=["run_id", *arrays]).add(
            self._finished(cycle_id, runs_df.withColumns(arrays))
        )

    def _finished(self, cycle_id: int, runs_df: DataFrame) -> DataFrame:
        metadata = {
            "cycle_id": F.lit(cycle_id),
            "status": F.lit(FINISHED),
            "experiment": F.lit(self.experiment),
        }
        return runs_df.withColumns(
            {**metadata, "started_at": timestamp_ntz_literal(utc_now())}
        )


def get_logged_value(entries_col: str, name: str) -> Column:
    """Look up ``name`` in a run's ``params`` or ``metrics``, returning null if it was not logged."""
    return F.get(F.filter(entries_col, lambda entry: entry["name"] == name), 0)["value"]
