"""Closed-loop retraining: serve requests, monitor applications for drift, and retrain when drift is detected."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom import loans
from scoreloom.jobs.cycles import Retraining, retrain
from scoreloom.jobs.journal import RetrainingCycle, StageJournal, StageFailed
from scoreloom.jobs.monitor import monitor, verdict
from scoreloom.jobs.serve import answer, decode_requests
from scoreloom.jobs.workspace import AlreadyRunning, Workspace
from scoreloom.operators.drift import DEFAULT_RULES, DriftRules
from scoreloom.operators.sizing import collect_at_most
from scoreloom.sources.appends import AppendOnlyTable
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP,
    records_to_dataframe,
    record,
)
from scoreloom.streaming.runner import StreamConfig, deduplicate_stream
from scoreloom.streaming.scoring import append_responses

MIN_DRIFT_SAMPLES = 100

LOOP_STEP_SCHEMA = record(
    batch_id=BIGINT,
    is_tail=BOOLEAN,
    arrived_until=TIMESTAMP,
    n_requests=BIGINT,
    n_answered=BIGINT,
    served_by=BIGINT,
    n_deliveries=BIGINT,
    n_applications=BIGINT,
    n_judged=BIGINT,
    baseline=STRING,
    n_drifted=BIGINT,
    drifted_columns=STRING,
    action=STRING,
    serving_version=BIGINT,
    roc_auc=DOUBLE,
    bias_flagged=BOOLEAN,
)

# Columns persisted for each event kind. For requests, only the responses are stored.
_STORED_EVENT_SCHEMAS = {
    "application": record(event_id=BIGINT, **dict.fromkeys(loans.NUMERIC_COLS, DOUBLE)),
    "delivery": record(event_id=BIGINT, line_no=BIGINT, raw_line=STRING),
}

_log = logging.getLogger(__name__)


def union_events(
    requests: DataFrame, applications: DataFrame, lines: DataFrame
) -> DataFrame:
    """Union the three input feeds, with shared ``kind``, ``event_id`` and ``arrived_at`` columns. Supports streams."""
    numeric_exprs = [f"CAST({name} AS double) AS {name}" for name in loans.NUMERIC_COLS]
    feeds = [
        decode_requests(requests).selectExpr(
            "'request' AS kind",
            "request_id AS event_id",
            "requested_at AS arrived_at",
            loans.APPLICANT_ID_COL,
        ),
        applications.selectExpr(
            "'application' AS kind",
            "application_id AS event_id",
            "received_at AS arrived_at",
            *numeric_exprs,
        ),
        lines.selectExpr(
            "'delivery' AS kind",
            "line_id AS event_id",
            "delivered_at AS arrived_at",
            "line_no",
            "raw_line",
        ),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )


@dataclass(frozen=True)
class RetrainingLoop:
    """Serving, drift detection and retraining for each micro-batch of ``union_events``.

    1. Score the requests with the serving model version.
    2. Persist the deliveries and applications. Drift checks are unreliable on small samples, so applications
       stay pending until ``min_judged`` have accumulated and are then compared with the baseline together.
    3. On drift, retrain the model on all deliveries so far, then audit and deploy it. The checked
       applications become the new baseline, so each shift triggers only one retraining. If retraining fails,
       the serving version and the baseline are unchanged.

    Each step is journaled per batch, so a replayed batch skips the steps that already completed.
    """

    workspace: Workspace
    first_baseline: DataFrame
    how: Retraining
    rules: DriftRules = DEFAULT_RULES
    min_judged: int = MIN_DRIFT_SAMPLES

    @property
    def responses(self) -> Folder:
        """The location of the response table."""
        return self._folder / "responses"

    @property
    def steps(self) -> AppendOnlyTable:
        """The step log: one row per batch and per final (tail) drift check, with its metrics and ``action``."""
        return AppendOnlyTable(
            self._folder / "steps", LOOP_STEP_SCHEMA, ["batch_id", "is_tail"]
        )

    def start(self, events: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Deduplicate a ``union_events`` stream and start the loop on it."""
        self.workspace.require_serving()
        config.claim(self._folder)
        return config.for_each_batch(
            deduplicate_stream(events, "kind", "event_id"), self._step
        )

    def catch_up(self, events: DataFrame, config: StreamConfig) -> DataFrame:
        """Process the backlog, check pending applications for drift at any sample size, and return the step log."""
        self.start(events, replace(config, every=None)).awaitTermination()
        last_batch_id = self.steps.highest("batch_id")
        if last_batch_id is not None:
            state = self._journal(last_batch_id).record("react")["result"]
            if (
                state["waiting_batches"]
                and not self._stored("application", state["waiting_batches"]).isEmpty()
            ):
                zero_counts = dict.fromkeys(
                    ["n_requests", "n_answered", "n_deliveries", "n_applications"], 0
                )
                step = {"batch_id": last_batch_id, "is_tail": True, **zero_counts}
                replace(self, min_judged=1)._conclude(
                    step, state["baseline_batches"], state["waiting_batches"]
                )
        return self.steps.read()

    @property
    def _folder(self) -> Folder:
        return self.workspace.root / "loop"

    def _journal(self, batch_id: int, is_tail: bool = False) -> StageJournal:
        return StageJournal(
            self._folder / "journal" / f"{'tail' if is_tail else 'batch'}-{batch_id}"
        )

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        prev_states = (
            self._journal(batch_id - 1, is_tail).record("react").get("result")
            for is_tail in (True, False)
        )
        state = next(filter(None, prev_states), {})
        batch_metrics = self._journal(batch_id).once(
            "take", lambda: self._take(batch, batch_id)
        )
        step = {"batch_id": batch_id, "is_tail": False, **batch_metrics}
        self._conclude(
            step,
            state.get("baseline_batches", []),
            [*state.get("waiting_batches", []), batch_id],
        )

    def _conclude(
        self,
        step: dict[str, Any],
        baseline_batches: list[int],
        pending_batches: list[int],
    ) -> None:
        """Check the pending applications for drift, retrain if needed, and log the step."""
        journal = self._journal(step["batch_id"], step["is_tail"])
        drift = journal.once(
            "judge", lambda: self._judge(baseline_batches, pending_batches)
        )
        outcome = journal.once(
            "react", lambda: self._react(drift, baseline_batches, pending_batches)
        )
        self.steps.add(
            records_to_dataframe(
                self._folder.spark, [{**step, **drift, **outcome}], LOOP_STEP_SCHEMA
            )
        )

    def _take(self, batch: DataFrame, batch_id: int) -> dict[str, Any]:
        """Score a batch's requests, persist its other events, and return the batch metrics."""
        version = self.workspace.require_serving()
        requests = batch.filter("kind = 'request'").selectExpr(
            "event_id AS request_id", loans.APPLICANT_ID_COL
        )
        scored = answer(
            requests,
            self.workspace.store.read(requests),
            self.workspace.registry.load(version),
            version,
        )
        append_responses(scored, self.responses, batch_id)
        for kind, schema in _STORED_EVENT_SCHEMAS.items():
            AppendOnlyTable(self._batch(kind, batch_id), schema, ["event_id"]).add(
                batch.filter(F.col("kind") == kind)
            )

        stats = collect_at_most(
            batch.groupBy("kind").agg(F.count("*"), F.max("arrived_at")),
            3,
            "kinds of event",
        )
        counts = {kind: count for kind, count, _ in stats}
        return {
            "arrived_until": max(
                (latest.isoformat() for _, _, latest in stats), default=None
            ),
            "n_requests": counts.get("request", 0),
            "n_answered": (self.responses / f"batch_id={batch_id}")
            .read()
            .filter("status = 'ok'")
            .count(),
            "served_by": version,
            "n_deliveries": counts.get("delivery", 0),
            "n_applications": counts.get("application", 0),
        }

    def _judge(
        self, baseline_batches: Sequence[int], pending_batches: Sequence[int]
    ) -> dict[str, Any]:
        """Check the pending applications for drift from the baseline, if there are at least ``min_judged``."""
        current = self._stored("application", pending_batches)
        n_pending = current.count()
        baseline_name = (
            f"batches {baseline_batches[0]} to {baseline_batches[-1]}"
            if baseline_batches
            else "training"
        )
        if n_pending < self.min_judged:
            return {"n_judged": 0, "baseline": baseline_name, "dataset_drift": None}
        baseline = (
            self._stored("application", baseline_batches)
            if baseline_batches
            else self.first_baseline
        )
        report = monitor(
            baseline,
            current,
            self._folder / "drift" / f"batch_id={pending_batches[-1]}",
            self.rules,
        )
        return {
            "n_judged": n_pending,
            "baseline": baseline_name,
            **verdict(report, self.rules),
        }

    def _react(
        self,
        drift: dict[str, Any],
        baseline_batches: list[int],
        pending_batches: list[int],
    ) -> dict[str, Any]:
        """Retrain on drift, and return the action taken with the updated baseline and pending batch ids."""
        outcome: dict[str, Any] = {
            "action": "steady",
            "baseline_batches": baseline_batches,
            "waiting_batches": [],
        }
        if drift["dataset_drift"] is None:
            outcome |= {"action": "waiting", "waiting_batches": pending_batches}
        elif drift["dataset_drift"]:
            outcome |= self._retrain(pending_batches[-1])
            if outcome["action"] != "retraining_failed":
                outcome["baseline_batches"] = pending_batches
        return {**outcome, "serving_version": self.workspace.serving_version()}

    def _retrain(self, batch_id: int) -> dict[str, Any]:
        lines = self._stored("delivery", range(batch_id + 1)).withColumnRenamed(
            "event_id", "line_id"
        )
        cycle = RetrainingCycle(self.workspace, f"loop-{batch_id}")
        # A lock held under this cycle's name is stale: it was left by a killed run of this loop.
        take_over = self.how.take_over or self.workspace.holder() == cycle.name
        try:
            metrics = retrain(lines, cycle, replace(self.how, take_over=take_over))
        except (StageFailed, AlreadyRunning) as error:
            _log.error("drift was found, but the old version keeps serving: %s", error)
            return {"action": "retraining_failed"}
        if metrics["serving_version"] == metrics["model_version"]:
            action = "retrained"
        else:
            action = (
                "held_back"
                if cycle.journal.is_finished("deploy")
                else "retraining_failed"
            )
        return {
            "action": action,
            "roc_auc": metrics["roc_auc"],
            "bias_flagged": metrics["bias_flagged"],
        }

    def _batch(self, kind: str, batch_id: int) -> Folder:
        return self._folder / kind / f"batch_id={batch_id}"

    def _stored(self, kind: str, batch_ids: Sequence[int]) -> DataFrame:
        paths = [self._batch(kind, batch_id).path for batch_id in batch_ids]
        return self._folder.spark.read.schema(_STORED_EVENT_SCHEMAS[kind]).parquet(
            *paths
        )
