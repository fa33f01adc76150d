"""Checkpoint completed stages so that an interrupted run can resume."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from scoreloom.functions.times import utc_now
from scoreloom.jobs.workspace import Workspace, validate_folder_name
from scoreloom.sources.folders import Folder, CommitLog

_log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails. Subsequent stages do not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"the {stage} stage failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class StageJournal:
    """A log with one entry per stage attempt, recording its status, timestamps and result."""

    folder: Folder

    def record(self, stage: str) -> dict[str, Any]:
        """Return the entry for the stage's latest attempt, or an empty dict if there is none."""
        return CommitLog(self.folder / stage).last()

    def is_finished(self, stage: str) -> bool:
        """Check whether the stage completed successfully."""
        return self.record(stage).get("status") == "finished"

    def once(self, stage: str, run_stage: Callable[[], Any]) -> Any:
        """Run the stage and return its JSON-serializable result, or the stored result if it already finished."""
        if self.is_finished(stage):
            return self.record(stage)["result"]
        _log.info("starting the %s stage", stage)
        started_at = utc_now().isoformat()

        def log_attempt(**outcome: Any) -> None:
            timestamps = {"started_at": started_at, "ended_at": utc_now().isoformat()}
            CommitLog(self.folder / stage).append({**outcome, **timestamps})

        try:
            result = run_stage()
        except Exception as error:
            log_attempt(status="failed", error=str(error))
            raise StageFailed(stage, error) from error
        log_attempt(status="finished", result=result)
        return result


@dataclass(frozen=True)
class RetrainingCycle:
    """A retraining cycle in a workspace. Run IDs derive from its name, so reusing the name resumes the cycle."""

    workspace: Workspace
    name: str

    def __post_init__(self) -> None:
        validate_folder_name(self.name, "cycle")

    @classmethod
    def new(cls, workspace: Workspace) -> RetrainingCycle:
        """Create a cycle with a unique name."""
        return cls(workspace, f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}")

    @property
    def folder(self) -> Folder:
        """The folder containing the cycle's data, models and reports."""
        return self.workspace.own_folder / "cycles" / self.name

    @property
    def journal(self) -> StageJournal:
        """The cycle's stage journal."""
        return StageJournal(self.folder / "stages")

    @cached_property
    def number(self) -> int:
        """The ``cycle_id`` of the cycle's runs in the run log."""
        return self.journal.once("number", self.workspace.runs.next_cycle_id)

    def run_id(self, run_name: str) -> str:
        """Return the ID used to log the named run in this cycle."""
        return f"{self.name}-{self.number}-{run_name}"
