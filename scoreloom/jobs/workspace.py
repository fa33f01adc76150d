"""Workspace directory that persists a model's stores, logs and reports across runs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoreloom.features.store import OnlineStore
from scoreloom.functions.times import utc_now
from scoreloom.loans import LOAN_FEATURES, MODEL_INPUTS
from scoreloom.models.registry import (
    CHAMPION,
    DEFAULT_MODEL,
    MissingModel,
    ModelRegistry,
)
from scoreloom.models.runs import RunLog
from scoreloom.sources.folders import Folder, CommitLog
from scoreloom.tables import SCHEMAS, Tables


class AlreadyRunning(RuntimeError):
    """Raised when another run holds the workspace lock."""


def validate_folder_name(name: str, kind: str) -> None:
    """Raise ``ValueError`` if ``name`` is not a valid folder name."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"a {kind} is named with letters, digits, '.', '_' and '-', unlike {name!r}"
        )


@dataclass(frozen=True)
class Workspace:
    """Directory layout under ``root`` for one ``model``. ``experiment`` defaults to the model name.

    All models share the online store, the registry and the run log. Each has its own cycles, deployments and rules.
    """

    root: Folder
    model: str = DEFAULT_MODEL
    experiment: str | None = None

    def __post_init__(self) -> None:
        validate_folder_name(self.model, "model")

    @property
    def own_folder(self) -> Folder:
        """The folder for model-specific state."""
        return (
            self.root
            if self.model == DEFAULT_MODEL
            else self.root / "named" / self.model
        )

    @property
    def store(self) -> OnlineStore:
        """The online feature store."""
        return OnlineStore.at(LOAN_FEATURES, self.root / "online_features")

    @property
    def registry(self) -> ModelRegistry:
        """The model registry."""
        return ModelRegistry.at(
            self.root / "model_versions",
            self.root / "alias_changes",
            MODEL_INPUTS,
            self.model,
        )

    @property
    def runs(self) -> RunLog:
        """The log of training and audit runs."""
        return RunLog.at(self.root / "training_runs", self.experiment or self.model)

    def start_from(
        self, tables: Tables, *names: str, take_over: bool = False
    ) -> Workspace:
        """Initialise the named stores and logs from read-only tables. This is idempotent."""
        logs = {
            "training_runs": self.runs.table,
            "model_versions": self.registry.versions,
            "alias_changes": self.registry.moves,
        }
        with self.exclusive("the start of the workspace", take_over):
            for name in names:
                if name == "online_features":
                    self.store.table.adopt(tables.location(name), SCHEMAS[name])
                else:
                    logs[name].add(tables.location(name).read(logs[name].schema))
        return self

    def rules_folder(self, version: int) -> Folder:
        """Return the folder for a model version's mitigation rules."""
        return self.own_folder / "fairness_rules" / f"version-{version}"

    def fairness_rules(self, version: int) -> DataFrame:
        """Read the mitigation rules saved by a model version's audit."""
        if not self.rules_folder(version).exists():
            raise MissingModel(
                f"version {version} has no fairness rules; audit it first"
            )
        return self.rules_folder(version).read()

    def serving_version(self) -> int | None:
        """Return the most recently deployed version, or the champion if there are no deployments."""
        deployment = self._deployments.last()
        return (
            deployment["model_version"]
            if deployment
            else self.registry.resolve(CHAMPION)
        )

    def require_serving(self) -> int:
        """Return the serving version, raising ``MissingModel`` if there is none."""
        version = self.serving_version()
        if version is None:
            raise MissingModel(f"no version is deployed in {self.root.path}")
        return version

    def hold_serving(self) -> None:
        """Pin the serving version until the next deployment, even if the champion alias changes."""
        self._switch_serving(self.serving_version())

    def deploy(self, version: int) -> None:
        """Promote a registered version to champion and make it the serving version."""
        self.registry.move_alias(CHAMPION, version)
        self._switch_serving(version)

    def holder(self) -> str | None:
        """Return the run that holds the workspace lock, if any."""
        return self._claims.last().get("holder")

    @contextmanager
    def exclusive(self, holder: str, take_over: bool = False) -> Iterator[None]:
        """Lock the workspace for one run. ``take_over`` overrides a stale lock left by a killed run."""
        lock_log = self._claims
        last_commit = lock_log.count()
        current_holder = lock_log.read(last_commit).get("holder")
        if current_holder and not take_over:
            raise AlreadyRunning(
                f"{current_holder} is still active in {self.root.path}; take over if it was killed"
            )
        try:
            lock_log.append(
                {"holder": holder, "at": utc_now().isoformat()}, after=last_commit
            )
        except FileExistsError as exc:
            raise AlreadyRunning(
                f"another run has just started in {self.root.path}"
            ) from exc
        try:
            yield
        finally:
            if lock_log.count() == last_commit + 1:
                lock_log.append(
                    {"holder": None, "at": utc_now().isoformat()}, after=last_commit + 1
                )

    def _switch_serving(self, version: int | None) -> None:
        deployment = self._deployments.last()
        if not deployment or deployment["model_version"] != version:
            self._deployments.append(
                {"model_version": version, "switched_at": utc_now().isoformat()}
            )

    @property
    def _claims(self) -> CommitLog:
        return CommitLog(self.root / "claims")

    @property
    def _deployments(self) -> CommitLog:
        return CommitLog(self.own_folder / "deployments")
