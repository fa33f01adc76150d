"""Model registry backed by two append-only tables: model versions and alias changes.

Several models may share the tables. Each model name has its own aliases and its own versions, numbered from 1.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StructType

from scoreloom.functions.times import timestamp_ntz_literal, utc_now
from scoreloom.models.ensemble import NODE_SCHEMA, TreeEnsemble
from scoreloom.models.fitting import FittedModel, Scorer
from scoreloom.models.inputs import ModelInputs
from scoreloom.operators.joins import as_of_join
from scoreloom.operators.sizing import collect_at_most, materialize_if_large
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

CHAMPION = "champion"
CHALLENGER = "challenger"

# Stored rows with a null model name belong to this model.
DEFAULT_MODEL = "general"

MODEL_VERSION = record(
    model_version=BIGINT,
    created_at=TIMESTAMP,
    model_type=STRING,
    source_run_id=STRING,
    promoted_by=STRING,
    bucket_order=ArrayType(STRING),
    base_margin=DOUBLE,
    nodes=ArrayType(NODE_SCHEMA),
)
ALIAS_CHANGE = record(
    change_id=BIGINT, alias_name=STRING, model_version=BIGINT, changed_at=TIMESTAMP
)

# Columns that exported tables may lack. A version has either ``nodes`` or the ``model_path`` of an MLlib model.
_NAMED_VERSION = StructType(
    [
        *MODEL_VERSION,
        *record(model_name=STRING, tags=MapType(STRING, STRING), model_path=STRING),
    ]
)
_NAMED_CHANGE = StructType([*ALIAS_CHANGE, *record(model_name=STRING)])

MAX_VERSIONS = 100_000

# Maximum number of tree nodes sent to the executors per pass over the data, roughly 20 MB.
NODES_PER_PASS = 1_000_000

# An alias with at most this many changes is resolved with a CASE expression instead of a join.
MAX_INLINE_MOVES = 64


class MissingModel(LookupError):
    """Raised when an alias or version does not exist in the registry."""


@dataclass(frozen=True)
class ModelRegistry:
    """Registry for the model ``name``. ``inputs`` defines the input columns; each version has its own encoding."""

    versions: AppendOnlyTable
    moves: AppendOnlyTable
    inputs: ModelInputs
    name: str = DEFAULT_MODEL

    @classmethod
    def at(
        cls,
        versions: Folder,
        moves: Folder,
        inputs: ModelInputs,
        name: str = DEFAULT_MODEL,
    ) -> ModelRegistry:
        """Open the registry at the given table locations, which need not exist yet."""
        return cls(
            AppendOnlyTable(versions, _NAMED_VERSION, ["model_name", "model_version"]),
            AppendOnlyTable(moves, _NAMED_CHANGE, ["change_id"]),
            inputs,
            name,
        )

    def resolve(self, alias: str) -> int | None:
        """Return the alias's current version, or None if unset. The highest ``change_id`` breaks timestamp ties."""
        change = (
            self._moves_of(alias)
            .orderBy(F.desc("changed_at"), F.desc("change_id"))
            .first()
        )
        return change.model_version if change else None

    def require(self, alias: str) -> int:
        """Return the alias's current version, raising ``MissingModel`` if it was never set."""
        version = self.resolve(alias)
        if version is None:
            raise MissingModel(f"the model {self.name} has no {alias}")
        return version

    def previous(self, alias: str) -> int | None:
        """Return the alias's previous version, if any, ignoring changes superseded at the same timestamp."""
        history_df = (
            self._moves_of(alias)
            .groupBy("changed_at")
            .agg(F.max_by("model_version", "change_id").alias("version"))
        )
        row = (
            history_df.where(F.col("version") != self.require(alias))
            .orderBy(F.desc("changed_at"))
            .first()
        )
        return row.version if row else None

    def newest_version(self) -> int:
        """Return the highest registered version, or 0 if there is none."""
        return self._own(self.versions).agg(F.max("model_version")).first()[0] or 0

    def tags(self, version: int) -> dict[str, str]:
        """Return the free-form tags that a version was registered with."""
        return self._version(version).select("tags").first().tags or {}

    def load(self, version: int) -> Scorer:
        """Load a model version with its saved encoding."""
        return self._load([version])[version]

    def load_in_passes(
        self, versions: Collection[int] | None = None
    ) -> Iterator[dict[int, Scorer]]:
        """Load the given versions (default: all) in batches small enough to send to every task."""
        sizes_df = self._own(self.versions).select(
            "model_version", F.coalesce(F.array_size("nodes"), F.lit(0))
        )
        batch, n_nodes = [], 0
        for version, size in sorted(
            collect_at_most(sizes_df, MAX_VERSIONS, "model versions")
        ):
            if versions is not None and version not in versions:
                continue
            if batch and n_nodes + size > NODES_PER_PASS:
                yield self._load(batch)
                batch, n_nodes = [], 0
            batch.append(version)
            n_nodes += size
        if batch:
            yield self._load(batch)

    def last_change_id(self) -> int:
        """Return the ID of the last alias change written, or 0 if there is none."""
        return self.moves.highest("change_id") or 0

    def with_alias_at(
        self,
        rows: DataFrame,
        at: str,
        alias: str = CHAMPION,
        last_change_id: int | None = None,
    ) -> DataFrame:
        """Add ``change_id`` and ``<alias>_version`` as of each row's ``at`` timestamp.

        Both are null before the first alias change. Changes written after ``last_change_id`` are ignored.
        """
        version_col = f"{alias}_version"
        changes_df = self._moves_of(alias).withColumnRenamed(
            "model_version", version_col
        )
        if last_change_id is not None:
            changes_df = changes_df.where(F.col("change_id") <= last_change_id)
        latest_changes = changes_df.orderBy(
            F.desc("changed_at"), F.desc("change_id")
        ).take(MAX_INLINE_MOVES + 1)
        if len(latest_changes) > MAX_INLINE_MOVES:
            keyed_df = materialize_if_large(rows.withColumn("alias_name", F.lit(alias)))
            joined_df = as_of_join(
                keyed_df, changes_df, "alias_name", at, "changed_at", "change_id"
            )
            return joined_df.drop("alias_name", "changed_at")
        case_exprs = {
            name: F.when(F.lit(False), F.lit(None).cast("long"))
            for name in ("change_id", version_col)
        }
        for change in latest_changes:
            is_effective = F.col(at) >= timestamp_ntz_literal(change.changed_at)
            case_exprs = {
                name: expr.when(is_effective, change[name])
                for name, expr in case_exprs.items()
            }
        return rows.withColumns(case_exprs)

    def register(
        self,
        model: Scorer,
        source_run_id: str,
        promoted_by: str,
        tags: Mapping[str, str] | None = None,
    ) -> int:
        """Register the model as the next version. If the run is already registered, return its existing version."""
        run_versions_df = self._own(self.versions).where(
            F.col("source_run_id") == source_run_id
        )
        if existing := run_versions_df.select("model_version").first():
            return existing.model_version
        version = self.newest_version() + 1
        row = {
            "model_version": version,
            "created_at": utc_now(),
            "model_type": model.model_type,
            "source_run_id": source_run_id,
            "promoted_by": promoted_by,
            "bucket_order": list(model.inputs.bucket_order),
            "model_name": self.name,
            "tags": list((tags or {}).items()),
        }
        if isinstance(model, TreeEnsemble):
            row |= {"base_margin": model.base_margin, "nodes": list(model.nodes)}
        else:
            row |= {"model_path": model.saved_in.uri()}
        table = pa.Table.from_pylist([row], to_arrow_schema(_NAMED_VERSION))
        self.versions.add(
            self.versions.folder.spark.createDataFrame(table, _NAMED_VERSION)
        )
        return version

    def move_alias(self, alias: str, version: int) -> None:
        """Point the alias at a registered version, preserving its history. No-op if it already points there."""
        self._version(version)
        if self.resolve(alias) == version:
            return
        # Guard against clock skew: a timestamp older than the last writer's could keep the change from taking effect.
        now = max(filter(None, (utc_now(), self.moves.highest("changed_at"))))
        change_id = self.last_change_id() + 1
        change = {
            "change_id": change_id,
            "alias_name": alias,
            "model_version": version,
            "changed_at": now,
        }
        self.moves.add(
            records_to_dataframe(
                self.moves.folder.spark,
                [change | {"model_name": self.name}],
                _NAMED_CHANGE,
            )
        )

    def publish(
        self,
        model: Scorer,
        source_run_id: str,
        promoted_by: str,
        alias: str = CHAMPION,
        tags: Mapping[str, str] | None = None,
    ) -> int:
        """Register the model, then update the alias, so a failure in between leaves the alias unchanged.

        Republishing a run does not revert the alias from a later version.
        """
        version = self.register(model, source_run_id, promoted_by, tags)
        if self._moves_of(alias).where(F.col("model_version") == version).isEmpty():
            self.move_alias(alias, version)
        return version

    def _own(self, table: AppendOnlyTable) -> DataFrame:
        return (
            table.read()
            .where(F.coalesce("model_name", F.lit(DEFAULT_MODEL)) == self.name)
            .drop("model_name")
        )

    def _moves_of(self, alias: str) -> DataFrame:
        return self._own(self.moves).where(F.col("alias_name") == alias)

    def _version(self, version: int) -> DataFrame:
        """Return the version's row, raising ``MissingModel`` if it does not exist."""
        version_df = self._own(self.versions).where(F.col("model_version") == version)
        if version_df.isEmpty():
            raise MissingModel(f"the model {self.name} has no version {version}")
        return version_df

    def _load(self, versions: list[int]) -> dict[int, Scorer]:
        versions_df = (
            self._own(self.versions)
            .where(F.col("model_version").isin(versions))
            .drop("created_at", "tags")
        )
        models = {
            row["model_version"]: self._scorer(row)
            for row in versions_df.toArrow().to_pylist()
        }
        if missing := sorted(set(versions) - set(models)):
            raise MissingModel(f"the model {self.name} has no version {missing[0]}")
        return models

    def _scorer(self, row: dict) -> Scorer:
        if row["model_path"]:
            return FittedModel.load(
                Folder(self.versions.folder.spark, row["model_path"])
            )
        inputs = self.inputs.recoded(row["bucket_order"])
        return TreeEnsemble(row["model_type"], inputs, row["base_margin"], row["nodes"])
