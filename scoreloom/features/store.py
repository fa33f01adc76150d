"""Online store: a snapshot of each entity's latest features, joined to requests at serving time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.view import FeatureView
from scoreloom.sources.folders import Folder
from scoreloom.sources.snapshots import SnapshotTable

# Lookback window for the initial load of an empty store.
FULL_LOAD_LOOKBACK = timedelta(days=3650)


@dataclass(frozen=True)
class OnlineStore:
    """Online snapshot of a single feature view."""

    view: FeatureView
    table: SnapshotTable

    @classmethod
    def at(cls, view: FeatureView, folder: Folder) -> OnlineStore:
        """Return a handle to a new or existing store in ``folder``, bucketed by the view's key."""
        return cls(view, SnapshotTable(folder, bucket_key=view.key))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read each entity's key, timestamp and features, pruning to the buckets for ``keys_df`` if given."""
        return self.view.project(self.table.read(keys_df))

    def loaded_until(self) -> datetime | None:
        """Return the high-water mark up to which the history has been loaded without gaps."""
        high_water_mark = self.table.notes().get("loaded_until")
        return datetime.fromisoformat(high_water_mark) if high_water_mark else None

    def load(
        self,
        history: DataFrame,
        row_id: str,
        end: datetime,
        start: datetime | None = None,
        afresh: bool = False,
    ) -> DataFrame:
        """Upsert a time range of the history into the store and publish the result as a new version.

        ``start`` defaults to ``loaded_until``. The latest row per key is kept. Ties prefer incoming rows over
        the existing row, then the highest ``row_id``. As a result, keys are never dropped, timestamps never
        decrease and loads are idempotent. Returns the merged rows with an ``action`` column:
        ``inserted``, ``updated`` or ``kept``. Set ``afresh`` for a full refresh that ignores existing rows.
        """
        view = self.view
        is_incremental = self.table.exists() and not afresh
        resume_at = (
            self.loaded_until() if is_incremental else None
        ) or end - FULL_LOAD_LOOKBACK
        start = start or resume_at
        extra_cols = [] if row_id in view.fields.names else [row_id]
        df = view.scan(history, start, end, *extra_cols).withColumn("_new", F.lit(True))
        if is_incremental:
            df = df.unionByName(
                self.read().withColumn("_new", F.lit(False)), allowMissingColumns=True
            )

        value_cols = [view.time_field, *view.fields.names]
        latest_row = F.max_by(
            F.struct("_new", *value_cols), F.struct(view.time_field, "_new", row_id)
        )
        action = (
            F.when(F.col("_all_new"), "inserted")
            .when(F.col("_row._new"), "updated")
            .otherwise("kept")
        )
        merged_df = (
            df.groupBy(view.key)
            .agg(latest_row.alias("_row"), F.bool_and("_new").alias("_all_new"))
            .select(
                view.key,
                action.alias("action"),
                *(f"_row.{name}" for name in value_cols),
            )
        )
        progress = (
            {"loaded_until": end.isoformat()} if start <= resume_at <= end else {}
        )
        return self.table.replace(
            merged_df, unlisted=["action"], view=view.describe(), **progress
        )
