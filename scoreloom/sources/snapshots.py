"""Versioned Parquet tables with snapshot isolation for concurrent readers."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.operators.latest import get_latest_per_key
from scoreloom.operators.sizing import collect_at_most, estimate_input_bytes
from scoreloom.sources.folders import Folder, CommitLog

# Upserts are compacted into the base once they reach this fraction of the table's size in bytes.
_COMPACTION_RATIO = 0.2

MAX_BUCKETS = 2**16
_BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class _Version:
    """Snapshot metadata: the base (a subfolder or an external table) and the upsert subfolders written since."""

    number: int = 0
    schema: Mapping[str, Any] = field(default_factory=dict)
    base: str | None = None
    adopted: str | None = None
    buckets: int = 0
    upserts: Sequence[str] = ()
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class SnapshotTable:
    """A table whose current version is defined by the latest entry in its commit log.

    Data is written to a new subfolder before the commit, so an interrupted write never exposes a partial
    version and readers keep the version they started with. Old versions must be removed manually. If
    ``bucket_key`` is set, rows are hash-partitioned by that key into buckets of about ``bucket_bytes``.
    """

    folder: Folder
    max_upserts: int = 8
    bucket_key: str | None = None
    bucket_bytes: int = 2**27

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._current().number > 0

    def notes(self) -> Mapping[str, Any]:
        """Return the metadata that writers committed with the data, such as load progress."""
        return self._current().notes

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read the current version. If ``lookup_df`` is given, prune buckets that cannot contain its keys."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"no snapshot was published in {self.folder.path}")
        if lookup_df is None or version.buckets < 2:
            return self._read(version)
        bucket_expr = self._bucket(StructType.fromJson(version.schema), version.buckets)
        bucket_rows = collect_at_most(
            lookup_df.select(bucket_expr).distinct(), version.buckets, "buckets"
        )
        return self._read(version, [bucket_id for (bucket_id,) in bucket_rows])

    def adopt(self, table: Folder, schema: StructType, **notes: Any) -> None:
        """Register a Parquet table as the first version without copying or modifying it. No-op if a version exists."""
        if not self.exists():
            self._publish(_Version(adopted=table.uri()), schema, notes)

    def replace(
        self, rows: DataFrame, unlisted: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Publish the rows as a full snapshot and read them back. ``unlisted`` columns are hidden from other readers."""
        current = self._current()
        num_buckets = self._buckets_for(rows)
        version = replace(
            current,
            base=self._write(rows, num_buckets),
            buckets=num_buckets,
            adopted=None,
            upserts=(),
        )
        self._publish(version, rows.drop(*unlisted).schema, notes)
        return self._read(replace(version, schema=rows.schema.jsonValue()))

    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        **notes: Any,
    ) -> None:
        """Upsert the rows, keeping the latest existing or new row per key according to ``order_cols``.

        Uses merge-on-read: only the new rows are written, and readers deduplicate. Once there are more than
        ``max_upserts`` batches they are merged together, and compacted into the base only when they are large
        relative to it. This avoids rewriting a large table for frequent small batches.
        """
        current = self._current()
        upserts = [
            *current.upserts,
            self._write(get_latest_per_key(rows, key_cols, order_cols)),
        ]
        current = self._publish(
            replace(current, upserts=upserts, key=key_cols, order=order_cols),
            rows.schema,
            notes,
        )
        if len(upserts) <= self.max_upserts:
            return
        upserts_df = self._read(replace(current, base=None, adopted=None))
        if estimate_input_bytes(upserts_df) < _COMPACTION_RATIO * estimate_input_bytes(
            self._read(current)
        ):
            self._publish(
                replace(current, upserts=[self._write(upserts_df)]), rows.schema, {}
            )
        else:
            self.compact()

    def compact(self) -> None:
        """Compact pending upserts into a new base with one row per key."""
        if self._current().upserts:
            self.replace(self.read())

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.folder / "_versions")

    def _current(self) -> _Version:
        return _Version(**self._log.last())

    def _read(
        self, version: _Version, bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        schema = StructType.fromJson(version.schema)
        base_folders = [Folder(spark, version.adopted)] if version.adopted else []
        if version.base and bucket_ids is None:
            base_folders = [self.folder / version.base]
        elif version.base:
            base_folders = [
                partition
                for bucket_id in bucket_ids
                if (
                    partition := self.folder
                    / version.base
                    / f"{_BUCKET_COLUMN}={bucket_id}"
                ).exists()
            ]

        def read_folders(folders: Sequence[Folder]) -> DataFrame:
            return (
                spark.read.schema(schema)
                .parquet(*(folder.path for folder in folders))
                .select(*schema.names)
            )

        if not version.upserts:
            return read_folders(base_folders)
        combined_df = read_folders(base_folders).union(
            read_folders([self.folder / name for name in version.upserts])
        )
        return get_latest_per_key(combined_df, version.key, version.order)

    def _buckets_for(self, rows: DataFrame) -> int:
        """Return the bucket count: 0 if unbucketed, otherwise 1 or a multiple of the shuffle partition count.

        Using a multiple ensures that each task holds whole buckets after a shuffle by key.
        """
        if self.bucket_key is None:
            return 0
        target_buckets = min(
            math.ceil(estimate_input_bytes(rows) / self.bucket_bytes), MAX_BUCKETS
        )
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            1
            if target_buckets <= 1
            else math.ceil(target_buckets / shuffle_partitions) * shuffle_partitions
        )

    def _bucket(self, schema: StructType, num_buckets: int) -> Column:
        return F.pmod(
            F.hash(F.col(self.bucket_key).try_cast(schema[self.bucket_key].dataType)),
            num_buckets,
        )

    def _write(self, rows: DataFrame, num_buckets: int = 0) -> str:
        name = f"rows-{uuid.uuid4().hex}"
        writer = rows.write
        if num_buckets:
            writer = rows.withColumn(
                _BUCKET_COLUMN, self._bucket(rows.schema, num_buckets)
            ).write.partitionBy(_BUCKET_COLUMN)
        writer.parquet((self.folder / name).path)
        return name

    def _publish(
        self, pending: _Version, schema: StructType, notes: Mapping[str, Any]
    ) -> _Version:
        """Commit a modified copy of the current version as the next version. Raise on a concurrent commit."""
        version = replace(
            pending,
            number=pending.number + 1,
            schema=schema.jsonValue(),
            notes=pending.notes | notes,
        )
        self._log.append(asdict(version), after=pending.number)
        return version
