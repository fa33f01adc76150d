"""Paths on any Hadoop-compatible file system, and the JSON commit logs stored alongside tables."""

from __future__ import annotations

import bisect
import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Entries that Spark creates in a table folder: data files, partitions and staging directories.
_TABLE_ENTRY = re.compile(r"part-\d+|\w+=|_temporary|\.spark-staging-")


@dataclass(frozen=True)
class Folder:
    """A path or URI together with the session that resolves it. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the Parquet table at this path, inferring the schema if none is given."""
        reader = self.spark.read
        return (reader if schema is None else reader.schema(schema)).parquet(self.path)

    def write(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the Parquet table at this path and read it back."""
        self._overwrite(df, partition_by, "static")
        return (
            self.read(df.schema).select(*df.columns)
            if partition_by
            else self.read(df.schema)
        )

    def write_dates(
        self, df: DataFrame, date_col: str, dates: Sequence[date]
    ) -> DataFrame:
        """Overwrite the given date partitions and read them back, leaving other partitions unchanged."""
        empty_df = df.drop(date_col).filter("false")
        partitions = [self / f"{date_col}={day}" for day in dates]
        old_files = {
            partition: set(partition.read(empty_df.schema).inputFiles())
            for partition in partitions
            if partition.exists()
        }
        self._overwrite(df, [date_col], "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for partition, files in old_files.items():
            if files.intersection(partition.read(empty_df.schema).inputFiles()):
                partition.write(empty_df)
        stored_df = self.read(df.schema).select(*df.columns)
        return stored_df.filter(
            stored_df[date_col].isin([day.isoformat() for day in dates])
        )

    def require_apart_from(self, *inputs: DataFrame) -> None:
        """Raise ``FileExistsError`` if overwriting this path would delete any of the job's input files."""
        if not self.exists():
            return
        prefix = f"{urlparse(self.uri()).path}/"
        input_paths = (
            unquote(urlparse(file).path) for df in inputs for file in df.inputFiles()
        )
        if any(f"{path}/".startswith(prefix) for path in input_paths):
            raise FileExistsError(
                f"{self.path} is read by the job that would replace it"
            )

    def replacing(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that overwrites this path. Raise if ``df`` reads from it or its contents are not a table."""
        if not self.exists():
            return df.write
        self.require_apart_from(df)
        if not (self / "_SUCCESS").exists():
            file_system, path = self.hadoop()
            for entry in file_system.listStatus(path):
                if not _TABLE_ENTRY.match(name := entry.getPath().getName()):
                    raise FileExistsError(
                        f"{self.path} holds {name!r}, which is not part of a table"
                    )
        return df.write.mode("overwrite")

    def _overwrite(
        self, df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
    ) -> None:
        self.replacing(df).option("partitionOverwriteMode", overwrite_mode).partitionBy(
            *partition_by
        ).parquet(self.path)


@dataclass(frozen=True)
class CommitLog:
    """A folder of sequentially numbered JSON entries, where the latest entry holds the current state.

    Entries are immutable and committed by atomic rename, so readers never see a partial write.
    """

    folder: Folder

    def count(self) -> int:
        """Count the entries using binary search, to avoid listing a large directory."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda entry_id: not self._file(entry_id).exists(),
        )

    def read(self, entry_id: int) -> dict[str, Any]:
        """Read an entry by its 1-based ID. ID 0 returns an empty dict."""
        if entry_id == 0:
            return {}
        file_system, path = self._file(entry_id).hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def last(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the log is empty."""
        return self.read(self.count())

    def append(self, entry: dict[str, Any], after: int | None = None) -> None:
        """Append an entry. Raise ``FileExistsError`` if ``after`` is given and is no longer the latest entry ID."""
        file_system, temp_path = (self.folder / f"_draft-{uuid.uuid4().hex}").hadoop()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(entry, indent=1).encode())
        finally:
            stream.close()
        target = self._file((self.count() if after is None else after) + 1)
        if target.exists() or not file_system.rename(temp_path, target.hadoop()[1]):
            raise FileExistsError(f"another writer has added {target.path}")

    def _file(self, entry_id: int) -> Folder:
        return self.folder / f"{entry_id:08d}.json"
