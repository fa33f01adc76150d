"""Append-only Parquet tables with idempotent writes."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import conform_to_schema, records_to_dataframe


def append_files(df: DataFrame, folder: Folder, *partition_by: str) -> None:
    """Append a DataFrame to a Parquet folder.

    Each append stages its files under a random attempt ID. With the default ID, it would also commit
    any staged files left behind by an earlier append that was killed.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
    )
    writer.mode("append").partitionBy(*partition_by).parquet(folder.path)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table with one immutable row per key. Key comparison is null-safe."""

    folder: Folder
    schema: StructType
    key: Sequence[str]

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist yet."""
        if self.folder.exists():
            return self.folder.read(self.schema)
        return records_to_dataframe(self.folder.spark, [], self.schema)

    def highest(self, column: str) -> Any:
        """Return the maximum value of a column, or ``None`` if the table is empty."""
        max_row = self.read().select(column).orderBy(column, ascending=False).first()
        return max_row[0] if max_row else None

    def add(self, df: DataFrame) -> None:
        """Append only rows with new keys, so a completed or partial append is safe to retry."""
        df = conform_to_schema(df, self.schema)
        if self.folder.exists():
            existing_keys_df = self.read().select(F.struct(*self.key).alias("_stored"))
            df = df.join(
                existing_keys_df, F.struct(*self.key) == F.col("_stored"), "left_anti"
            )
        append_files(df, self.folder)
