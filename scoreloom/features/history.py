"""Offline feature history: append-only Parquet, partitioned by event date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scoreloom.features.view import EVENT_DATE
from scoreloom.functions.times import period_start
from scoreloom.operators.sizing import (
    collect_at_most,
    estimate_input_bytes,
    materialize_if_large,
)
from scoreloom.session import session_settings
from scoreloom.sources.appends import append_files
from scoreloom.sources.folders import Folder, CommitLog
from scoreloom.sources.schemas import DATE, conform_to_schema

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TASK_BYTES = 32 * 1024 * 1024
_MAX_CALENDAR_DAYS = date.max.toordinal() + 1


@dataclass(frozen=True)
class FeatureHistory:
    """Feature rows uniquely identified by ``key`` and partitioned by the date of ``time_field``."""

    folder: Folder
    key: Sequence[str]
    time_field: str

    def read(self) -> DataFrame:
        """Read all rows, including the ``event_date`` partition column."""
        return self._read([self.folder])

    def append(self, batch: DataFrame) -> None:
        """Deduplicate the batch by key and append the rows with new keys.

        The first batch defines the schema, and later batches must conform to it. Only the batch's date partitions
        are read and written, so cost scales with the batch rather than the full history. Appends are idempotent:
        rerunning a completed or interrupted append adds only the missing rows.
        """
        is_first_batch = not self._schema_log.count()
        if is_first_batch:
            self._schema_log.append(batch.schema.toNullable().jsonValue())
        df = conform_to_schema(batch, self._schema()).dropDuplicates(list(self.key))
        df = df.withColumn(EVENT_DATE, period_start(self.time_field, "day"))
        if not is_first_batch:
            df = materialize_if_large(df)
            days = collect_at_most(
                df.select(df[EVENT_DATE].cast("string")).distinct(),
                _MAX_CALENDAR_DAYS,
                "dates",
            )
            partitions = [
                self.folder / f"{EVENT_DATE}={day or _NULL_PARTITION}"
                for (day,) in days
            ]
            if existing_partitions := [
                partition for partition in partitions if partition.exists()
            ]:
                df = df.join(
                    self._read(existing_partitions), list(self.key), "left_anti"
                )
        # Range partitioning keeps a low-volume date in one file and spreads a high-volume date across tasks. Spark
        # would write a small batch in a single task, but opening a file per date is slow enough to parallelize.
        cores = self.folder.spark.sparkContext.defaultParallelism
        num_partitions_arg = (
            [cores] if estimate_input_bytes(df) < cores * _TASK_BYTES else []
        )
        append_files(
            df.repartitionByRange(*num_partitions_arg, EVENT_DATE, *self.key),
            self.folder,
            EVENT_DATE,
        )

    @property
    def _schema_log(self) -> CommitLog:
        return CommitLog(self.folder / "_schema")

    def _schema(self) -> StructType:
        return StructType.fromJson(self._schema_log.last())

    def _read(self, folders: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        reader = spark.read.schema(self._schema().add(EVENT_DATE, DATE)).option(
            "basePath", self.folder.path
        )
        # Cap partition discovery parallelism; by default Spark launches one listing task per date directory.
        listing_tasks = str(spark.sparkContext.defaultParallelism)
        with session_settings(
            spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            return reader.parquet(*(folder.path for folder in folders))
