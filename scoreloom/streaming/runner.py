"""Helpers for configuring and starting streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.session import session_settings
from scoreloom.sources.folders import Folder, CommitLog
from scoreloom.sources.scratch import materialize_to_scratch, releasing_pins

# Duplicates can arrive arbitrarily late, so deduplication state never expires. RocksDB keeps it on disk.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_DEDUP_SALT_BUCKETS = 1024


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, assuming rows with the same key are identical.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task. To avoid skew, first deduplicate
    with a salt derived from the input partition, so at most ``_DEDUP_SALT_BUCKETS`` rows per key reach the final pass.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id() % _DEDUP_SALT_BUCKETS)
    return (
        salted.dropDuplicates([*key_cols, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key_cols))
    )


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location, trigger and Spark settings of a streaming query.

    ``every`` is the trigger interval, such as ``"1 minute"``. If unset, the query processes the available input
    and stops. ``settings`` apply only to this query, on top of ``ROCKSDB_STATE_SETTINGS``.
    """

    checkpoint: Folder
    every: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def claim(self, output: Folder) -> None:
        """Register this checkpoint as the owner of an output that is keyed by batch id.

        Batch ids restart under a different checkpoint, so new batches would be mistaken for completed ones.
        """
        identity_log = CommitLog(self.checkpoint / "identity")
        owner_log = CommitLog(output / "_stream")
        if not identity_log.count():
            identity_log.append(
                {"id": uuid.uuid4().hex, "checkpoint": self.checkpoint.uri()}
            )
        if not owner_log.count():
            owner_log.append(identity_log.last())
        if owner_log.last() != identity_log.last():
            raise FileExistsError(
                f"{output.path} belongs to the stream that began in {owner_log.last()['checkpoint']}"
            )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a writer whose sink is already configured."""
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        with session_settings(
            self.checkpoint.spark, {**ROCKSDB_STATE_SETTINGS, **self.settings}
        ):
            return writer.option("checkpointLocation", self.checkpoint.path).start()

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its id. The last batch may be replayed.

        Each batch is materialized first, so its state is updated only once however often it is read, and it is
        read in the main session, where adaptive query execution is enabled.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with releasing_pins():
                handler(materialize_to_scratch(batch, self.checkpoint.spark), batch_id)

        return self.start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )
