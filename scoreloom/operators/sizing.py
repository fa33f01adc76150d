"""Size checks that guard broadcasts, unsliced windows and collecting results to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from scoreloom.sources.scratch import materialize_to_scratch, get_shared_folder

# On-disk input size that a single task can process in about a second.
SMALL_INPUT_BYTES = 2 * 1024 * 1024


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size from plan statistics, without running a job. Unknown sizes yield a huge value."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).computeStats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input is small enough that sampling for skew would cost more than the skew itself.

    Always false when broadcasting is disabled. Fails fast on a cluster without the shared folder that large
    inputs require, so that a job does not start failing only after its data has grown.
    """
    get_shared_folder(df.sparkSession)
    return estimate_input_bytes(df) <= min(
        SMALL_INPUT_BYTES, get_broadcast_threshold(df.sparkSession)
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame to make repeated scans cheap. Small ones are returned unchanged."""
    return df if is_small(df) else materialize_to_scratch(df)


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a result that is expected to be small. Raise rather than truncate if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows
