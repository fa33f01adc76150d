"""Feature binning: packs training rows into blocks that store each value as a one-byte bin index."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row

from scoreloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Match MLlib's bin count and the sample size it uses to compute bin edges.
BINS = 32
_THRESHOLD_SAMPLE_ROWS = 10_000

# Sized so that a block and its derived arrays fit in the CPU cache.
_BLOCK_ROWS = 32_768

# ((partition ID, block index within the partition), bin indices with one row per feature, labels)
Block = tuple[tuple[int, int], np.ndarray, np.ndarray]


def compute_split_thresholds(
    examples: DataFrame, n_rows: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds, matching MLlib's for the same data and seed."""
    spark = examples.sparkSession
    fraction = min(1.0, _THRESHOLD_SAMPLE_ROWS / n_rows)
    # Only the JVM RDD sampler reproduces MLlib's sample.
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = examples._jdf.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, examples._jdf.schema()), spark
    )
    values = np.array(
        [
            features
            for (features,) in sample_df.select(vector_to_array("features")).collect()
        ]
    )
    return [
        _equal_frequency_thresholds(column, fraction * n_rows) for column in values.T
    ]


def packed(examples: DataFrame, thresholds: Sequence[np.ndarray]) -> RDD[Block]:
    """Bin all rows and pack them into blocks that depend on partitioning and row order, not on Arrow batch size."""
    n_features = len(thresholds)

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[0].flatten().to_numpy().reshape(-1, n_features)
            labels = batch[1].to_numpy()
            if not (np.isfinite(values).all() and np.isin(labels, (0, 1)).all()):
                raise ValueError("training needs finite inputs and labels of 0 or 1")
            matrix = np.column_stack(
                [*map(np.searchsorted, thresholds, values.T), labels]
            ).astype(np.uint8)
            yield pa.record_batch({"rows": [matrix.tobytes()]})

    def build_blocks(partition_id: int, chunks: Iterator[Row]) -> Iterator[Block]:
        matrix = np.frombuffer(
            b"".join(chunk.rows for chunk in chunks), np.uint8
        ).reshape(-1, n_features + 1)
        for block_index, start in enumerate(range(0, len(matrix), _BLOCK_ROWS)):
            columns = matrix[start : start + _BLOCK_ROWS].T.copy()
            yield (partition_id, block_index), columns[:-1], columns[-1]

    binned = examples.select(vector_to_array("features"), "label").mapInArrow(
        bin_batches, "rows binary"
    )
    return binned.rdd.mapPartitionsWithIndex(build_blocks)


def _equal_frequency_thresholds(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return midpoints that form equal-frequency bins. As in MLlib, the sample is zero-padded to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 0.5:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    thresholds = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(thresholds) + 1) * expected_size / BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
    return np.array(thresholds)
