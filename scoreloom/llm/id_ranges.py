"""Range partitioning of texts by id into numbered ranges of roughly equal size.

Ranges depend only on the data, so they are deterministic across clusters and task retries.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.groups import get_shuffle_partitions
from scoreloom.sources.scratch import materialize_to_scratch

# These limit the size of the collected id sample and the broadcast layout. A larger corpus gets larger ranges.
MAX_RANGES = 2**16
_SAMPLES_PER_RANGE = 8

_TASK_BYTES = 2**28
_LAYOUT_SCHEMA = "bucket int, first int, crowds array<struct<id: long, ways: int>>"


def partition_by_id_range(df: DataFrame, range_bytes: float) -> DataFrame:
    """Range-partition (``id``, ``text``) rows, returning (``range``, ``id``, ``text``, ``copies``).

    Each partition holds complete ranges in sorted order, with null ids first. A hot id, whose rows exceed the size
    of a range, gets dedicated ranges. Its duplicate rows are collapsed to one per range and counted in ``copies``.
    """
    sort_key = F.coalesce(F.col("id").cast("double"), F.lit(-math.inf))
    sizes_df = materialize_to_scratch(
        df.groupBy("id").agg(
            F.sum(_text_size_bytes()).alias("bytes"), F.count("*").alias("rows")
        )
    )
    total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
    bytes_per_sample = math.ceil(
        max(range_bytes, total_bytes / MAX_RANGES) / _SAMPLES_PER_RANGE
    )
    range_bytes = bytes_per_sample * _SAMPLES_PER_RANGE

    n_splits = F.least("rows", F.ceil(F.col("bytes") / range_bytes))
    sample_df = sizes_df.filter(
        F.pmod(F.xxhash64(sort_key), bytes_per_sample) < F.col("bytes")
    ).select("id", sort_key, n_splits)
    sample = (
        sample_df.toDF("id", "place", "ways")
        .toArrow()
        .sort_by([("place", "ascending"), ("id", "ascending")])
    )
    bounds = np.unique(sample["place"].to_numpy())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]
    hot_ids = sample.filter(sample["ways"].to_numpy() > 1)

    # Bucketizer requires at least one interior split, so add one above every possible id.
    splits = [-math.inf, *bounds.tolist(), 2.0**64, math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="place", outputCol="bucket"
    ).transform(df.withColumn("place", sort_key))
    bucketed_df = bucketed_df.select(
        F.col("bucket").cast("int"), "id", "text", F.lit(1).cast("long").alias("copies")
    )
    if len(hot_ids):
        layout, n_ranges = _build_range_layout(bounds, hot_ids)
        ranged_df = _spread(
            bucketed_df,
            df.sparkSession.createDataFrame(layout, _LAYOUT_SCHEMA),
            range_bytes,
        )
    else:
        ranged_df = bucketed_df.withColumnRenamed("bucket", "range")
        n_ranges = len(bounds) + 1
    n_partitions = min(
        n_ranges,
        max(get_shuffle_partitions(df.sparkSession), total_bytes // _TASK_BYTES),
    )
    return ranged_df.repartitionById(n_partitions, "range").sortWithinPartitions(
        "range", "id", "text"
    )


def _text_size_bytes() -> Column:
    return F.octet_length("text").cast("long") + 1


def _build_range_layout(
    bounds: np.ndarray, hot_ids: pa.Table
) -> tuple[list[tuple], int]:
    """Return each bucket's first range and hot ids, plus the total range count. A new range starts after each hot id."""
    hot_ids_by_bucket = defaultdict(list)
    for bucket, hot_id in zip(
        np.searchsorted(bounds, hot_ids["place"].to_numpy(), "right"),
        hot_ids.to_pylist(),
    ):
        hot_ids_by_bucket[bucket].append((hot_id["id"], hot_id["ways"]))
    layout, n_ranges = [], 0
    for bucket in range(len(bounds) + 1):
        layout.append((bucket, n_ranges, hot_ids_by_bucket[bucket]))
        n_ranges += 1 + sum(n_splits + 1 for _, n_splits in hot_ids_by_bucket[bucket])
    return layout, n_ranges


def _spread(
    bucketed_df: DataFrame, layout_df: DataFrame, range_bytes: int
) -> DataFrame:
    """Assign rows to ranges, distributing each hot id's rows by text hash and splitting duplicate texts evenly."""
    row_id = F.col("id")
    preceding_hot_ids = F.filter(
        "crowds", lambda hot_id: F.coalesce(hot_id["id"] < row_id, row_id.isNotNull())
    )
    first_range = F.aggregate(
        preceding_hot_ids, F.col("first"), lambda acc, hot_id: acc + hot_id["ways"] + 1
    )
    n_splits = F.get(
        F.filter("crowds", lambda hot_id: hot_id["id"].eqNullSafe(row_id)), 0
    )["ways"]
    ranged_df = bucketed_df.join(F.broadcast(layout_df), "bucket").withColumns(
        {"range": first_range, "ways": n_splits}
    )

    hot_counts_df = (
        ranged_df.filter("ways IS NOT NULL")
        .groupBy("range", "ways", "id", "text")
        .count()
    )
    split_counts_df = hot_counts_df.withColumn(
        "shares",
        F.least("count", F.ceil(F.col("count") * _text_size_bytes() / range_bytes)),
    )
    salted_df = split_counts_df.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    ).selectExpr(
        "int(range + (pmod(xxhash64(text), ways) + share) % ways)",
        "id",
        "text",
        "(count + share) div shares",
    )
    return (
        ranged_df.filter("ways IS NULL")
        .select("range", "id", "text", "copies")
        .union(salted_df)
    )
