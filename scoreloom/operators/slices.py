"""Range-partition skewed groups into ordered slices, so that a window never runs a large group in one task.

Sampling identifies groups that exceed the target slice size and yields evenly spaced boundaries in their
sort order. Other groups are not split. An operator then works within each (group, slice) and adjusts the
results for the few split groups using a summary with one row per slice.

The boundaries are literals in the query plan, so a retried task assigns the same slices. An unrepresentative
sample can only affect load balancing, never correctness.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from scoreloom.functions.expressions import bind, literal
from scoreloom.functions.times import TIMESTAMP_FORMAT_OPTIONS
from scoreloom.operators.sizing import estimate_input_bytes, is_small
from scoreloom.sources.scratch import materialize_to_scratch

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.scoreloom.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Use smaller slices for medium-sized tables, so that a skewed group is still spread across many tasks.
_MIN_SLICES = 64
_MIN_SLICE_ROWS = 1_000

# Together these cap the sample size regardless of table size. Larger tables get larger slices.
MAX_SLICES = 2**14
SAMPLES_PER_SLICE = 16

# Maximum number of groups that can share boundaries. This caps the total slice count, and so the summary size.
_SMALL_GROUP_COUNT = 16
MAX_SUMMARY_ROWS = _SMALL_GROUP_COUNT * (MAX_SLICES + 1)

# Estimated on-disk row size, used to avoid a count before sampling.
_ESTIMATED_ROW_BYTES = 16
_UNKNOWN_BYTES = 2**60

# Target input bytes per slice when slicing on a random sort key.
_RANDOM_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Slices:
    """A DataFrame with a ``_slice`` ID that is non-decreasing in each group's sort order.

    ``cut_groups`` maps the hash of each split group to its minimum and maximum possible slice IDs.
    """

    rows: DataFrame
    by: Sequence[str]
    cut_groups: Mapping[int, tuple[int, int]] = field(default_factory=dict)
    has_hot_row: bool = False

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by group and slice."""
        return Window.partitionBy(*self.by, SLICE)

    def summarize(self, *aggregates: Column, per: Sequence[str] = ()) -> DataFrame:
        """Aggregate each slice of the split groups. Without ``per``, this returns at most ``MAX_SUMMARY_ROWS`` rows."""
        return (
            self.rows.filter(in_groups(self.by, self.cut_groups))
            .groupBy(*self.by, SLICE, *per)
            .agg(*aggregates)
        )

    def attach(self, rows: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Left join a summary on group and slice. Rows of unsplit groups get nulls.

        The summary is materialized first, so that Spark knows its size and broadcasts it only if it is small.
        """
        join_key = F.struct(*self.by, SLICE)
        summary_df = summary_df.withColumn("_place", join_key).drop(*self.by, SLICE)
        return rows.join(
            materialize_to_scratch(summary_df), join_key == F.col("_place"), "left"
        ).drop("_place")

    def hand_on(self, summary_df: DataFrame, reverse: bool = False) -> DataFrame:
        """Propagate each summary row to its group's subsequent slices, up to and including the next one with a row."""
        step, direction, end_fn = (-1, F.desc, min) if reverse else (1, F.asc, max)
        last_slices = literal(
            {
                str(group_hash): end_fn(slice_range)
                for group_hash, slice_range in self.cut_groups.items()
            },
            "map<string, int>",
        )
        next_populated_slice = F.lead(SLICE).over(
            Window.partitionBy(*self.by).orderBy(direction(SLICE))
        )
        end_slice = F.coalesce(
            next_populated_slice,
            last_slices[F.expr(_group_hash(self.by)).cast("string")],
        )
        target_slices = F.array_remove(
            F.sequence(SLICE, "_until", F.lit(step)), F.col(SLICE)
        )
        return (
            summary_df.withColumn("_until", end_slice)
            .withColumn(SLICE, F.explode(target_slices))
            .drop("_until")
        )


def slice_groups(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> Slices:
    """Split skewed groups into slices by ``order``. This runs a sampling job unless the input is small.

    Rows with the same group and sort key share a slice; ``has_hot_row`` is true if one such key exceeds the slice size.
    """
    samples = {} if is_small(rows) else _sample_skewed_groups(rows, by, order)
    if not samples:
        return Slices(rows.withColumn(SLICE, F.lit(0)), by)

    group_boundaries = [
        sample[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE] for sample in samples.values()
    ]
    boundaries = list(itertools.chain.from_iterable(group_boundaries))
    if len(samples) <= _SMALL_GROUP_COUNT and [
        rows.schema[name].dataType for name in order
    ] == [DoubleType()]:
        bucketed_df = _assign_slices_by_value(rows, order[0], boundaries)
        slice_ranges = [(0, len(boundaries) + 2)] * len(samples)
    else:
        bucketed_df = _assign_slices_by_position(
            rows, _build_sort_key(by, order), boundaries
        )
        slice_ranges = itertools.pairwise(
            itertools.accumulate(map(len, group_boundaries), initial=0)
        )
    sliced_df = bucketed_df.withColumn(
        SLICE,
        F.coalesce(F.when(in_groups(by, samples), F.col(SLICE).cast("int")), F.lit(0)),
    )
    return Slices(
        sliced_df,
        by,
        dict(zip(samples, slice_ranges)),
        has_hot_row=len(set(boundaries)) < len(boundaries),
    )


def slice_random(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> Slices:
    """Slice on the high bits of the first sort column, without a scan. It must be a uniformly random bigint."""
    n_slices = min(
        max(estimate_input_bytes(rows) // _RANDOM_SLICE_BYTES, _MIN_SLICES), MAX_SLICES
    )
    return Slices(
        rows.withColumn(
            SLICE, F.shiftright(order[0], 65 - n_slices.bit_length()).cast("int")
        ),
        by,
    )


def find_skewed_groups(
    rows: DataFrame, by: Sequence[str], n_rows: int
) -> dict[int, int]:
    """Return the estimated slice count of each group that exceeds the slice size, keyed by group hash."""
    samples = _sample_skewed_groups(rows, by, [], n_rows)
    return {
        group_hash: math.ceil(len(sample) / SAMPLES_PER_SLICE)
        for group_hash, sample in samples.items()
    }


def in_groups(by: Sequence[str], group_hashes: Collection[int]) -> Column:
    """Return a predicate matching rows whose group hash is in ``group_hashes``."""
    return F.expr(
        f"{_group_hash(by)} IN ({', '.join(f'{value}L' for value in sorted(group_hashes))})"
    )


def _assign_slices_by_position(
    rows: DataFrame, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Set each row's slice ID to the number of boundaries below its sort key, using binary search."""
    boundary_schema = ArrayType(rows.select(sort_key).schema[0].dataType)
    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), boundary_schema, TIMESTAMP_FORMAT_OPTIONS
    )
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def count_boundaries_below(key: Column) -> Column:
        def bisect_step(index: Column, stride: Column) -> Column:
            return F.when(
                key > F.try_element_at(boundary_array, index + stride), index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), bisect_step)

    return rows.withColumn(SLICE, bind(sort_key, count_boundaries_below))


def _assign_slices_by_value(
    rows: DataFrame, value_col: str, boundaries: Sequence[str]
) -> DataFrame:
    """Bucketize every group on the union of all groups' boundaries. MLlib's search is several times faster."""
    splits = {float(json.loads(boundary).get(value_col, 0)) for boundary in boundaries}
    splits = [-math.inf, *sorted(filter(math.isfinite, splits | {0.0})), math.inf]
    return Bucketizer(
        splits=splits, inputCol=value_col, outputCol=SLICE, handleInvalid="keep"
    ).transform(rows)


def _group_hash(by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *(f'`{name}`' for name in by)])})"


def _build_sort_key(by: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(F.expr(_group_hash(by)).alias("_group"), *order)


def _sample_skewed_groups(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], n_rows: int | None = None
) -> dict[int, list[str]]:
    """Sample about ``SAMPLES_PER_SLICE`` sort keys per slice from each skewed group, as JSON strings in sort order.

    Without ``n_rows``, the sampling fraction comes from the input size; rows are counted only if it proves too high.
    """
    if n_rows is None and estimate_input_bytes(rows) >= _UNKNOWN_BYTES:
        n_rows = rows.count()
    estimated_rows = (
        estimate_input_bytes(rows) // _ESTIMATED_ROW_BYTES + 1
        if n_rows is None
        else n_rows
    )
    rows_per_slice = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    rows_per_slice = min(
        rows_per_slice, max(estimated_rows // _MIN_SLICES, _MIN_SLICE_ROWS)
    )
    if n_rows is not None and n_rows <= rows_per_slice:
        return {}
    max_samples = MAX_SLICES * SAMPLES_PER_SLICE
    fraction = min(
        1.0, SAMPLES_PER_SLICE / rows_per_slice, 0.95 * max_samples / estimated_rows
    )
    sample_df = rows.sample(fraction=fraction, seed=0).select(
        _build_sort_key(by, order).alias("position")
    )
    sorted_df = (
        sample_df.repartition(1).sortWithinPartitions("position").limit(max_samples)
    )
    json_keys = [
        json_key
        for (json_key,) in sorted_df.select(
            F.to_json("position", TIMESTAMP_FORMAT_OPTIONS)
        ).collect()
    ]
    if n_rows is None and len(json_keys) == max_samples:
        return _sample_skewed_groups(rows, by, order, rows.count())
    groups = itertools.groupby(
        json_keys, key=lambda json_key: json.loads(json_key)["_group"]
    )
    samples = {group_hash: list(sort_keys) for group_hash, sort_keys in groups}
    return {
        group_hash: sort_keys
        for group_hash, sort_keys in samples.items()
        if len(sort_keys) > SAMPLES_PER_SLICE
    }
