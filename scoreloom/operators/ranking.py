"""Exact order statistics and quantiles without a global sort.

``percentile`` holds every distinct value in one aggregation buffer. This module instead counts the rows per
slice in one pass to locate each requested rank, then shuffles and sorts only the slices containing those ranks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from scoreloom.functions.numeric import exceeds, is_finite
from scoreloom.operators.cleaning import unpivot_finite_values
from scoreloom.operators.sizing import collect_at_most
from scoreloom.operators.slices import SLICE, Slices, slice_groups
from scoreloom.sources.schemas import BIGINT, INT, records_to_dataframe, record

MAX_COUNTED_SLICES = 2_000_000


class Ranking:
    """Look up rows by rank, in ascending ``order``, within a few groups such as class labels or column names.

    ``sizes`` holds the row count of each group. Rows with a null group key are excluded.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_col: str,
        order: Sequence[str],
        slicer: Callable[..., Slices] = slice_groups,
    ):
        self._group, self._order = group_col, list(order)
        self._slices = slicer(
            rows.filter(F.col(group_col).isNotNull()).select(group_col, *order),
            [group_col],
            order,
        )
        slice_counts = collect_at_most(
            self._slices.rows.groupBy(group_col, SLICE).count(),
            MAX_COUNTED_SLICES,
            "slices",
        )
        self._slice_sizes: dict[Any, dict[int, int]] = defaultdict(dict)
        for group, slice_id, size in sorted(slice_counts):
            self._slice_sizes[group][slice_id] = size
        self.sizes = {
            group: sum(sizes.values()) for group, sizes in self._slice_sizes.items()
        }

    def at(self, ranks_by_group: Mapping[Any, Sequence[int]]) -> dict[Any, list[Row]]:
        """Return the ``order`` columns of each group's rows at the given 1-based ranks."""
        locations = [
            self._locate(group, rank)
            for group, ranks in ranks_by_group.items()
            for rank in set(ranks)
        ]
        if not locations:
            return {group: [] for group in ranks_by_group}
        sliced_df = self._slices.rows
        slice_keys = [self._group, SLICE]
        schema = record(
            **{self._group: sliced_df.schema[self._group].dataType, SLICE: INT},
            _rank=BIGINT,
            _offset=BIGINT,
        )
        cumulative_count = F.sum("count").over(
            self._slices.window.orderBy(*self._order).rowsBetween(
                Window.unboundedPreceding, 0
            )
        )
        ranked_df = (
            sliced_df.filter(
                F.col(SLICE).isin({location[SLICE] for location in locations})
            )
            .groupBy(*slice_keys, *self._order)
            .count()
            .withColumn("_upto", cumulative_count)
            .join(
                F.broadcast(
                    records_to_dataframe(sliced_df.sparkSession, locations, schema)
                ),
                slice_keys,
            )
            .filter("_upto - count < _offset AND _offset <= _upto")
            .select(self._group, "_rank", F.struct(*self._order))
        )
        row_lookup = {
            (group, rank): row
            for group, rank, row in collect_at_most(
                ranked_df, len(locations), "ranked rows"
            )
        }
        return {
            group: [row_lookup[group, rank] for rank in ranks]
            for group, ranks in ranks_by_group.items()
        }

    def _locate(self, group: Any, rank: int) -> dict[str, Any]:
        offset = rank
        for slice_id, size in self._slice_sizes[group].items():
            if 0 < offset <= size:
                return {
                    self._group: group,
                    SLICE: slice_id,
                    "_rank": rank,
                    "_offset": offset,
                }
            offset -= size
        raise IndexError(f"{group!r} has no rank {rank}")


def compute_exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, float | None]:
    """Return each column's quantile over its finite values, interpolated at position ``probability * (n - 1)``."""
    ranking = Ranking(unpivot_finite_values(rows, columns), "column_name", ["value"])
    positions = {
        name: Fraction(str(probability)) * (size - 1)
        for name, size in ranking.sizes.items()
    }
    neighbours = ranking.at(
        {
            name: [math.floor(pos) + 1, math.ceil(pos) + 1]
            for name, pos in positions.items()
        }
    )
    quantiles: dict[str, float | None] = dict.fromkeys(columns)
    for name, (low, high) in neighbours.items():
        quantiles[name] = low.value + (high.value - low.value) * float(
            positions[name] % 1
        )
    return quantiles


def estimate_quantile(
    rows: DataFrame, column: str, probability: float, relative_error: float
) -> float | None:
    """Estimate a quantile of the finite values in one pass, with a rank error of at most ``relative_error * n``."""
    return next(
        iter(
            rows.filter(is_finite(column)).approxQuantile(
                column, [probability], relative_error
            )
        ),
        None,
    )


def label_above_cutoff(
    rows: DataFrame, score_col: str, cutoff: float | None
) -> DataFrame:
    """Add a ``cutoff`` column and a ``label`` that is 1 where the score is strictly above the cutoff."""
    rows = rows.withColumn("cutoff", F.lit(cutoff).cast("double"))
    return rows.withColumn(
        "label", exceeds(F.col(score_col), F.col("cutoff")).cast("long")
    )
