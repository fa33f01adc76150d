"""Multi-stage computation of upper convex hulls of integer points.

A point that is not a hull vertex within a subset cannot be a vertex of the full group's hull. Each subset
can therefore be pruned independently, and only the remaining candidates need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.sizing import is_small
from scoreloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bucket width along x for the intermediate pruning stage.
_STRETCH = 10_000_000


def upper_hull(points: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Return the rows that are strict vertices of their group's upper hull, including both endpoints.

    ``x`` and ``y`` are counts, and ``x`` must be unique within a group.
    """

    def select_vertices(table: pa.Table) -> pa.Table:
        if table.num_rows < 3:
            return table
        return table.take(
            _find_hull_vertices(
                _assign_group_ids(table, by), table[x].to_numpy(), table[y].to_numpy()
            )
        )

    def select_batch_vertices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from select_vertices(pa.Table.from_batches([batch])).to_batches()

    schema = points.schema.toNullable()
    if not is_small(points):
        points = points.mapInArrow(select_batch_vertices, schema)
        points = points.groupBy(*by, F.floor(F.col(x) / _STRETCH)).applyInArrow(
            select_vertices, schema
        )
    return points.groupBy(*by).applyInArrow(select_vertices, schema)


def _assign_group_ids(table: pa.Table, by: Sequence[str]) -> np.ndarray:
    group_ids = np.zeros(table.num_rows, np.int64)
    for name in by:
        codes = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        group_ids = np.unique(group_ids * table.num_rows + codes, return_inverse=True)[
            1
        ]
    return group_ids


def _find_hull_vertices(
    group_ids: np.ndarray, xs: np.ndarray, ys: np.ndarray
) -> np.ndarray:
    """Return vertex indices by repeatedly dropping points on or below the line between their neighbours."""
    indices = np.lexsort((xs, group_ids))
    # Use Python integers for large counts, whose products could overflow 64 bits.
    if max(xs.max(), ys.max()) >= 2**31:
        xs, ys = xs.astype(object), ys.astype(object)
    while True:
        dx = np.diff(xs[indices])
        dy = np.diff(ys[indices])
        drop_mask = (dy[:-1] * dx[1:] <= dy[1:] * dx[:-1]) & (
            group_ids[indices[:-2]] == group_ids[indices[2:]]
        )
        if not drop_mask.any():
            return indices
        indices = np.delete(indices, np.flatnonzero(drop_mask) + 1)
