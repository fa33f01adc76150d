"""Scoring for tree ensembles stored as node lists.

As nested ``CASE`` expressions, even fifty small trees exceed the JVM's method size limit for compilation
and run slower than the Arrow UDF below; a full forest is sixty times larger. The trees are therefore
evaluated on Arrow batches inside each task, and only the sum of the leaf values is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.models.inputs import ModelInputs
from scoreloom.session import register_pickle_by_value
from scoreloom.sources.schemas import DOUBLE, INT, STRING, record

register_pickle_by_value(__name__)

RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"

# Node 0 is the root. Rows with feature <= threshold go to the left child. Leaves have a null feature.
NODE_SCHEMA = record(
    tree_no=INT,
    node_no=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    leaf_value=DOUBLE,
)

# Nested (feature index, threshold, left, right) tuples ending in leaf indices, and the leaf values from left to right.
NestedTree = tuple[Any, np.ndarray]


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted tree ensemble and its feature encoder.

    A random forest's probability is the mean of the predicted leaf values. A boosted model's is the sigmoid of
    ``base_margin`` plus their sum.
    """

    model_type: str
    inputs: ModelInputs
    base_margin: float
    nodes: Sequence[Mapping[str, Any]]

    def __post_init__(self) -> None:
        if self.model_type not in (RANDOM_FOREST, GRADIENT_BOOSTING):
            raise ValueError(f"unknown model type {self.model_type!r}")

    def recoded(self, bucket_order: Sequence[str]) -> TreeEnsemble:
        """Return a copy that encodes buckets in ``bucket_order``, without refitting the trees."""
        return replace(self, inputs=self.inputs.recoded(bucket_order))

    def score(
        self,
        df: DataFrame,
        output_column: str = "probability",
        where: Column | None = None,
    ) -> DataFrame:
        """Add the predicted probability as ``output_column``."""
        return df.withColumn(output_column, self.probability(where))

    def probability(self, where: Column | None = None) -> Column:
        """Return the probability of label 1. Unscorable rows and those failing ``where`` are skipped and get null."""
        should_score = (
            self.inputs.scorable() if where is None else self.inputs.scorable() & where
        )
        trees = self._trees()
        total = _make_leaf_sum_udf(trees)(should_score, *self.inputs.encoded())
        if self.model_type == RANDOM_FOREST:
            return total / len(trees)
        return 1.0 / (1.0 + F.exp(-(total + self.base_margin)))

    def _trees(self) -> list[NestedTree]:
        nodes = {(node["tree_no"], node["node_no"]): node for node in self.nodes}
        feature_indices = {
            name: index for index, name in enumerate(self.inputs.columns)
        }

        def build_subtree(tree_no: int, node_no: int, leaves: list[float]) -> Any:
            node = nodes[tree_no, node_no]
            if node["feature"] is None:
                leaves.append(node["leaf_value"])
                return len(leaves) - 1
            left = build_subtree(tree_no, node["left_no"], leaves)
            right = build_subtree(tree_no, node["right_no"], leaves)
            return feature_indices[node["feature"]], node["threshold"], left, right

        trees = []
        for tree_no in sorted({tree_no for tree_no, _ in nodes}):
            leaves: list[float] = []
            trees.append((build_subtree(tree_no, 0, leaves), np.array(leaves)))
        return trees


def _make_leaf_sum_udf(trees: list[NestedTree]) -> Callable[..., Column]:
    """Build an Arrow UDF that sums leaf values, given a row mask and the encoded features."""

    def leaf_sum(should_score: pa.Array, *features: pa.Array) -> pa.Array:
        mask = should_score.fill_null(False).to_numpy(zero_copy_only=False)
        sums = np.zeros(len(mask))
        if mask.any():
            sums[mask] = sum_leaf_values(
                trees,
                [values.to_numpy(zero_copy_only=False)[mask] for values in features],
            )
        return pa.array(sums, mask=~mask)

    return F.arrow_udf(leaf_sum, DOUBLE)


def make_leaf_finder(
    columns: Sequence[np.ndarray], max_leaves: int
) -> Callable[[Any], Any]:
    """Build a function that takes a nested tree and returns each row's leaf index."""
    leaf_dtype = np.min_scalar_type(max_leaves - 1)

    @lru_cache(maxsize=1024)
    def goes_right(feature_index: int, threshold: float) -> np.ndarray:
        return (columns[feature_index] > threshold).astype(leaf_dtype)

    # Leaves in the right subtree have higher indices, so an element-wise maximum selects the branch for all rows.
    def find_leaf(node: Any) -> Any:
        if isinstance(node, int):
            return node
        feature_index, threshold, left, right = node
        if isinstance(left, int):
            # np.maximum with a scalar is several times slower than this arithmetic.
            return (
                goes_right(feature_index, threshold) * (find_leaf(right) - left) + left
            )
        leaf_indices = goes_right(feature_index, threshold) * find_leaf(right)
        return np.maximum(leaf_indices, find_leaf(left), out=leaf_indices)

    return find_leaf


def sum_leaf_values(
    trees: list[NestedTree], columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum each row's predicted leaf values across all trees."""
    find_leaf = make_leaf_finder(
        columns, max((len(values) for _, values in trees), default=1)
    )
    total = np.zeros(len(columns[0]))
    for root, values in trees:
        total += values.take(find_leaf(root))
    return total
