"""Distributed level-wise training of random forests and gradient-boosted trees on blocks of binned rows.

Each level is one Spark job over all rows: tasks build histograms per leaf, feature and bin, and Spark merges them.
Boosting builds histograms only for the smaller sibling and derives the other by subtraction from the parent.
Per-row state does not grow with the number of trees, and task output does not grow with the number of rows.
Boosting produces the same trees as MLlib. Random forests follow MLlib's algorithm but use different random samples.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import partial
from operator import attrgetter
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame

from scoreloom.models.blocks import Block, packed, compute_split_thresholds
from scoreloom.models.ensemble import NestedTree, make_leaf_finder, sum_leaf_values
from scoreloom.models.trees import Node, to_mllib_model
from scoreloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The parameters that may differ from MLlib's defaults.
_COMMON = {
    "maxDepth",
    "minInstancesPerNode",
    "seed",
    "cacheNodeIds",
    "checkpointInterval",
    "maxMemoryInMB",
}
_FREE_PARAMS = {
    RandomForestClassifier: _COMMON | {"numTrees", "featureSubsetStrategy"},
    GBTClassifier: _COMMON | {"maxIter", "stepSize"},
}

# Leaf lookup costs one operation per node, which is inefficient for deeper trees.
_MOST_LEVELS = 10

_TREES_AT_ONCE = 50
_TREES_PER_STORED_MARGIN = 5
_TREES_PER_CHECKPOINT = 100
_PARTITIONS_SUMMED_AT_ONCE = 256

# Lookup table from 16 random bits to a row's bootstrap weight: Poisson with mean 1 (Oza and Russell, 2001).
_POISSON_UPTO = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)])
_POISSON = np.searchsorted(_POISSON_UPTO, np.arange(2**16) + 0.5).astype(np.uint8)

# A leaf's best split: the gain, the index into the candidate features, the last bin on the left, and the
# (count, sum, sum of squares) statistics of the parent, the left child and the right child.
_Split = tuple[float, int, int, list[float], list[float], list[float]]

# A block with each row's margin: the sum of its leaf values so far, equal to half its log odds.
_BlockWithMargins = tuple[Block, np.ndarray | float]


def can_grow(estimator: Estimator) -> bool:
    """Return whether ``fit_model_family`` supports this estimator type and all of its parameter values."""
    if type(estimator) not in _FREE_PARAMS:
        return False
    overridden = {
        param.name
        for param, value in estimator.extractParamMap().items()
        if not estimator.hasDefault(param) or value != estimator._defaultParamMap[param]
    }
    valid_subset = estimator.getFeatureSubsetStrategy() in ("auto", "all", "sqrt")
    return (
        overridden <= _FREE_PARAMS[type(estimator)]
        and valid_subset
        and 1 <= estimator.getMaxDepth() <= _MOST_LEVELS
    )


def get_family_key(estimator: Estimator) -> Hashable:
    """Return a grouping key of all parameters except ``maxIter`` (boosting) or ``maxDepth`` (random forest).

    Estimators with the same key form a family, in which larger models extend smaller ones.
    """
    size = "maxIter" if isinstance(estimator, GBTClassifier) else "maxDepth"
    return frozenset(
        (param.name, value)
        for param, value in estimator.extractParamMap().items()
        if param.name != size
    )


def fit_model_family(
    family: Sequence[Estimator], train_df: DataFrame, n_rows: int
) -> list[Model]:
    """Fit a family of estimators on all ``n_rows`` of ``features`` and ``label``.

    The partitioning and row order of ``train_df`` must be fixed. Only the largest model is trained; the others are
    truncated from it and match what their estimators would produce if fitted separately.
    """
    thresholds = compute_split_thresholds(train_df, n_rows, family[0].getSeed())
    blocks = packed(train_df, thresholds).persist(StorageLevel.MEMORY_AND_DISK)
    hist_shape = len(thresholds), max(map(len, thresholds)) + 1
    try:
        if isinstance(family[0], GBTClassifier):
            trees = _fit_boosted_trees(
                max(family, key=GBTClassifier.getMaxIter), blocks, *hist_shape
            )
            ensembles = [trees[: est.getMaxIter()] for est in family]
        else:
            roots = _fit_random_forest(
                max(family, key=RandomForestClassifier.getMaxDepth), blocks, *hist_shape
            )
            ensembles = [
                [(root.pruned(est.getMaxDepth()), 1.0) for root in roots]
                for est in family
            ]
    finally:
        blocks.unpersist()
    return [
        to_mllib_model(train_df.sparkSession, est, trees, thresholds)
        for est, trees in zip(family, ensembles)
    ]


def _fit_random_forest(
    estimator: Estimator, blocks: RDD[Block], n_features: int, n_bins: int
) -> list[Node]:
    seed = estimator.getSeed() % 2**64
    subset_strategy = estimator.getFeatureSubsetStrategy()
    roots = [Node() for _ in range(estimator.getNumTrees())]
    rng = np.random.default_rng(seed)
    use_all_features = subset_strategy == "all" or (
        subset_strategy == "auto" and len(roots) == 1
    )
    n_candidates = n_features if use_all_features else math.ceil(math.sqrt(n_features))
    find_splits = partial(
        _find_best_splits, fewest_rows=estimator.getMinInstancesPerNode()
    )
    for _ in range(estimator.getMaxDepth()):
        shapes, leaves = zip(*(root.outline() for root in roots))
        candidates = [
            rng.random((len(tree_leaves), n_features)).argsort()[:, :n_candidates]
            for tree_leaves in leaves
        ]
        counts = blocks.mapPartitions(
            partial(
                _build_label_histograms, list(zip(shapes, candidates)), n_bins, seed
            )
        )
        histograms = counts.reduceByKey(
            np.add, min(len(roots), blocks.getNumPartitions())
        )
        for tree_id, splits in (
            histograms.mapValues(_label_counts_to_stats)
            .mapValues(find_splits)
            .collect()
        ):
            _apply_splits(leaves[tree_id], candidates[tree_id], splits)
    return roots


def _build_label_histograms(
    trees: list[tuple[Any, np.ndarray]],
    n_bins: int,
    seed: int,
    partition: Iterator[Block],
) -> Iterator[tuple[int, np.ndarray]]:
    """Count each tree's bootstrap sample by candidate feature, leaf, label and bin.

    Samples are regenerated at each level from the seed, tree ID and block ID, so they need not be stored.
    """
    blocks = list(partition)
    for start in range(0, len(trees), _TREES_AT_ONCE):
        batch = dict(enumerate(trees[start : start + _TREES_AT_ONCE], start=start))
        counts = {
            tree_id: np.zeros((*candidates.T.shape, 2, n_bins))
            for tree_id, (_, candidates) in batch.items()
        }
        for block_id, bins, labels in blocks:
            size = len(labels)
            find_leaf = make_leaf_finder(
                bins, max(len(candidates) for _, candidates in batch.values())
            )
            for tree_id, (shape, candidates) in batch.items():
                rng = np.random.default_rng(
                    np.random.SeedSequence(seed, spawn_key=(tree_id, *block_id))
                )
                sample_counts = _at(
                    _POISSON,
                    rng.bit_generator.random_raw(size // 4 + 1).view(np.uint16)[:size],
                )
                sampled_rows = np.flatnonzero(sample_counts > 0)
                weights = _at(sample_counts, sampled_rows).astype(float)
                leaf_label_ids = _at(
                    2 * np.asarray(find_leaf(shape), np.uint16) + labels, sampled_rows
                )
                # With at most 2 ** 9 leaves to split, the histogram indices fit in 16 bits.
                offsets = leaf_label_ids * n_bins
                leaf_label_ids = leaf_label_ids.astype(np.intp)
                for features, hist in zip(candidates.T, counts[tree_id]):
                    flat_indices = _at((features * size).repeat(2), leaf_label_ids)
                    flat_indices += sampled_rows
                    hist += np.bincount(
                        offsets + _at(bins, flat_indices), weights, hist.size
                    ).reshape(hist.shape)
        yield from counts.items()


def _at(values: np.ndarray, places: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Take values at indices known to be in range, skipping NumPy's bounds check, which would double the runtime."""
    return values.take(places, axis, mode="wrap")


def _label_counts_to_stats(counts: np.ndarray) -> np.ndarray:
    """Convert binary label counts to count, sum and sum of squares."""
    return np.array([counts.sum(axis=2), counts[:, :, 1], counts[:, :, 1]], float)


def _fit_boosted_trees(
    estimator: Estimator, blocks: RDD[Block], n_features: int, n_bins: int
) -> list[tuple[Node, float]]:
    """Fit boosted trees, persisting margins every few iterations and sending any newer trees in the task closure."""
    trees: list[tuple[Node, float]] = []
    recent: list[NestedTree] = []
    root_counts = None
    margin_rdds = [blocks.map(lambda block: (block, 0.0))]
    try:
        for iteration in range(estimator.getMaxIter()):
            if len(recent) == _TREES_PER_STORED_MARGIN:
                margin_rdds.append(
                    margin_rdds[-1]
                    .map(partial(_update_margins, recent))
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
                recent = []
                if iteration % _TREES_PER_CHECKPOINT == 0:
                    margin_rdds[-1].checkpoint()
            root, weight = Node(), estimator.getStepSize() if iteration else 1.0
            aggregate = partial(
                _aggregate_residual_histograms,
                margin_rdds[-1],
                recent,
                iteration == 0,
                (n_features, n_bins),
            )
            root_hist = aggregate(0, [0], counted=iteration == 0)[:, :, 0]
            # Every root contains all rows, so compute the counts for the first tree only and reuse them.
            root_hist[0] = root_counts = (
                root_hist[0] if root_counts is None else root_counts
            )
            _grow_boosted_tree(
                root,
                root_hist,
                aggregate,
                estimator.getMaxDepth(),
                estimator.getMinInstancesPerNode(),
            )
            shape, leaves = root.outline()
            recent = [
                *recent,
                (shape, weight * np.array([leaf.mean for leaf in leaves])),
            ]
            trees.append((root, weight))
            if len(margin_rdds) > 1:
                margin_rdds.pop(0).unpersist()
    finally:
        for rdd in margin_rdds:
            rdd.unpersist()
    return trees


def _grow_boosted_tree(
    root: Node, root_hist: np.ndarray, aggregate: Callable, depth: int, fewest_rows: int
) -> None:
    """Grow a boosted tree level by level. ``aggregate`` runs a Spark job that builds histograms for given leaves."""
    frontier = [(root, root_hist)]
    for level in range(1, depth + 1):
        nodes, hists = zip(*frontier)
        _apply_splits(
            nodes,
            [range(root_hist.shape[1])] * len(nodes),
            _find_best_splits(np.stack(hists, axis=2), fewest_rows),
        )
        parents = [
            (sorted(node.children, key=attrgetter("rows")), hist)
            for node, hist in frontier
            if node.children
        ]
        if level == depth or not parents:
            return
        shape, leaves = root.outline()
        leaf_ids = {id(leaf): i for i, leaf in enumerate(leaves)}
        smaller_hists, frontier = (
            aggregate(shape, [leaf_ids[id(smaller)] for (smaller, _), _ in parents]),
            [],
        )
        for ((smaller, larger), parent_hist), hist in zip(
            parents, np.moveaxis(smaller_hists, 2, 0)
        ):
            # Zero out empty bins, where floating-point error would break the tie between adjacent thresholds.
            frontier += [
                (smaller, hist),
                (larger, np.where(parent_hist[0] > hist[0], parent_hist - hist, 0.0)),
            ]


def _aggregate_residual_histograms(
    boosted: RDD[_BlockWithMargins],
    recent: list[NestedTree],
    is_first: bool,
    size: tuple[int, int],
    shape: Any,
    leaves: list[int],
    counted: bool = True,
) -> np.ndarray:
    sums = boosted.mapPartitions(
        partial(
            _build_residual_histograms, recent, is_first, size, shape, leaves, counted
        )
    )
    return (
        sums.reduce(np.add)
        if boosted.getNumPartitions() <= _PARTITIONS_SUMMED_AT_ONCE
        else sums.treeReduce(np.add)
    )


def _update_margins(
    trees: list[NestedTree], boosted: _BlockWithMargins
) -> _BlockWithMargins:
    block, margins = boosted
    return block, margins + sum_leaf_values(trees, block[1])


def _build_residual_histograms(
    recent: list[NestedTree],
    is_first: bool,
    size: tuple[int, int],
    shape: Any,
    leaves: list[int],
    counted: bool,
    partition: Iterator[_BlockWithMargins],
) -> Iterator[np.ndarray]:
    """Compute the targets' count, sum and sum of squares by feature, leaf in ``leaves`` and bin.

    Counts stay zero unless ``counted`` is set. The first tree fits the signed label; later trees fit the
    negative gradient.
    """
    n_features, n_bins = size
    # Each pair of features shares a joint histogram, which halves the passes over a block.
    pairs = [
        (first, min(first + 1, n_features - 1)) for first in range(0, n_features, 2)
    ]
    joint_hists = np.zeros((3, len(pairs), len(leaves), n_bins, n_bins))
    index_dtype = np.min_scalar_type(joint_hists[0, 0].size)
    for leaf_positions, bins, labels, margins in map(
        partial(_select_rows_in_leaves, shape, leaves), partition
    ):
        targets = signs = (2 * labels.view(np.int8) - 1).astype(float)
        if not is_first:
            with np.errstate(over="ignore"):
                targets = (
                    4.0
                    * signs
                    / (
                        1.0
                        + np.exp(
                            2.0 * signs * (margins + sum_leaf_values(recent, bins))
                        )
                    )
                )
        accumulators = list(zip(joint_hists, (None, targets, targets * targets)))[
            0 if counted else 1 :
        ]
        offsets = np.asarray(leaf_positions, index_dtype) * n_bins
        for i, (first, second) in enumerate(pairs):
            flat_indices = ((offsets + bins[first]) * n_bins + bins[second]).astype(
                np.intp
            )
            for hist, weights in accumulators:
                hist[i] += np.bincount(flat_indices, weights, hist[i].size).reshape(
                    hist.shape[1:]
                )
    yield np.stack(
        [joint_hists[:, i // 2].sum(axis=-1 - i % 2) for i in range(n_features)], axis=1
    )


def _select_rows_in_leaves(
    shape: Any, leaves: list[int], boosted: _BlockWithMargins
) -> tuple[Any, np.ndarray, np.ndarray, Any]:
    """Filter a block to the rows in ``leaves`` and return their indices into that list, bins, labels and margins."""
    (_, bins, labels), margins = boosted
    if shape == 0:
        return 0, bins, labels, margins
    leaf_ids = make_leaf_finder(bins, 2**_MOST_LEVELS)(shape)
    rows = np.flatnonzero(np.logical_or.reduce([leaf_ids == leaf for leaf in leaves]))
    leaf_positions = np.zeros(max(leaves) + 1, np.uint16)
    leaf_positions[leaves] = range(len(leaves))
    margins = _at(margins, rows) if np.ndim(margins) else margins
    return (
        _at(leaf_positions, _at(leaf_ids, rows)),
        _at(bins, rows, axis=1),
        _at(labels, rows),
        margins,
    )


def _find_best_splits(sums: np.ndarray, fewest_rows: int) -> list[_Split]:
    """Return the split with the largest variance reduction for each leaf, taking the first on a tie.

    ``sums`` is indexed by statistic, feature, leaf and bin.
    """
    left = sums.swapaxes(1, 2).cumsum(axis=3)
    parent = np.broadcast_to(left[..., -1:], left.shape)
    right = parent - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / parent[0]) ** 2
        )
    gains[np.minimum(left[0], right[0]) < fewest_rows] = 0
    leaves = np.arange(len(gains))
    candidate_idx, last_bins = np.divmod(
        gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[2]
    )
    stats = [
        node_sums[:, leaves, candidate_idx, last_bins].T
        for node_sums in (parent, left, right)
    ]
    return list(
        zip(
            *(
                part.tolist()
                for part in (
                    gains[leaves, candidate_idx, last_bins],
                    candidate_idx,
                    last_bins,
                    *stats,
                )
            )
        )
    )


def _apply_splits(
    leaves: Sequence[Node],
    candidates: Sequence[Sequence[int]],
    splits: Sequence[_Split],
) -> None:
    for leaf, features, (gain, candidate_idx, last_bin, parent, left, right) in zip(
        leaves, candidates, splits
    ):
        if not leaf.closed:
            leaf.rows, leaf.total, leaf.squares = parent
            leaf.closed = gain <= 0 or leaf.variance < sys.float_info.epsilon
        if not leaf.closed:
            leaf.feature, leaf.last_bin, leaf.gain = (
                int(features[candidate_idx]),
                last_bin,
                gain,
            )
            leaf.children = Node(*left), Node(*right)
