"""A factorisation machine (Rendle, 2010) for sparse rows, fitted on Spark by iterative parameter mixing."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from scoreloom.llm.tasks import CachedBroadcast

SPARSE_ROW_SCHEMA = "features array<int>, values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """Rows of (feature, value) pairs in compressed sparse row (CSR) format. Rows must be non-empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> SparseRows:
        """Build from an Arrow table with the ``SPARSE_ROW_SCHEMA`` columns."""
        features = table["features"].combine_chunks()
        values = table["values"].combine_chunks()
        return cls(
            lengths_to_offsets(features.value_lengths()),
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow struct array matching ``SPARSE_ROW_SCHEMA``."""
        list_arrays = [
            pa.ListArray.from_arrays(self.offsets, column)
            for column in (self.features, self.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = np.diff(self.offsets)[row_indices]
        value_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[value_indices],
            self.values[value_indices],
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each mixing step runs ``steps`` AdaGrad steps per shard, then averages the results."""

    rank: int = 8
    mixing_steps: int = 3
    steps: int = 150
    batch_rows: int = 32
    shard_rows: int = 2_500
    weight_rate: float = 0.15
    factor_rate: float = 0.01
    penalty: float = 1e-4
    seed: int = 42


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier with one ``parameters`` column per feature: its linear weight, then its latent factors."""

    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in ``rows`` and the mean log loss gradient with respect to their parameters."""
        probabilities, terms, sums = self._forward(rows)
        row_indices = offsets_to_parent_indices(rows.offsets)
        gradients = sums[:, row_indices] - terms
        gradients[0] = 1
        gradients *= ((probabilities - labels) / len(labels))[row_indices] * rows.values
        active_features, inverse_indices = np.unique(rows.features, return_inverse=True)
        return active_features, np.stack(
            [np.bincount(inverse_indices, component) for component in gradients]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing pairwise interactions in linear time as (squared sum - sum of squares) / 2."""
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1).astype(np.float64)
        sum_of_squares = np.add.reduceat(terms[1:] ** 2, rows.offsets[:-1], axis=1)
        logits = sums[0] + sum(sums[1:] ** 2 - sum_of_squares) / 2
        return np.exp(-np.logaddexp(0, -logits)), terms, sums


def fit_factorisation_machine(
    train_df: DataFrame, n_features: int, config: TrainingConfig
) -> FactorisationMachine:
    """Fit on a materialized DataFrame with ``SPARSE_ROW_SCHEMA`` columns, a 0/1 ``label`` and a random bigint ``draw``.

    ``draw`` determines shard assignment and row order, so the result does not depend on the cluster. Shard updates
    are summed in Spark, and one row per feature is collected. With no training rows, the model always predicts 0.5.
    """
    parameters = np.zeros((1 + config.rank, n_features), np.float32)
    n_shards = math.ceil(train_df.count() / config.shard_rows)
    if n_shards:
        parameters[1:] = np.random.default_rng(config.seed).normal(
            0, 0.01, parameters[1:].shape
        )
        sharded_df = train_df.withColumn("shard", F.pmod("draw", n_shards))
        for mixing_step in range(config.mixing_steps):
            parameters += (
                _sum_shard_updates(sharded_df, parameters, config, mixing_step)
                / n_shards
            )
    return FactorisationMachine(parameters)


def _sum_shard_updates(
    sharded_df: DataFrame,
    parameters: np.ndarray,
    config: TrainingConfig,
    mixing_step: int,
) -> np.ndarray:
    broadcast_params = CachedBroadcast(sharded_df.sparkSession, parameters)
    delta_columns = [f"change_{i}" for i in range(len(parameters))]

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        rows = SparseRows.from_arrow(shard)
        labels = shard["label"].to_numpy()
        deltas = (
            _run_adagrad(
                broadcast_params.get().copy(), rows, labels, config, mixing_step
            )
            - broadcast_params.get()
        )
        updated_features = np.flatnonzero(deltas.any(axis=0))
        return pa.table(
            [updated_features, *deltas[:, updated_features]],
            ["feature", *delta_columns],
        )

    schema = ", ".join(["feature long", *(f"{name} float" for name in delta_columns)])
    deltas_df = (
        sharded_df.groupBy("shard")
        .applyInArrow(train_shard, schema)
        .groupBy("feature")
        .sum(*delta_columns)
    )
    updated_features, *delta_sums = (
        column.to_numpy() for column in deltas_df.toArrow().columns
    )
    total_delta = np.zeros_like(parameters)
    total_delta[:, updated_features] = delta_sums
    return total_delta


def _run_adagrad(
    parameters: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    config: TrainingConfig,
    mixing_step: int,
) -> np.ndarray:
    model = FactorisationMachine(parameters)
    learning_rates = np.array(
        [config.weight_rate, *[config.factor_rate] * config.rank]
    )[:, None]
    squared_gradients = np.full_like(parameters, 1e-3)
    shuffled_indices = np.random.default_rng([config.seed, mixing_step]).permutation(
        len(labels)
    )
    for batch in np.resize(shuffled_indices, (config.steps, config.batch_rows)):
        active_features, gradient = model.gradient(rows.take(batch), labels[batch])
        gradient += config.penalty * parameters[:, active_features]
        squared_gradients[:, active_features] += gradient**2
        parameters[:, active_features] -= (
            learning_rates * gradient / np.sqrt(squared_gradients[:, active_features])
        )
    return parameters
