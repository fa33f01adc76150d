"""Score rows with multiple registered model versions and convert probabilities to decisions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import exceeds, round_half_even
from scoreloom.models.fitting import Scorer
from scoreloom.models.registry import ModelRegistry
from scoreloom.operators.evaluation import DECISION_THRESHOLD

PROBABILITY_DECIMALS = 4


def is_approved(probability: Column | str) -> Column:
    """Return whether the unrounded probability is strictly above the decision threshold."""
    return exceeds(
        F.col(probability) if isinstance(probability, str) else probability,
        DECISION_THRESHOLD,
    )


def round_probability(probability: Column) -> Column:
    """Round a probability to the precision used in responses."""
    return round_half_even(probability, PROBABILITY_DECIMALS)


def decision(probability: str) -> list[Column]:
    """Return the ``approved`` and rounded ``approval_probability`` columns. Rounding never changes the decision."""
    return [
        is_approved(probability).alias("approved"),
        round_probability(F.col(probability)).alias("approval_probability"),
    ]


def stack_model_results(
    df: DataFrame,
    keep_cols: Sequence[str],
    results: Sequence[Mapping[str, Scorer | Column]],
) -> DataFrame:
    """Return one row per input row and result set, with ``keep_cols``, in a single pass.

    A ``Scorer`` in a result set evaluates to its predicted probability.
    """
    structs = []
    for i, result_set in enumerate(results):
        fields = []
        for name, result in result_set.items():
            if not isinstance(result, Column):
                df = result.score(df, f"_{name}_{i}")
                result = F.col(f"_{name}_{i}")
            fields.append(result.alias(name))
        structs.append(F.struct(*fields))
    # With a plain ``inline``, Spark adds a non-empty check on the array, which would evaluate the scores twice.
    return df.select(*keep_cols, F.array(*structs).alias("_scores")).select(
        *keep_cols, F.inline_outer("_scores")
    )


def score_with_versions(
    df: DataFrame,
    registry: ModelRegistry,
    keep_cols: Sequence[str],
    scores: Mapping[str, Callable[[Scorer], Scorer | Column]] | None = None,
) -> DataFrame:
    """Return one row per input row and ``model_version``, with its ``probability`` or other named scores.

    Each batch of versions is scored in a single scan, without a shuffle.
    """
    scores = scores or {"probability": lambda model: model}

    def build_result_set(version: int, model: Scorer) -> dict[str, Scorer | Column]:
        return {
            "model_version": F.lit(version).cast("long"),
            **{name: score(model) for name, score in scores.items()},
        }

    scored_dfs = [
        stack_model_results(
            df, keep_cols, [build_result_set(*entry) for entry in models.items()]
        )
        for models in registry.load_in_passes()
    ]
    if not scored_dfs:
        null_exprs = [
            "CAST(NULL AS long) AS model_version",
            *(f"CAST(NULL AS double) AS {name}" for name in scores),
        ]
        return df.filter("false").selectExpr(*keep_cols, *null_exprs)
    return reduce(DataFrame.unionByName, scored_dfs)


def score_with_row_version(
    df: DataFrame, registry: ModelRegistry, version_col: str, versions: Collection[int]
) -> DataFrame:
    """Add ``probability`` by scoring each row with the model version in ``version_col``.

    Non-null versions must be in ``versions``. Rows with a null version get a null probability.
    """
    row_version = F.col(version_col)
    scored_dfs = []
    for models in registry.load_in_passes(versions):
        in_batch = (
            row_version.isin(list(models))
            if scored_dfs
            else row_version.isin(list(models)) | row_version.isNull()
        )
        batch_df = df if len(models) == len(versions) else df.filter(in_batch)
        output_cols = [f"_probability_{position}" for position in range(len(models))]
        for output_col, (version, model) in zip(output_cols, models.items()):
            batch_df = model.score(batch_df, output_col, where=row_version == version)
        scored_dfs.append(
            batch_df.withColumn("probability", F.coalesce(*output_cols)).drop(
                *output_cols
            )
        )
    if not scored_dfs:
        return df.withColumn("probability", F.lit(None).cast("double"))
    return reduce(DataFrame.unionByName, scored_dfs)
