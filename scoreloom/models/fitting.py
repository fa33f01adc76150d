"""Fit candidate models with MLlib, save them, and load them for serving."""

from __future__ import annotations

import math
import re
from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, partial

from pyspark.ml import Estimator, Model, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.models.ensemble import GRADIENT_BOOSTING, RANDOM_FOREST, TreeEnsemble
from scoreloom.models.growing import can_grow, get_family_key, fit_model_family
from scoreloom.models.inputs import ModelInputs
from scoreloom.operators.sampling import stratified_sample
from scoreloom.session import run_concurrently
from scoreloom.sources.folders import Folder, CommitLog
from scoreloom.sources.scratch import get_shared_folder

TRAINING_SEED = 42

# Small datasets use a few tasks, and even fewer for boosting, which launches several jobs per tree.
# Large datasets use enough tasks for each partition to fit in memory.
_TARGET_TASKS = 8
_MIN_ROWS_PER_TASK = 5_000
_MIN_BOOSTED_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 500_000

# MLlib caches objects for every row, plus several numbers per row and tree for a forest. Above this row count,
# forests and boosted trees are trained on packed blocks instead.
PACKED_ROWS_SETTING = "spark.scoreloom.packAboveRows"
DEFAULT_PACKED_ROWS = 100_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def random_forest(
    trees: int = 200, depth: int = 8, seed: int = TRAINING_SEED
) -> Estimator:
    """Create a random forest classifier (Breiman, 2001). Caching node IDs between levels halves the training time."""
    return classification.RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )


def gradient_boosting(
    trees: int = 150,
    depth: int = 3,
    learning_rate: float = 0.1,
    seed: int = TRAINING_SEED,
) -> Estimator:
    """Create a gradient-boosted tree classifier with log loss (Friedman, 2001)."""
    return classification.GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=learning_rate, seed=seed
    )


def default_candidates(trees: int | None = None) -> dict[str, Estimator]:
    """Return the candidate estimators for retraining, optionally overriding the tree count. Ties go to the first."""
    overrides = {} if trees is None else {"trees": trees}
    return {
        RANDOM_FOREST: random_forest(**overrides),
        GRADIENT_BOOSTING: gradient_boosting(**overrides),
    }


@dataclass(frozen=True)
class FittedModel:
    """A fitted MLlib classifier with its training feature order, encoder and storage location (``saved_in``)."""

    inputs: ModelInputs
    model: Model
    saved_in: Folder | None = None

    @property
    def model_type(self) -> str:
        """The classifier type in snake case, e.g. ``logistic_regression``."""
        name = re.sub("(Classification)?Model$", "", type(self.model).__name__)
        return re.sub("(?<=[a-z])(?=[A-Z])", "_", name).lower()

    def recoded(self, bucket_order: Sequence[str]) -> FittedModel:
        """Return a copy that encodes buckets in ``bucket_order``, without refitting the classifier."""
        return replace(self, inputs=self.inputs.recoded(bucket_order))

    def score(
        self,
        df: DataFrame,
        output_column: str = "probability",
        where: Column | None = None,
    ) -> DataFrame:
        """Add the probability of label 1. Unscorable rows and those failing ``where`` get null."""
        should_score = (
            self.inputs.scorable() if where is None else self.inputs.scorable() & where
        )
        # MLlib fails on missing values and on input column names that collide with its output columns.
        values = F.when(should_score, F.array(*self.inputs.encoded())).otherwise(
            F.lit([0.0] * len(self.inputs.columns))
        )
        wrapped = df.select(F.struct("*"), should_score, array_to_vector(values)).toDF(
            "_row", "_wanted", "features"
        )
        probability_column = (
            self.model.getOrDefault("probabilityCol")
            if self.model.hasParam("probabilityCol")
            else "probability"
        )
        probability = F.when(
            F.col("_wanted"), vector_to_array(F.col(probability_column))[1]
        )
        passthrough_columns = [
            F.col("_row")[name].alias(name)
            for name in df.columns
            if name != output_column
        ]
        return self.model.transform(wrapped).select(
            *passthrough_columns, probability.alias(output_column)
        )

    def losses_by_tree(self, df: DataFrame, label_column: str) -> list[float]:
        """Compute a boosted model's mean log loss after each iteration, in a single pass."""
        labelled = df.select(
            _build_feature_vector(self.inputs).alias("features"),
            F.col(label_column).cast("double").alias("label"),
        )
        return [deviance / 2 for deviance in self.model.evaluateEachIteration(labelled)]

    def save(self, folder: Folder) -> None:
        """Save the model, followed by its encoder and feature order, to an unused folder."""
        self.model.save((folder / "mllib").path)
        CommitLog(folder / "inputs").append(
            {"model_class": type(self.model).__name__, **asdict(self.inputs)}
        )

    @classmethod
    def load(cls, folder: Folder) -> FittedModel:
        """Load a model written by ``save``."""
        _, inputs = _load_model_metadata(folder)
        return cls(
            inputs,
            DefaultParamsReader.loadParamsInstance(
                (folder / "mllib").path, folder.spark
            ),
            folder,
        )


# Model types stored in the registry. Both expose ``inputs``, ``model_type``, ``recoded`` and ``score``.
Scorer = TreeEnsemble | FittedModel


def fit_models(
    df: DataFrame,
    key_column: str,
    label_column: str,
    inputs: ModelInputs,
    estimators: Mapping[str, Estimator],
    max_training_rows: int | None = None,
) -> dict[str, FittedModel]:
    """Fit all estimators concurrently on the same scorable rows. Each must output probabilities.

    Uses all rows, or a stratified sample if ``max_training_rows`` is set. Rows are partitioned and sorted by the unique
    ``key_column``, then checkpointed. Bootstrap sampling follows that layout, which depends only on the data and the
    estimator, so a seed gives the same model regardless of the cluster, the other candidates or executor loss.
    """
    for name, estimator in estimators.items():
        if isinstance(estimator, classification.Classifier) and not estimator.hasParam(
            "probabilityCol"
        ):
            raise ValueError(f"the candidate {name} gives no probabilities")
    if max_training_rows is not None:
        df = stratified_sample(
            df, key_column, label_column, max_training_rows, TRAINING_SEED
        )
    spark, n_rows = df.sparkSession, df.count()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    get_shared_folder(spark)

    @cache
    def prepare_training_data(n_tasks: int) -> DataFrame:
        sorted_df = (
            df.select(key_column, label_column, *inputs.columns)
            .repartition(n_tasks, key_column)
            .sortWithinPartitions(key_column)
        )
        target = (
            F.col(label_column)
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        return sorted_df.select(
            _build_feature_vector(inputs).alias("features"), target
        ).checkpoint()

    def fit(names: list[str], train_df: DataFrame) -> dict[str, Model]:
        family = [estimators[name] for name in names]
        return dict(
            zip(
                names,
                (
                    fit_model_family(family, train_df, n_rows)
                    if should_pack(family[0])
                    else [family[0].fit(train_df)]
                ),
            )
        )

    def should_pack(estimator: Estimator) -> bool:
        return n_rows > int(
            spark.conf.get(PACKED_ROWS_SETTING, str(DEFAULT_PACKED_ROWS))
        ) and can_grow(estimator)

    families = defaultdict(list)
    for name, estimator in estimators.items():
        families[get_family_key(estimator) if should_pack(estimator) else name].append(
            name
        )
    fit_jobs = [
        partial(
            fit,
            names,
            prepare_training_data(_choose_num_tasks(estimators[names[0]], n_rows)),
        )
        for names in families.values()
    ]
    models = ChainMap(*run_concurrently(spark, fit_jobs))
    return {name: FittedModel(inputs, models[name]) for name in estimators}


def load_model(folder: Folder) -> Scorer:
    """Load a model written by ``FittedModel.save`` for serving.

    Forests and boosted models are converted to node lists, which give the same scores faster. Other models use MLlib.
    """
    model_class, inputs = _load_model_metadata(folder)
    if model_class not in ("RandomForestClassificationModel", "GBTClassificationModel"):
        return FittedModel.load(folder)
    nodes = (folder / "mllib" / "data").read()
    if model_class == "RandomForestClassificationModel":
        model_type = RANDOM_FOREST
        leaf_value = "try_divide(nodeData.impurityStats[1], nodeData.impurityStats[0] + nodeData.impurityStats[1])"
        # MLlib skips trees whose bootstrap sample was empty.
        nodes = nodes.filter(f"{leaf_value} IS NOT NULL")
    else:
        # MLlib's boosting margin is half the log odds.
        model_type = GRADIENT_BOOSTING
        leaf_value = "2 * weights * nodeData.prediction"
        weights = (
            (folder / "mllib" / "treesMetadata")
            .read()
            .toDF("treeID", "metadata", "weights")
        )
        nodes = nodes.join(weights, "treeID")

    is_split = "nodeData.leftChild >= 0"
    nodes = nodes.selectExpr(
        "treeID AS tree_no",
        "nodeData.id AS node_no",
        f"if({is_split}, nodeData.split.featureIndex, NULL) AS feature",
        f"if({is_split}, nodeData.split.leftCategoriesOrThreshold[0], NULL) AS threshold",
        f"if({is_split}, nodeData.leftChild, NULL) AS left_no",
        f"if({is_split}, nodeData.rightChild, NULL) AS right_no",
        f"if({is_split}, NULL, {leaf_value}) AS leaf_value",
    ).withColumn("feature", F.get(F.lit(list(inputs.columns)), "feature"))
    # Safe to collect: the node count is bounded by the tree count and depth, not by the data size.
    sorted_nodes = nodes.toArrow().sort_by(
        [("tree_no", "ascending"), ("node_no", "ascending")]
    )
    return TreeEnsemble(model_type, inputs, 0.0, sorted_nodes.to_pylist())


def _choose_num_tasks(estimator: Estimator, n_rows: int) -> int:
    is_gbt = isinstance(estimator, classification.GBTClassifier)
    tasks_at_min_size = math.ceil(
        n_rows / (_MIN_BOOSTED_ROWS_PER_TASK if is_gbt else _MIN_ROWS_PER_TASK)
    )
    return max(
        2, min(tasks_at_min_size, _TARGET_TASKS), math.ceil(n_rows / _MAX_ROWS_PER_TASK)
    )


def _load_model_metadata(folder: Folder) -> tuple[str, ModelInputs]:
    metadata = CommitLog(folder / "inputs").last()
    if not metadata:
        raise FileNotFoundError(f"no complete model is saved in {folder.path}")
    return metadata["model_class"], ModelInputs(
        tuple(metadata["columns"]),
        metadata["bucket_column"],
        tuple(metadata["bucket_order"]),
    )


def _build_feature_vector(inputs: ModelInputs) -> Column:
    return array_to_vector(F.array(*inputs.encoded()))
