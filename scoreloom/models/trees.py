"""Trees while they grow, and the MLlib model that they become."""

from __future__ import annotations

import itertools
import json
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from scoreloom.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    records_to_dataframe,
    record,
)
from scoreloom.sources.scratch import passing_folder

_SAVED_TREE_SCHEMA = record(treeID=INT, metadata=STRING, weights=DOUBLE)
_SAVED_NODE_SCHEMA = record(
    treeID=INT,
    nodeData=record(
        id=INT,
        prediction=DOUBLE,
        impurity=DOUBLE,
        impurityStats=ArrayType(DOUBLE),
        rawCount=BIGINT,
        gain=DOUBLE,
        leftChild=INT,
        rightChild=INT,
        split=record(
            featureIndex=INT,
            leftCategoriesOrThreshold=ArrayType(DOUBLE),
            numCategories=INT,
        ),
    ),
)


@dataclass
class Node:
    """The number of rows in a node, with the sum of their targets and of the squares of those.

    Rows go to the first of the ``children`` if their bin of ``feature`` is at most ``last_bin``, which lowers the
    variance by ``gain``. A leaf that is ``closed`` stays one.
    """

    rows: float = 0.0
    total: float = 0.0
    squares: float = 0.0
    closed: bool = False
    feature: int = -1
    last_bin: int = -1
    gain: float = 0.0
    children: Sequence[Node] = ()

    @property
    def mean(self) -> float:
        """The mean target."""
        return self.total / max(self.rows, 1)

    @property
    def variance(self) -> float:
        """The variance of the targets. For labels of 0 and 1 it is half the Gini impurity."""
        return self.squares / max(self.rows, 1) - self.mean**2

    def outline(self) -> tuple[Any, list[Node]]:
        """The nested splits below this node, and their leaves from left to right."""
        leaves: list[Node] = []

        def nest(node: Node) -> Any:
            if node.children:
                return node.feature, node.last_bin, *map(nest, node.children)
            leaves.append(node)
            return len(leaves) - 1

        return nest(self), leaves

    def pruned(self, depth: int) -> Node:
        """The tree down to a depth, with sibling leaves merged that vote for the same label, as in MLlib's forests."""
        children = [child.pruned(depth - 1) for child in self.children] if depth else []
        agreed = all(
            not child.children and (child.mean > 0.5) == (self.mean > 0.5)
            for child in children
        )
        return replace(self, children=() if agreed else children)


def to_mllib_model(
    spark: SparkSession,
    estimator: Estimator,
    trees: Sequence[tuple[Node, float]],
    thresholds: Sequence[np.ndarray],
) -> Model:
    """The estimator's kind of model with these weighted trees. MLlib takes trees only in the form that it saves."""
    boosted = isinstance(estimator, GBTClassifier)
    model_class = GBTClassificationModel if boosted else RandomForestClassificationModel
    tree_class = (
        "regression.DecisionTreeRegression"
        if boosted
        else "classification.DecisionTreeClassification"
    )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}

    def metadata(name: str, own: dict[str, Any], **sizes: int) -> str:
        origin = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        settings = {"paramMap": own, "defaultParamMap": {}}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{name}", **origin, **settings, **sizes}
        )

    sizes = {"numFeatures": len(thresholds), "numClasses": 2, "numTrees": len(trees)}
    of_model = [
        {"value": metadata(f"classification.{model_class.__name__}", params, **sizes)}
    ]
    of_tree = metadata(
        f"{tree_class}Model",
        {name: params[name] for name in ("impurity", "maxDepth", "seed")},
    )
    listed = [
        {"treeID": number, "metadata": of_tree, "weights": weight}
        for number, (_, weight) in enumerate(trees)
    ]
    nodes = [
        {"treeID": number, "nodeData": node}
        for number, (root, _) in enumerate(trees)
        for node in _serialize_nodes(root, thresholds, boosted)
    ]
    with passing_folder(spark, "trees") as folder:
        records_to_dataframe(spark, of_model, record(value=STRING)).coalesce(
            1
        ).write.text((folder / "metadata").path)
        (folder / "treesMetadata").write(
            records_to_dataframe(spark, listed, _SAVED_TREE_SCHEMA)
        )
        (folder / "data").write(
            spark.createDataFrame(
                pa.Table.from_pylist(nodes, to_arrow_schema(_SAVED_NODE_SCHEMA))
            )
        )
        return model_class.load(folder.path)


def _serialize_nodes(
    root: Node, thresholds: Sequence[np.ndarray], boosted: bool
) -> list[dict[str, Any]]:
    saved = []
    numbers = itertools.count()
    scale = 1 if boosted else 2

    def visit(node: Node) -> int:
        number = next(numbers)
        left, right = map(visit, node.children) if node.children else (-1, -1)
        threshold = (
            [float(thresholds[node.feature][node.last_bin])] if node.children else []
        )
        sums = (
            [node.rows, node.total, node.squares]
            if boosted
            else [node.rows - node.total, node.total]
        )
        feature = node.feature if node.children else -1
        saved.append(
            {
                "id": number,
                "prediction": node.mean if boosted else float(node.mean > 0.5),
                "impurity": scale * node.variance,
                "impurityStats": sums,
                "rawCount": int(node.rows),
                "gain": scale * node.gain if node.children else -1.0,
                "leftChild": left,
                "rightChild": right,
                "split": {
                    "featureIndex": feature,
                    "leftCategoriesOrThreshold": threshold,
                    "numCategories": -1,
                },
            }
        )
        return number

    visit(root)
    return saved
