"""Convert fitted trees into a Spark ML model that supports standard scoring, persistence and explanation."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from termwise.sources.scratch import (
    SCRATCH_PREFIX,
    get_checkpoint_dir,
    create_literal_table,
)

NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,"
    " rawCount bigint, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
TREE_SCHEMA = "_1 int, _2 string, _3 double"


class Node(NamedTuple):
    """A tree node with its row count (``rows``), residual sum (``total``) and, for internal nodes, its split."""

    rows: float
    total: float
    feature: int = -1
    threshold: float | None = None
    gain: float = -1.0

    @property
    def mean(self) -> float:
        """The mean residual, which is the node's prediction."""
        return self.total / self.rows


# Nodes keyed by heap index: the root is 1, and the children of n are 2n and 2n + 1.
Tree = dict[int, Node]


def build_gbt_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Tree],
    num_features: int,
) -> GBTClassificationModel:
    """Build a GBT model from the trees and the estimator's params.

    Spark ML can only construct one from its saved format, so the model is written to a temporary directory and loaded.
    """

    def build_metadata(
        class_name: str, uid: str, params: dict[str, object], **dimensions: int
    ) -> str:
        base_metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": int(1000 * time.time()),
            "uid": uid,
        }
        return json.dumps(
            base_metadata
            | {"sparkVersion": spark_version, "paramMap": params, "defaultParamMap": {}}
            | dimensions
        )

    spark_version = spark.version
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    tree_params = {
        name: params[name]
        for name in ("impurity", "maxDepth", "maxBins", "minInstancesPerNode")
    }
    tree_metadata = build_metadata(
        "regression.DecisionTreeRegressionModel", f"{estimator.uid}_tree", tree_params
    )
    tree_rows = [
        (tree_id, tree_metadata, estimator.getStepSize() if tree_id else 1.0)
        for tree_id in range(len(trees))
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialise_nodes(tree)
    ]
    with get_checkpoint_dir(spark).passing_child(SCRATCH_PREFIX) as temp_dir:
        dimensions = {"numFeatures": num_features, "numTrees": len(trees)}
        model_metadata = build_metadata(
            "classification.GBTClassificationModel", estimator.uid, params, **dimensions
        )
        (temp_dir / "metadata" / "part-00000").write(model_metadata)
        create_literal_table(spark, tree_rows, TREE_SCHEMA).coalesce(1).write.parquet(
            (temp_dir / "treesMetadata").path
        )
        create_literal_table(spark, node_rows, NODE_SCHEMA).coalesce(1).write.parquet(
            (temp_dir / "data").path
        )
        return GBTClassificationModel.load(temp_dir.path)


def _serialise_nodes(tree: Tree) -> Iterator[tuple]:
    """Yield node records in pre-order. Impurities are NaN because split selection does not compute squared residuals."""
    node_ids = {
        heap_index: node_id for node_id, heap_index in enumerate(sorted(tree, key=bin))
    }
    for heap_index, node_id in node_ids.items():
        node = tree[heap_index]
        child_ids = (
            node_ids.get(2 * heap_index, -1),
            node_ids.get(2 * heap_index + 1, -1),
        )
        split = (node.feature, [] if node.threshold is None else [node.threshold], -1)
        yield node_id, node.mean, math.nan, [node.rows, node.total, math.nan], int(
            node.rows
        ), node.gain, *child_ids, split
