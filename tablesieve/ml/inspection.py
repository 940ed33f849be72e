"""Inspect fitted models by feature name. Result sizes scale with the model, not the data."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.ml.classifiers import Classifier, TrainingSet
from tablesieve.sources.readers import create_local_dataframe


class TreeNode(NamedTuple):
    """A decision tree node. Node k routes rows with feature <= threshold to node 2k, and the rest to 2k + 1."""

    node_id: int
    feature_name: str | None
    threshold: float | None
    train_rows: int
    positives: int


def walk_tree(tree: Classifier, training: TrainingSet) -> Iterator[TreeNode]:
    """Yield a decision tree's nodes in preorder (parent, left, right). The root is node 1."""
    if tree.model is None:
        if training.row_count:
            yield TreeNode(1, None, None, training.row_count, training.positives)
        return
    feature_names = tree.encoder.slot_names
    # The Python model does not expose its nodes, so read them from the underlying JVM model.
    stack = [(1, tree.model._java_obj.rootNode())]
    while stack:
        node_id, node = stack.pop()
        stats = node.impurityStats()
        counts = stats.rawCount(), round(stats.stats()[1])
        if node.numDescendants() == 0:
            yield TreeNode(node_id, None, None, *counts)
        else:
            split = node.split()
            yield TreeNode(
                node_id, feature_names[split.featureIndex()], split.threshold(), *counts
            )
            stack += [
                (2 * node_id + 1, node.rightChild()),
                (2 * node_id, node.leftChild()),
            ]


def extract_tree_rules(tree: Classifier, training: TrainingSet) -> DataFrame:
    """Return a decision tree as a DataFrame with one row per ``TreeNode``."""
    schema = "node_id int, feature_name string, threshold double, train_rows bigint, positives bigint"
    return create_local_dataframe(
        training.rows.sparkSession, list(walk_tree(tree, training)), schema
    )


def coefficients(classifier: Classifier, training: TrainingSet) -> DataFrame:
    """Return each unscaled feature's logistic regression coefficient and standard deviation, plus the intercept."""
    feature_names = classifier.encoder.slot_names
    model = classifier.model
    zeros = [0.0] * len(feature_names)
    stddevs = zeros
    if feature_names and training.row_count:
        stddevs = (
            training.rows.select(Summarizer.std(F.col("features"))).first()[0].toArray()
        )
    rows = list(
        zip(
            feature_names,
            stddevs,
            zeros if model is None else model.coefficients.toArray(),
            strict=True,
        )
    )
    rows.append(("intercept", 0.0, 0.0 if model is None else model.intercept))
    return create_local_dataframe(
        training.rows.sparkSession,
        rows,
        "feature_name string, feature_std double, coefficient double",
    )


def column_importances(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return a tree's or forest's impurity-based feature importances, summed per input column."""
    encoder = classifier.encoder
    slot_counts = dict.fromkeys(encoder.numeric, 1) | dict(encoder.blocks)
    importances = dict.fromkeys(slot_counts, 0.0)
    if classifier.model is not None:
        for name, importance in zip(
            encoder.slot_columns,
            classifier.model.featureImportances.toArray(),
            strict=True,
        ):
            importances[name] += importance
    rows = [
        (name, slot_counts[name], importances[name])
        for name in sorted(importances, key=importances.get)[::-1]
    ]
    return create_local_dataframe(
        spark, rows, "column_name string, slot_count int, importance double"
    )
