"""Tune decision tree depth with cross-validation."""

from collections.abc import Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import quoted
from tablesieve.ml.classifiers import TARGET_COLUMN, TrainingSet
from tablesieve.ml.experiment import Experiment
from tablesieve.ml.inspection import walk_tree
from tablesieve.ml.splitting import subset
from tablesieve.session import run_concurrently
from tablesieve.sources.readers import create_local_dataframe

_RESULT_SCHEMA = (
    "max_depth int, train_rows bigint, test_rows bigint, "
    "cv_accuracy double, chosen boolean, test_accuracy double"
)


def tune_tree(
    experiment: Experiment, key_col: str, depths: Sequence[int], num_folds: int = 3
) -> DataFrame:
    """Cross-validate each depth on the training set, then refit only the best and evaluate it on the test set.

    Rows are assigned to folds by hashing ``key_col``, which must be a passthrough column of the
    experiment. Ties in accuracy go to the smallest depth.
    """
    spark, training, depths = (
        experiment.rows.sparkSession,
        experiment.training,
        sorted(set(depths)),
    )
    fold_id = F.pmod(F.xxhash64(quoted(key_col)), F.lit(num_folds))
    fold_tasks = [
        partial(depth_accuracies, training, fold_id == i, depths)
        for i in range(num_folds)
    ]
    fold_results = [result for result in run_concurrently(spark, *fold_tasks) if result]
    cv_accuracy = {
        depth: fmean(result[depth] for result in fold_results) if fold_results else None
        for depth in depths
    }
    best_depth = max(depths, key=lambda depth: cv_accuracy[depth] or 0)

    test_metrics = subset(
        experiment.metrics(training.fit("tree", maxDepth=best_depth)), "test"
    ).first()
    test_count, test_accuracy = (
        (test_metrics.row_count, {best_depth: test_metrics.accuracy})
        if test_metrics
        else (0, {})
    )
    rows = [
        (
            d,
            training.row_count,
            test_count,
            cv_accuracy[d],
            d == best_depth,
            test_accuracy.get(d),
        )
        for d in depths
    ]
    return create_local_dataframe(spark, rows, _RESULT_SCHEMA)


def depth_accuracies(
    training: TrainingSet, held_out: Column, depths: Sequence[int]
) -> dict[int, float]:
    """Return held-out accuracy per depth after fitting on the other rows, or ``{}`` if either set is empty.

    Trees grow greedily, so a shallow tree is a truncation of a deeper one. Only the deepest tree is
    fitted, and predictions for the other depths come from its internal nodes.
    """
    fold_training = training.where(~held_out)
    held_out_count = training.row_count - fold_training.row_count
    if not held_out_count or not fold_training.row_count:
        return {}
    tree = fold_training.fit("tree", maxDepth=max(depths), leafCol="_leaf")
    nodes_by_id = {node.node_id: node for node in walk_tree(tree, fold_training)}
    leaf_ids = [
        node.node_id for node in nodes_by_id.values() if node.feature_name is None
    ]
    leaf_index_expr = F.lit(0) if tree.model is None else F.col("_leaf").cast("int")
    scored_df = tree.score(training.rows.where(held_out), "_probability").withColumn(
        "_leaf", leaf_index_expr
    )
    leaf_label_counts = scored_df.groupBy("_leaf", TARGET_COLUMN).count().collect()

    def count_correct_predictions(depth: int) -> int:
        correct_count = 0
        for leaf_index, label, row_count in leaf_label_counts:
            leaf_depth = leaf_ids[leaf_index].bit_length() - 1
            ancestor = nodes_by_id[leaf_ids[leaf_index] >> max(leaf_depth - depth, 0)]
            if (2 * ancestor.positives > ancestor.train_rows) == label:
                correct_count += row_count
        return correct_count

    return {
        depth: count_correct_predictions(depth) / held_out_count for depth in depths
    }
