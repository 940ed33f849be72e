"""Queries for encoding device features and for training, comparing and inspecting detection models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import KEY, LABEL, NUMERIC_COLUMNS
from tablesieve.ml import inspection, tuning
from tablesieve.ml.evaluation import evaluate, threshold_curve
from tablesieve.ml.splitting import assign_subsets, subset
from tablesieve.plans.detection import (
    ModelInput,
    filter_complete_devices,
    model_table,
    fit_train_level_index,
)
from tablesieve.plans.feature_selection import compare_feature_counts
from tablesieve.plans.modelling import run_modelling
from tablesieve.plans.staged_model import run_staged_model
from tablesieve.queries.tables import load_table
from tablesieve.sources.scratch import new_scratch_path
from tablesieve.sources.writers import write_parquet

DEPTH_GRID = (3, 5, 8)
TOP_FEATURE_COUNTS = (5, 10, 20, 34)
_CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")


def devices_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign devices to a deterministic 60/40 train/test split based only on their identifier."""
    return assign_subsets(load_table(spark, data_dir, "devices"), KEY).select(
        KEY, "subset", LABEL
    )


def devices_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the levels of each categorical model feature by frequency in the training set."""
    index = fit_train_level_index(load_table(spark, data_dir, "devices"))
    return index.table.selectExpr(
        "column_name", "level_value", "level_index", "row_count AS train_rows"
    )


def devices_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete device's feature vector as numeric values and active one-hot indices."""
    model_input = _fit_model_input(spark, data_dir)
    vectors = model_input.encoder.transform(model_input.table).withColumn(
        "vector", F.unwrap_udt("features")
    )
    num_numeric = len(NUMERIC_COLUMNS)
    numeric_values = F.map_from_arrays(
        F.slice("vector.indices", 1, num_numeric),
        F.slice("vector.values", 1, num_numeric),
    )
    one_hot_indices = F.array_except("vector.indices", F.lit(list(range(num_numeric))))
    return vectors.select(
        KEY,
        "subset",
        F.col("vector.size").alias("vector_size"),
        *[
            F.zeroifnull(numeric_values[slot]).alias(f"slot_{slot}")
            for slot in range(num_numeric)
        ],
        F.array_join(one_hot_indices.cast("array<string>"), ",").alias("hot_slots"),
    )


def detection_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts a detection when exactly one antivirus product is installed."""
    devices = assign_subsets(
        filter_complete_devices(load_table(spark, data_dir, "devices")), KEY
    )
    predictions = devices.withColumn(
        "prediction", F.col("av_products_installed").eqNullSafe(1).cast("int")
    )
    return evaluate(predictions, LABEL, by=["subset"]).drop("row_count", "positives")


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each complete device's detection probability with logistic regression."""
    return _fit_and_predict(spark, data_dir, "logistic")


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each complete device's detection probability with a decision tree."""
    return _fit_and_predict(spark, data_dir, "tree")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each complete device's detection probability with a random forest."""
    return _fit_and_predict(spark, data_dir, "forest")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test metrics across the three model types."""
    with _fit_model_input(spark, data_dir).experiment() as experiment:
        metrics = experiment.compare_models()
    return metrics.select(
        "model_kind",
        "subset",
        "row_count",
        "positives",
        *_CONFUSION_COLUMNS,
        "weighted_recall",
    )


def tune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated accuracy for three tree depths and test accuracy for the best one."""
    with _fit_model_input(spark, data_dir).experiment() as experiment:
        return tuning.tune_tree(experiment, KEY, DEPTH_GRID)


def recall_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true and false positives on the test set at each logistic regression threshold."""
    return threshold_curve(subset(logistic_predictions(spark, data_dir), "test"), LABEL)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression to convergence and return its coefficients by feature name."""
    with _fit_model_input(spark, data_dir).experiment(train_only=True) as experiment:
        training = experiment.training
        return inspection.coefficients(training.fit("logistic", maxIter=1000), training)


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule and training row count for each decision tree node."""
    with _fit_model_input(spark, data_dir).experiment(train_only=True) as experiment:
        training = experiment.training
        return inspection.extract_tree_rules(training.fit("tree"), training)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest feature importance of each input column."""
    with _fit_model_input(spark, data_dir).experiment(train_only=True) as experiment:
        return inspection.column_importances(spark, experiment.training.fit("forest"))


def detection_explore_and_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model table, run the full modelling job on it and return decision tree metrics."""
    cleaned_path = new_scratch_path(spark, "model_table")
    write_parquet(model_table(load_table(spark, data_dir, "devices")), cleaned_path)
    metrics = run_modelling(
        spark, cleaned_path, "tree", new_scratch_path(spark, "report"), key=KEY
    )["metrics"]
    return metrics.select(
        "subset",
        "row_count",
        "positives",
        *_CONFUSION_COLUMNS,
        "weighted_recall",
        "positive_recall",
    )


def detection_staged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete device with a saved pipeline of cleaner, encoder and decision tree stages."""
    return run_staged_model(
        load_table(spark, data_dir, "devices"), new_scratch_path(spark, "staged_model")
    )


def detection_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression test metrics for the top 5, 10, 20 and all 34 categorical features."""
    trials = compare_feature_counts(
        load_table(spark, data_dir, "devices"), TOP_FEATURE_COUNTS
    )
    count_exprs = ["row_count AS test_rows", "positives", *_CONFUSION_COLUMNS]
    return trials.selectExpr(
        "keep_count",
        "selected_columns",
        "slot_count",
        *count_exprs,
        "accuracy AS test_accuracy",
    )


def _fit_model_input(spark: SparkSession, data_dir: str) -> ModelInput:
    return ModelInput.fit(load_table(spark, data_dir, "devices"))


def _fit_and_predict(spark: SparkSession, data_dir: str, model_kind: str) -> DataFrame:
    with _fit_model_input(spark, data_dir).experiment() as experiment:
        return experiment.predictions(experiment.training.fit(model_kind))
