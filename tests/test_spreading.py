"""Tests that models are trained on partitions of bounded size, regardless of input partitioning."""

import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import (
    KEY,
    LABEL,
    MODEL_CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
)
from tablesieve.ml import inspection
from tablesieve.ml.classifiers import encode_rows, fit_classifier, create_estimator
from tablesieve.ml.encoding import FeatureEncoder
from tablesieve.ml.experiment import Experiment
from tablesieve.ml.spreading import repartition_if_oversized
from tablesieve.ml.tuning import tune_tree
from tablesieve.operators.columns import Roles
from tablesieve.plans.modelling import run_modelling

ROLES = Roles([], ["size"], "label")


@pytest.fixture
def rows(spark, monkeypatch):
    """Return 600 rows in one partition, with the task size limited to 200 rows. Many rows differ only by id."""
    monkeypatch.setattr("tablesieve.ml.spreading.TASK_BYTES", 200 * 132)
    return spark.range(0, 600, 1, 1).selectExpr(
        "id", "double(id % 2) AS size", "id % 2 AS label", "'train' AS subset"
    )


@pytest.fixture
def fitted_on(monkeypatch) -> list[list[int]]:
    """Record the per-partition row counts of the dataset passed to each MLlib fit."""
    original_fit = JavaEstimator._fit_java
    partition_sizes = []

    def record_and_fit(estimator, dataset):
        partition_sizes.append(
            [
                row["count"]
                for row in dataset.groupBy(F.spark_partition_id()).count().collect()
            ]
        )
        return original_fit(estimator, dataset)

    monkeypatch.setattr(JavaEstimator, "_fit_java", record_and_fit)
    return partition_sizes


def test_skips_repartition_for_small_partitions(spark):
    for small_df in (spark.range(1000), spark.range(0)):
        assert repartition_if_oversized(small_df, 400) is small_df


def test_repartition_preserves_rows_and_is_deterministic(rows):
    first_run, second_run = (
        repartition_if_oversized(rows, 1).collect() for _ in range(2)
    )
    assert first_run == second_run and sorted(first_run) == rows.collect()


def test_model_comparison_uses_bounded_partitions(rows, fitted_on):
    with Experiment.on(rows, ROLES) as experiment:
        assert [row.accuracy for row in experiment.compare_models().collect()] == [
            1,
            1,
            1,
        ]
    assert fitted_on == [[200, 200, 200]] * 3


def test_standalone_forest_fit_uses_bounded_partitions(rows, fitted_on):
    fit_classifier(rows, ROLES, "forest")
    assert fitted_on == [[200, 200, 200]]


@pytest.mark.parametrize("kind", ["tree", "forest"])
def test_pipeline_stage_repartitions_its_input(rows, fitted_on, kind):
    model = create_estimator(kind).fit(
        encode_rows(rows, FeatureEncoder.fit(rows, ROLES), "label")
    )
    assert fitted_on == [[200, 200, 200]] and list(model.featureImportances) == [1]


def test_cross_validation_folds_use_bounded_partitions(rows, fitted_on):
    with Experiment.on(rows, ROLES, ["id"]) as experiment:
        tune_tree(experiment, "id", [1, 2])
    assert max(map(max, fitted_on)) == 200 and sum(map(sum, fitted_on)) == 3 * 600


def test_feature_importances_use_bounded_partitions(spark, rows, fitted_on):
    with Experiment.on(rows, ROLES) as experiment:
        assert inspection.column_importances(
            spark, experiment.training.fit("forest")
        ).collect() == [("size", 1, 1)]
    assert fitted_on == [[200, 200, 200]]


def test_tree_node_counts_include_all_partitions(rows, fitted_on):
    with Experiment.on(rows, ROLES) as experiment:
        nodes = inspection.extract_tree_rules(
            experiment.training.fit("tree"), experiment.training
        ).collect()
    assert nodes == [
        (1, "size", 0.5, 600, 300),
        (2, None, None, 300, 0),
        (3, None, None, 300, 300),
    ]
    assert fitted_on == [[200, 200, 200]]


def test_modelling_job_repartitions_parquet_input(spark, rows, fitted_on, tmp_path):
    features = [
        *(f"'level' AS {name}" for name in MODEL_CATEGORICAL_COLUMNS),
        *(f"size AS {name}" for name in NUMERIC_COLUMNS),
    ]
    rows.selectExpr(
        f"string(id) AS {KEY}", *features, f"label AS {LABEL}"
    ).write.parquet(f"{tmp_path}/cleaned")
    metrics_df = run_modelling(
        spark, f"{tmp_path}/cleaned", "tree", f"{tmp_path}/report", KEY
    )["metrics"]
    (partition_sizes,) = fitted_on
    assert (
        max(partition_sizes) < 100
        and sum(partition_sizes)
        == metrics_df.where("subset = 'train'").first().row_count
    )
