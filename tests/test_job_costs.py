"""Tests for Spark job counts, checkpointing and caching in the cleaning and modelling pipelines."""

import uuid

import pytest

from tablesieve.datasets.telemetry import KEY
from tablesieve.ml.experiment import Experiment
from tablesieve.operators.columns import Roles
from tablesieve.plans.detection import model_table
from tablesieve.plans.modelling import run_modelling
from tablesieve.plans.telemetry import run_cleaning
from tablesieve.queries.tables import load_table
from tablesieve.sources.filesystem import Location
from tablesieve.sources.scratch import get_shared_dir


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record every DataFrame checkpointed during the test."""
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(result := original_checkpoint(df))
        return result

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpointed_dfs


def count_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_cleaning_creates_no_checkpoints_and_removes_staging_data(
    spark, tiny_dir, tmp_path, checkpoints
):
    lines_df = load_table(spark, tiny_dir, "device_lines")
    scratch_dir = Location(spark, get_shared_dir(spark))
    entries_before = scratch_dir.names()
    assert (
        0
        < count_jobs(spark, lambda: run_cleaning(lines_df, str(tmp_path / "cleaned")))
        <= 19
    )
    assert checkpoints == [] and scratch_dir.names() == entries_before


def test_modelling_checkpoints_no_scored_rows_except_examples(
    spark, small_dir, tmp_path, checkpoints
):
    model_table(load_table(spark, small_dir, "devices")).write.parquet(
        cleaned_path := str(tmp_path / "cleaned")
    )
    job_count = count_jobs(
        spark,
        lambda: run_modelling(
            spark, cleaned_path, "tree", str(tmp_path / "report"), KEY
        ),
    )
    assert 0 < job_count <= 40
    assert [df.count() for df in checkpoints if "probability" in df.columns] == [10]


def test_only_train_rows_are_cached(spark):
    df = spark.range(10).selectExpr(
        "id", "id % 2 AS label", "if(id < 6, 'train', 'test') AS subset"
    )
    with Experiment.on(df, Roles([], ["id"], "label")) as experiment:
        assert (
            experiment.training.rows.is_cached and experiment.training.rows.count() == 6
        )
        assert (
            "InMemory"
            not in experiment.test_rows._jdf.queryExecution().optimizedPlan().toString()
        )
